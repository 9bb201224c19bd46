"""Quality rules that judge lines first and documents by what is left.

Each line is tested for how it ends, for symbols and separators as menus and
tables have them, for shouting and for boilerplate phrases.  Failing lines are
removed, and a document that loses too much of its text that way is rejected.
Everything is a DataFrame expression: one pass over the texts, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import SPACE_CLASS, SPACES

#: Symbols that running text rarely has.
SYMBOLS = "#*$%&|<>"
#: Marks between the entries of menus and lists of links.
SEPARATORS = "|»›•·"
#: How a sentence, a heading with a colon or a quotation ends.
LINE_ENDS = ".!?…:;。\"'”’»)]"
#: Phrases of page furniture and licence notices.
BOILERPLATE = ("lorem ipsum", "javascript", "cookie policy", "privacy policy", "terms of use",
               "all rights reserved", "is licensed under", "click here")
REPEAT_WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Number of words in runs of eight words that the text has twice or more."""
    def at_repeats(ranked: Column) -> Column:
        def repeated(run: Column, i: Column) -> Column:
            return (F.get(ranked, i - 1)["hash"].eqNullSafe(run["hash"])
                    | F.get(ranked, i + 1)["hash"].eqNullSafe(run["hash"]))
        return F.sort_array(F.transform(F.filter(ranked, repeated), lambda run: run["at"]))

    def covered(starts: Column) -> Column:
        # Each run adds the words up to the next run's start, eight at most.
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(_let(_let(ranked, at_repeats), covered)))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)),
                       lambda at: F.xxhash64(F.slice(words, at, REPEAT_WINDOW)))
    return F.when(F.size(words) < REPEAT_WINDOW, 0).otherwise(_let(runs, count))


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text."""
    bare = F.btrim(line, F.lit(SPACES))
    size = F.length(bare)
    return (F.right(bare, F.lit(1)).isin(*LINE_ENDS)
            & (_occurrences(bare, SYMBOLS + SEPARATORS) * 20 <= size)
            & ~((size >= 20) & (F.upper(bare) == bare) & (F.lower(bare) != bare))
            & ~F.lower(bare).rlike("|".join(BOILERPLATE)))


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with its failing lines removed from ``text``, and a verdict.

    Adds, replacing columns of those names: n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in runs of eight that the text repeats), base_failed
    (under 20 words, or over 30 per cent repeated) and kept.  A document is kept if it does
    not fail at base and its failing lines hold at most ``max_lost`` of its characters.

    The counts are of the text as given.  A NULL text stays NULL, counts as
    empty and is not kept.  Rows are judged one by one, so repeated rows and
    ids do not matter.
    """
    given = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(given, SPACE_CLASS + "+"), lambda w: w != "")
    lines = F.filter(F.split(given, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def tally(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        _repeated_words(words).cast("long").alias("n_repeat_words"))

    def by_line(lines: Column) -> Column:
        good = F.filter(lines, line_passes)
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.length(F.array_join(lines, "")).alias("had"), F.array_join(good, "\n").alias("left"))

    judged = docs.withColumns({"_words": _let(words, tally), "_lines": _let(lines, by_line)})
    n_words, repeated = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    base_failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    lost = F.col("_lines.had") - F.length(F.translate(F.col("_lines.left"), "\n", ""))
    return judged.withColumns({
        "n_words": n_words,
        "word_chars": F.length(F.translate(given, SPACES, "")).cast("long"),
        "n_symbols": _occurrences(given, SYMBOLS).cast("long"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= max_lost * F.col("_lines.had")),
        "text": F.when(F.col("text").isNotNull(), F.col("_lines.left")),
    }).drop("_words", "_lines")


def line_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict for each document, without its text."""
    return clean_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
