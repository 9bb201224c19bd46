"""How far the word use of sources differs, by row-wise accumulation over a term-major index.

Sources of one language are compared on the terms that the language keeps.  Most
terms are missing from most sources, so the comparison is a product of sparse
matrices: a source walks its own terms, looks each up in the index for the other
sources that use it, and adds to one dense row of totals, a cell per other source.
Pairs of postings are never written out.

Missing terms still have a small share, so a row starts from the value that it
would have if no term were shared, and each shared term corrects that baseline.

The index is cut into slices of terms.  Each is accumulated by one task, with rows as
wide as the language has sources, and the rows of all slices are added up.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import text_bytes
from ledgerlens.llm.tables import stored

#: Documents of a language that a term must be in.
LEAST_DOCUMENTS = 3
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Terms reported for each source.
TOP_TERMS = 200
#: Postings of one slice of the index, about.
SLICE = 500_000
#: Distinct terms that a task counts before it hands them on.
HELD = 400_000

#: Everything but letters of ASCII and characters beyond it separates terms.
_LETTERS = re.compile(rb"[A-Za-z\x80-\xff]")
_AS_TERMS = bytes(c if c >= 0x80 else ord(chr(c).lower()) if _LETTERS.match(bytes([c])) else 0x20 for c in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("uses", pa.int64()), ("documents", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term per language and source; a row without a term for each of these."""
    uses: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in uses.items():
            terms = [None, *(t.decode("utf-8", "replace") for t in own)]
            seen = documents[lang, source]
            columns = ([lang] * len(terms), [source] * len(terms), terms, [0, *own.values()],
                       [0, *map(seen.__getitem__, own)])
            whole = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)
            for at in range(0, whole.num_rows, 50_000):
                yield whole.slice(at, 50_000)
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2))):
            terms = text.translate(_AS_TERMS).split()
            uses.setdefault((lang, source), Counter()).update(terms)
            documents.setdefault((lang, source), Counter()).update(set(terms))
        if sum(map(len, uses.values())) >= HELD:
            yield from counted()
    yield from counted()


def _share(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (uses + 1) / total) by long division, which stays within 64 bits."""
    left = uses + 1
    share, left = left // total, left % total
    for _ in range(3):
        left = left * 1000
        share, left = share * 1000 + left // total, left % total
    return share + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _accumulate(postings: pa.Table, groups: pa.Table) -> pa.Table:
    """One row of totals per source of a language, over the terms of one slice of its index."""
    groups = groups.sort_by("source")
    total = groups["uses"].to_numpy() + groups["terms"].to_numpy()
    unused = _share(np.zeros(len(total), np.int64), total)
    size = len(total)
    term = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source = pc.index_in(postings["source"], groups["source"].combine_chunks()).to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, uses = term[order], source[order], postings["uses"].to_numpy()[order]
    terms = int(term[-1]) + 1 if len(term) else 0
    share = _share(uses, total[source])
    start = np.searchsorted(term, np.arange(terms + 1))
    by_source = np.argsort(source, kind="stable")
    row = np.searchsorted(source[by_source], np.arange(size + 1))
    # What each source's used terms add against sources that do not use them: rows by other source.
    rows = []
    for i in range(size):
        # Nothing shared: terms in neither, in this source only, in the other only.
        own = by_source[row[i]:row[i + 1]]
        neither = _gap(unused[i], unused)
        sums = terms * neither
        values, times = np.unique(share[own], return_counts=True)
        for at in range(0, len(values), 256):
            some = slice(at, at + 256)
            sums += (times[some, None] * (_gap(values[some, None], unused) - neither)).sum(axis=0)
        np.add.at(sums, source, _gap(unused[i], share) - neither[source])
        # Shared terms: the index gives the other users of each term of this source.
        first, last = start[term[own]], start[term[own] + 1]
        width = last - first
        at = np.repeat(first - np.cumsum(width) + width, width) + np.arange(int(width.sum()))
        mine, peer = np.repeat(share[own], width), source[at]
        np.add.at(sums, peer, _gap(mine, share[at]) - _gap(mine, unused[peer]) - _gap(unused[i], share[at]) + neither[peer])
        rows.append(sums)
    names = groups["source"].to_pylist()
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * size, pa.string()), "source": pa.array(names, pa.string()),
                     "peers": pa.array([names] * size, pa.list_(pa.string())),
                     "sums": pa.array([r.tolist() for r in rows], pa.list_(pa.int64()))})


def _exact_share(uses: Column, total: Column) -> Column:
    """:func:`_share` as a column."""
    wide = uses.cast("decimal(20,0)") + 1
    return F.floor(wide * F.lit(SCALE).cast("decimal(10,0)") / total)


def term_index(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The kept terms of each language with their uses per source, and all sources.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL reads as the empty text.  The index has lang,
    term, source, uses and in_lang (uses in the whole language).  The sources have lang, source, uses of
    kept terms, in_lang (the same for the whole language) and terms (kept in the language).
    """
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = docs.select(*blank).mapInArrow(_count_terms, "lang string, source string, term string, uses long, documents long")
    of_term = Window.partitionBy("lang", "term")
    counts = (counts.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))
    index = stored(counts.withColumn("in_lang", F.sum("uses").over(of_term))
                   .withColumn("documents", F.sum("documents").over(of_term))
                   .where((F.col("documents") >= least_documents) | F.col("term").isNull()).drop("documents"), "term-index")
    own = index.groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
    # Each term counts once for its language: in the row of its first source.
    kept = (index.where("term IS NOT NULL").groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang"))
            .groupBy("lang").agg(F.sum("in_lang").alias("in_lang"), F.count("*").alias("terms")))
    groups = own.join(kept, "lang", "left").fillna(0, ["in_lang", "terms"])
    return index.where("term IS NOT NULL"), stored(groups, "sources")


def source_divergence(index: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, peer and value for every two sources of a language, in both directions."""
    slices = max(1, -(-index.count() // SLICE))
    dealt = index.select("lang", "source", "term", "uses", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("long").alias("slice"))
    every = F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))
    copies = groups.select("lang", "source", "uses", "terms", F.explode(every).alias("slice"))
    rows = (dealt.groupBy("lang", "slice").cogroup(copies.groupBy("lang", "slice"))
            .applyInArrow(_accumulate, "lang string, source string, peers array<string>, sums array<long>"))
    return (rows.select("lang", "source", F.inline(F.arrays_zip(F.col("peers").alias("peer"), F.col("sums").alias("value"))))
            .where("peer <> source").groupBy("lang", "source", "peer")
            .agg(F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value")))


def telling_terms(index: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, term and value of the terms that a source uses more than its language does."""
    p = _exact_share(F.col("uses"), F.col("own_uses") + F.col("terms")) + 1
    q = _exact_share(F.col("in_lang"), F.col("lang_uses") + F.col("terms")) + 1
    sizes = groups.select("lang", "source", F.col("uses").alias("own_uses"), F.col("in_lang").alias("lang_uses"), "terms")
    return (index.join(sizes, ["lang", "source"]).withColumn("p", p.cast("long")).withColumn("q", q.cast("long"))
            .where("p > q").select("lang", "source", "term", F.expr("(p - q) * (p - q) div q").alias("value")))


def divergence_report(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Each source's distance from the others of its language, and the terms that set it apart.

    Rows of part ``pair`` name every other source, those of part ``term`` at most ``top_terms`` terms; the
    greatest value has rank 1, ties go by name.  Other columns of ``docs`` are ignored.
    An empty table gives no rows, and neither does the only source of a language without terms of its own.
    """
    index, groups = term_index(docs)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value")
                .withColumn("rank", F.row_number().over(order)))

    pairs = ranked(source_divergence(index, groups).withColumnRenamed("peer", "item"), "pair")
    terms = ranked(telling_terms(index, groups).withColumnRenamed("term", "item"), "term")
    return pairs.unionByName(terms.where(F.col("rank") <= top_terms))
