"""Packing tokenized documents into training sequences, by bulk-synchronous best fit.

The heaviest pieces open as many sequences as the tokens need at least.  Then, in
rounds, the other pieces and the gaps of the open sequences are sorted by size, and
one sweep over both gives each gap the largest free piece that fits it: a piece
opens a bracket, a gap closes the latest one that is open.  The place of a bracket in
the nesting is its rank, so pieces that want the same gap are told apart by rank and all
pairs of a round are found at once.  Gaps shrink by what they took, and the next
round begins.  A gap that is wide for the pieces left offers several slots in a round.

Sizes are at most the sequence length, so the sweep itself runs over counts per
size.  Pieces and gaps are only ranked within their size and joined by rank.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import text_bytes
from ledgerlens.llm.tables import stored

#: Tokens of a training sequence.
CAPACITY = 2048
#: Token written after each document.
END = 0
#: Tokenizer file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Blocks that the pieces of one size are dealt into for ranking.
SLICES = 8

PIECES_DDL = "doc_id long, piece int, start long, length int, tokens binary"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the one under TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordTokens(dict):
    """Little-endian 32-bit token ids of each word, encoded once per distinct word.

    White space never joins or changes tokens of this tokenizer, so a text's ids are
    those of its words.  A word of Latin letters between punctuation is one unit for
    it, which its model can encode without the steps for general text.
    """

    LIMIT = 1_000_000
    _PLAIN = re.compile(rf"([{_LETTERS}]+)([.,;:!?]?)")

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer
        self._whole = Tokenizer.from_str(vocabulary)
        self._model = self._whole.model
        self._letters = {ord(c): self._whole.pre_tokenizer.pre_tokenize_str(c)[0][0]
                         for c in map(chr, range(0xC0, 0x100)) if unicodedata.category(c)[0] == "L"}

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        # Letters lose their case in any case; doing it first leaves fewer distinct words.  Only the
        # names of special tokens, which begin with "<|", must be read as they are written.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = self._PLAIN.fullmatch(text)
        if plain and plain[2]:
            ids = self[word[:-1]] + self[word[-1:]]
        elif plain:
            unit = text.lower() if text.isascii() else text.lower().translate(self._letters)
            ids = array("I", [t.id for t in self._model.tokenize(unit)]).tobytes()
        else:
            ids = array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _known_words(vocabulary: str) -> WordTokens:
    """Kept while a Python worker lives, so that its later tasks find the words of earlier ones."""
    return WordTokens(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document and an end token, cut every ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id, piece
    (from 0), start (tokens before it), length and tokens (32-bit little-endian ids).
    A NULL, empty or blank text is its end token alone.
    """
    end = END.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), text_bytes(part.column(1))):
                    ids = known.of(text) + end
                    rows += [(doc_id, i, i * capacity, len(own) // 4, own)
                             for i, own in enumerate(ids[k:k + 4 * capacity]
                                                     for k in range(0, len(ids), 4 * capacity))]
                if rows:
                    types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_DDL)


def _ranked(items: DataFrame) -> DataFrame:
    """``items`` (item, size, kind) in order of size and kind: ``before`` counts the earlier blocks'
    rows, ``depth`` the brackets open before the block, ``rank`` (from 1) the place within it."""
    block = ("size", "kind", "slice")
    items = items.withColumn("slice", F.pmod(F.xxhash64("item", "slot"), F.lit(SLICES)).cast("int"))
    upto = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, 0)
    signed = F.when(F.col("kind") == 0, F.col("rows")).otherwise(-F.col("rows"))
    sums = (items.groupBy(*block).agg(F.count("*").alias("rows"))
            .withColumn("before", F.sum("rows").over(upto) - F.col("rows"))
            .withColumn("sum", F.sum(signed).over(upto))
            # Gaps that find no open bracket close none: the count never falls below zero.
            .withColumn("open", F.col("sum") - F.least(F.min("sum").over(upto), F.lit(0)))
            .withColumn("depth", F.lag("open", 1, 0).over(Window.orderBy(*block))))
    # At most two kinds of SLICES blocks per size, whatever the number of pieces.
    return (items.join(F.broadcast(sums.select(*block, "before", "depth")), list(block))
            .withColumn("rank", F.row_number().over(Window.partitionBy(*block).orderBy("item", "slot"))))


def _heaviest(pieces: DataFrame, number: int, total: int) -> DataFrame:
    """``pieces`` with ``opens``, true for the ``number`` largest of the ``total``."""
    ranked = _ranked(pieces.select("item", "size", F.lit(0).alias("kind"), F.lit(0).alias("slot")))
    return ranked.select("item", "size", (F.col("before") + F.col("rank") > total - number).alias("opens"))


def _sweep(pieces: DataFrame, gaps: DataFrame, largest: int, slots: int) -> DataFrame:
    """Each piece with the sequence whose gap takes it in this round, or NULL."""
    number = F.greatest(F.lit(1), F.least(F.floor(F.col("gap") / largest), F.lit(slots))).cast("int")
    offered = (gaps.withColumn("number", number)
               .select(F.col("sequence_id").alias("item"), F.floor(F.col("gap") / F.col("number")).cast("int").alias("size"),
                       F.lit(1).alias("kind"), F.explode(F.sequence(F.lit(1), F.col("number"))).alias("slot")))
    both = _ranked(pieces.select("item", "size", F.lit(0).alias("kind"), F.lit(0).alias("slot"))
                   .unionByName(offered))
    level = F.when(F.col("kind") == 0, F.col("depth") + F.col("rank")).otherwise(F.col("depth") - F.col("rank") + 1)
    # Of one level, brackets open and close in turn, so the next row of a piece is its gap.
    following = Window.partitionBy("level").orderBy("size", "kind")
    return (both.withColumn("level", level).where("level > 0")
            .withColumn("sequence_id", F.lead("item").over(following))
            .where("kind = 0").select("item", "size", "sequence_id"))


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """A place for every piece: item, sequence_id and offset, in few sequences of ``capacity`` tokens.

    ``pieces`` has ``item`` (a unique number) and ``length`` (1 to ``capacity``).  The pieces of a
    sequence lie one behind the other from offset 0.  A sequence is named by its first item.
    """
    pieces = pieces.select("item", F.col("length").cast("int").alias("size"))
    rest = pieces.where(F.col("size") < capacity)
    number, tokens, heavy = rest.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)),
                                     F.count(F.when(F.col("size") > capacity // 2, 1))).first()
    placed = [pieces.where(F.col("size") == capacity).select("item", "size", F.col("item").alias("sequence_id"))]
    gaps = None
    opening, candidates, waiting = max(heavy, -(-tokens // capacity)), number, None
    while number:
        if opening:
            split = stored(_heaviest(rest, opening, candidates), "packing-open")
            opened = split.where("opens").select("item", "size", F.col("item").alias("sequence_id"))
            placed.append(opened)
            fresh = opened.select("sequence_id", (capacity - F.col("size")).alias("gap"))
            gaps = stored(fresh if gaps is None else gaps.unionByName(fresh), "packing-gaps")
            rest = split.where("NOT opens").select("item", "size")
            rest = rest if waiting is None else rest.unionByName(waiting)
        widest = F.broadcast(gaps.agg(F.max("gap").alias("widest")))
        stuck = F.col("size") > F.col("widest")
        number, smallest, largest, widest, candidates, tokens = rest.crossJoin(widest).agg(
            F.count("*"), F.min("size"), F.max("size"), F.first("widest"), F.count(F.when(stuck, 1)),
            F.coalesce(F.sum(F.when(stuck, F.col("size"))), F.lit(0))).first()
        # Pieces wider than every gap open sequences of their own.
        opening = -(-tokens // capacity)
        if opening:
            waiting, rest = rest.where(F.col("size") <= widest), rest.where(F.col("size") > widest)
            continue
        waiting = None
        if not number:
            break
        usable = gaps.where(F.col("gap") >= smallest)
        wide = usable.where(F.col("gap") >= 2 * largest).count()
        swept = stored(_sweep(rest, usable, largest, -(-2 * number // max(1, wide))), "packing-round")
        taken = swept.where("sequence_id IS NOT NULL")
        placed.append(taken)
        gaps = stored(gaps.unionByName(taken.select("sequence_id", (-F.col("size")).alias("gap")))
                      .groupBy("sequence_id").agg(F.sum("gap").cast("int").alias("gap")), "packing-gaps")
        rest = swept.where("sequence_id IS NULL").select("item", "size")
    every = placed[0]
    for part in placed[1:]:
        every = every.unionByName(part)
    earlier = (Window.partitionBy("sequence_id").orderBy(F.col("item") != F.col("sequence_id"), "item")
               .rowsBetween(Window.unboundedPreceding, -1))
    return every.select("item", "sequence_id", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))


def training_sequences(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every token piece of ``docs`` (see :func:`token_pieces`) with its sequence_id and offset.

    Rows that share an id, or have none, are packed each by its own text.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity)
                    .withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    places = packed(pieces, capacity)
    return pieces.join(places, "item").drop("item")


def packing_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, and a checksum of its ids."""
    pieces = stored(token_pieces(docs, vocabulary)
                    .withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    sums = pieces.select("item", "doc_id", "piece", "start", F.col("length").cast("long"),
                         F.crc32("tokens").alias("ids_crc32"))
    return (sums.join(packed(pieces), "item")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
