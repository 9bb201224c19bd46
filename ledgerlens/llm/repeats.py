"""Regions of documents that repeat in documents with a smaller id: the steps shared by
removal of repeated word windows and of repeated byte strings.

An *anchor* is a short sequence at a chosen place of a text, its *context* the
longest stretch in which a repeated window around that anchor can lie.
Anchors are compared through hashes.  Where a context as a whole also occurs
in an earlier document, all of it repeats (a settled span).  Where only the
anchor does, the place is left open for an exact comparison of windows.

Each task first compares its own documents.  What it can settle itself
travels as merged spans, so a passage found in a third of all documents sends
no more than the occurrences in one document per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import mix, record_batches

PLACES = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc_id", pa.int64()),
                    ("text_key", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                    ("settled", pa.bool_())])
PLACES_DDL = ("anchor long, context long, doc_id long, text_key long, start int, size int, "
              "settled boolean")


def text_key(text: Column) -> Column:
    """Tells apart the few texts that may share an id; small, as every place carries it."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 24))


def identified(docs: DataFrame) -> DataFrame:
    """Id and text of the rows that can be compared, with a hash that tells apart rows
    which share an id but not the text.  Rows without an id or a text are left out."""
    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text"))


class Places:
    """Collects the places of one task and compares them with each other."""

    def __init__(self, limit: int = 1_500_000) -> None:
        self._limit, self._parts, self._size = limit, [], 0

    def add(self, anchor, context, doc_id, text_key, start, end) -> Iterator[pa.RecordBatch]:
        """Arrays of one value per place; gives batches when enough have come together."""
        self._parts.append((anchor.view(np.int64), context.view(np.int64), doc_id, text_key,
                            start.astype(np.int32), end.astype(np.int32)))
        self._size += len(anchor)
        if self._size >= self._limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self._size:
            return
        anchor, context, doc, key, start, end = map(np.concatenate, zip(*self._parts))
        self._parts, self._size = [], 0
        order = np.lexsort((doc, context, anchor))
        anchor, context, doc, key, start, end = (
            x[order] for x in (anchor, context, doc, key, start, end))
        new = np.ones(len(doc), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
        later = doc > doc[new][np.cumsum(new) - 1]
        # Nearly all contexts have one size, which compresses far better than their ends.
        names = ("anchor", "context", "doc_id", "text_key", "start", "size")
        first = dict(zip(names, (x[~later] for x in (anchor, context, doc, key, start, end - start))))
        yield from record_batches(first | {"settled": np.zeros(int((~later).sum()), bool)}, PLACES)
        doc, key, start, end = merged(doc[later], key[later], start[later], end[later])
        own = mix(doc.view(np.uint64) ^ mix(start.astype(np.uint64))).view(np.int64)
        yield from record_batches(
            dict(zip(names, (own, own, doc, key, start, end - start))) | {"settled": np.ones(len(doc), bool)},
            PLACES)


def merged(doc, key, start, end):
    """Ranges of one document that touch or overlap, joined."""
    order = np.lexsort((end, start, key, doc))
    doc, key, start, end = doc[order], key[order], start[order], end[order]
    if not len(doc):
        return doc, key, start, end
    new = np.ones(len(doc), bool)
    # Ranges start and end in the same order, so the one before reaches furthest.
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return doc[new], key[new], start[new], end[last]


def judged_anchors(places: DataFrame) -> DataFrame:
    """Settled spans, and the open places: the anchor has been seen in other documents,
    the context in none before."""
    anchors, contexts = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    several = ((F.min("context").over(anchors) != F.max("context").over(anchors))
               & (F.min("doc_id").over(anchors) != F.max("doc_id").over(anchors)))
    return (places.repartition("anchor").sortWithinPartitions("anchor", "context")
            .withColumn("several", several)
            .withColumn("first", F.min("doc_id").over(contexts))
            .withColumn("settled", F.col("settled") | (F.col("first") < F.col("doc_id")))
            .where("settled OR several")
            .select("doc_id", "text_key", "start", F.expr("start + size").alias("end"), "settled", "anchor"))


def judged_windows(places: DataFrame) -> DataFrame:
    """The whole windows that also start in a document with a smaller id, as spans."""
    same = Window.partitionBy("anchor", "context")
    return (places.withColumn("first", F.min("doc_id").over(same))
            .where(F.col("settled") | (F.col("first") < F.col("doc_id")))
            .select("doc_id", "text_key", "start", F.expr("start + size").alias("end")))


def by_document(spans: DataFrame, *more: str) -> DataFrame:
    """One row per document with its spans; there are fewer than the text has places."""
    return (spans.groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "end", *more)).alias("spans")))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the spans of its text (NULL: none) in ``_spans``."""
    found = by_document(spans).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                                      F.col("spans").alias("_spans"))
    return docs.join(found, (docs["doc_id"].cast("long") == found["_id"])
                     & (text_key(docs["text"]) == found["_key"]), "left").drop("_id", "_key")


def span_arrays(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """Starts and ends per row of a list-of-struct column; None where there are none."""
    values = column.values
    start, end = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    bounds, valid = column.offsets.to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
    for i, there in enumerate(valid):
        a, b = bounds[i], bounds[i + 1]
        yield (start[a:b], end[a:b]) if there and b > a else None
