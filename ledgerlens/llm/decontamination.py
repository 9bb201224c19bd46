"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A test item of thirty words inside a document of ten thousand hardly changes
the document's MinHash signature.  So items are partitioned by size, and for each size class a document
is read in overlapping windows of twice that size.  A window that holds an item
is then similar to it, and agrees with it in the minimum of at least one of many
hash functions.  What agrees is confirmed by the share of the item's word shingles
that the document really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import Shingles, among, distinct, text_bytes

#: Items searched for in one pass; the whole set goes in as many passes as it needs.
ITEMS_PER_PASS = 20_000
FUNCTIONS = 64
_FACTORS = (np.random.default_rng(99).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)
            | np.uint64(1))
_SLOTS = 1 << 22


def _words(text: bytes) -> list[bytes]:
    return (text.lower() if text.isascii() else text.decode().casefold().encode()).split()


class ItemIndex:
    """Signatures of a set of items by size class, and every shingle that is a minimum."""

    def __init__(self, items: list[tuple[int, bytes]], shingle: int) -> None:
        shingles = Shingles(shingle, bare=True)
        self.items = [(i, own) for i, text in items if len(own := shingles.of(_words(text)))]
        self.classes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        by_class: dict[int, list[int]] = {}
        for n, (_, own) in enumerate(self.items):
            by_class.setdefault(1 << int(len(own) - 1).bit_length(), []).append(n)
        minima = [np.zeros(0, np.uint64)]
        for size, members in by_class.items():
            ranks = [np.multiply.outer(_FACTORS, self.items[n][1]) for n in members]
            minima += [self.items[n][1][r.argmin(axis=1)] for n, r in zip(members, ranks)]
            self.classes[size] = np.array(members), np.array([r.min(axis=1) for r in ranks])
        self.minima = np.unique(np.concatenate(minima))
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.minima & np.uint64(_SLOTS - 1)] = True

    def candidates(self, own: np.ndarray) -> set[int]:
        """Items that agree in a minimum with a window of the shingles ``own`` (in text order)."""
        near = np.flatnonzero(self.slots[own & np.uint64(_SLOTS - 1)])
        # A window can only agree with an item where it holds one of the items' minima.
        found: set[int] = set()
        near = near[among(own[near], self.minima)] if len(near) else near
        for size, (members, signatures) in self.classes.items():
            part = near // size
            for at in sorted({*part.tolist(), *np.maximum(part - 1, 0).tolist()}):
                window = own[at * size:(at + 2) * size]
                least = np.multiply.outer(_FACTORS, window).min(axis=1)
                found.update(members[(signatures == least).any(axis=1)].tolist())
        return found


def _search(index: ItemIndex, shingle: int, percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle, bare=True)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                own = shingles.in_order(_words(text))
                candidates = index.candidates(own)
                if candidates:
                    held = distinct(own)
                    for n in sorted(candidates):
                        item_id, item = index.items[n]
                        shared = int(among(item, held).sum())
                        if 100 * shared >= percent * len(item):
                            rows.append((doc_id, item_id, len(item), shared))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [()] * 4)],
                names=["doc_id", "item_id", "n_shingles", "n_shared"])
    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Which items of ``benchmark`` (item_id, text) each document of ``docs`` (doc_id, text) holds.

    One row per document and item of whose distinct shingles (runs of
    ``shingle`` words, without regard to case or punctuation at word ends) the document holds
    ``percent`` per cent or more: doc_id, item_id, n_shingles, n_shared and containment.

    NULL and blank texts and items hold and match nothing; an item of fewer
    words counts as one shingle.  Rows without an id are searched too and keep a NULL id.
    Repeated rows are reported once each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for k in range(passes):
        chosen = [(r.item_id, r.text.encode()) for r in items.where(part == k).collect()]
        found.append(texts.mapInArrow(_search(ItemIndex(chosen, shingle), shingle, percent),
                                      "doc_id long, item_id long, n_shingles long, n_shared long"))
    return (reduce(DataFrame.unionByName, found)
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; columns stay as they are."""
    held = (contaminated(docs.where("doc_id IS NOT NULL"), benchmark, shingle, percent)
            .select(F.col("doc_id").alias("_held")).distinct())
    return docs.join(held, F.col("doc_id").cast("long") == F.col("_held"), "left_anti")
