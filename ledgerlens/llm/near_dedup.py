"""Near-duplicate documents, found by a Hamming join of MinHash signatures.

A document is its set of distinct word shingles, and its signature the low bits
of the set's minimum under many hash functions.  Two sets agree in about the
share of signature places that their Jaccard similarity states, so similar
documents are signatures at a small Hamming distance.

The join cuts the signature into chunks.  If two signatures differ in fewer than
two places per chunk on average, then some chunk differs in one place at most
(pigeonhole).  One key per chunk and left-out place therefore brings together
every pair under the distance threshold.  Every pair that counts is then
confirmed on the full shingle sets.

Groups of copies never turn into all their pairs.  Equal sets are one member.
Within a key, all members first try one link to its first document.  Only
members that this leaves in different components are compared with each other,
in blocks, and a block tells one link for each component that it joins to another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.fingerprints import Shingles, among, lower_ascii_words, text_bytes
from ledgerlens.llm.tables import stored

PLACES, CHUNK = 240, 6
CHUNKS = 12
#: Members of one key compared in one group; larger keys are cut into blocks.
BLOCK = 1024
#: Shingles that the members of a block have together on average, at most.
BLOCK_SHINGLES = 4_000_000
_MULTIPLIERS = (np.random.default_rng(20240229).integers(0, 1 << 32, PLACES, dtype=np.uint64)
                .astype(np.uint32) | np.uint32(1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the minimum of the set under each of the hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, low[at:at + 256]).min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        for batch in batches:
            counts, hashes, signatures = [], [], []
            for text in text_bytes(batch.column(1)):
                own = shingles.of(lower_ascii_words(text))
                counts.append(len(own))
                hashes.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                signatures.append(signature(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "signature"])
    return sketch


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each chunk and left-out place of each signature."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, CHUNK, dtype=np.uint64) | np.uint64(1)
    salt = np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            ids = part.column(0).to_numpy()
            places = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16)
            sizes = part.column(2).to_numpy().astype(np.int32)
            chunks = (places.reshape(len(ids), PLACES)[:, :CHUNKS * CHUNK]
                      .reshape(len(ids), CHUNKS, CHUNK).astype(np.uint64) + np.uint64(1))
            terms = chunks * factors
            terms = terms * (terms >> np.uint64(29) | np.uint64(1))
            keys = terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms
            keys = (keys.reshape(len(ids), -1) ^ salt).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(ids, keys.shape[1])),
                 pa.array(np.tile(np.arange(keys.shape[1], dtype=np.int32), len(ids))),
                 pa.array(np.repeat(sizes, keys.shape[1]))],
                names=["key", "doc_id", "slot", "size"])


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = [shingles.of(lower_ascii_words(t)).tobytes() for t in text_bytes(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(own, pa.binary())], names=["doc_id", "shingles"])
    return sets


def _similar(percent: int):
    """Pairs whose full shingle sets reach the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            kept = batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
            yield kept
    return check


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(_similar(percent), "a long, b long"))


def _close_partners(group: pa.Table, component: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of one key, the later rows in other components whose signatures are close.

    A pair is told only under the first key that it shares.  ``component`` may
    change between two rows, which spares the pairs that it unites.
    """
    share = percent / 100
    least = PLACES * share - 3.3 * (PLACES * share * (1 - share)) ** 0.5
    block, slot = group["block"].to_numpy(), int(group["slot"][0].as_py())
    places = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)
    across = block.min() != block.max()
    for i in range(len(places) - 1):
        others = component[i + 1:] != component[i]
        if across:
            others &= block[i + 1:] != block[i]
        others = np.flatnonzero(others) + i + 1
        if not len(others):
            continue
        equal = places[others] == places[i]
        near = equal.sum(axis=1) >= least
        others, equal = others[near], equal[near, :CHUNKS * CHUNK].reshape(-1, CHUNKS, CHUNK)
        chunk = (equal.sum(axis=2) >= CHUNK - 1).argmax(axis=1)
        left_out = (~equal[np.arange(len(others)), chunk]).argmax(axis=1)
        others = others[chunk * CHUNK + left_out == slot]
        if len(others):
            yield i, others


def _with_partners(percent: int):
    """The rows of one key that are close to a row of another component."""
    def choose(group: pa.Table) -> pa.Table:
        chosen = np.zeros(group.num_rows, bool)
        for i, others in _close_partners(group, group["component"].to_numpy(), percent):
            chosen[i] = chosen[others] = True
        return group.filter(pa.array(chosen))
    return choose


def _links_within(percent: int):
    """Links that unite the components of one key, each confirmed on the full shingle sets."""
    def link(group: pa.Table) -> pa.Table:
        ids, component = group["doc_id"].to_numpy(), group["component"].to_numpy().copy()
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in group["shingles"]]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        found = [np.zeros((0, 2), np.int64)]
        for i, others in _close_partners(group, component, percent):
            # Sets of very different sizes cannot be similar.
            low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * low >= percent * high]
            if not len(others):
                continue
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(among(np.concatenate([sets[j] for j in others]), sets[i]), starts, dtype=np.int64)
            others = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
            joined, first = np.unique(component[others], return_index=True)
            found.append(np.column_stack([np.full(len(first), ids[i]), ids[others[first]]]))
            component[np.isin(component, joined)] = component[i]
        pairs = np.concatenate(found)
        return pa.table({"a": pairs.min(axis=1, initial=2**63 - 1), "b": pairs.max(axis=1, initial=-2**63)})
    return link


def _remaining_links(members: DataFrame, sketches: DataFrame, sets: DataFrame, linked: DataFrame,
                     percent: int) -> DataFrame:
    """Links between the components that the first links have left.

    Every set travels once to each group that it is compared in, and a group tells
    no more links than it has members.
    """
    labelled = (members.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    split = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         blocks.alias("blocks"))
             .where("low <> high").select("key", "blocks"))
    # Each block of a key meets each other block once; most keys have one block.
    dealt = (labelled.join(split, "key")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("pair", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")))
    close = stored(dealt.join(sketches.select("doc_id", "signature"), "doc_id")
                   .select("key", "pair", "slot", "doc_id", "component", "block", "signature")
                   .groupBy("key", "pair").applyInArrow(_with_partners(percent), "key long, pair int, slot int, "
                                                        "doc_id long, component long, block int, signature binary"),
                   "close-members")
    return close.join(sets, "doc_id").groupBy("key", "pair").applyInArrow(_links_within(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of ``percent`` per cent or more.

    ``docs`` has ``doc_id`` and ``text``.  Returns, per row: doc_id, n_shingles,
    component_id (the smallest id that links lead to, at least its own) and
    kept, true for the document that stands for its group.

    A NULL, empty or blank text has no shingles and is linked with nothing.
    Rows that share an id are judged each by its own text.  A row without an id
    is kept, in no component.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(_sketches(shingle), "doc_id long, n_shingles long, "
                                       "set_hash binary, signature binary"), "sketches")
    known = sketches.where("doc_id IS NOT NULL AND set_hash IS NOT NULL")
    equal = known.groupBy("set_hash").agg(F.min("doc_id").alias("first"),
                                          F.first("signature").alias("signature"),
                                          F.first("n_shingles").alias("size"))
    singles = stored(equal.select(F.col("first").alias("doc_id"), "signature", "size"), "distinct-sets")
    keys = singles.mapInArrow(_keys, "key long, doc_id long, slot int, size int")
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first <> last").select("key", "first"))
    members = stored(keys.join(shared, "key"), "shared-keys")
    sets = stored(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                  .mapInArrow(_shingle_sets(shingle), "doc_id long, shingles binary"), "shingle-sets")

    # One try per document: the first document of most of its keys.
    tries = (members.where("first <> doc_id").groupBy("doc_id", "first").count()
             .groupBy("doc_id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("a"))
             .select("a", F.col("doc_id").alias("b")))
    links = stored(_confirmed(tries, sets, percent), "first-links")
    links = links.unionByName(_remaining_links(members, singles, sets, components(links), percent))
    groups = components(links).withColumnRenamed("node", "first")
    found = (equal.select("set_hash", "first").join(groups, "first", "left")
             .select("set_hash", F.coalesce("component", "first").alias("component_id")))
    return (sketches.join(found, "set_hash", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their group; columns stay as they are.

    If rows share an id and one of them repeats another document, all of them go.
    """
    gone = near_duplicates(docs, shingle, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone.withColumnRenamed("doc_id", "_gone"),
                     F.col("doc_id").cast("long") == F.col("_gone"), "left_anti")
