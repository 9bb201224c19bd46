"""A hash tree over a dataset, so that any row can be proved to belong to it unchanged.

The rows of each group are the leaves of a tree of their own, and the groups' roots
those of a tree above.  Every run of eight nodes has the hash of their digests as
its parent.

Trees are cut into aligned subtrees of four levels, each built by one task and kept as
one row.  Its digests lie in van Emde Boas order: the upper half of the levels first,
then each subtree below it, both laid out the same way.  A walk from a leaf to the root
then touches few blocks of memory, whatever their size.  The same address arithmetic
finds children when digests are made and siblings when a row is proved.  The roots of the
subtrees are the leaves of the next layer, until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import crc_remainder, stored

ARITY = 8
#: Levels of hashing within one stored subtree, which then spans 4,096 leaves.
LEVELS = 4

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left: string, right: string>>"


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Place of every node of a subtree with ``levels`` levels of nodes, by level from its root."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = addresses(levels // 2)
    lower = addresses(levels - levels // 2)
    size_above, size_below = (sum(map(len, part)) for part in (upper, lower))
    roots = size_above + size_below * np.arange(ARITY ** len(upper), dtype=np.int64)
    return upper + tuple(np.add.outer(roots, below).ravel() for below in lower)


def _places(leaves: int, alone: bool, levels: int) -> tuple[np.ndarray, ...]:
    """Addresses in a subtree of full height, or as high as its leaves need if it is a whole tree."""
    if alone:
        levels = next(n for n in range(levels + 1) if ARITY ** n >= leaves)
    return addresses(levels + 1)


def _digest(nodes: np.ndarray, at: np.ndarray) -> str:
    return nodes[at].tobytes().hex()


_LEAF = "struct<key: long, digest: string, found: string>"


def _build(levels: int):
    """The digests of each subtree in van Emde Boas order, and its root."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, roots = [], []
            for leaves, alone in zip(batch.column(2), batch.column(3).to_pylist()):
                digests = np.frombuffer(bytes.fromhex("".join(leaves.values.field(1).to_pylist())), "V32")
                place = _places(len(digests), alone, levels)
                nodes = np.zeros(sum(map(len, place)), "V32")
                nodes[place[-1][:len(digests)]] = digests
                count = len(digests)
                for above, below in zip(place[-2::-1], place[:0:-1]):
                    parents = [sha256(_digest(nodes, below[i:min(i + ARITY, count)]).encode()).digest()
                               for i in range(0, count, ARITY)]
                    count = len(parents)
                    nodes[above[:count]] = np.frombuffer(b"".join(parents), "V32")
                trees.append(nodes.tobytes())
                roots.append(_digest(nodes, place[0]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(trees, pa.binary()), pa.array(roots, pa.string())],
                names=["tree", "block", "leaves", "alone", "nodes", "root"])
    return build


def _paths(height: int):
    """The siblings of each leaf on every level, those in its subtree before those above it."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, leaves, alone, nodes, above in zip(*batch.columns):
                tree, block, above = tree.as_py(), block.as_py(), above.as_py() or []
                rows = leaves.values
                nodes = np.frombuffer(nodes.as_py(), "V32")
                place, count = _places(len(rows), alone.as_py(), height), len(rows)
                levels = []
                for own in place[:0:-1]:
                    levels.append([(_digest(nodes, own[i - i % ARITY:i]),
                                    _digest(nodes, own[i + 1:min(i - i % ARITY + ARITY, count)]))
                                   for i in range(count)])
                    count = -(-count // ARITY)
                for at in range(0, len(rows), 512):
                    some = range(at, min(at + 512, len(rows)))
                    found = [[dict(zip(("left", "right"), level[i // ARITY ** n])) for n, level in enumerate(levels)]
                             + above for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * len(some), pa.string()),
                         pa.array([block * ARITY ** height + i for i in some], pa.int64()),
                         *rows[at:at + 512].flatten(),
                         pa.array(found, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                        names=["tree", "place", "key", "digest", "found", "path"])
    return paths


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within their tree in the given order, and the tree's size.

    Rows are dealt by ranges of tree and order, so no tree has to pass through one task.
    """
    dealt = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()),
                   "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("line").alias("first"))
             .select("tree", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                     F.sum("rows").over(tree).alias("size")))
    return (dealt.join(parts, ["tree", "part"])
            .withColumn("place", F.col("before") + F.col("line") - F.col("first"))
            .drop("part", "line", "first", "before"))


def _layers(numbered: DataFrame, levels: int) -> list[DataFrame]:
    """The stored subtrees of all trees, layer by layer, from numbered leaves."""
    layers, span = [], ARITY ** levels
    while True:
        blocks = (numbered.groupBy("tree", F.floor(F.col("place") / span).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "key", "digest", "found"))).alias("leaves"),
                       F.first("size").alias("size"))
                  .select("tree", "block", F.transform("leaves", lambda x: x.dropFields("place")).alias("leaves"),
                          (F.col("size") <= span).alias("alone")))
        layers.append(stored(blocks.mapInArrow(
            _build(levels), f"tree string, block long, leaves array<{_LEAF}>, alone boolean, nodes binary, root string"),
            "subtrees"))
        upper = layers[-1].where("NOT alone")
        if upper.isEmpty():
            return layers
        numbered = upper.select("tree", F.col("block").alias("place"), F.col("block").alias("key"),
                                F.col("root").alias("digest"), F.col("root").alias("found"),
                                F.count("*").over(Window.partitionBy("tree")).alias("size"))


def _roots(layers: list[DataFrame]) -> DataFrame:
    roots = [layer.where("alone").select("tree", "root") for layer in layers]
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return every


def _proofs(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """tree, key and path of every leaf, from the paths (tree, path) above the trees' roots."""
    own = None
    for layer in reversed(layers):
        whole = layer.where("alone").join(above, "tree")
        if own is not None:
            lower = own.select("tree", F.col("place").alias("block"), "path")
            whole = whole.unionByName(layer.where("NOT alone").join(lower, ["tree", "block"]), allowMissingColumns=True)
        own = (whole.select("tree", "block", "leaves", "alone", "nodes", "path")
               .mapInArrow(_paths(levels), f"tree string, place long, key long, digest string, found string, path {_PATH}"))
    return own


@dataclass(frozen=True)
class Manifest:
    """The stored hash trees of a dataset: ``layers`` of subtrees for its groups, ``upper`` ones for the
    tree of their roots, and ``groups``, the place of each group (tree) there."""

    layers: list[DataFrame]
    upper: list[DataFrame]
    groups: DataFrame
    levels: int

    def subroots(self) -> DataFrame:
        """tree and root of each group."""
        return _roots(self.layers)

    def root(self) -> DataFrame:
        """One row: the root of the whole dataset (none for an empty dataset)."""
        return _roots(self.upper).select("root")

    def proofs(self) -> DataFrame:
        """Every row's tree, key, digest and found, and its path: the digests to the left and right of it
        on each level up to the root."""
        start = _roots(self.upper).select("tree", F.array().cast(_PATH).alias("path"))
        above = self.groups.join(_proofs(self.upper, start, self.levels).select("place", "path"), "place").select("tree", "path")
        return _proofs(self.layers, above, self.levels).drop("place")


def build_manifest(rows: DataFrame, levels: int = LEVELS) -> Manifest:
    """Hash trees over ``rows``: tree (the group's name), key, digest (hex) and found.

    The rows of a group are ordered by key, NULL first, then digest.  ``found`` is a digest to be
    checked later against the tree; it goes along with the row and into no hash.
    A stored subtree has ``levels`` levels of hashing, which do not change any digest.
    """
    layers = _layers(_numbered(rows, "key", "digest"), levels)
    roots = _roots(layers)
    groups = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.lit(0).cast("long").alias("key"),
                                    F.col("root").alias("digest"), F.col("root").alias("found")), "name")
    groups = stored(groups, "groups")
    return Manifest(layers, _layers(groups, levels), groups.select(F.col("name").alias("tree"), "place"), levels)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and the digests beside its way up lead to."""
    return F.aggregate(path, digest, lambda own, at: F.sha2(F.concat(at["left"], own, at["right"]), 256))


def row_digest(**values: Column) -> Column:
    """SHA-256 of the values in turn, each with its length in bytes so that no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values.values()]
    return F.sha2(F.concat(*parts), 256)


def manifest_report(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """A proof of every document, checked against the root after some texts were altered.

    Documents are grouped by ``lang`` (NULL is a group, the first one) and ordered by ``doc_id``,
    NULL first; rows that share an id follow by digest.  Each third of the ids, by checksum, has its
    capital letters lowered before the check, so a text with capitals there must fail it.
    Columns beside the five hashed ones are ignored; an empty table has no rows.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    values = {c: F.col(c) for c in COLUMNS}
    altered = values | {"text": F.translate("text", capitals, capitals.lower())}
    # NULL sorts before every name, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    digest = row_digest(**values)
    found = F.when(crc_remainder(F.col("doc_id"), 3) == 0, row_digest(**altered)).otherwise(digest)
    rows = stored(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("key"), digest.alias("digest"),
                              found.alias("found")), "row-digests")
    manifest = build_manifest(rows, levels)
    siblings = F.array_join(F.flatten(F.transform("path", lambda at: F.array(at["left"], at["right"]))), "")
    return (manifest.proofs()
            .select("tree", F.col("key").alias("doc_id"), F.col("digest").alias("leaf"),
                    F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("found"), F.col("path")).alias("folded_root"))
            .join(manifest.subroots().withColumnRenamed("root", "subroot"), "tree")
            .crossJoin(F.broadcast(manifest.root()))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
