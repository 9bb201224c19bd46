"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents are laid on a line,
each as long as its expected number of copies, and the line is marked at every
whole number from one random offset on.  A document is taken once per mark
that falls on it, so a source gives its target closely, whatever the chance.

All of it is DataFrame expressions.  Documents are laid out by size, so that each size is taken
evenly, and the running sum goes over blocks of them first and
within each block after, so no source has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored, word_count

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this on average.
MAX_REPEATS = 3
#: Blocks that the documents of one source and size class are dealt into.
SLICES = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from its documents' sizes (columns source, size).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    the words of all sources.  A target stops at ``max_repeats`` times its
    source's words; what is over goes to the rest by weight.  Returns source,
    source_size, target and copies (expected copies of each document).
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    # A source is full once the level (words per unit of weight) reaches room / weight.
    # In the order of that level, the full ones come first.
    by_level = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levelled = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("weight", weight.cast("long"))
                .withColumn("room", F.col("source_size") * max_repeats)
                .withColumn("total", F.sum("source_size").over(everything))
                .withColumn("level", left / weights_left)
                .withColumn("full", F.col("room") <= F.col("level") * F.col("weight")))
    # The first source that is not full sets the level for all that follow.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "level"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(level["level"] * F.col("weight"))
    return (levelled.withColumn("target", F.least(target, F.col("room")).cast("double"))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(F.lit(0.0)).alias("copies")))


def _offset(seed: int) -> Column:
    """A number from 0 to 1 for each source."""
    return F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()),
                  F.lit(1 << 40)) / float(1 << 40)


def sampled_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (its source's)
    and copies.  The same rows and seed give the same mix.  NULL and blank
    texts have size 0 and may be taken, which adds no words.  A NULL source is
    a source of its own.  Rows that share id, source and size are taken alike in
    number, in no fixed order.
    """
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
                   .withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"))
                   .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")), "sizes")
    targets = source_targets(sizes, weights, max_repeats)
    block = ["source", "size_class", "slice"]
    earlier = (Window.partitionBy("source").orderBy("size_class", "slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (sizes.groupBy(*block).agg(F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .join(F.broadcast(targets).withColumnRenamed("source", "_source"),
                    F.col("source").eqNullSafe(F.col("_source")))
              .select(*(F.col(c).alias(f"_{c}") for c in block), "before", "source_size", "target", "copies"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*block).orderBy("size", "doc_id"))
    same_block = (F.col("source").eqNullSafe(F.col("_source")) & (F.col("size_class") == F.col("_size_class"))
                  & (F.col("slice") == F.col("_slice")))

    def marks(at: Column) -> Column:
        return F.floor(at * F.col("rate") + _offset(seed))

    return (sizes.join(blocks.withColumnRenamed("copies", "rate"), same_block)
            .withColumn("place", place)
            .withColumn("copies", F.least(marks(F.col("place")) - marks(F.col("place") - 1), F.lit(max_repeats)))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, numbered in ``copy``."""
    taken = (sampled_copies(docs, weights, max_repeats, seed).where("doc_id IS NOT NULL AND copies > 0")
             .groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("_copies")))
    return (docs.drop("copy").join(taken, F.col("doc_id") == F.col("_taken"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .drop("_taken", "_copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes from it, with its source's size and target."""
    return (sampled_copies(docs)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))
