"""Products that are bought together, as rules for cross-selling.

Frequent sets of products are found by pattern growth, one product at a time, which never counts a set
unless the set without its last product is frequent.  Rules are then read off the sets' counts with whole-number
comparisons, so a set or rule that just meets a bound is always in.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

RULES_DDL = ("antecedent array<string>, consequent string, baskets bigint, support double, "
             "confidence double, lift double")


def _exact(bound: float) -> Fraction:
    """The bound as it is written: 0.01 is a hundredth."""
    return Fraction(Decimal(str(bound)))


def frequent_sets(held: DataFrame, least: int) -> DataFrame:
    """Sets of codes that ``least`` baskets or more hold, as ``items`` (ascending) and ``baskets``.

    ``held`` has distinct invoice_no and stock_code.  A basket is kept under each frequent set that it holds, with
    those later codes (``rest``) that may still extend the set.  Baskets with the same rest
    are one row with a count, so further baskets of a known kind add no work after the first step.
    """
    # Rare codes come first: what is left to extend a set then mostly does.
    codes = checkpointed(held.groupBy("stock_code").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least)
                         .orderBy("baskets", "stock_code").withColumn("item", F.monotonically_increasing_id()))
    rows = (held.join(F.broadcast(codes), "stock_code").groupBy("invoice_no")
            .agg(F.array_sort(F.collect_list("item")).alias("rest")).groupBy("rest").agg(F.count("*").alias("n"))
            .select("n", "rest", F.posexplode("rest").alias("at", "set")))
    sets = codes.select(F.col("item").alias("set"), F.array("stock_code").alias("items"), "baskets")
    every = [sets]
    while True:
        rows = checkpointed(rows.select("n", "set", F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
                            .where(F.size("rest") > 0).groupBy("set", "rest").agg(F.sum("n").alias("n")))
        grown = checkpointed(rows.select("set", "n", F.explode("rest").alias("item")).groupBy("set", "item")
                             .agg(F.sum("n").alias("baskets")).where(F.col("baskets") >= least)
                             .withColumn("next", F.monotonically_increasing_id()))
        if grown.isEmpty():
            break
        sets = checkpointed(grown.join(sets.select("set", "items"), "set").join(codes.select("item", "stock_code"), "item")
                            .select(F.col("next").alias("set"), F.array_append("items", F.col("stock_code")).alias("items"), "baskets"))
        every.append(sets)
        useful = grown.groupBy("set").agg(F.collect_list("item").alias("useful"))
        rows = (rows.join(useful, "set").select("n", "set", F.array_intersect("rest", "useful").alias("rest"))
                .where(F.size("rest") > 1).select("n", "set", "rest", F.posexplode("rest").alias("at", "item"))
                .join(grown.select("set", "item", "next"), ["set", "item"]).select("n", F.col("next").alias("set"), "rest", "at"))
    return reduce(DataFrame.unionByName, every).select(F.array_sort("items").alias("items"), "baskets")


def product_rules(clean: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules "who buys the antecedent also buys the consequent" over the invoices' product codes.

    Every set of two or more codes that at least ``min_support`` of all baskets hold gives a rule for
    each of its codes that at least ``min_confidence`` of the baskets with the others hold too.
    ``baskets`` counts those with the whole set; lift compares the confidence with the
    consequent's share of all baskets.  Invoices without a code do not count.
    """
    held = checkpointed(clean.where("invoice_no IS NOT NULL AND stock_code IS NOT NULL")
                        .select("invoice_no", "stock_code").distinct())
    total = held.select("invoice_no").distinct().count()
    if not total:
        return clean.sparkSession.createDataFrame([], RULES_DDL)
    support, confidence = _exact(min_support), _exact(min_confidence)
    sets = checkpointed(frequent_sets(held, max(1, -(-support.numerator * total // support.denominator))))
    rules = (sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    others = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                     F.col("baskets").alias("with_consequent"))
    share = F.col("baskets") / F.col("with_antecedent")
    return (rules.join(others, "antecedent").join(single, "consequent")
            .where(F.col("baskets") * confidence.denominator >= F.col("with_antecedent") * confidence.numerator)
            .select("antecedent", "consequent", "baskets", (F.col("baskets") / total).alias("support"),
                    share.alias("confidence"), (share / (F.col("with_consequent") / total)).alias("lift")))
