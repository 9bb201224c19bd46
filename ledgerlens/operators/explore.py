"""Figures behind the customer dashboard: distributions, listings and samples.

Exact quantiles are computed without gathering a group into one task:
values are first counted (one row per distinct value), cut into buckets at
approximate quantiles of the distinct values, and ranked with running counts
inside each bucket plus the small per-bucket offsets.  Every bucket holds
roughly ``1/buckets`` of a group's distinct values, so even a group with a
third of all customers is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.clustering import CUSTOMER_SEGMENTS_FIXED_SQL
from ledgerlens.operators.segments import SEGMENT_BASE_SQL, filter_segment
from ledgerlens.session import checkpointed

METRICS = ("monetary", "recency", "frequency")
QUARTILES = (0.25, 0.5, 0.75)
BUCKETS = 64
APPROX_ACCURACY = 10000


def value_ranks(df: DataFrame, group: str, value: str, buckets: int = BUCKETS) -> DataFrame:
    """Distinct values per group with their count and cumulative counts.

    Returns ``group, value, copies, below`` where ``below`` is the number of
    the group's rows with a smaller value, so the value holds 0-based ranks
    ``below`` to ``below + copies - 1``.  Meant for few groups (segments):
    the bucket bounds of every group are gathered and broadcast.
    """
    hist = checkpointed(df.where(F.col(value).isNotNull())
                        .groupBy(group, value).agg(F.count(F.lit(1)).alias("copies")))
    cuts = [(i + 1) / buckets for i in range(buckets - 1)]
    # Bucket bounds are fixed once (groups x buckets numbers), so every
    # branch below buckets the values alike even if a stage is recomputed.
    sketch = hist.groupBy(group).agg(
        F.percentile_approx(value, cuts, APPROX_ACCURACY).alias("_bounds"))
    spark = df.sparkSession
    bounds = F.broadcast(spark.createDataFrame(sketch.collect(), sketch.schema))
    bucketed = hist.join(bounds, group).select(
        group, value, "copies",
        F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_bucket"))
    per_bucket = bucketed.groupBy(group, "_bucket").agg(F.sum("copies").alias("_n"))
    offsets = per_bucket.select(
        group, "_bucket",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_n"))
        .alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(value)
    return (bucketed.join(F.broadcast(offsets), [group, "_bucket"])
            .select(group, value, "copies",
                    (F.col("_offset") + F.sum("copies").over(within) - F.col("copies"))
                    .alias("below")))


def exact_quantiles(df: DataFrame, group: str, value: str, probs=QUARTILES,
                    buckets: int = BUCKETS) -> DataFrame:
    """Per group, quantiles by linear interpolation at position ``p × (count - 1)``.

    Returns ``group, count`` and one column ``q<i>`` per probability.
    """
    ranks = value_ranks(df, group, value, buckets)
    counts = ranks.groupBy(group).agg(F.sum("copies").alias("count"))
    wanted = counts.select(group, "count", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("count") - 1)).alias("pos"))
        for i, p in enumerate(probs)])).alias("w")).select(
        group, "count", "w.i", "w.pos",
        F.floor("w.pos").alias("lo"), F.ceil("w.pos").alias("hi"))
    targets = wanted.select(group, "i", "pos", "lo", F.col("lo").alias("k")).unionByName(
        wanted.select(group, "i", "pos", "lo", F.col("hi").alias("k")))
    hits = ranks.join(F.broadcast(targets), group).where(
        (F.col("below") <= F.col("k")) & (F.col("k") < F.col("below") + F.col("copies")))
    picked = hits.groupBy(group, "i", "pos", "lo").agg(
        F.min(F.when(F.col("k") == F.col("lo"), F.col(value))).alias("v_lo"),
        F.max(F.when(F.col("k") != F.col("lo"), F.col(value))).alias("v_hi"))
    interpolated = picked.select(
        group, "i",
        (F.col("v_lo") + (F.coalesce("v_hi", "v_lo") - F.col("v_lo"))
         * (F.col("pos") - F.col("lo"))).alias("q"))
    wide = interpolated.groupBy(group).pivot("i", list(range(len(probs)))).agg(F.first("q"))
    return counts.join(wide, group).select(
        group, "count", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])


def metric_distribution(labels: DataFrame, metric: str = "monetary",
                        buckets: int = BUCKETS) -> DataFrame:
    """Box-plot figures of ``metric`` per segment: quartiles, whiskers, outliers, size."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    x = labels.select("segment", F.col(metric).cast("double").alias("x"))
    quart = exact_quantiles(x, "segment", "x", QUARTILES, buckets).select(
        "segment", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = F.broadcast(quart.select(
        "segment", "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_hi")))
    xv = F.col("x")
    return (x.join(fences, "segment").groupBy("segment", "q1", "median", "q3").agg(
        F.min(F.when(xv >= F.col("_lo"), xv)).alias("lower_whisker"),
        F.max(F.when(xv <= F.col("_hi"), xv)).alias("upper_whisker"),
        F.count(F.when((xv < F.col("_lo")) | (xv > F.col("_hi")), F.lit(1))).alias("outliers"),
        F.count(F.lit(1)).alias("customers"))
        .select("segment", F.lit(metric).alias("metric"), "q1", "median", "q3",
                "lower_whisker", "upper_whisker", "outliers", "customers"))


def approx_metric_quartiles(labels: DataFrame, metric: str = "monetary",
                            accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sketch-based quartiles of ``metric`` per segment, with the exact segment size."""
    q = F.percentile_approx(F.col(metric).cast("double"), list(QUARTILES), accuracy)
    return labels.groupBy("segment").agg(q.alias("_q"), F.count(F.lit(1)).alias("customers")) \
        .select("segment", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"), "customers")


def customer_listing(segments: DataFrame, segment: str | None = None, n: int = 200) -> DataFrame:
    """Top ``n`` spenders of a customer-segments report, of one segment or of all."""
    return (filter_segment(segments, segment)
            .orderBy(F.col("monetary").desc(), "CustomerID").limit(n))


def sample_customers(members: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` customers drawn without replacement, repeatably.

    Customers are ordered by a seeded 64-bit hash of their id, a random-like
    permutation that depends only on the seed and the ids, so the draw is
    the same whatever the partitioning.
    """
    key = F.xxhash64(F.lit(seed), F.col("CustomerID"))
    return (members.orderBy(key, "CustomerID").limit(n)
            .select("CustomerID", "segment", "recency", "frequency",
                    F.col("monetary").cast("double").alias("monetary"),
                    "avg_basket_value", "country"))


# DuckDB statements of the dashboard queries, over the same views.
METRIC_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT segment, monetary::DOUBLE AS x FROM ({SEGMENT_BASE_SQL}) b),
q AS (SELECT segment, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM s GROUP BY segment)
SELECT q.segment, 'monetary' AS metric, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers,
       count(*) AS customers
FROM s JOIN q USING (segment) GROUP BY q.segment, q1, median, q3
"""

# Everyone (no segment filter), top 200 by spend.
CUSTOMER_LISTING_SQL = f"""
SELECT * FROM ({CUSTOMER_SEGMENTS_FIXED_SQL}) c ORDER BY monetary DESC, CustomerID LIMIT 200
"""
