"""Model features, standardisation and k-means clusters of customers.

Customers keep all their columns through assembly, scaling and assignment,
so cluster reports need no joins.  Scaling statistics are a one-row
aggregate broadcast back to every task.  Assignment to given centres packs
the centres (a handful of rows, bounded by k) into one broadcast array and
picks the nearest with higher-order functions inside generated code, with no
shuffle.  Fitting uses MLlib's distributed k-means; refinement from given
centres runs Lloyd rounds where each round is one distributed aggregate and
only k centre rows reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.functions.rounding import ratio_half_up
from ledgerlens.functions.sql_text import duck_ratio
from ledgerlens.operators.features import MONEY_TYPE

# Model features in vector order; avg_quantity and country are not used.
MODEL_FEATURES = (
    "recency", "frequency", "monetary", "avg_basket_value", "avg_unit_price",
    "product_variety", "purchase_spread_days",
)

K = 4
SEED = 1
MAX_ROUNDS = 20
TOLERANCE = 1e-4


def with_feature_vector(customers: DataFrame, name: str = "features",
                        cols=MODEL_FEATURES) -> DataFrame:
    """Add ``cols`` (the seven model features) as ``array<double>``; drop rows
    where any of them is NULL or NaN."""
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    return (customers.withColumn(name, vec)
            .where(F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x))))


def ml_feature_rows(customers: DataFrame) -> DataFrame:
    """CustomerID and its feature vector, for customers with complete features."""
    return with_feature_vector(customers).select("CustomerID", "features")


def scaling_stats(rows: DataFrame, name: str = "features") -> DataFrame:
    """One row: per-position ``mean`` and sample ``stddev`` arrays (0 for one row)."""
    width = len(MODEL_FEATURES)
    return rows.agg(
        F.array(*[F.avg(F.col(name)[i]) for i in range(width)]).alias("mean"),
        F.array(*[F.coalesce(F.stddev_samp(F.col(name)[i]), F.lit(0.0))
                  for i in range(width)]).alias("stddev"),
    )


def feature_scaling_stats(rows: DataFrame) -> DataFrame:
    """One row per feature position: name, mean and sample standard deviation."""
    stats = scaling_stats(rows)
    names = F.array(*[F.lit(c) for c in MODEL_FEATURES])
    return stats.select(F.inline(F.arrays_zip(
        F.sequence(F.lit(0), F.lit(len(MODEL_FEATURES) - 1)).alias("position"),
        names.alias("feature"), F.col("mean").alias("mean"), F.col("stddev").alias("stddev"))))


def standardize(rows: DataFrame, name: str = "features") -> DataFrame:
    """Z-score ``name`` with the rows' own means and sample deviations; 0 where constant."""
    stats = F.broadcast(scaling_stats(rows, name).select(
        F.col("mean").alias("_mean"), F.col("stddev").alias("_std")))
    scaled = F.zip_with(
        F.arrays_zip(F.col(name), F.col("_mean")), F.col("_std"),
        lambda xm, s: F.when(s == 0, F.lit(0.0)).otherwise((xm[name] - xm["_mean"]) / s))
    return rows.crossJoin(stats).withColumn(name, scaled).drop("_mean", "_std")


def standardized_features(customers: DataFrame) -> DataFrame:
    """CustomerID and its standardised feature vector."""
    return standardize(with_feature_vector(customers)).select("CustomerID", "features")


def _packed_centers(centers: DataFrame) -> DataFrame:
    """The centres as one sorted ``array<struct<cluster, center>>`` row, broadcast."""
    return F.broadcast(centers.agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("cluster").cast("int").alias("cluster"),
            F.col("center").cast("array<double>").alias("center")))).alias("_centers")))


def _squared_distance(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def assign_to_centers(scaled: DataFrame, centers: DataFrame, name: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and ``distance``."""
    nearest = F.array_min(F.transform(
        "_centers", lambda c: F.struct(_squared_distance(F.col(name), c["center"]).alias("d2"),
                                       c["cluster"].alias("cluster"))))
    return (scaled.crossJoin(_packed_centers(centers))
            .withColumn("_nearest", nearest)
            .withColumn("cluster", F.col("_nearest.cluster"))
            .withColumn("distance", F.sqrt(F.col("_nearest.d2")))
            .drop("_centers", "_nearest"))


def clustered_customers(customers: DataFrame, centers: DataFrame) -> DataFrame:
    """Customers with complete features, their standardised vector and nearest centre."""
    return assign_to_centers(standardize(with_feature_vector(customers)), centers)


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: mean recency and orders (1 place), mean spend (whole units), size."""
    return sort_bounded(clustered.groupBy("cluster").agg(
        F.sum(F.col("recency").cast("bigint")).alias("r"),
        F.sum("frequency").alias("f"),
        F.sum(F.col("monetary").cast(MONEY_TYPE)).alias("m"),
        F.count(F.lit(1)).alias("customers"))
        .select("cluster",
                ratio_half_up(F.col("r"), F.col("customers"), 1).alias("avg_recency"),
                ratio_half_up(F.col("f"), F.col("customers"), 1).alias("avg_orders"),
                ratio_half_up(F.col("m"), F.col("customers"), 0).alias("avg_spend_GBP"),
                "customers"), "cluster")


def top_per_cluster(clustered: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest spenders of each cluster with their segment.

    The row-number filter lets Spark keep only n rows per cluster in each
    task before the shuffle, so a huge cluster costs n rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.col("monetary").desc(), "CustomerID"))
    return sort_bounded(
        clustered.withColumn("_rank", rank).where(F.col("_rank") <= n)
            .select("cluster", "CustomerID",
                    F.round(F.col("monetary").cast(MONEY_TYPE), 2).cast("double").alias("spend_GBP"),
                    "segment"),
        "cluster", F.col("spend_GBP").desc(), "CustomerID")


SEGMENT_REPORT_COLUMNS = ("CustomerID", "cluster", "segment", "recency", "frequency", "monetary",
                          "avg_basket_value", "product_variety", "country")


def customer_segments(clustered: DataFrame) -> DataFrame:
    """The customer_segments report columns, in report order, money as doubles."""
    return clustered.select(*[F.col(c).cast("double").alias(c) if c == "monetary" else F.col(c)
                              for c in SEGMENT_REPORT_COLUMNS])


def cluster_segment_crosstab(clustered: DataFrame) -> DataFrame:
    """Customers per (cluster, segment) and their share of the cluster (4 places)."""
    grouped = clustered.groupBy("cluster", "segment").agg(F.count(F.lit(1)).alias("customers"))
    cluster_total = F.sum("customers").over(Window.partitionBy("cluster"))
    return grouped.select("cluster", "segment", "customers",
                          ratio_half_up(F.col("customers"), cluster_total, 4).alias("share"))


def cluster_cost(clustered: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre: assigned customers and their summed squared distance (0 when empty)."""
    per_cluster = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"))
    return (centers.select(F.col("cluster").cast("int").alias("cluster"))
            .join(per_cluster, "cluster", "left")
            .select("cluster", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
                    .alias("customers"),
                    F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost")))


def refine_centers(scaled: DataFrame, centers: DataFrame, max_rounds: int = MAX_ROUNDS,
                   tolerance: float = TOLERANCE, name: str = "features") -> DataFrame:
    """Lloyd rounds from the given centres until no centre moves more than ``tolerance``.

    Each round is one distributed aggregate of per-cluster coordinate sums;
    only the k new centres come back.  A centre without customers stays.
    Returns cluster, final center, customers nearest to it, and rounds run.
    """
    spark = scaled.sparkSession
    current = {int(r["cluster"]): [float(v) for v in r["center"]]
               for r in centers.select("cluster", "center").collect()}
    width = len(next(iter(current.values()))) if current else 0
    points = scaled.select(name).persist()
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("center", T.ArrayType(T.DoubleType()))])

    def as_frame(cs):
        return spark.createDataFrame(sorted(cs.items()), schema)

    rounds = 0
    try:
        while rounds < max_rounds:
            rounds += 1
            sums = (assign_to_centers(points, as_frame(current), name)
                    .groupBy("cluster")
                    .agg(F.count(F.lit(1)).alias("n"),
                         *[F.sum(F.col(name)[i]).alias(f"s{i}") for i in range(width)])
                    .collect())
            moved = dict(current)
            for row in sums:
                moved[int(row["cluster"])] = [row[f"s{i}"] / row["n"] for i in range(width)]
            shift = max(math.dist(current[c], moved[c]) for c in current)
            current = moved
            if shift <= tolerance:
                break
        final = assign_to_centers(points, as_frame(current), name).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("customers"))
        counts = {int(r["cluster"]): int(r["customers"]) for r in final.collect()}
    finally:
        points.unpersist()
    rows = [(c, current[c], counts.get(c, 0), rounds) for c in sorted(current)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, customers bigint, "
                                       "rounds int")


def fit_kmeans(scaled: DataFrame, k: int = K, seed: int = SEED, max_iter: int = MAX_ROUNDS,
               partitions: int | None = None, name: str = "features"):
    """Fit Euclidean k-means (MLlib, k-means|| start) on standardised vectors.

    The input is hash-partitioned on CustomerID into a fixed number of
    partitions and sorted within them, so the same data gives the same model
    whatever its upstream partitioning.  Returns the model and the centres
    renumbered by their spend coordinate, highest first.
    """
    spark = scaled.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = (scaled.select("CustomerID", array_to_vector(name).alias("_vec"))
            .repartition(parts, "CustomerID").sortWithinPartitions("CustomerID"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_vec",
                   predictionCol="_fit").fit(data)
    spend = MODEL_FEATURES.index("monetary")
    ordered = sorted(enumerate(model.clusterCenters()), key=lambda ic: (-ic[1][spend], ic[0]))
    centers = spark.createDataFrame(
        [(new, [float(v) for v in c]) for new, (_, c) in enumerate(ordered)],
        "cluster int, center array<double>")
    return model, centers


def fit_clusters(scaled: DataFrame, k: int = K, seed: int = SEED,
                 max_iter: int = MAX_ROUNDS) -> DataFrame:
    """Fitted centres (renumbered by spend) with the number of customers nearest each."""
    _, centers = fit_kmeans(scaled, k, seed, max_iter)
    sizes = assign_to_centers(scaled, centers).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"))
    return (centers.join(sizes, "cluster", "left")
            .select("cluster", "center",
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("cluster"))


# DuckDB statements of the model queries, over views invoice_lines and
# cluster_centers.  Feature positions are spelled out one by one.
def _duck_feature_rows() -> str:
    from ledgerlens.operators.features import CUSTOMER_FEATURES_SQL
    from ledgerlens.operators.segments import _DUCK_SEGMENT_CASE
    cols = ", ".join(f"{c}::DOUBLE" for c in MODEL_FEATURES)
    return (f"SELECT CustomerID, [{cols}] AS f, recency, frequency, "
            f"round(monetary::DECIMAL(30,2), 2) AS monetary, avg_basket_value, product_variety, "
            f"country, {_DUCK_SEGMENT_CASE} AS segment "
            f"FROM ({CUSTOMER_FEATURES_SQL}) x WHERE recency IS NOT NULL")


_WIDTH = len(MODEL_FEATURES)

ML_FEATURE_ROWS_SQL = f"SELECT CustomerID, f AS features FROM ({_duck_feature_rows()}) r"

FEATURE_SCALING_STATS_SQL = f"""
WITH r AS ({_duck_feature_rows()})
{' UNION ALL '.join(
    f"SELECT {i}::INTEGER AS position, '{c}' AS feature, avg(f[{i + 1}]) AS mean, "
    f"COALESCE(stddev_samp(f[{i + 1}]), 0) AS stddev FROM r"
    for i, c in enumerate(MODEL_FEATURES))}
"""

_STATS_ROW_SQL = ", ".join(
    f"avg(f[{i + 1}]) AS m{i}, COALESCE(stddev_samp(f[{i + 1}]), 0) AS s{i}"
    for i in range(_WIDTH))

STANDARDIZED_ROWS_SQL = f"""
SELECT r.*, [{', '.join(f'CASE WHEN s{i} = 0 THEN 0 ELSE (f[{i + 1}] - m{i}) / s{i} END'
                       for i in range(_WIDTH))}] AS z
FROM ({_duck_feature_rows()}) r, (SELECT {_STATS_ROW_SQL} FROM ({_duck_feature_rows()}) q) st
"""

STANDARDIZED_FEATURES_SQL = f"SELECT CustomerID, z AS features FROM ({STANDARDIZED_ROWS_SQL}) s"

ASSIGNED_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT s.*, c.cluster, list_distance(s.z, c.center) AS distance,
         row_number() OVER (PARTITION BY s.CustomerID
                            ORDER BY list_distance(s.z, c.center), c.cluster) AS rn
  FROM ({STANDARDIZED_ROWS_SQL}) s, cluster_centers c) x
WHERE rn = 1
"""

ASSIGN_CLUSTERS_FIXED_SQL = f"SELECT CustomerID, cluster, distance FROM ({ASSIGNED_ROWS_SQL}) a"

CLUSTER_PROFILE_FIXED_SQL = f"""
SELECT cluster, {duck_ratio('sum(recency)::BIGINT', 'count(*)', 1)} AS avg_recency,
       {duck_ratio('sum(frequency)', 'count(*)', 1)} AS avg_orders,
       {duck_ratio('sum(monetary)', 'count(*)', 0)} AS avg_spend_GBP, count(*) AS customers
FROM ({ASSIGNED_ROWS_SQL}) a GROUP BY cluster ORDER BY cluster
"""

CLUSTER_COST_FIXED_SQL = f"""
SELECT c.cluster, count(a.CustomerID) AS customers,
       COALESCE(sum(a.distance * a.distance), 0) AS cost
FROM cluster_centers c LEFT JOIN ({ASSIGNED_ROWS_SQL}) a ON a.cluster = c.cluster
GROUP BY c.cluster
"""

CUSTOMER_SEGMENTS_FIXED_SQL = f"""
SELECT CustomerID, cluster, segment, recency, frequency, monetary::DOUBLE AS monetary,
       avg_basket_value, product_variety, country
FROM ({ASSIGNED_ROWS_SQL}) a
"""

CLUSTER_SEGMENT_CROSSTAB_SQL = f"""
SELECT cluster, segment, count(*) AS customers,
       {duck_ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY cluster)', 4)} AS share
FROM ({ASSIGNED_ROWS_SQL}) a GROUP BY cluster, segment
"""

TOP_PER_CLUSTER_FIXED_SQL = f"""
SELECT cluster, CustomerID, monetary::DOUBLE AS spend_GBP, segment FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY monetary DESC, CustomerID) AS rn
  FROM ({ASSIGNED_ROWS_SQL}) a) x
WHERE rn <= 3 ORDER BY cluster, spend_GBP DESC
"""
