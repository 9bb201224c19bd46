"""Session helpers shared by jobs, benchmarks and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Invoice times are interpreted in UTC, adaptive execution is on so shuffle
    widths and skewed joins are re-planned at run time, and the web UI is off.
    The number of shuffle partitions is the cluster's own unless one is given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    width = {} if shuffle_partitions is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    for key, value in (width | (extra or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone invoice times are recorded in."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  When the setting is absent in a
    local session (a test, a laptop) a fresh folder is created and
    registered; on a cluster a machine-local folder would not be shared, so
    the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, written as a new table under ``spark.checkpoint.dir``.

    For small tables that many branches of one query read: each branch then
    reads the written table instead of deriving it again from the raw lines,
    and a lost executor does not send the job back to the raw scan.  Unlike an
    eager RDD checkpoint, one job computes and writes it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
