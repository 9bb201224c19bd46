"""Reading the invoice-line export and the small parameter tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names of the export, in file order.
RAW_COLUMNS = (
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
)

# Every column is text: typing and validation are the cleaning job's work.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

EXPORT_ENCODING = "ISO-8859-1"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    return "csv" if lowered.endswith(".csv") or lowered.endswith(".csv.gz") else "parquet"


def read_invoice_lines(spark: SparkSession, path: str, fmt: str | None = None,
                       encoding: str = EXPORT_ENCODING, multi_line: bool = True) -> DataFrame:
    """Read the raw export with an explicit all-text schema, inferring nothing.

    Parquet is read with :data:`RAW_SCHEMA`; a headed CSV export (``fmt='csv'``
    or a ``.csv`` path) is read as ISO-8859-1 with RFC 4180 quoting, so a
    field holding commas, line breaks or doubled quotes is one value.  No row
    is dropped, trimmed or changed.  An export without line breaks inside fields
    can be read with ``multi_line=False``, which lets many tasks share one large file.
    """
    reader = spark.read.schema(RAW_SCHEMA)
    if _format_of(path, fmt) == "csv":
        return (reader.option("header", True).option("encoding", encoding)
                .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
                .option("mode", "PERMISSIVE").csv(path))
    return reader.parquet(path)


def read_segment_rules(spark: SparkSession, path: str) -> DataFrame:
    """The ordered segment-rule sets (``rule_set``, ``rule_order``, label, bounds)."""
    return spark.read.parquet(path)


def read_cluster_centers(spark: SparkSession, path: str) -> DataFrame:
    """Fixed cluster centres: ``cluster int``, ``center array<double>``."""
    return spark.read.parquet(path)
