"""The stored clean table: raw exports cleaned once, for every report to read.

A store is a folder with two Parquet tables, ``clean_lines`` with exact amounts and
``failed_lines`` with the raw lines that broke a rule.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import NO_CLEAN_LINES, NoCleanLinesError, clean_transactions, failed_lines
from ledgerlens.sources.folders import replace_tables
from ledgerlens.session import checkpointed

CLEAN, FAILED = "clean_lines", "failed_lines"


def store_clean_table(raw: DataFrame, location: str) -> None:
    """Clean ``raw`` into the store at ``location``, replacing both of its tables.

    Raises :class:`NoCleanLinesError`, and leaves the store as it was, when no line survives.
    """
    clean = checkpointed(clean_transactions(raw))
    if clean.isEmpty():
        raise NoCleanLinesError(NO_CLEAN_LINES)
    replace_tables({os.path.join(location, CLEAN): clean, os.path.join(location, FAILED): failed_lines(raw)})


def stored_clean_lines(spark: SparkSession, location: str) -> DataFrame:
    """The clean lines of a store, as :func:`clean_transactions` returns them."""
    return spark.read.parquet(os.path.join(location, CLEAN))


def stored_failed_lines(spark: SparkSession, location: str) -> DataFrame:
    """The failed lines of a store with the first rule that each broke."""
    return spark.read.parquet(os.path.join(location, FAILED))
