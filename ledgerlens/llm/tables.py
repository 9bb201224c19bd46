"""Intermediate tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: Characters that separate words: the space and the ASCII controls from tab to return.
SPACES = " \t\n\x0b\x0c\r"
#: The same set as a regular-expression class.
SPACE_CLASS = r"[\x20\x09-\x0D]"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a new table under ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage, so a lost executor re-reads it instead
    of repeating the steps before it.  Shuffle files of the writing job are
    released when it ends, which keeps the disk in use to one step's worth.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def words_joined(text: Column) -> Column:
    """The words of a text joined by one space; the empty string for NULL."""
    one_kind = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.trim(F.regexp_replace(one_kind, " {2,}", " "))


def crc_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``: a fixed split into folds."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(modulus))
