"""Named corpus jobs: each takes a session and a tables folder and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (
    byte_dedup,
    decontamination,
    divergence,
    html_text,
    merkle,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    recurrent_lm,
    substring_dedup,
    toxicity,
    warc,
)
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document repeats from earlier ones in windows of 50 words."""
    return substring_dedup.passage_report(_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each document repeats from earlier ones in strings of 50 bytes."""
    return byte_dedup.string_report(_table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document under a recurrent language model of nine tenths of them."""
    return recurrent_lm.document_scores(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document and its toxic passages."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources at target weights takes from each document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for each document."""
    return quality_rules.line_report(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.text_report(_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written as WARC archives under the checkpoint folder and read back."""
    path = os.path.join(checkpoint_root(spark), f"warc-{uuid.uuid4().hex}")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.archive_report(spark, path)


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.divergence_report(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2,048 tokens."""
    return packing.packing_report(_table(spark, tables_dir, "documents"), packing.read_vocabulary())


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document checked against the dataset's hash tree after some texts were altered."""
    return merkle.manifest_report(_table(spark, tables_dir, "documents"))
