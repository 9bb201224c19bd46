"""Readers and writers: the raw export, parameter tables and CSV reports."""

from ledgerlens.sources.invoice_lines import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    read_cluster_centers,
    read_invoice_lines,
    read_segment_rules,
    table_path,
)

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "read_cluster_centers",
    "read_invoice_lines",
    "read_segment_rules",
    "table_path",
]
