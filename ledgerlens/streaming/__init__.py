"""Incremental upkeep of the clean lines and reports with Structured Streaming."""
