"""Customers whose number is written in several ways, and what merging them changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.features import rfm_table
from ledgerlens.operators.segments import segment_labels


def customer_number(text: Column) -> Column:
    """A customer number without surrounding spaces and then without one trailing ``.0``."""
    return F.regexp_replace(F.trim(text), r"\.0\z", "")


def merged_customer_numbers(totals: DataFrame) -> DataFrame:
    """Every way to write a number that has several, with its own segment and that of the merged customer.

    ``totals`` are invoice totals of the clean lines.  Lines are not compared again once numbers are merged.
    """
    numbered = totals.withColumn("customer_number", customer_number(F.col("customer_id")))
    own = segment_labels(rfm_table(totals, exact=True)).select("CustomerID", "segment")
    merged = segment_labels(rfm_table(numbered.withColumn("customer_id", F.col("customer_number")), exact=True)).select(
        F.col("CustomerID").alias("customer_number"), F.col("recency").alias("merged_recency"),
        F.col("frequency").alias("merged_frequency"), F.col("monetary").cast("double").alias("merged_monetary"),
        F.col("segment").alias("merged_segment"))
    ways = (numbered.groupBy(F.col("customer_id").alias("CustomerID"), "customer_number").agg(F.sum("lines").alias("lines"))
            .withColumn("ways", F.count("*").over(Window.partitionBy("customer_number"))).where("ways > 1"))
    return (ways.join(own, "CustomerID", "left").join(merged, "customer_number", "left")
            .select("CustomerID", "customer_number", "lines", "segment", "merged_recency", "merged_frequency",
                    "merged_monetary", "merged_segment"))
