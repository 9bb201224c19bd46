"""Baskets: the clean lines reduced to invoice grain, and how large baskets are.

Many reports need no more of a line than its invoice, customer, country, month
and value.  Invoice totals hold just that, under the column names of clean
lines, so the reports take either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_SQL
from ledgerlens.operators.explore import exact_quantiles
from ledgerlens.operators.segments import SEGMENT_LABELS_SQL


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per customer, invoice, country and calendar month of the clean lines.

    ``invoice_date`` is the latest and ``first_date`` the earliest time,
    ``total_price`` the exact sum, ``lines`` their number.  Undated lines form
    rows of their own, with NULL times.
    """
    return clean.groupBy(
        "customer_id", "invoice_no", "country", F.date_trunc("month", "invoice_date").alias("month"),
    ).agg(
        F.max("invoice_date").alias("invoice_date"), F.min("invoice_date").alias("first_date"),
        F.sum("total_price").alias("total_price"), F.count(F.lit(1)).alias("lines"),
    ).drop("month")


def basket_size_distribution(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Quartiles of lines and value per basket, by month and customer segment.

    A basket is one invoice of one customer, in the month of its earliest time
    (NULL: undated).  Baskets of customers without a segment are left out.
    """
    baskets = totals.groupBy("customer_id", "invoice_no").agg(
        F.date_format(F.min("first_date"), "yyyy-MM").alias("month"),
        F.sum("lines").cast("double").alias("lines"),
        F.sum("total_price").cast("double").alias("value"))
    # One key of both, as quantiles are joined by group and a month may be NULL.
    grouped = baskets.join(
        labels.select(F.col("CustomerID").alias("customer_id"), "segment"), "customer_id",
    ).select(F.to_json(F.struct("month", "segment")).alias("group"), "lines", "value")
    lines, value = (
        exact_quantiles(grouped, "group", name).select(
            "group", F.col("count").alias("baskets"), F.col("q0").alias(f"{name}_q1"),
            F.col("q1").alias(f"{name}_median"), F.col("q2").alias(f"{name}_q3"))
        for name in ("lines", "value"))
    return (lines.join(value.drop("baskets"), "group")
            .select(F.from_json("group", "month string, segment string").alias("g"), "*")
            .select("g.*", "baskets", "lines_q1", "lines_median", "lines_q3",
                    "value_q1", "value_median", "value_q3"))


# DuckDB statement of the basket report, over a view named invoice_lines.
BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH b AS (
  SELECT customer_id, invoice_no, strftime(min(invoice_date), '%Y-%m') AS month,
         count(*)::DOUBLE AS lines, sum(total_price)::DOUBLE AS value
  FROM ({CLEAN_LINES_SQL}) c GROUP BY customer_id, invoice_no)
SELECT month, segment, count(*) AS baskets,
       quantile_cont(lines, 0.25) AS lines_q1, quantile_cont(lines, 0.5) AS lines_median,
       quantile_cont(lines, 0.75) AS lines_q3, quantile_cont(value, 0.25) AS value_q1,
       quantile_cont(value, 0.5) AS value_median, quantile_cont(value, 0.75) AS value_q3
FROM b JOIN ({SEGMENT_LABELS_SQL}) s ON s.CustomerID = b.customer_id
GROUP BY month, segment
"""
