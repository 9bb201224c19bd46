"""Labelled customers and clean lines as SQL views for analysts.

``customers`` holds one row per labelled customer (CustomerID, cluster,
segment, recency, frequency, monetary, avg_basket_value, product_variety,
country); ``transactions`` holds the clean lines.  The views are temporary
and carry the lazy plans, so every query is optimised end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Standard questions that need both views, or lines per customer.
INSIGHT_QUERIES = {
    # How many customers of each segment came back in a later month, and what they then spent.
    "repeat_purchases": """
        WITH visits AS (
            SELECT customer_id, date_trunc('month', invoice_date) AS month, SUM(total_price) AS spent
            FROM transactions WHERE invoice_date IS NOT NULL
            GROUP BY customer_id, date_trunc('month', invoice_date)
        ), starts AS (
            SELECT customer_id, MIN(month) AS first_month FROM visits GROUP BY customer_id
        ), later AS (
            SELECT v.customer_id, SUM(v.spent) AS spent
            FROM visits v JOIN starts s ON v.customer_id = s.customer_id AND v.month > s.first_month
            GROUP BY v.customer_id
        )
        SELECT c.segment, COUNT(*) AS customers, COUNT(l.customer_id) AS came_back,
               CAST(COALESCE(SUM(l.spent), 0) AS DOUBLE) AS later_GBP
        FROM customers c LEFT JOIN later l ON c.CustomerID = l.customer_id
        GROUP BY c.segment""",
    # Products that at least five customers of a segment buy, with the segment's share of their sales.
    "segment_products": """
        SELECT stock_code, segment, COUNT(DISTINCT customer_id) AS buyers,
               SUM(total_price) / SUM(SUM(total_price)) OVER (PARTITION BY stock_code) AS share
        FROM transactions JOIN customers ON CustomerID = customer_id
        GROUP BY stock_code, segment HAVING COUNT(DISTINCT customer_id) >= 5""",
}


def register_views(spark: SparkSession, customers: DataFrame, transactions: DataFrame) -> None:
    """Bind ``customers`` and ``transactions`` as temporary views."""
    customers.createOrReplaceTempView("customers")
    transactions.createOrReplaceTempView("transactions")


def sql_insights(spark: SparkSession, customers: DataFrame, transactions: DataFrame,
                 query: str = "repeat_purchases") -> DataFrame:
    """Register the views and run ``query`` (a name from INSIGHT_QUERIES, or SQL text)."""
    register_views(spark, customers, transactions)
    return spark.sql(INSIGHT_QUERIES.get(query, query))
