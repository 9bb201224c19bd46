"""Per-customer recency, frequency, monetary (RFM) and basket features.

Per-customer figures come from hash aggregates keyed by ``customer_id``, one
for sums and the country, one for distinct invoices and codes.  Spark runs
each as a partial aggregate in every task before its shuffle, so a wholesale
account holding a large share of all lines still sends few rows per task.  The reference date is
a one-row aggregate joined back as a broadcast row, never a value pulled to
the Spark driver, so the whole computation stays one lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import ratio_half_up
from ledgerlens.functions.sql_text import duck_ratio
from ledgerlens.operators.cleaning import CLEAN_LINES_SQL

MONEY_TYPE = "decimal(30,2)"

FEATURE_COLUMNS = (
    "CustomerID", "recency", "frequency", "monetary", "avg_basket_value", "avg_quantity",
    "avg_unit_price", "product_variety", "purchase_spread_days", "country",
)


class NoValidDateError(ValueError):
    """Raised when no clean line carries a valid invoice date."""


NO_VALID_DATE = "no clean invoice line has a valid date"


def reference_date(clean: DataFrame, offset_hours: int = 24) -> DataFrame:
    """One row: the latest valid invoice time and that time plus ``offset_hours``.

    The plan fails at run time, with an error, when no clean line is dated.
    """
    latest = F.max("invoice_date")
    guarded = F.coalesce(latest, F.raise_error(F.lit(NO_VALID_DATE)).cast("timestamp"))
    return clean.agg(guarded.alias("latest_invoice")).select(
        "latest_invoice",
        (F.col("latest_invoice") + F.make_dt_interval(hours=F.lit(offset_hours)))
        .alias("reference_date"),
    )


def _reference_from(agg: DataFrame) -> DataFrame:
    """Reference time from per-customer last dates: the same instant as
    :func:`reference_date`, read from the small aggregate instead of the lines."""
    latest = F.coalesce(F.max("last_ts"), F.raise_error(F.lit(NO_VALID_DATE)).cast("timestamp"))
    return F.broadcast(agg.agg(
        (latest + F.make_dt_interval(hours=F.lit(24))).alias("reference_date")))


def rfm_aggregates(lines: DataFrame) -> DataFrame:
    """Last dated time, distinct invoices and exact spend per customer.

    ``lines`` are clean lines, or invoice totals, which give the same figures.
    """
    return lines.groupBy(F.col("customer_id").alias("CustomerID")).agg(
        F.max("invoice_date").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_price").alias("spend"))


def customer_aggregates(clean: DataFrame) -> DataFrame:
    """Per-customer aggregates of the clean lines.

    last and first dated time, distinct invoices, exact spend, quantity and
    price sums, line count, distinct codes and the most frequent country.
    Every feature table is derived from this one (small) table.

    Sums are taken per customer and country, whose line counts then name the
    country.  Distinct invoices and codes do not need de-duplicated lines, so
    they are folded straight from the scan.  Both keep to plain hash
    aggregates: together they would carry every sum along with every code.
    """
    sums = ("spend", "quantity_sum", "price_sum", "lines")
    by_country = clean.groupBy("customer_id", "country").agg(
        F.max("invoice_date").alias("last_ts"),
        F.min("invoice_date").alias("first_ts"),
        F.sum("total_price").alias("spend"),
        F.sum("quantity").alias("quantity_sum"),
        F.sum("unit_price").alias("price_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    most_lines = F.min(F.when(F.col("country").isNotNull(), F.struct(-F.col("lines"), "country")))
    figures = by_country.groupBy(F.col("customer_id").alias("CustomerID")).agg(
        F.max("last_ts").alias("last_ts"), F.min("first_ts").alias("first_ts"),
        *[F.sum(c).cast(by_country.schema[c].dataType).alias(c) for c in sums],
        most_lines["country"].alias("country"))
    variety = clean.groupBy(F.col("customer_id").alias("CustomerID")).agg(
        F.count_distinct("invoice_no").alias("frequency"),
        F.count_distinct("stock_code").alias("product_variety"))
    return figures.join(variety, "CustomerID").select(
        "CustomerID", "last_ts", "first_ts", "frequency", "spend", "quantity_sum", "price_sum",
        "lines", "product_variety", "country")


def _days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(F.to_date(later), F.to_date(earlier))


def customer_table(clean: DataFrame, exact: bool = True) -> DataFrame:
    """Per-customer feature table; ``monetary`` stays an exact decimal when ``exact``.

    recency = days from the date of the last dated line to the date of the
    reference time (the latest buyer has 1, NULL when undated); frequency =
    distinct invoices; monetary = spend rounded half-up to 2 places, kept only
    when above 0; basket value, mean quantity and mean price rounded half-up
    to 2 places; product variety = distinct codes; spread = days between the
    first and last dated lines (0 when undated); country = the text most of
    the customer's lines name (ties go to the smallest text).
    """
    return features_from_aggregates(customer_aggregates(clean), exact)


def features_from_aggregates(agg: DataFrame, exact: bool = True) -> DataFrame:
    """The feature table of :func:`customer_table` from :func:`customer_aggregates`."""
    ref = _reference_from(agg)
    monetary = F.round(F.col("spend"), 2).cast(MONEY_TYPE)
    table = (
        agg.crossJoin(ref)
        .select(
            "CustomerID",
            _days_between(F.col("reference_date"), F.col("last_ts")).cast("double")
            .alias("recency"),
            "frequency",
            monetary.alias("monetary"),
            ratio_half_up(F.col("spend"), F.col("frequency"), 2).alias("avg_basket_value"),
            ratio_half_up(F.col("quantity_sum"), F.col("lines"), 2).alias("avg_quantity"),
            ratio_half_up(F.col("price_sum"), F.col("lines"), 2).alias("avg_unit_price"),
            "product_variety",
            F.coalesce(_days_between(F.col("last_ts"), F.col("first_ts")), F.lit(0))
            .alias("purchase_spread_days"),
            "country",
        )
        .where(F.col("monetary") > 0)
    )
    return table if exact else table.withColumn("monetary", F.col("monetary").cast("double"))


def customer_features(clean: DataFrame) -> DataFrame:
    """The per-customer feature table with report types (doubles for money)."""
    return customer_table(clean, exact=False)


def rfm_table(lines: DataFrame, exact: bool = False) -> DataFrame:
    """CustomerID, recency, frequency and monetary, as in the feature table."""
    return rfm_from_aggregates(rfm_aggregates(lines), exact)


def rfm_from_aggregates(agg: DataFrame, exact: bool = False) -> DataFrame:
    """The RFM table of :func:`rfm_table` from :func:`rfm_aggregates`."""
    monetary = F.round(F.col("spend"), 2).cast(MONEY_TYPE)
    out = (
        agg.crossJoin(_reference_from(agg))
        .select(
            "CustomerID",
            _days_between(F.col("reference_date"), F.col("last_ts")).cast("double")
            .alias("recency"),
            "frequency",
            monetary.alias("monetary"),
        )
        .where(F.col("monetary") > 0)
    )
    return out if exact else out.withColumn("monetary", F.col("monetary").cast("double"))


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def rfm_as_of(clean: DataFrame, as_of, exact: bool = False) -> DataFrame:
    """RFM as it stood at ``as_of``: only dated lines strictly before it count.

    recency is measured from the date of the last such line to the date of
    ``as_of``; customers whose rounded spend is not above 0 are absent.
    """
    at = _as_timestamp(as_of)
    before = clean.where(F.col("invoice_date") < at)
    monetary = F.round(F.col("spend"), 2).cast(MONEY_TYPE)
    out = (
        before.groupBy(F.col("customer_id").alias("CustomerID")).agg(
            F.max("invoice_date").alias("last_ts"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum("total_price").alias("spend"))
        .select(
            "CustomerID",
            F.to_date(at).alias("as_of_date"),
            _days_between(at, F.col("last_ts")).cast("double").alias("recency"),
            "frequency",
            monetary.alias("monetary"),
        )
        .where(F.col("monetary") > 0)
    )
    return out if exact else out.withColumn("monetary", F.col("monetary").cast("double"))


def extended_features(clean: DataFrame) -> DataFrame:
    """Basket, price, variety, spread and country per customer, with no spend filter.

    purchase_spread_days is NULL for a customer without dated lines.
    """
    return extended_from_aggregates(customer_aggregates(clean))


def extended_from_aggregates(agg: DataFrame) -> DataFrame:
    """The table of :func:`extended_features` from :func:`customer_aggregates`."""
    return (
        agg
        .select(
            "CustomerID",
            ratio_half_up(F.col("spend"), F.col("frequency"), 2).alias("avg_basket_value"),
            ratio_half_up(F.col("quantity_sum"), F.col("lines"), 2).alias("avg_quantity"),
            ratio_half_up(F.col("price_sum"), F.col("lines"), 2).alias("avg_unit_price"),
            "product_variety",
            _days_between(F.col("last_ts"), F.col("first_ts")).alias("purchase_spread_days"),
            "country",
        )
    )


RFM_COLUMNS = ("recency", "frequency", "monetary")


def rfm_summary(rfm: DataFrame, cols=RFM_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column in ``cols``.

    The columns are unpivoted into one narrow column and summarised by a
    grouped aggregate, one partial row per task per metric.  NULLs are left
    out of their own column's figures only.
    """
    long = rfm.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in cols])))
    return long.groupBy("metric").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


# DuckDB statements of the feature queries, over a view named invoice_lines.
CUSTOMER_AGGREGATES_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
cc AS (SELECT customer_id, country, count(*) AS n FROM c WHERE country IS NOT NULL GROUP BY ALL),
pick AS (SELECT customer_id, first(country ORDER BY n DESC, country) AS country
         FROM cc GROUP BY customer_id)
SELECT c.customer_id AS CustomerID, max(invoice_date) AS last_ts, min(invoice_date) AS first_ts,
       count(DISTINCT invoice_no) AS frequency, sum(total_price) AS spend,
       sum(quantity) AS quantity_sum, sum(unit_price) AS price_sum, count(*) AS lines,
       count(DISTINCT stock_code) AS product_variety, any_value(pick.country) AS country
FROM c LEFT JOIN pick ON pick.customer_id = c.customer_id GROUP BY c.customer_id
"""

REFERENCE_DATE_SQL = f"""
SELECT max(invoice_date) AS latest_invoice, max(invoice_date) + INTERVAL 24 HOUR AS reference_date
FROM ({CLEAN_LINES_SQL}) c
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT CustomerID,
       date_diff('day', last_ts::DATE, (SELECT reference_date FROM ({REFERENCE_DATE_SQL}))::DATE)::DOUBLE
         AS recency,
       frequency, round(spend, 2)::DOUBLE AS monetary,
       {duck_ratio('spend', 'frequency', 2)} AS avg_basket_value,
       {duck_ratio('quantity_sum', 'lines', 2)} AS avg_quantity,
       {duck_ratio('price_sum', 'lines', 2)} AS avg_unit_price,
       product_variety,
       COALESCE(date_diff('day', first_ts::DATE, last_ts::DATE), 0)::INTEGER
         AS purchase_spread_days,
       country
FROM ({CUSTOMER_AGGREGATES_SQL}) a
WHERE round(spend, 2) > 0
"""

RFM_TABLE_SQL = f"""
SELECT CustomerID, recency, frequency, monetary FROM ({CUSTOMER_FEATURES_SQL}) f
"""

EXTENDED_FEATURES_SQL = f"""
SELECT CustomerID,
       {duck_ratio('spend', 'frequency', 2)} AS avg_basket_value,
       {duck_ratio('quantity_sum', 'lines', 2)} AS avg_quantity,
       {duck_ratio('price_sum', 'lines', 2)} AS avg_unit_price,
       product_variety,
       date_diff('day', first_ts::DATE, last_ts::DATE)::INTEGER AS purchase_spread_days,
       country
FROM ({CUSTOMER_AGGREGATES_SQL}) a
"""

# Snapshot at 2024-07-01 00:00:00 UTC, the example moment of the snapshot query.
RFM_AS_OF_SQL = f"""
SELECT customer_id AS CustomerID, DATE '2024-07-01' AS as_of_date,
       date_diff('day', max(invoice_date)::DATE, DATE '2024-07-01')::DOUBLE AS recency,
       count(DISTINCT invoice_no) AS frequency, round(sum(total_price), 2)::DOUBLE AS monetary
FROM ({CLEAN_LINES_SQL}) c
WHERE invoice_date < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY customer_id HAVING round(sum(total_price), 2) > 0
"""

RFM_SUMMARY_SQL = f"""
WITH r AS ({RFM_TABLE_SQL}),
l AS (SELECT 'recency' AS metric, recency AS v FROM r
      UNION ALL SELECT 'frequency', frequency::DOUBLE FROM r
      UNION ALL SELECT 'monetary', monetary FROM r)
SELECT metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       max(v) AS max
FROM l GROUP BY metric
"""
