"""Rule-based customer segments and the reports built on them.

Segments come from ordered RFM rules, evaluated as one CASE expression per
customer (no join, no shuffle).  Rules read from a table are gathered into
one small array row that is broadcast and searched per customer with a
higher-order function, so labelling by a configurable rule set is still a
single projection.  Per-segment reports aggregate first and only then apply
whole-table windows, over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.functions.rounding import ratio_half_up, round_half_up
from ledgerlens.functions.rules import DEFAULT_RULES, segment_expression
from ledgerlens.functions.sql_text import duck_ratio
from ledgerlens.operators.cleaning import CLEAN_LINES_SQL
from ledgerlens.operators.features import (
    CUSTOMER_AGGREGATES_SQL,
    MONEY_TYPE,
    REFERENCE_DATE_SQL,
    _as_timestamp,
    _days_between,
)


def segment_labels(customers: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """CustomerID, recency, frequency, monetary and segment for dated customers.

    ``customers`` is a feature table; customers with NULL recency get no
    segment and are left out.  The first rule that holds gives the label.
    """
    return customers.where(F.col("recency").isNotNull()).select(
        "CustomerID", "recency", "frequency", "monetary",
        segment_expression(rules).alias("segment"))


def label_segments_by_rules(customers: DataFrame, rules: DataFrame,
                            rule_set: str = "default") -> DataFrame:
    """Label dated customers with the ordered rules of ``rule_set`` from a rules table.

    The set's rules become one sorted array in a one-row frame, broadcast to
    every task; each customer takes the first rule whose non-NULL bounds all
    hold.  segment and rule_order are NULL when no rule holds or the set is
    unknown.
    """
    rule_fields = ["rule_order", "label", "recency_below", "recency_above", "monetary_above",
                   "frequency_above", "frequency_at_most"]
    packed = (rules.where(F.col("rule_set") == F.lit(rule_set))
              .agg(F.sort_array(F.collect_list(F.struct(*rule_fields))).alias("rules")))
    r, f, m = F.col("recency"), F.col("frequency"), F.col("monetary")

    def holds(rule):
        return (
            (rule["recency_below"].isNull() | (r < rule["recency_below"]))
            & (rule["recency_above"].isNull() | (r > rule["recency_above"]))
            & (rule["monetary_above"].isNull() | (m > rule["monetary_above"]))
            & (rule["frequency_above"].isNull() | (f > rule["frequency_above"]))
            & (rule["frequency_at_most"].isNull() | (f <= rule["frequency_at_most"]))
        )

    first = F.try_element_at(F.filter("rules", holds), F.lit(1))
    return (customers.where(r.isNotNull()).crossJoin(F.broadcast(packed))
            .select("CustomerID", F.lit(rule_set).alias("rule_set"),
                    first["rule_order"].cast("int").alias("rule_order"),
                    first["label"].alias("segment")))


def _money(col: str = "monetary"):
    return F.col(col).cast(MONEY_TYPE)


def segment_summary(labels: DataFrame, ascending: bool = False) -> DataFrame:
    """Per segment: customers, total and mean spend (whole units), mean recency (1 place)."""
    out = labels.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(_money()).alias("total"),
        F.sum(F.col("recency").cast("bigint")).alias("recency_sum"),
    ).select(
        "segment", "customers",
        round_half_up(F.col("total"), 0).alias("total_GBP"),
        ratio_half_up(F.col("total"), F.col("customers"), 0).alias("avg_spend_GBP"),
        ratio_half_up(F.col("recency_sum"), F.col("customers"), 1).alias("avg_recency_days"),
    )
    order = F.col("total_GBP").asc() if ascending else F.col("total_GBP").desc()
    return sort_bounded(out, order, "segment")


def segment_profile(labels: DataFrame) -> DataFrame:
    """Per segment: customers, mean spend (whole units), mean recency (1 place); by mean spend."""
    return sort_bounded(
        segment_summary(labels).select("segment", "customers", "avg_spend_GBP",
                                       "avg_recency_days"),
        F.col("avg_spend_GBP").desc(), "segment")


def segment_revenue_share(labels: DataFrame) -> DataFrame:
    """Per segment: customers, total spend and its percentage of all labelled spend."""
    grouped = labels.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(_money()).alias("total"))
    everyone = Window.partitionBy()
    return sort_bounded(grouped.select(
        "segment", "customers",
        round_half_up(F.col("total"), 0).alias("total_GBP"),
        ratio_half_up(F.col("total") * F.lit(100), F.sum("total").over(everyone), 1).alias("pct")),
        F.col("total_GBP").desc(), "segment")


def segment_distribution(labels: DataFrame) -> DataFrame:
    """Per segment: customers and their percentage of all labelled customers."""
    grouped = labels.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    everyone = Window.partitionBy()
    return grouped.select(
        "segment", "customers",
        ratio_half_up(F.col("customers") * F.lit(100), F.sum("customers").over(everyone), 1)
        .alias("pct"))


def segment_names(labels: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL segment labels."""
    return sort_bounded(
        labels.select("segment").where(F.col("segment").isNotNull()).distinct(), "segment")


def filter_segment(df: DataFrame, segment: str | None = None) -> DataFrame:
    """Rows whose segment equals ``segment`` exactly, or all rows when it is None."""
    return df if segment is None else df.where(F.col("segment") == F.lit(segment))


def segment_members(customers: DataFrame, segment: str | None = None,
                    rules=DEFAULT_RULES) -> DataFrame:
    """Labelled customers of ``segment`` (all when None) with their key figures."""
    labelled = filter_segment(customers.where(F.col("recency").isNotNull()).withColumn(
        "segment", segment_expression(rules)), segment)
    return labelled.select("CustomerID", "segment", "recency", "frequency", "monetary",
                           "avg_basket_value", "product_variety", "country")


def at_risk_customers(labels: DataFrame, min_days: int = 120, min_spend: float = 500,
                      n: int = 10) -> DataFrame:
    """Top ``n`` spenders with recency above ``min_days`` and spend above ``min_spend``."""
    return (labels.where((F.col("recency") > min_days) & (F.col("monetary") > min_spend))
            .orderBy(F.col("monetary").desc(), "CustomerID").limit(n)
            .select("CustomerID", round_half_up(_money(), 0).alias("lifetime_GBP"),
                    "frequency", F.col("recency").alias("days_inactive")))


def customer_kpis(labels: DataFrame) -> DataFrame:
    """One row: customers, mean spend, recency and orders, and distinct segments."""
    return labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(_money()).alias("spend"),
        F.sum(F.col("recency").cast("bigint")).alias("recency_sum"),
        F.sum("frequency").alias("orders"),
        F.count_distinct("segment").alias("segments"),
    ).select(
        "customers",
        ratio_half_up(F.col("spend"), F.col("customers"), 0).alias("avg_spend"),
        ratio_half_up(F.col("recency_sum"), F.col("customers"), 0).alias("avg_recency"),
        ratio_half_up(F.col("orders"), F.col("customers"), 1).alias("avg_orders"),
        "segments",
    )


def _snapshot_label(last_ts, frequency, spend, at, rules):
    """Segment of a customer as of ``at`` from their aggregates before it, or NULL."""
    monetary = F.round(spend, 2)
    recency = _days_between(at, last_ts).cast("double")
    label = None
    for rule in rules:
        cond = rule.condition(recency, frequency, monetary)
        label = F.when(cond, F.lit(rule.label)) if label is None else label.when(
            cond, F.lit(rule.label))
    return F.when(last_ts.isNotNull() & (monetary > 0), label)


def segment_transitions(clean: DataFrame, from_date, to_date, rules=DEFAULT_RULES) -> DataFrame:
    """Customers per (segment at ``from_date``, segment at ``to_date``) pair.

    Both snapshots come from one aggregate over the lines, with conditional
    sums for each moment, so the lines are shuffled once and nothing is
    joined.  NULL means the customer had no qualifying history at that moment.
    """
    t0, t1 = _as_timestamp(from_date), _as_timestamp(to_date)
    ts = F.col("invoice_date")
    dated = clean.where(ts.isNotNull() & ((ts < t0) | (ts < t1)))
    per_customer = dated.groupBy("customer_id").agg(
        F.max(F.when(ts < t0, ts)).alias("last0"),
        F.count_distinct(F.when(ts < t0, F.col("invoice_no"))).alias("freq0"),
        F.sum(F.when(ts < t0, F.col("total_price"))).alias("spend0"),
        F.max(F.when(ts < t1, ts)).alias("last1"),
        F.count_distinct(F.when(ts < t1, F.col("invoice_no"))).alias("freq1"),
        F.sum(F.when(ts < t1, F.col("total_price"))).alias("spend1"),
    )
    pairs = per_customer.select(
        _snapshot_label(F.col("last0"), F.col("freq0"), F.col("spend0"), t0, rules)
        .alias("from_segment"),
        _snapshot_label(F.col("last1"), F.col("freq1"), F.col("spend1"), t1, rules)
        .alias("to_segment"),
    ).where(F.col("from_segment").isNotNull() | F.col("to_segment").isNotNull())
    return pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def monthly_segment_counts(clean: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Segment sizes at every month end, for months that have dated lines.

    Each customer's history is reduced to monthly increments (spend, last
    time, invoices first seen that month); running totals over the months
    give the state as of the first instant of the next month.  The month list
    is bounded by the calendar span of the data and is broadcast.
    """
    ts = F.col("invoice_date")
    dated = clean.where(ts.isNotNull()).withColumn("month", F.date_trunc("month", ts))
    months = dated.select("month").distinct()
    monthly = dated.groupBy("customer_id", "month").agg(
        F.max(ts).alias("last_ts"), F.sum("total_price").alias("spend"))
    first_seen = (dated.groupBy("customer_id", "invoice_no").agg(F.min("month").alias("month"))
                  .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("new_invoices")))
    starts = monthly.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    grid = starts.join(F.broadcast(months), F.col("month") >= F.col("first_month")).select(
        "customer_id", "month")
    state = (grid.join(monthly, ["customer_id", "month"], "left")
             .join(first_seen, ["customer_id", "month"], "left"))
    upto = (Window.partitionBy("customer_id").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = state.select(
        "month",
        F.max("last_ts").over(upto).alias("last_ts"),
        F.sum(F.coalesce(F.col("new_invoices"), F.lit(0))).over(upto).alias("frequency"),
        F.sum("spend").over(upto).alias("spend"),
    )
    at = F.add_months(F.to_date("month"), 1)
    labelled = running.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        _snapshot_label(F.col("last_ts"), F.col("frequency"), F.col("spend"), at, rules)
        .alias("segment"),
    ).where(F.col("segment").isNotNull())
    return labelled.groupBy("month", "segment").agg(F.count(F.lit(1)).alias("customers"))


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Retention by first-purchase month: active customers per (cohort, month).

    A customer's cohort is the calendar month (UTC) of their first dated
    clean line; they are active in every month with a dated clean line.
    Returns cohort, month, months_since (0 for the cohort month), customers
    active, the cohort's size and retention = customers / cohort size (4
    places).  Lines are reduced to distinct (customer, month) pairs first;
    the cohort is the minimum over the customer's own few rows.
    """
    active = (clean.where(F.col("invoice_date").isNotNull())
              .select("customer_id", F.date_trunc("month", "invoice_date").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counted = (active.withColumn("cohort", first)
               .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(
        Window.partitionBy("cohort"))
    return counted.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.date_format("month", "yyyy-MM").alias("month"),
        (F.months_between("month", "cohort")).cast("int").alias("months_since"),
        "customers",
        size.alias("cohort_customers"),
        ratio_half_up(F.col("customers"), size, 4).alias("retention"))


def segment_monthly_revenue(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Revenue, invoices and customers per (month, segment) for labelled customers.

    Lines are first reduced to (customer, month, invoice) totals, so the join
    with the customer labels moves one row per invoice rather than per line.
    """
    per_invoice = clean.groupBy(
        "customer_id", F.date_format("invoice_date", "yyyy-MM").alias("month"), "invoice_no"
    ).agg(F.sum("total_price").alias("spend"))
    joined = per_invoice.join(
        labels.select(F.col("CustomerID").alias("customer_id"), "segment"), "customer_id")
    return joined.groupBy("month", "segment").agg(
        round_half_up(F.sum("spend"), 0).alias("revenue_GBP"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )


def country_segment_mix(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers and revenue per (country, segment) for labelled customers.

    Lines are reduced to (customer, country) totals before the join, so each
    customer counts once in every country their lines name.
    """
    per_pair = clean.groupBy("customer_id", "country").agg(F.sum("total_price").alias("spend"))
    joined = per_pair.join(
        labels.select(F.col("CustomerID").alias("customer_id"), "segment"), "customer_id")
    return joined.groupBy(F.col("country").alias("Country"), "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(F.sum("spend"), 0).alias("revenue_GBP"),
    )


# DuckDB statements of the segment queries, over a view named invoice_lines.
_DUCK_SEGMENT_CASE = """CASE
  WHEN recency < 30 AND monetary > 500 THEN 'Champion'
  WHEN recency < 60 AND frequency > 8 THEN 'Loyal Customer'
  WHEN recency > 120 AND monetary > 200 THEN 'At-Risk Customer'
  WHEN frequency <= 2 THEN 'New / One-Time'
  ELSE 'Regular Customer' END"""

# Labelled customers with exact 2-place spend.
SEGMENT_BASE_SQL = f"""
SELECT *, {_DUCK_SEGMENT_CASE} AS segment FROM (
  SELECT CustomerID,
         date_diff('day', last_ts::DATE,
                   (SELECT reference_date FROM ({REFERENCE_DATE_SQL}))::DATE)::DOUBLE AS recency,
         frequency, round(spend, 2) AS monetary,
         {duck_ratio('spend', 'frequency', 2)} AS avg_basket_value,
         product_variety, country
  FROM ({CUSTOMER_AGGREGATES_SQL}) a WHERE round(spend, 2) > 0) f
WHERE recency IS NOT NULL
"""

SEGMENT_LABELS_SQL = f"""
SELECT CustomerID, recency, frequency, monetary::DOUBLE AS monetary, segment
FROM ({SEGMENT_BASE_SQL}) s
"""

LABEL_SEGMENTS_BY_RULES_SQL = f"""
WITH s AS ({SEGMENT_BASE_SQL}),
r AS (SELECT * FROM segment_rules WHERE rule_set = 'default'),
hit AS (
  SELECT s.CustomerID, min(r.rule_order) AS rule_order FROM s JOIN r ON
    (r.recency_below IS NULL OR s.recency < r.recency_below) AND
    (r.recency_above IS NULL OR s.recency > r.recency_above) AND
    (r.monetary_above IS NULL OR s.monetary > r.monetary_above) AND
    (r.frequency_above IS NULL OR s.frequency > r.frequency_above) AND
    (r.frequency_at_most IS NULL OR s.frequency <= r.frequency_at_most)
  GROUP BY s.CustomerID)
SELECT s.CustomerID, 'default' AS rule_set, hit.rule_order, r.label AS segment
FROM s LEFT JOIN hit ON hit.CustomerID = s.CustomerID
LEFT JOIN r ON r.rule_order = hit.rule_order
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers, round(sum(monetary), 0)::DOUBLE AS total_GBP,
       {duck_ratio('sum(monetary)', 'count(*)', 0)} AS avg_spend_GBP,
       {duck_ratio('sum(recency)::BIGINT', 'count(*)', 1)} AS avg_recency_days
FROM ({SEGMENT_BASE_SQL}) s GROUP BY segment ORDER BY total_GBP DESC
"""

SEGMENT_PROFILE_SQL = f"""
SELECT segment, customers, avg_spend_GBP, avg_recency_days FROM ({SEGMENT_SUMMARY_SQL}) x
"""

SEGMENT_REVENUE_SHARE_SQL = f"""
SELECT segment, count(*) AS customers, round(sum(monetary), 0)::DOUBLE AS total_GBP,
       {duck_ratio('100 * sum(monetary)', 'sum(sum(monetary)) OVER ()', 1)} AS pct
FROM ({SEGMENT_BASE_SQL}) s GROUP BY segment
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment, count(*) AS customers,
       {duck_ratio('100 * count(*)', 'sum(count(*)) OVER ()', 1)} AS pct
FROM ({SEGMENT_BASE_SQL}) s GROUP BY segment
"""

SEGMENT_NAMES_SQL = f"""
SELECT DISTINCT segment FROM ({SEGMENT_BASE_SQL}) s WHERE segment IS NOT NULL ORDER BY segment
"""

# All segments (no filter), the default of the members query.
SEGMENT_MEMBERS_SQL = f"""
SELECT CustomerID, segment, recency, frequency, monetary::DOUBLE AS monetary, avg_basket_value,
       product_variety, country
FROM ({SEGMENT_BASE_SQL}) s
"""

CUSTOMER_KPIS_SQL = f"""
SELECT count(*) AS customers, {duck_ratio('sum(monetary)', 'count(*)', 0)} AS avg_spend,
       {duck_ratio('sum(recency)::BIGINT', 'count(*)', 0)} AS avg_recency,
       {duck_ratio('sum(frequency)', 'count(*)', 1)} AS avg_orders,
       count(DISTINCT segment) AS segments
FROM ({SEGMENT_BASE_SQL}) s
"""

# The month is formatted in UTC; NULL-dated lines form the NULL month.
SEGMENT_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(c.invoice_date, '%Y-%m') AS month, s.segment,
       round(sum(c.total_price), 0)::DOUBLE AS revenue_GBP,
       count(DISTINCT c.invoice_no) AS invoices, count(DISTINCT c.customer_id) AS customers
FROM ({CLEAN_LINES_SQL}) c JOIN ({SEGMENT_BASE_SQL}) s ON s.CustomerID = c.customer_id
GROUP BY ALL
"""

COUNTRY_SEGMENT_MIX_SQL = f"""
SELECT c.country AS Country, s.segment, count(DISTINCT c.customer_id) AS customers,
       round(sum(c.total_price), 0)::DOUBLE AS revenue_GBP
FROM ({CLEAN_LINES_SQL}) c JOIN ({SEGMENT_BASE_SQL}) s ON s.CustomerID = c.customer_id
GROUP BY ALL
"""

AT_RISK_CUSTOMERS_SQL = f"""
SELECT CustomerID, round(monetary, 0)::DOUBLE AS lifetime_GBP, frequency,
       recency AS days_inactive
FROM ({SEGMENT_BASE_SQL}) s WHERE recency > 120 AND monetary > 500
ORDER BY monetary DESC, CustomerID LIMIT 10
"""


def _duck_snapshot(at: str) -> str:
    return f"""
SELECT customer_id,
       {_DUCK_SEGMENT_CASE.replace('recency', 'rec').replace('monetary', 'mon')
        .replace('frequency', 'freq')} AS segment
FROM (SELECT customer_id,
             date_diff('day', max(invoice_date)::DATE, TIMESTAMP '{at}'::DATE) AS rec,
             count(DISTINCT invoice_no) AS freq, round(sum(total_price), 2) AS mon
      FROM ({CLEAN_LINES_SQL}) c WHERE invoice_date < TIMESTAMP '{at}'
      GROUP BY customer_id HAVING round(sum(total_price), 2) > 0) x
"""


# Transitions between the example moments 2024-01-01 and 2024-07-01 UTC.
SEGMENT_TRANSITIONS_SQL = f"""
SELECT a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM ({_duck_snapshot('2024-01-01 00:00:00')}) a
FULL OUTER JOIN ({_duck_snapshot('2024-07-01 00:00:00')}) b ON a.customer_id = b.customer_id
GROUP BY ALL
"""

MONTHLY_SEGMENT_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_LINES_SQL}) x WHERE invoice_date IS NOT NULL),
m AS (SELECT DISTINCT date_trunc('month', invoice_date) AS month FROM c),
s AS (
  SELECT m.month, c.customer_id,
         date_diff('day', max(c.invoice_date)::DATE, (m.month + INTERVAL 1 MONTH)::DATE) AS rec,
         count(DISTINCT c.invoice_no) AS freq, round(sum(c.total_price), 2) AS mon
  FROM m JOIN c ON c.invoice_date < m.month + INTERVAL 1 MONTH
  GROUP BY m.month, c.customer_id HAVING round(sum(c.total_price), 2) > 0)
SELECT strftime(month, '%Y-%m') AS month,
       {_DUCK_SEGMENT_CASE.replace('recency', 'rec').replace('monetary', 'mon')
        .replace('frequency', 'freq')} AS segment,
       count(*) AS customers
FROM s GROUP BY ALL
"""

CUSTOMER_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS month
           FROM ({CLEAN_LINES_SQL}) c WHERE invoice_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
g AS (SELECT f.cohort, a.month, count(*) AS customers FROM a JOIN f USING (customer_id)
      GROUP BY ALL),
s AS (SELECT cohort, customers AS size FROM g WHERE month = cohort)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, strftime(g.month, '%Y-%m') AS month,
       date_diff('month', g.cohort, g.month)::INTEGER AS months_since, g.customers,
       s.size AS cohort_customers, {duck_ratio('g.customers', 's.size', 4)} AS retention
FROM g JOIN s USING (cohort)
"""
