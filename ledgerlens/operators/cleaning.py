"""Typing, validation and de-duplication of raw invoice lines.

The clean fact table keeps money as exact decimals so that every later sum is
exact; :func:`as_report_types` turns decimals into doubles at the edge.
De-duplication is an aggregate on all nine typed columns, which Spark runs
with a map-side partial aggregate: repeated lines collapse inside each task
before any shuffle, so even a line repeated millions of times costs one row
per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import (
    PRICE_TYPE,
    QUANTITY_TYPE,
    matched_date_format,
    parse_amount,
    parse_invoice_time,
)
from ledgerlens.sources.invoice_lines import RAW_COLUMNS

# Columns of a typed line, in output order.
LINE_COLUMNS = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "total_price",
)

CANCELLATION_PREFIX = "C"
MAX_QUANTITY = 1000

# Removal reasons in the order the rules are checked, then the two outcomes
# of rows that pass every rule.
REMOVAL_REASONS = (
    "no_customer", "cancelled", "quantity_not_positive",
    "price_not_positive", "quantity_too_large",
)
OUTCOMES = REMOVAL_REASONS + ("kept", "repeat")


class NoCleanLinesError(ValueError):
    """Raised when no invoice line survives cleaning."""


def _typed_values(raw: DataFrame) -> DataFrame:
    """The eight export columns with amounts and time typed."""
    return raw.select(
        "invoice_no", "stock_code", "description",
        parse_amount(F.col("quantity"), QUANTITY_TYPE).alias("quantity"),
        parse_invoice_time(F.col("invoice_date")).alias("invoice_date"),
        parse_amount(F.col("unit_price"), PRICE_TYPE).alias("unit_price"),
        "customer_id", "country",
    )


def _with_total(typed: DataFrame) -> DataFrame:
    return typed.withColumn("total_price", F.col("quantity") * F.col("unit_price"))


def type_lines(raw: DataFrame) -> DataFrame:
    """Type every raw line; nothing is filtered.

    ``quantity`` and ``unit_price`` become exact decimals (NULL when the text
    is not a number), ``invoice_date`` a timestamp and ``total_price`` their
    product.
    """
    return _with_total(_typed_values(raw))


def removal_reason(cancellation_prefix: str = CANCELLATION_PREFIX,
                   max_quantity: int = MAX_QUANTITY) -> Column:
    """The first cleaning rule a typed line fails, or NULL when it passes all."""
    q, p = F.col("quantity"), F.col("unit_price")
    return (
        F.when(F.col("customer_id").isNull() | (F.trim(F.col("customer_id")) == ""),
               F.lit("no_customer"))
        .when(F.col("invoice_no").isNull() | F.col("invoice_no").startswith(cancellation_prefix),
              F.lit("cancelled"))
        .when(q.isNull() | (q <= 0), F.lit("quantity_not_positive"))
        .when(p.isNull() | (p <= 0), F.lit("price_not_positive"))
        .when(q >= max_quantity, F.lit("quantity_too_large"))
    )


def valid_line(cancellation_prefix: str = CANCELLATION_PREFIX,
               max_quantity: int = MAX_QUANTITY) -> Column:
    """True for typed lines that pass every cleaning rule.

    Written as a plain conjunction (equivalent to :func:`removal_reason` being
    NULL) so that Catalyst sees the NOT NULL constraints: the plain NOT NULL
    parts reach the Parquet scan as pushed filters, and joins on the customer
    need no inferred extra filter, which keeps repeated sub-plans identical
    so their shuffles are computed once and reused.
    """
    q, p = F.col("quantity"), F.col("unit_price")
    return (
        F.col("customer_id").isNotNull() & (F.trim(F.col("customer_id")) != "")
        & F.col("invoice_no").isNotNull() & ~F.col("invoice_no").startswith(cancellation_prefix)
        & q.isNotNull() & (q > 0) & (q < max_quantity)
        & p.isNotNull() & (p > 0)
    )


def clean_transactions(raw: DataFrame, cancellation_prefix: str = CANCELLATION_PREFIX,
                       max_quantity: int = MAX_QUANTITY) -> DataFrame:
    """Typed, valid, distinct lines: the fact table every report reads.

    Keeps lines with a customer, an invoice number without the cancellation
    prefix (case-sensitive), ``0 < quantity < max_quantity`` and a positive
    price.  Lines with unparseable dates stay.  Lines equal in all nine typed
    columns collapse to one, so ``6`` and ``6.0`` merge.
    """
    valid = _typed_values(raw).where(valid_line(cancellation_prefix, max_quantity))
    # The line total is a function of quantity and price, so lines equal in
    # the other eight typed columns are equal in all nine; the product is
    # computed after de-duplication, on the surviving lines only.
    return _with_total(valid.dropDuplicates())


def sold_and_cancelled(raw: DataFrame, cancellation_prefix: str = CANCELLATION_PREFIX,
                       max_quantity: int = MAX_QUANTITY) -> DataFrame:
    """The clean lines together with the cancelled ones, told apart by ``cancelled``.

    A cancelled line has a customer, an invoice number with the cancellation
    prefix, a negative quantity above ``-max_quantity`` and a positive price.
    Lines equal in all nine typed columns collapse to one.
    """
    q, customer = F.col("quantity"), F.col("customer_id")
    cancelled = (customer.isNotNull() & (F.trim(customer) != "")
                 & F.col("invoice_no").startswith(cancellation_prefix)
                 & (q < 0) & (q > -max_quantity) & (F.col("unit_price") > 0))
    kept = _typed_values(raw).where(valid_line(cancellation_prefix, max_quantity) | cancelled)
    return (_with_total(kept.dropDuplicates())
            .withColumn("cancelled", F.col("invoice_no").startswith(cancellation_prefix)))


def failed_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that break a cleaning rule, as delivered, with the first rule broken as ``reason``."""
    typed = [parse_amount(F.col("quantity"), QUANTITY_TYPE), parse_amount(F.col("unit_price"), PRICE_TYPE)]
    judged = raw.select(F.struct(*RAW_COLUMNS).alias("line"), "invoice_no", "customer_id",
                        typed[0].alias("quantity"), typed[1].alias("unit_price"))
    return judged.select("line.*", removal_reason().alias("reason")).where("reason IS NOT NULL")


NO_CLEAN_LINES = "no invoice line survives cleaning"


def require_rows(df: DataFrame, message: str = NO_CLEAN_LINES) -> DataFrame:
    """Fail fast when ``df`` is empty; otherwise return it unchanged (runs a job)."""
    if df.isEmpty():
        raise NoCleanLinesError(message)
    return df


def fail_if_empty(df: DataFrame, message: str = NO_CLEAN_LINES) -> DataFrame:
    """``df`` unchanged, but its plan raises ``message`` when it has no rows.

    The check is a count over the same (reused) shuffle output, so it costs
    no second pass over the input and no separate job.
    """
    guard = df.agg(F.count(F.lit(1)).alias("_n")).where(
        F.when(F.col("_n") == 0, F.raise_error(F.lit(message))).otherwise(F.lit(False)))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    return df.unionByName(guard.select(*nulls))


def as_report_types(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, keeping names and order."""
    cols = [
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _line_copies(raw: DataFrame) -> DataFrame:
    """Distinct valid lines with their ``copies``; removed rows share one group per ``reason``.

    Removed rows have no other key, so the map-side partial aggregate folds them away.
    """
    typed = _typed_values(raw).withColumn("reason", removal_reason())
    # The line total follows from quantity and price, so eight columns key a line.
    keys = [c for c in LINE_COLUMNS if c != "total_price"]
    keyed = typed.select("reason", *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in keys])
    return keyed.groupBy("reason", *keys).agg(F.count(F.lit(1)).alias("copies"))


def stage_counts(raw: DataFrame) -> DataFrame:
    """One row, from one pass: raw rows, clean rows, their customers, and customers with spend above 0."""
    spend = F.sum(F.col("quantity") * F.col("unit_price"))
    customers = _line_copies(raw).groupBy("reason", "customer_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("lines"), (F.round(spend, 2) > 0).alias("spends"))
    passing = F.col("reason").isNull()
    return customers.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw"), F.coalesce(F.sum(F.when(passing, F.col("lines"))), F.lit(0)).alias("clean"),
        F.count(F.when(passing, 1)).alias("customers"), F.count(F.when(passing & F.col("spends"), 1)).alias("features"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: raw rows, clean rows, rows removed and distinct clean customers."""
    return stage_counts(raw).select(F.col("raw").alias("rows_before"), F.col("clean").alias("rows_after"),
                                    (F.col("raw") - F.col("clean")).alias("rows_removed"), "customers")


def cleaning_rule_counts(raw: DataFrame) -> DataFrame:
    """Rows per removal reason, plus ``kept`` and ``repeat`` for passing rows.

    One pass: distinct passing lines are the kept rows and their further copies the repeats.
    """
    groups = _line_copies(raw)
    per_reason = groups.groupBy("reason").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("copies").alias("copies"))
    counted = per_reason.select(
        F.explode(
            F.when(F.col("reason").isNull(), F.array(
                F.struct(F.lit("kept").alias("reason"), F.col("groups").alias("rows")),
                F.struct(F.lit("repeat").alias("reason"),
                         (F.col("copies") - F.col("groups")).alias("rows")),
            )).otherwise(F.array(F.struct(F.col("reason").alias("reason"),
                                          F.col("copies").alias("rows"))))
        ).alias("r")
    ).select("r.reason", "r.rows")
    # Every reason appears, with zero rows when nothing was removed for it.
    spark = raw.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(OUTCOMES)],
                                    "reason string, ordinal int")
    return (F.broadcast(reasons).join(counted, "reason", "left")
            .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "ordinal")
            .orderBy("ordinal").drop("ordinal"))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Typed values of valid lines that occur two or more times, with their copies."""
    typed = _typed_values(raw).where(valid_line())
    keys = [c for c in LINE_COLUMNS if c != "total_price"]
    groups = (typed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return _with_total(groups).select(*LINE_COLUMNS, "copies")


def parse_invoice_dates(raw: DataFrame) -> DataFrame:
    """How each distinct non-NULL date text parses and which format matched.

    Texts are counted first, so each distinct text is parsed once.
    """
    counts = (raw.where(F.col("invoice_date").isNotNull())
              .groupBy("invoice_date").agg(F.count(F.lit(1)).alias("lines")))
    text = F.col("invoice_date")
    return counts.select(
        "invoice_date",
        parse_invoice_time(text).alias("parsed"),
        matched_date_format(text).alias("format"),
        "lines",
    )


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and the row count."""
    fields = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                       F.lit(f.dataType.simpleString()).alias("data_type"))
              for i, f in enumerate(df.schema.fields)]
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.inline(F.array(*fields)), "rows")


def stage_overview(raw: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each stage (raw, clean, features): its place, name, type and the stage's rows.

    Rows come from :func:`stage_counts`, in one pass over ``raw``; of ``stages`` only the columns are read.
    """
    fields = [F.struct(F.lit(stage).alias("stage"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                       F.lit(f.dataType.simpleString()).alias("data_type"), F.col(stage).alias("rows"))
              for stage, df in stages.items() for i, f in enumerate(df.schema.fields)]
    return stage_counts(raw).select(F.inline(F.array(*fields)))


# DuckDB SQL stating what the clean fact table holds, over a view named
# invoice_lines; the other cleaning queries build on it.  The shape guards
# keep DuckDB from reading two-digit years as four-digit ones.
DUCK_FIRST_FORMAT_SQL = """CASE WHEN regexp_full_match(invoice_date, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}')
  THEN TRY_STRPTIME(invoice_date, '%m/%d/%Y %H:%M') END"""
DUCK_SECOND_FORMAT_SQL = """CASE WHEN regexp_full_match(invoice_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  THEN TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') END"""
DUCK_ISO_FORMAT_SQL = """CASE WHEN regexp_full_match(invoice_date,
  '\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?)?')
  THEN TRY_CAST(invoice_date AS TIMESTAMP) END"""
DUCK_INVOICE_TIME_SQL = (
    f"COALESCE({DUCK_FIRST_FORMAT_SQL}, {DUCK_SECOND_FORMAT_SQL}, {DUCK_ISO_FORMAT_SQL})")

TYPED_LINES_SQL = f"""
SELECT invoice_no, stock_code, description,
       TRY_CAST(trim(quantity) AS DECIMAL(16,4)) AS quantity,
       {DUCK_INVOICE_TIME_SQL} AS invoice_date,
       TRY_CAST(trim(unit_price) AS DECIMAL(16,6)) AS unit_price,
       customer_id, country,
       TRY_CAST(trim(quantity) AS DECIMAL(16,4)) * TRY_CAST(trim(unit_price) AS DECIMAL(16,6))
         AS total_price
FROM invoice_lines
"""

VALID_LINE_SQL = """
customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
AND quantity > 0 AND quantity < 1000 AND unit_price > 0
"""

CLEAN_LINES_SQL = f"""
SELECT DISTINCT * FROM ({TYPED_LINES_SQL}) t WHERE {VALID_LINE_SQL}
"""

TYPED_LINES_REPORT_SQL = f"""
SELECT invoice_no, stock_code, description, quantity::DOUBLE AS quantity, invoice_date,
       unit_price::DOUBLE AS unit_price, customer_id, country, total_price::DOUBLE AS total_price
FROM ({TYPED_LINES_SQL}) t
"""

CLEAN_LINES_REPORT_SQL = f"""
SELECT invoice_no, stock_code, description, quantity::DOUBLE AS quantity, invoice_date,
       unit_price::DOUBLE AS unit_price, customer_id, country, total_price::DOUBLE AS total_price
FROM ({CLEAN_LINES_SQL}) c
"""

CLEANING_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS rows_before,
       count(*) AS rows_after,
       (SELECT count(*) FROM invoice_lines) - count(*) AS rows_removed,
       count(DISTINCT customer_id) AS customers
FROM ({CLEAN_LINES_SQL}) c
"""

CLEANING_RULE_COUNTS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
r AS (
  SELECT *, CASE
    WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'no_customer'
    WHEN invoice_no IS NULL OR starts_with(invoice_no, 'C') THEN 'cancelled'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive'
    WHEN unit_price IS NULL OR unit_price <= 0 THEN 'price_not_positive'
    WHEN quantity >= 1000 THEN 'quantity_too_large' END AS reason
  FROM t),
passing AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT invoice_no, stock_code,
    description, quantity, invoice_date, unit_price, customer_id, country, total_price
    FROM r WHERE reason IS NULL)) AS d FROM r WHERE reason IS NULL),
reasons(reason) AS (VALUES ('no_customer'), ('cancelled'), ('quantity_not_positive'),
    ('price_not_positive'), ('quantity_too_large'))
SELECT reasons.reason, count(r.reason)::BIGINT AS rows
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
UNION ALL SELECT 'kept', d::BIGINT FROM passing
UNION ALL SELECT 'repeat', (n - d)::BIGINT FROM passing
"""

# Every raw line that breaks a rule, with the first one broken.
FAILED_LINES_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'no_customer'
    WHEN invoice_no IS NULL OR starts_with(invoice_no, 'C') THEN 'cancelled'
    WHEN coalesce(TRY_CAST(trim(quantity) AS DECIMAL(16,4)) <= 0, true) THEN 'quantity_not_positive'
    WHEN coalesce(TRY_CAST(trim(unit_price) AS DECIMAL(16,6)) <= 0, true) THEN 'price_not_positive'
    WHEN TRY_CAST(trim(quantity) AS DECIMAL(16,4)) >= 1000 THEN 'quantity_too_large' END AS reason
  FROM invoice_lines) WHERE reason IS NOT NULL
"""

REPEATED_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, quantity::DOUBLE AS quantity, invoice_date,
       unit_price::DOUBLE AS unit_price, customer_id, country, total_price::DOUBLE AS total_price,
       count(*) AS copies
FROM ({TYPED_LINES_SQL}) t WHERE {VALID_LINE_SQL}
GROUP BY ALL HAVING count(*) >= 2
"""

PARSE_INVOICE_DATES_SQL = f"""
SELECT invoice_date, {DUCK_INVOICE_TIME_SQL} AS parsed,
       CASE WHEN {DUCK_FIRST_FORMAT_SQL} IS NOT NULL THEN 'M/d/yyyy H:mm'
            WHEN {DUCK_SECOND_FORMAT_SQL} IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
            WHEN {DUCK_ISO_FORMAT_SQL} IS NOT NULL THEN 'iso' END AS format,
       count(*) AS lines
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY invoice_date
"""

RAW_LINE_OVERVIEW_SQL = """
SELECT position::INTEGER AS position, column_name, 'string' AS data_type,
       (SELECT count(*) FROM invoice_lines) AS rows
FROM (VALUES (1, 'invoice_no'), (2, 'stock_code'), (3, 'description'), (4, 'quantity'),
             (5, 'invoice_date'), (6, 'unit_price'), (7, 'customer_id'), (8, 'country'))
     AS c(position, column_name)
"""

LOAD_RAW_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country
FROM invoice_lines
"""
