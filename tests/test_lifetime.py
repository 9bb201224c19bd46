"""Lifetime value: what came against SQL, and smaller errors than repeating the last period."""

import datetime as dt

from helpers import assert_same, data_dir, duck
from ledgerlens.operators import lifetime
from ledgerlens.operators.churn import _with_features
from ledgerlens.operators.cleaning import CLEAN_LINES_SQL
from ledgerlens.operators.features import REFERENCE_DATE_SQL
from ledgerlens.operators.lifetime import _estimated
from ledgerlens.plans import catalog as q

# Customers at the present and 180 days before, what they bought in the 180 days after, and before.
PERIODS_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}), r AS (SELECT reference_date AS now FROM ({REFERENCE_DATE_SQL})),
s AS (SELECT now - INTERVAL 180 DAY * n AS moment, n FROM r, (VALUES (0), (1)) AS v(n)),
d AS (SELECT *, invoice_date < moment AS past, invoice_date >= moment AND invoice_date < moment + INTERVAL 180 DAY AS next,
             invoice_date < moment AND invoice_date >= moment - INTERVAL 180 DAY AS recent FROM c, s)
SELECT customer_id AS CustomerID, moment::DATE AS as_of_date, count(DISTINCT invoice_no) FILTER (past) AS frequency,
       round(sum(total_price) FILTER (past), 2)::DOUBLE AS monetary,
       CASE WHEN n = 1 THEN count(DISTINCT invoice_no) FILTER (next) END AS actual_invoices,
       CASE WHEN n = 1 THEN coalesce(round(sum(total_price) FILTER (next), 2), 0)::DOUBLE END AS actual_GBP,
       count(DISTINCT invoice_no) FILTER (recent) AS before_invoices, coalesce(sum(total_price) FILTER (recent), 0)::DOUBLE AS before_GBP
FROM d GROUP BY customer_id, moment, n HAVING round(sum(total_price) FILTER (past), 2) > 0
"""


def test_customers_and_outcomes(spark):
    for scale in ("sf0.001", "odd"):
        tables = data_dir(scale)
        got = q.customer_lifetime_value(spark, tables).drop("p_active", "expected_invoices", "expected_GBP")
        assert_same(got, duck(tables), f"SELECT * EXCLUDE (before_invoices, before_GBP) FROM ({PERIODS_SQL})")


def test_errors_are_smaller_than_repeating_the_last_period(spark):
    tables = data_dir("sf0.01")
    rows = q.customer_lifetime_value(spark, tables).collect()
    assert all(0 <= r.p_active <= 1 and r.expected_invoices >= 0 and r.expected_GBP >= 0 for r in rows)
    test = {r.CustomerID: r for r in rows if r.actual_invoices is not None}
    before = duck(tables).sql(f"SELECT CustomerID, before_invoices, before_GBP FROM ({PERIODS_SQL}) WHERE actual_GBP IS NOT NULL").fetchall()
    assert len(test) == len(before) > 500
    assert sum(abs(r.expected_invoices - r.actual_invoices) for r in test.values()) < sum(
        abs(n - test[c].actual_invoices) for c, n, _ in before)
    assert sum(abs(r.expected_GBP - r.actual_GBP) for r in test.values()) < sum(abs(v - test[c].actual_GBP) for c, _, v in before)


def test_a_short_history_repeats_itself(spark):
    # Two made-up customers who bought in the same week, one of them twice.
    lines = [("1", "x", dt.datetime(2024, 5, 1, 9), 10.0), ("2", "y", dt.datetime(2024, 5, 4, 9), 5.0), ("3", "y", dt.datetime(2024, 5, 5, 9), 7.0)]
    frame = spark.createDataFrame(lines, "invoice_no string, customer_id string, invoice_date timestamp, price double")
    got = lifetime.customer_lifetime_value(frame.withColumn("total_price", frame.price.cast("decimal(20,2)"))).collect()
    assert sorted((r.CustomerID, r.p_active, r.expected_invoices, r.expected_GBP, r.actual_GBP) for r in got) == [
        ("x", 0.5, 1.0, 10.0, None), ("y", 0.5, 2.0, 12.0, None)]


def test_an_account_with_most_invoices_leaves_the_model_usable(spark):
    # Customers made up for the test: 300 who buy now and then, and an account with a million invoices.
    rows = [(f"{i}", float(i % 90), 400.0 + i, 2 + i % 9, 50.0 * (1 + i % 7), i % 4, i % 3 == 0, i % 3 * (1 + i % 2)) for i in range(300)]
    rows.append(("big", 0.0, 800.0, 2_500_000, 9e9, 1_000_000, False, 1_100_000))
    known = _with_features(spark.createDataFrame(rows, (
        "CustomerID string, recency double, tenure double, frequency bigint, monetary double, recent bigint, "
        "churned boolean, later_invoices bigint")))
    got = {r.CustomerID: r.expected_invoices for r in _estimated(known, known).collect()}
    assert abs(got.pop("big") - 1_100_000) < 11_000
    assert max(got.values()) < 20
