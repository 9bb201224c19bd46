"""Churn risk: snapshots and outcomes against SQL, and better estimates than a constant."""

import datetime as dt

from helpers import assert_same, data_dir, duck, spark_rows
from ledgerlens.operators import churn
from ledgerlens.operators.cleaning import CLEAN_LINES_SQL
from ledgerlens.operators.features import REFERENCE_DATE_SQL
from ledgerlens.plans import catalog as q

# Customers as they stood at the present and one horizon of 120 days before, and whether they came back.
SNAPSHOTS_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}), r AS (SELECT reference_date AS now FROM ({REFERENCE_DATE_SQL})),
s AS (SELECT now - INTERVAL 120 DAY * n AS moment, n FROM r, (VALUES (0), (1)) AS v(n))
SELECT customer_id AS CustomerID, moment::DATE AS as_of_date,
       date_diff('day', max(invoice_date) FILTER (invoice_date < moment)::DATE, moment::DATE)::DOUBLE AS recency,
       count(DISTINCT invoice_no) FILTER (invoice_date < moment) AS frequency,
       round(sum(total_price) FILTER (invoice_date < moment), 2)::DOUBLE AS monetary,
       CASE WHEN n = 1 THEN count(*) FILTER (invoice_date >= moment AND invoice_date < moment + INTERVAL 120 DAY) = 0 END AS churned
FROM c, s GROUP BY customer_id, moment, n HAVING round(sum(total_price) FILTER (invoice_date < moment), 2) > 0
"""


def test_snapshots_and_outcomes(spark):
    for scale in ("sf0.001", "odd"):
        tables = data_dir(scale)
        assert_same(q.churn_risk_scores(spark, tables).drop("churn_risk"), duck(tables), SNAPSHOTS_SQL)


def test_estimates_beat_the_training_rate(spark):
    tables = data_dir("sf0.01")
    rows = q.churn_risk_scores(spark, tables).collect()
    assert all(0 <= r.churn_risk <= 1 for r in rows)
    test = [r for r in rows if r.churned is not None]
    clean = q.clean(spark, tables)
    start = dt.datetime.combine(test[0].as_of_date, dt.time()) - dt.timedelta(days=120)
    before = {r[0] for r in spark_rows(clean.where(f"invoice_date < '{start}'").select("customer_id"))}
    after = {r[0] for r in spark_rows(clean.where(f"invoice_date >= '{start}' AND invoice_date < '{test[0].as_of_date}'").select("customer_id"))}
    rate = len(before - after) / len(before)
    assert len(test) > 500 and len(before) > 500
    assert sum((r.churn_risk - r.churned) ** 2 for r in test) < 0.8 * sum((rate - r.churned) ** 2 for r in test)


def test_without_training_customers_the_risk_is_even(spark):
    # Two made-up customers who bought in the same week.
    lines = [("1", "x", dt.datetime(2024, 5, 1, 9), 10.0), ("2", "y", dt.datetime(2024, 5, 4, 9), 5.0)]
    frame = spark.createDataFrame(lines, "invoice_no string, customer_id string, invoice_date timestamp, price double")
    got = churn.churn_risk(frame.withColumn("total_price", frame.price.cast("decimal(20,2)"))).collect()
    assert sorted((r.CustomerID, r.churned, r.churn_risk) for r in got) == [("x", None, 0.5), ("y", None, 0.5)]
