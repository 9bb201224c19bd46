"""Literal results for amounts, times, cancellations and the standard SQL questions.

All lines here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import cleaning as cl
from ledgerlens.plans import insights
from ledgerlens.sources.invoice_lines import RAW_SCHEMA


def lines(spark, *rows):
    """Lines of (invoice, quantity, time, price), all of one customer and product."""
    return spark.createDataFrame([(i, "A", "MUG", q, t, p, "7", "France") for i, q, t, p in rows], RAW_SCHEMA)


def test_amounts_are_neither_rounded_nor_lost(spark):
    day = "2024-01-01"
    raw = lines(spark, ("1", "999.9996", day, "1"), ("2", "0.0004", day, "1"), ("3", "1234567890", day, "1"),
                ("4", "1", day, "0.00004"), ("5", "1", day, "123456789"), ("6", "1", day, "0.12345"))
    clean = {r.invoice_no: r.total_price for r in cl.clean_transactions(raw).collect()}
    assert clean == {"1": Decimal("999.9996"), "2": Decimal("0.0004"), "4": Decimal("0.00004"),
                     "5": Decimal("123456789"), "6": Decimal("0.12345")}
    typed = cl.type_lines(raw).withColumn("reason", cl.removal_reason())
    assert {r.invoice_no: r.reason for r in typed.collect() if r.reason} == {"3": "quantity_too_large"}


def test_times_with_a_zone_are_utc(spark):
    texts = ["2024-05-01T10:00:00Z", "2024-05-01T10:00:00+01:00", "2024-05-01 10:00:00", "2024-05-01"]
    raw = lines(spark, *((str(i), "1", t, "1") for i, t in enumerate(texts)))
    seconds = "CAST(unix_timestamp(invoice_date) AS BIGINT) AS s"
    got = {r.invoice_no: r.s for r in cl.type_lines(raw).selectExpr("invoice_no", seconds).collect()}
    start = int(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == {"0": start + 36000, "1": start + 32400, "2": start + 36000, "3": start}


def test_repeat_purchases(spark):
    bought = cl.clean_transactions(lines(spark, ("1", "1", "2024-01-05", "2"), ("2", "1", "2024-03-05", "3")))
    customers = spark.createDataFrame([("7", "Regular"), ("8", "Regular"), ("9", "Champion")],
                                      "CustomerID string, segment string")
    got = insights.sql_insights(spark, customers, bought).collect()
    assert sorted(map(tuple, got)) == [("Champion", 1, 0, 0.0), ("Regular", 2, 1, 3.0)]
