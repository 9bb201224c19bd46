"""Hand-built invoice lines covering every cleaning rule, date format and boundary.

The CSV rows below are made up for the tests.
"""

import datetime as dt
import os

import pytest

from ledgerlens.operators import baskets as bk
from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import features as ft
from ledgerlens.operators import segments as sg
from ledgerlens.sources import read_invoice_lines

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
LINES = [
    '1001,A1,"7"" FRAME, RED",6,12/1/2010 8:26,2.50,1,France',
    '1001,A1,"7"" FRAME, RED",6.0,2010-12-01 08:26:00,2.5,1,France',
    "1001,B2,CAFÉ MUG,2,12/1/2010 8:26,10.00,1,France",
    "1002,B2,CAFÉ MUG,50,2011-12-09T12:50:00,10.00,1,Belgium",
    "C1003,B2,CAFÉ MUG,1,12/20/2011 13:00,10.00,1,France",
    ",B2,CAFÉ MUG,1,12/1/2011 9:00,10.00,1,France",
    "1004,B2,CAFÉ MUG,1,12/1/2011 9:00,10.00,,France",
    '1005,B2,CAFÉ MUG,1,12/1/2011 9:00,10.00," ",France',
    "1006,B2,CAFÉ MUG,0,12/1/2011 9:00,10.00,2,Spain",
    "1007,B2,CAFÉ MUG,-3,12/1/2011 9:00,10.00,2,Spain",
    "1008,B2,CAFÉ MUG,1,12/1/2011 9:00,0,2,Spain",
    "1009,B2,CAFÉ MUG,1000,12/1/2011 9:00,10.00,2,Spain",
    "1010,B2,CAFÉ MUG,n/a,12/1/2011 9:00,10.00,2,Spain",
    "1011,A1,FRAME RED,999,6/1/2011 9:00,1.00,2,Spain",
    "1012,B2,CAFÉ MUG,1,not a date,10.00,3,Spain",
    "1013,P0,PADS,1,12/8/2011 23:59,0.001,4,Spain",
    "c1014,B2,CAFÉ MUG,3,2011-11-30,10.00,5,Spain",
]


def _write(folder, lines):
    path = os.path.join(folder, "lines.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    return path


@pytest.fixture
def raw(spark, scratch):
    return read_invoice_lines(spark, _write(scratch, LINES))


def test_csv_export_keeps_quoted_commas_and_latin1(raw):
    rows = raw.collect()
    assert len(rows) == 17
    assert rows[0]["description"] == '7" FRAME, RED'
    assert rows[2]["description"] == "CAFÉ MUG"
    assert rows[5]["invoice_no"] is None
    assert rows[7]["customer_id"] == " "


def test_cleaning_keeps_seven_lines_of_five_customers(raw):
    audit = cl.cleaning_audit(raw).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed, audit.customers) == (17, 7, 10, 5)


def test_rule_counts_attribute_every_row(raw):
    counts = dict(cl.cleaning_rule_counts(raw).collect())
    assert counts == {"no_customer": 2, "cancelled": 2, "quantity_not_positive": 3,
                      "price_not_positive": 1, "quantity_too_large": 1, "kept": 7, "repeat": 1}


def test_reference_date_is_latest_plus_one_day(raw):
    row = ft.reference_date(cl.clean_transactions(raw)).first()
    assert row.reference_date == dt.datetime(2011, 12, 10, 12, 50)


def test_customer_features(raw):
    rows = {r.CustomerID: r for r in ft.customer_features(cl.clean_transactions(raw)).collect()}
    assert set(rows) == {"1", "2", "3", "5"}
    one = rows["1"]
    assert (one.recency, one.frequency, one.monetary, one.avg_basket_value, one.avg_quantity,
            one.avg_unit_price, one.product_variety, one.purchase_spread_days) == (
        1.0, 2, 535.0, 267.5, 19.33, 7.5, 2, 373)
    assert one.country in ("France", "Belgium")
    assert (rows["2"].recency, rows["2"].monetary, rows["2"].purchase_spread_days) == (192.0, 999.0, 0)
    assert rows["3"].recency is None and rows["3"].monetary == 10.0
    assert (rows["5"].recency, rows["5"].monetary) == (10.0, 30.0)


def test_segments_skip_undated_customers(raw):
    labels = dict((r.CustomerID, r.segment) for r in
                  sg.segment_labels(ft.customer_table(cl.clean_transactions(raw))).collect())
    assert labels == {"1": "Champion", "2": "At-Risk Customer", "5": "New / One-Time"}


def test_fail_if_empty_raises_when_run(spark, scratch):
    raw = read_invoice_lines(spark, _write(scratch, [LINES[4]]))
    guarded = cl.fail_if_empty(cl.clean_transactions(raw))
    with pytest.raises(Exception, match="no invoice line survives cleaning"):
        guarded.collect()


def test_reference_date_fails_without_valid_dates(spark, scratch):
    raw = read_invoice_lines(spark, _write(scratch, [LINES[14]]))
    with pytest.raises(Exception, match="no clean invoice line has a valid date"):
        ft.reference_date(cl.clean_transactions(raw)).collect()


def test_basket_sizes(raw):
    totals = bk.invoice_totals(cl.clean_transactions(raw))
    labels = sg.segment_labels(ft.rfm_table(totals, exact=True))
    rows = {tuple(r) for r in bk.basket_size_distribution(totals, labels).collect()}
    assert rows == {
        ("2010-12", "Champion", 1, 2.0, 2.0, 2.0, 35.0, 35.0, 35.0),
        ("2011-12", "Champion", 1, 1.0, 1.0, 1.0, 500.0, 500.0, 500.0),
        ("2011-06", "At-Risk Customer", 1, 1.0, 1.0, 1.0, 999.0, 999.0, 999.0),
        ("2011-11", "New / One-Time", 1, 1.0, 1.0, 1.0, 30.0, 30.0, 30.0)}


def test_customer_aggregates_fold_by_hash(spark):
    """An object aggregate would sort all lines once a task sees more than a few customers."""
    # Lines made up for the test; both countries have two lines, so the smaller text wins.
    rows = [("1", "A", "France"), ("1", "B", "Belgium"), ("2", "A", "Belgium"), ("3", "C", "France"), ("3", "D", None),
            ("3", "E", None), ("3", "F", None)]
    raw = spark.createDataFrame([(i, c, "x", "1", "2011-12-01", "2.00", "7", land) for i, c, land in rows],
                                ", ".join(f"{c} string" for c in cl.RAW_COLUMNS))
    table = ft.customer_aggregates(cl.clean_transactions(raw))
    row = table.first()
    assert (row.frequency, row.product_variety, row.lines, row.spend, row.country) == (3, 6, 7, 14, "Belgium")
    assert "ObjectHashAggregate" not in table._jdf.queryExecution().executedPlan().toString()
