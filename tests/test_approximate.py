"""Approximate queries stay within their stated error; stage overview types."""

from collections import Counter

from helpers import data_dir
from ledgerlens.plans import catalog as q


def _within(approx, exact):
    return abs(approx - exact) <= max(1, 0.05 * exact)


def test_approx_monthly_counts_are_close(spark):
    tables = data_dir("sf0.001")
    exact = {r.month: r for r in q.monthly_revenue(spark, tables).collect()}
    approx = {r.month: r for r in q.approx_monthly_customers(spark, tables).collect()}
    assert set(exact) == set(approx)
    for month, row in approx.items():
        assert _within(row.customers_approx, exact[month].customers)
        assert _within(row.invoices_approx, exact[month].invoices)


def test_approx_country_counts_are_close_and_revenue_exact(spark):
    tables = data_dir("odd")
    exact = {r.Country: r for r in q.country_revenue(spark, tables).collect()}
    for row in q.approx_country_customers(spark, tables).collect():
        assert row.revenue_GBP == exact[row.Country].revenue_GBP
        assert _within(row.customers_approx, exact[row.Country].customers)


def test_approx_quartiles_are_near_their_ranks(spark):
    tables = data_dir("sf0.01")
    values = {}
    for r in q.segment_labels(spark, tables).collect():
        values.setdefault(r.segment, []).append(r.monetary)
    for row in q.approx_metric_quartiles(spark, tables).collect():
        xs = sorted(values[row.segment])
        m = len(xs)
        assert row.customers == m and row.q1 <= row.median <= row.q3
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - p * m) for r in ranks) <= max(1, 0.01 * m)


def test_stage_overview_types_and_counts(spark):
    tables = data_dir("sf0.001")
    rows = q.stage_overview(spark, tables).collect()
    by_stage = Counter(r.stage for r in rows)
    assert by_stage == {"raw": 8, "clean": 9, "features": 10}
    types = {(r.stage, r.column_name): r.data_type for r in rows}
    assert types[("clean", "quantity")] == "double"
    assert types[("clean", "invoice_date")] == "timestamp"
    assert types[("features", "frequency")] == "bigint"
    assert types[("features", "purchase_spread_days")] == "int"
    counts = {r.stage: r.rows for r in rows}
    assert counts["raw"] == q.load_raw_lines(spark, tables).count()
    assert counts["clean"] == q.clean_lines(spark, tables).count()
    assert counts["features"] == q.customer_features(spark, tables).count()
