"""Price stretches against an exhaustive search over all ways to cut a short history."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from helpers import data_dir, duck
from ledgerlens.operators.cleaning import CLEAN_LINES_SQL
from ledgerlens.operators.prices import price_change_points, steady_stretches
from ledgerlens.plans import catalog as q


def cost(values, first, penalty):
    parts = [values[a:b] for a, b in zip(first, [*first[1:], len(values)])]
    return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + penalty for p in parts)


@pytest.mark.parametrize("penalty", [0.0, 0.02, 0.1, 5.0])
def test_cuts_are_the_cheapest_of_all(penalty):
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 10):
        for _ in range(8):
            values = np.log(rng.choice([1.0, 1.1, 2.0, 2.2], size) * rng.choice([1, 1, 0.9], size))
            best = min(cost(values, (0, *cuts), penalty) for n in range(size) for cuts in combinations(range(1, size), n))
            assert math.isclose(cost(values, steady_stretches(values, penalty), penalty), best, abs_tol=1e-9)
            assert steady_stretches(values + 7, 0.1) == steady_stretches(values, 0.1)


def test_an_offer_is_no_change_but_a_new_price_is(spark):
    # A made-up product: 2.00, one day at 1.80, then 3.00; the median leaves out a single odd line.
    prices = [2.0] * 6 + [1.8] + [2.0] * 3 + [3.0] * 5
    lines = [("A", dt.datetime(2024, 1, 1 + i, 9 + k), p if k else 9.0) for i, p in enumerate(prices) for k in range(3)]
    lines += [(None, dt.datetime(2024, 1, 1), 1.0), ("A", None, 1.0)]
    got = price_change_points(spark.createDataFrame(lines, "stock_code string, invoice_date timestamp, unit_price double"))
    first, second = sorted(got.collect())
    assert (first.valid_from, first.valid_to, first.days, first.change_pct) == (dt.date(2024, 1, 1), dt.date(2024, 1, 10), 10, None)
    assert math.isclose(first.price, math.prod(prices[:10]) ** 0.1)
    assert (second.valid_from, second.days) == (dt.date(2024, 1, 11), 5)
    assert math.isclose(second.price, 3.0) and math.isclose(second.change_pct, 100 * (3.0 / first.price - 1))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stretches_cover_each_product_of_the_branch(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    con.execute("CREATE OR REPLACE VIEW invoice_lines AS SELECT * FROM '%s/branch_lines.parquet'" % tables)
    want = con.sql(f"""SELECT stock_code, min(invoice_date)::DATE, max(invoice_date)::DATE, count(DISTINCT invoice_date::DATE)
                       FROM ({CLEAN_LINES_SQL}) WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1""").fetchall()
    rows = {}
    for r in sorted(q.price_change_points(spark, tables).collect(), key=lambda r: (r.StockCode, r.valid_from)):
        rows.setdefault(r.StockCode, []).append(r)
    assert sorted(want) == [(c, own[0].valid_from, own[-1].valid_to, sum(r.days for r in own)) for c, own in sorted(rows.items())]
    assert all(a.valid_to < b.valid_from for own in rows.values() for a, b in zip(own, own[1:]))
