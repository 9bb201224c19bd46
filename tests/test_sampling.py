"""Repeatable sampling and top-n listings."""

from helpers import data_dir
from ledgerlens.plans import catalog as q


def test_sample_size_and_repeatability(spark):
    tables = data_dir("sf0.001")
    members = q.segment_members(spark, tables)
    m = members.count()
    a = q.sample_customers(spark, tables, None, 40, 42)
    b = q.sample_customers(spark, tables, None, 40, 42)
    ids_a = sorted(r.CustomerID for r in a.collect())
    assert len(ids_a) == len(set(ids_a)) == min(40, m)
    assert ids_a == sorted(r.CustomerID for r in b.collect())
    other = sorted(r.CustomerID for r in q.sample_customers(spark, tables, None, 40, 7).collect())
    assert other != ids_a
    everyone = q.sample_customers(spark, tables, None, 10 * m, 42).count()
    assert everyone == m


def test_sample_of_one_segment(spark):
    tables = data_dir("sf0.001")
    rows = q.sample_customers(spark, tables, "Champion", 5, 1).collect()
    assert rows and all(r.segment == "Champion" for r in rows)
    assert q.sample_customers(spark, tables, "champion", 5, 1).count() == 0


def test_listing_is_ordered_by_spend(spark):
    tables = data_dir("sf0.001")
    rows = q.customer_listing(spark, tables, None, 20).collect()
    spend = [r.monetary for r in rows]
    assert spend == sorted(spend, reverse=True) and len(rows) == 20
