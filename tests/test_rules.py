"""Segment rule boundaries and the rules-table labelling."""

from decimal import Decimal

import pytest

from helpers import data_dir
from ledgerlens.functions.rules import segment_expression
from ledgerlens.plans import catalog as q

# recency, frequency, monetary -> expected label at the rule boundaries.
BOUNDARIES = [
    (29, 1, 500.01, "Champion"),
    (30, 1, 500.01, "New / One-Time"),
    (29, 3, 500.00, "Regular Customer"),
    (29, 9, 500.01, "Champion"),
    (29, 9, 500.00, "Loyal Customer"),
    (59, 9, 100.00, "Loyal Customer"),
    (60, 9, 100.00, "Regular Customer"),
    (59, 8, 100.00, "Regular Customer"),
    (121, 1, 200.01, "At-Risk Customer"),
    (120, 1, 200.01, "New / One-Time"),
    (121, 2, 200.00, "New / One-Time"),
    (121, 3, 200.00, "Regular Customer"),
]


def test_rule_boundaries(spark):
    df = spark.createDataFrame([(float(r), f, Decimal(f"{m:.2f}")) for r, f, m, _ in BOUNDARIES],
                               "recency double, frequency bigint, monetary decimal(30,2)")
    got = [row[0] for row in df.select(segment_expression()).collect()]
    assert got == [label for *_, label in BOUNDARIES]


def test_default_rule_table_matches_built_in_rules(spark):
    tables = data_dir("sf0.001")
    from_table = {r.CustomerID: r.segment for r in
                  q.label_segments_by_rules(spark, tables).collect()}
    built_in = {r.CustomerID: r.segment for r in q.segment_labels(spark, tables).collect()}
    assert from_table == built_in


def test_other_rule_set_and_unknown_set(spark):
    tables = data_dir("sf0.001")
    rows = q.label_segments_by_rules(spark, tables, "quarterly").collect()
    assert rows and all(r.segment is not None and r.rule_order >= 1 for r in rows)
    unknown = q.label_segments_by_rules(spark, tables, "no-such-set").collect()
    assert unknown and all(r.segment is None and r.rule_order is None for r in unknown)


@pytest.mark.parametrize("frm,to", [("2024-01-01 00:00:00", "2024-07-01 00:00:00")])
def test_transitions_count_every_customer_seen_by_the_later_date(spark, frm, to):
    tables = data_dir("sf0.001")
    pairs = q.segment_transitions(spark, tables, frm, to).collect()
    later = q.rfm_as_of(spark, tables, to).count()
    assert sum(r.customers for r in pairs if r.to_segment is not None) == later
