"""The stored clean table and the lines set aside."""

import os
from collections import Counter

import pytest

from helpers import assert_same, data_dir, duck, spark_rows
from ledgerlens.operators import cleaning as cl
from ledgerlens.plans import catalog as q
from ledgerlens.sources import clean_store
from ledgerlens.sources.invoice_lines import RAW_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_holds_clean_and_failed_lines_after_each_run(spark, scratch, scale):
    tables = data_dir(scale)
    for _ in range(2):
        failed = q.store_clean_table(spark, tables, scratch)
        assert_same(failed, duck(tables), cl.FAILED_LINES_SQL)
        assert_same(cl.as_report_types(clean_store.stored_clean_lines(spark, scratch)), duck(tables), cl.CLEAN_LINES_REPORT_SQL)
    removed = {r.reason: r.rows for r in q.cleaning_rule_counts(spark, tables).collect()}
    assert Counter(r.reason for r in failed.collect()) == {k: n for k, n in removed.items() if n and k in cl.REMOVAL_REASONS}


def test_nothing_changes_when_no_line_survives(spark, scratch):
    # A made-up export: one good line first, then one without a customer.
    good = ("1", "10001", "MUG", "2", "1/2/2024 9:00", "1.50", "12345", "Norvania")
    clean_store.store_clean_table(spark.createDataFrame([good], RAW_SCHEMA), scratch)
    with pytest.raises(cl.NoCleanLinesError):
        clean_store.store_clean_table(spark.createDataFrame([good[:6] + (None, "")], RAW_SCHEMA), scratch)
    assert clean_store.stored_clean_lines(spark, scratch).count() == 1
    assert spark_rows(clean_store.stored_failed_lines(spark, scratch)) == []
    assert sorted(os.listdir(scratch)) == ["clean_lines", "failed_lines"]
