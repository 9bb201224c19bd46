"""Customer numbers written in several ways."""

import pytest

from helpers import assert_same, data_dir, duck
from ledgerlens.operators.cleaning import CLEAN_LINES_SQL
from ledgerlens.operators.segments import SEGMENT_LABELS_SQL
from ledgerlens.plans import catalog as q

NUMBER = "regexp_replace(trim(customer_id, ' '), '\\.0$', '')"
# Segments of merged customers: the same statement over clean lines that carry the bare number.
MERGED_LINES_SQL = f"SELECT * REPLACE ({NUMBER} AS customer_id) FROM ({CLEAN_LINES_SQL})"
MERGED_CUSTOMER_NUMBERS_SQL = f"""
WITH w AS (SELECT customer_id, {NUMBER} AS number, count(*) AS lines FROM ({CLEAN_LINES_SQL}) GROUP BY ALL),
several AS (SELECT number FROM w GROUP BY number HAVING count(*) > 1)
SELECT w.customer_id, w.number, w.lines, own.segment, m.recency, m.frequency, m.monetary, m.segment
FROM w JOIN several USING (number) LEFT JOIN ({SEGMENT_LABELS_SQL}) own ON own.CustomerID = w.customer_id
LEFT JOIN ({SEGMENT_LABELS_SQL.replace(CLEAN_LINES_SQL, MERGED_LINES_SQL)}) m ON m.CustomerID = w.number
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_numbers(spark, scale):
    tables = data_dir(scale)
    got = q.merged_customer_numbers(spark, tables)
    assert got.count() > 0
    assert_same(got, duck(tables), MERGED_CUSTOMER_NUMBERS_SQL)
