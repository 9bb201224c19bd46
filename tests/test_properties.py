"""Properties: exact half-up ratios, partitioning invariance, deterministic spreading."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from helpers import data_dir, normalize
from ledgerlens.functions.rounding import ratio_half_up
from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import features as ft
from ledgerlens.sources import read_invoice_lines, table_path


def _expected(num: Decimal, den: int, places: int):
    if den == 0:
        return None
    q = (num / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


def test_ratio_half_up_matches_decimal_rounding(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        den = rng.choice([0, 1, 2, 3, 4, 7, 8, 200, 1000, 99991])
        num = Decimal(rng.randint(-10 ** 9, 10 ** 9)).scaleb(-rng.randint(0, 7))
        rows.append((num, den))
    # Exact halves, the case a floating-point mean can round the wrong way.
    rows += [(Decimal("68.165"), 1), (Decimal("136.33"), 2), (Decimal("-2.5"), 1),
             (Decimal("0.005"), 1), (Decimal("1.0049999"), 1)]
    df = spark.createDataFrame(rows, "n decimal(30,8), d bigint")
    for places in (0, 1, 2, 4):
        got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), places)).collect()]
        want = [_expected(n, d, places) for n, d in rows]
        assert got == want, places


def test_customer_features_ignore_input_partitioning(spark):
    path = table_path(data_dir("sf0.001"), "invoice_lines")
    raw = read_invoice_lines(spark, path)
    a = ft.customer_features(cl.clean_transactions(raw)).collect()
    b = ft.customer_features(cl.clean_transactions(raw.repartition(7, "country"))).collect()
    assert normalize([tuple(r) for r in a]) == normalize([tuple(r) for r in b])


def test_cleaning_is_idempotent(spark):
    raw = read_invoice_lines(spark, table_path(data_dir("odd"), "invoice_lines"))
    once = cl.clean_transactions(raw)
    twice = once.where(cl.valid_line()).dropDuplicates()
    assert once.count() == twice.count()
