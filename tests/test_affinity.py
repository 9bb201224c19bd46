"""Cross-selling rules against a plain search through all sets of products."""

from fractions import Fraction

import pytest

from helpers import data_dir, normalize, spark_rows
from ledgerlens.operators.affinity import frequent_sets, product_rules
from ledgerlens.plans import catalog as q

LINE = "invoice_no string, stock_code string"


def expected_rules(lines, support, confidence):
    """Grows frequent sets one code at a time, counting each by looking at every basket."""
    baskets = {}
    for invoice, code in lines:
        if invoice is not None and code is not None:
            baskets.setdefault(invoice, set()).add(code)
    baskets, holding = list(baskets.values()), {}
    for i, basket in enumerate(baskets):
        for code in basket:
            holding.setdefault(frozenset([code]), set()).add(i)
    single = {s: b for s, b in holding.items() if len(b) >= support * len(baskets)}
    every, layer = dict(single), single
    while layer:
        grown = {}
        for items, held in layer.items():
            for one, others in single.items():
                if not one <= items and len(held & others) >= support * len(baskets):
                    grown[items | one] = held & others
        every |= grown
        layer = grown
    for items, held in every.items():
        for code in items if len(items) > 1 else ():
            rest = items - {code}
            if Fraction(len(held), len(every[rest])) >= confidence:
                share = len(held) / len(every[rest])
                yield (sorted(rest), code, len(held), len(held) / len(baskets), share,
                       share / (len(every[frozenset([code])]) / len(baskets)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_of_the_shop(spark, scale):
    lines = q.clean(spark, data_dir(scale)).select("invoice_no", "stock_code")
    got = product_rules(lines, 0.05, 0.5)
    want = list(expected_rules(spark_rows(lines), Fraction(5, 100), Fraction(1, 2)))
    assert want and normalize(spark_rows(got)) == normalize(want)


def test_bounds_include_equality_and_sets_have_any_size(spark):
    # Made-up baskets: 700 of them, 7 with all of five codes, which is exactly a hundredth.
    lines = [(f"{i}", code) for i in range(7) for code in "abcde"] + [(f"{i}", "a") for i in range(7, 14)]
    lines += [(f"{i}", "z") for i in range(14, 700)] + [(None, "a"), ("800", None), ("1", "a")]
    got = spark_rows(product_rules(spark.createDataFrame(lines, LINE)))
    assert normalize(got) == normalize(expected_rules(lines, Fraction(1, 100), Fraction(1, 2)))
    assert max(len(r[0]) for r in got) == 4 and (["a"], "b", 7, 0.01, 0.5, 50.0) in got


def test_no_baskets_no_rules(spark):
    assert product_rules(spark.createDataFrame([("1", None)], LINE)).count() == 0


def test_equal_baskets_count_as_often_as_they_occur(spark):
    # Made-up baskets: 40 with a, b and c, 30 with b, c and d, and 20 with a alone.
    kinds = ["abc"] * 40 + ["bcd"] * 30 + ["a"] * 20
    held = spark.createDataFrame([(f"{i}", code) for i, kind in enumerate(kinds) for code in kind], LINE)
    got = {"".join(items): baskets for items, baskets in spark_rows(frequent_sets(held, 31))}
    assert got == {"a": 60, "b": 70, "c": 70, "ab": 40, "ac": 40, "bc": 70, "abc": 40}
