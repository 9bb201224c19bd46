"""Exact quantiles and box-plot figures against numpy on built data."""

import numpy as np
import pytest

from ledgerlens.operators import explore as ex


@pytest.fixture
def skewed(spark):
    rng = np.random.default_rng(11)
    rows = []
    # One hot group with a third of the rows and many repeated values, plus small groups.
    rows += [("hot", float(v)) for v in rng.integers(0, 50, size=3000)]
    rows += [("wide", float(v)) for v in rng.normal(100, 30, size=1500).round(2)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0)]
    rows += [("hot", None), ("tail", -1e9), ("tail", 7.0), ("tail", 7.0), ("tail", 1e9)]
    return spark.createDataFrame(rows, "segment string, x double")


def test_exact_quantiles_match_numpy(spark, skewed):
    got = {r.segment: (r["count"], r.q0, r.q1, r.q2)
           for r in ex.exact_quantiles(skewed, "segment", "x", buckets=8).collect()}
    data = {}
    for r in skewed.collect():
        if r.x is not None:
            data.setdefault(r.segment, []).append(r.x)
    assert set(got) == set(data)
    for seg, values in data.items():
        want = np.percentile(np.array(values), [25, 50, 75], method="linear")
        assert got[seg][0] == len(values)
        np.testing.assert_allclose(got[seg][1:], want, rtol=1e-12, atol=1e-9)


def test_box_plot_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("s", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]],
                               "segment string, monetary double")
    row = ex.metric_distribution(df, "monetary").first()
    assert (row.q1, row.median, row.q3) == (3.0, 5.0, 7.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers, row.customers) == (1.0, 8.0, 1, 9)


def test_unknown_metric_is_rejected(spark):
    df = spark.createDataFrame([("s", 1.0)], "segment string, monetary double")
    with pytest.raises(ValueError):
        ex.metric_distribution(df, "spend")
