"""k-means fit, fixed-centre assignment and Lloyd refinement against brute force."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import clustering as ml

WIDTH = len(ml.MODEL_FEATURES)


def _planted(spark):
    # 200 rows in four planted groups: feature j of row i is 100*(i%4) + (i*(j+3)) % 7.
    rows = [(str(i), [float(100 * (i % 4) + (i * (j + 3)) % 7) for j in range(WIDTH)])
            for i in range(200)]
    return spark.createDataFrame(rows, "CustomerID string, features array<double>")


def test_fit_recovers_planted_groups(spark):
    points = _planted(spark)
    _, centers = ml.fit_kmeans(points, k=4, seed=1, max_iter=20, partitions=4)
    assigned = {r.CustomerID: r.cluster for r in
                ml.assign_to_centers(points, centers).select("CustomerID", "cluster").collect()}
    groups = {}
    for cid, cluster in assigned.items():
        groups.setdefault(int(cid) % 4, set()).add(cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4


def test_fit_is_repeatable_whatever_the_input_partitioning(spark):
    points = _planted(spark)
    a = ml.fit_kmeans(points.repartition(3), partitions=4)[1].collect()
    b = ml.fit_kmeans(points.repartition(7), partitions=4)[1].collect()
    assert [tuple(r.center) for r in a] == [tuple(r.center) for r in b]


def test_assignment_ties_go_to_lower_cluster(spark):
    points = spark.createDataFrame([("a", [0.0] * WIDTH)], "CustomerID string, features array<double>")
    centers = spark.createDataFrame([(2, [1.0] + [0.0] * (WIDTH - 1)),
                                     (1, [-1.0] + [0.0] * (WIDTH - 1))],
                                    "cluster int, center array<double>")
    row = ml.assign_to_centers(points, centers).first()
    assert (row.cluster, row.distance) == (1, 1.0)


def _lloyd(x, c, rounds=20, tol=1e-4):
    done = 0
    for done in range(1, rounds + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        new = c.copy()
        for k in range(len(c)):
            if (near == k).any():
                new[k] = x[near == k].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if shift <= tol:
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, np.bincount(d.argmin(axis=1), minlength=len(c)), done


def test_refinement_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(m, 1.0, size=(60, WIDTH)) for m in (-4, 0, 4)])
    start = np.array([x[0], x[70], x[150], x[5] + 100.0])  # the last centre stays empty
    points = spark.createDataFrame([(str(i), [float(v) for v in row]) for i, row in enumerate(x)],
                                   "CustomerID string, features array<double>")
    centers = spark.createDataFrame([(k, [float(v) for v in c]) for k, c in enumerate(start)],
                                    "cluster int, center array<double>")
    got = ml.refine_centers(points, centers).orderBy("cluster").collect()
    want_c, want_n, want_rounds = _lloyd(x, start.copy())
    assert [r.customers for r in got] == list(want_n)
    assert all(r.rounds == want_rounds for r in got)
    np.testing.assert_allclose(np.array([r.center for r in got]), want_c, rtol=1e-9, atol=1e-9)


def test_standardized_columns_have_unit_spread(spark):
    rng = np.random.default_rng(3)
    rows = [(str(i), [float(v) for v in rng.normal(5, 2, WIDTH)]) for i in range(50)]
    rows.append(("const", [1.0] * WIDTH))
    df = spark.createDataFrame(rows, "CustomerID string, features array<double>")
    z = np.array([r.features for r in ml.standardize(df).collect()])
    np.testing.assert_allclose(z.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(z.std(axis=0, ddof=1), 1, atol=1e-9)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(str(i), [float(i)] + [3.0] * (WIDTH - 1)) for i in range(5)],
                               "CustomerID string, features array<double>")
    z = ml.standardize(df).select(F.col("features")[1].alias("c")).collect()
    assert all(r.c == 0.0 for r in z)
