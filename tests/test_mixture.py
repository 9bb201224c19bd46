"""Soft segments: probabilities, and a fit better than one normal distribution."""

import numpy as np

from helpers import data_dir
from ledgerlens.operators.mixture import soft_segments
from ledgerlens.plans import catalog as q


def mean_log_density(points, shares):
    """Of the mixture that the probabilities yield as weights, by each density's formula."""
    density = np.zeros(len(points))
    for weight in shares.T:
        if weight.sum() > 0:
            mean = np.average(points, axis=0, weights=weight)
            spread = np.cov(points.T, aweights=weight, ddof=0) + 1e-6 * np.eye(points.shape[1])
            away = points - mean
            distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(spread), away)
            density += weight.mean() * np.exp(-distance / 2) / np.sqrt(np.linalg.det(2 * np.pi * spread))
    return np.log(density).mean()


def test_mixture_fits_better_than_one_distribution(spark):
    tables = data_dir("sf0.01")
    vectors = {r.CustomerID: r.features for r in q.standardized_features(spark, tables).collect()}
    rows = q.soft_segments(spark, tables).collect()
    assert sorted(r.CustomerID for r in rows) == sorted(vectors)
    points, shares = np.array([vectors[r.CustomerID] for r in rows]), np.array([r.probabilities for r in rows])
    assert shares.shape[1] == 4 and (shares >= 0).all() and np.allclose(shares.sum(axis=1), 1, atol=1e-9)
    assert all(r.component == int(np.argmax(r.probabilities)) for r in rows)
    assert mean_log_density(points, shares) > mean_log_density(points, np.ones((len(points), 1))) + 1


def test_few_distinct_vectors(spark):
    rows = [(str(i), [float(i % 2)] * 7) for i in range(9)]
    got = {r.CustomerID: r for r in soft_segments(spark.createDataFrame(rows, "CustomerID string, features array<double>")).collect()}
    assert len(got) == 9 and got["0"].probabilities == got["2"].probabilities
    assert got["0"].component == got["8"].component != got["1"].component
    assert soft_segments(spark.createDataFrame([], "CustomerID string, features array<double>")).count() == 0
