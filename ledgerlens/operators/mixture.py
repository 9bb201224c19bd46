"""Soft customer segments: a mixture of normal distributions over standardised features.

The mixture is fitted by expectation and maximisation.  In each round every task sums up
its customers, weighted by their probabilities, and only these sums travel: a few hundred
numbers per task, whatever the number of customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.operators.clustering import K, MAX_ROUNDS, SEED, fit_kmeans
from ledgerlens.session import checkpointed

#: Added to each variance, so that features which do not vary within a component keep a density.
LEAST_VARIANCE = 1e-6
ROUNDS, LEAST_GAIN = 60, 1e-5
SOFT_DDL = "CustomerID string, component int, probabilities array<double>"


def _points(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 0))


def log_densities(points: np.ndarray, weights: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Logarithm of each component's weighted density at each point; -inf for one without weight."""
    out = np.full((len(points), len(weights)), -np.inf)
    for k in np.flatnonzero(weights > 0):
        factor = np.linalg.cholesky(covariances[k])
        scaled = np.linalg.solve(factor, (points - means[k]).T)
        out[:, k] = (np.log(weights[k]) - np.log(np.diag(factor)).sum()
                     - 0.5 * (points.shape[1] * np.log(2 * np.pi) + (scaled ** 2).sum(axis=0)))
    return out


def memberships(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the components, and each point's log density."""
    top = logs.max(axis=1, keepdims=True)
    parts = np.exp(logs - top)
    total = parts.sum(axis=1, keepdims=True)
    return parts / total, (top + np.log(total))[:, 0]


def _sums(judge, components: int):
    """Per task and component: weight, weighted sums and products of the features, and the log density."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            points = _points(batch.column(0))
            if len(points):
                shares, density = judge(points)
                padded = np.column_stack([np.ones(len(points)), points])
                own = np.einsum("nk,ni,nj->kij", shares, padded, padded, optimize=True)
                own = np.append(own.ravel(), density.sum())
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["sums"])
    return summed


def _round(points: DataFrame, judge, components: int):
    """New weights, means and covariances from one pass, with the mean log density before them."""
    parts = [r.sums for r in points.mapInArrow(_sums(judge, components), "sums array<double>").collect()]
    total = np.sum(parts, axis=0)
    moments = total[:-1].reshape(components, -1)
    width = int(moments.shape[1] ** 0.5)
    moments = moments.reshape(components, width, width)
    size = moments[:, 0, 0]
    each = np.maximum(size, 1e-300)[:, None]
    means = moments[:, 0, 1:] / each
    covariances = moments[:, 1:, 1:] / each[:, :, None] - np.einsum("ki,kj->kij", means, means)
    # Far from zero the difference may lose its last digits; no variance may fall below the least.
    values, axes = np.linalg.eigh(covariances)
    covariances = np.einsum("kia,ka,kja->kij", axes, np.maximum(values, 0) + LEAST_VARIANCE, axes)
    return (size / size.sum(), means, covariances), total[-1] / size.sum()


def soft_segments(scaled: DataFrame, k: int = K, seed: int = SEED, rounds: int = ROUNDS) -> DataFrame:
    """Each customer's probabilities of belonging to ``k`` components, and the likeliest of these.

    ``scaled`` has CustomerID and ``features``, the standardised vector.  Components start as k-means
    clusters and have full covariances.  With fewer than ``k`` distinct vectors some stay empty, with
    probability 0.
    """
    points = checkpointed(scaled.select("CustomerID", "features"))
    if points.isEmpty():
        return scaled.sparkSession.createDataFrame([], SOFT_DDL)
    _, centers = fit_kmeans(points, k, seed, MAX_ROUNDS)
    start = np.array([r.center for r in centers.orderBy("cluster").collect()])

    def nearest(own: np.ndarray):
        distance = ((own[:, None, :] - start) ** 2).sum(axis=2)
        return np.eye(k)[distance.argmin(axis=1)], np.zeros(len(own))

    features = points.select("features")
    mixture, _ = _round(features, nearest, k)
    before = -np.inf
    for _ in range(rounds):
        known = mixture
        following, density = _round(features, lambda own: memberships(log_densities(own, *known)), k)
        if density - before < LEAST_GAIN:
            break
        mixture, before = following, density

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _points(batch.column(1))
            if len(own):
                shares, _ = memberships(log_densities(own, *mixture))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(shares.argmax(axis=1), pa.int32()), pa.array(shares.tolist(), pa.list_(pa.float64()))],
                    names=["CustomerID", "component", "probabilities"])
    return points.mapInArrow(assigned, SOFT_DDL)
