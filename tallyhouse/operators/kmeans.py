"""Weighted k-means for low-dimensional data.

A single run of k-means often converges to a poor local optimum, and restarting it on a large table
multiplies the scans. So Spark first aggregates the points into a grid of bounded size, the restarts
run on that grid on the driver, and the best result is refined by Spark aggregations over all points.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    floor,
    least,
    lit,
    struct,
    try_divide,
)

Centroids = list[list[float]]

_GRID_CELLS = 4096
_NUM_RESTARTS = 40
# Refinement stops once an iteration lowers the total squared distance by less than this fraction.
_TOLERANCE = 1e-4


def nearest_centroid(columns: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``cluster``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squared_diffs = [
            (col(name) - value) ** 2
            for name, value in zip(columns, centroid, strict=True)
        ]
        candidates.append(
            struct(
                reduce(add, squared_diffs).alias("distance"),
                lit(cluster_id).alias("cluster"),
            )
        )
    return array_min(array(*candidates))


def fit_centroids(
    points: DataFrame, columns: Sequence[str], weight_col: str, k: int, seed: int = 0
) -> Centroids:
    """Fit ``k`` centroids, sorted ascending; some are duplicates if there are fewer than ``k`` distinct points.

    ``points`` is scanned several times, so it should be checkpointed.
    """
    if k < 1:
        raise ValueError(f"cannot learn {k} centres")
    cells = _aggregate_to_grid(points, columns, weight_col)
    if len(cells) == 0:
        return [[0.0] * len(columns)] * k
    if not np.isfinite(cells).all():
        raise ValueError("cannot learn centres from points that are not finite")

    rng = np.random.default_rng(seed)
    trials = [
        _run_kmeans_trial(cells[:, :-1], cells[:, -1], k, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    _, centroids = min(trials)
    # Every iteration lowers the cost, so centroids can only repeat because of floating-point error.
    history, converged = [], False
    while not converged and centroids not in history:
        history.append(centroids)
        centroids, converged = _update_centroids(points, columns, weight_col, centroids)
    return sorted(centroids)


def _weighted_centroid(columns: Sequence[str], weight_col: str) -> Column:
    return array(
        *(F.sum(col(name) * col(weight_col)) / F.sum(weight_col) for name in columns)
    )


def _aggregate_to_grid(
    points: DataFrame, columns: Sequence[str], weight_col: str
) -> np.ndarray:
    """Return one ``[*centroid, weight]`` row per non-empty grid cell, at most `_GRID_CELLS` rows."""
    num_bins = int(_GRID_CELLS ** (1 / len(columns)))
    bin_indices = []
    for name in columns:
        low = points.agg(F.min(name)).scalar()
        high = points.agg(F.max(name)).scalar()
        bin_indices.append(
            least(
                floor(num_bins * try_divide(col(name) - low, high - low)),
                lit(num_bins - 1),
            )
        )
    cells = (
        points.withColumn("_cell", array(*bin_indices))
        .groupBy("_cell")
        .agg(
            _weighted_centroid(columns, weight_col).alias("centroid"),
            F.sum(weight_col).alias("weight"),
        )
    )
    return np.array([[*row.centroid, row.weight] for row in sorted(cells.collect())])


def _run_kmeans_trial(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run k-means once on the grid with k-means++ initialization, and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = cells[:0], weights
    for _ in range(k):
        index = (
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            if sampling_weights.any()
            else 0
        )
        centroids = np.vstack([centroids, cells[index]])
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (
        new_cost := float(weights @ squared_distances(centroids).min(axis=1))
    ) < cost:
        membership = np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        cost, centroids = new_cost, np.divide(
            membership @ cells,
            cluster_weights,
            out=centroids.copy(),
            where=cluster_weights > 0,
        )
    return cost, centroids.tolist()


def _update_centroids(
    points: DataFrame, columns: Sequence[str], weight_col: str, centroids: Centroids
) -> tuple[Centroids, bool]:
    """Run one iteration of Lloyd's algorithm, and return the new centroids and whether they converged."""
    distance = col("_nearest.distance")
    clusters = (
        points.withColumn("_nearest", nearest_centroid(columns, centroids))
        .groupBy("_nearest.cluster")
        .agg(
            _weighted_centroid(columns, weight_col).alias("mean"),
            F.sum(weight_col).alias("weight"),
            F.sum(distance * col(weight_col)).alias("cost"),
            F.max(struct(distance, array(*columns).alias("point"))).alias("farthest"),
        )
        .collect()  # one row per non-empty cluster
    )
    means = {row.cluster: row.mean for row in clusters}
    new_centroids = [
        means.get(cluster_id, centroid) for cluster_id, centroid in enumerate(centroids)
    ]

    empty_clusters = [
        cluster_id for cluster_id in range(len(centroids)) if cluster_id not in means
    ]
    farthest = max(row.farthest for row in clusters)
    if empty_clusters and not any(
        np.allclose(farthest.point, centroid, rtol=1e-12, atol=0)
        for centroid in centroids
    ):
        new_centroids[empty_clusters[0]] = farthest.point
        return new_centroids, False

    cost_reduction = sum(
        row.weight * np.square(np.subtract(row.mean, centroids[row.cluster])).sum()
        for row in clusters
    )
    return new_centroids, bool(empty_clusters) or cost_reduction <= _TOLERANCE * sum(
        row.cost for row in clusters
    )
