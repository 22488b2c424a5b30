"""NumPy reference implementations of the models, used to validate the Spark jobs."""

import numpy as np


def principal_axes(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two principal components, computed by SVD, and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes[:2]])
    return (
        axes[:2] * signs[:, None],
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def project(features: np.ndarray, train_features: np.ndarray) -> np.ndarray:
    return (features - train_features.mean(axis=0)) @ principal_axes(train_features)[
        0
    ].T


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_clustering_cost(points: np.ndarray, k: int = 4, restarts: int = 150) -> float:
    """Return the lowest k-means cost across ``restarts`` randomly initialised runs."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points.round(9), axis=0)
    costs = []
    for _ in range(restarts):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(clustering_cost(points, labels))
    return min(costs)
