"""Weighted principal component analysis. Only the means and the covariance matrix are collected."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame

from tallyhouse.functions.columns import column, quoted


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components by descending variance, each of unit length with its largest loading positive."""

    features: list[str]
    means: list[float]
    loadings: list[list[float]]
    variance_shares: list[float | None]

    def scores(self) -> dict[str, Column]:
        """Return columns ``pca0``, ``pca1``, ...: the centred, unscaled features projected onto each component."""
        centred = [
            column(name) - mean
            for name, mean in zip(self.features, self.means, strict=True)
        ]
        return {
            f"pca{index}": reduce(
                add,
                (
                    value * loading
                    for value, loading in zip(centred, component, strict=True)
                ),
            )
            for index, component in enumerate(self.loadings)
        }


def fit_pca(
    points: DataFrame, features: Sequence[str], weight_col: str, num_components: int = 2
) -> PrincipalComponents:
    """Fit PCA to ``points``, which must not contain nulls, using ``weight_col`` as a frequency weight.

    If the total variance is zero, the components are arbitrary and their variance shares are ``None``.
    """
    num_features = len(features)
    if not 0 < num_components <= num_features:
        raise ValueError(
            f"cannot fit {num_components} components to {num_features} features"
        )

    means = _weighted_means(points, [quoted(name) for name in features], weight_col)
    centred = [
        f"({quoted(name)} - {mean!r}d)"
        for name, mean in zip(features, means, strict=True)
    ]
    products = [
        f"{left} * {right}" for left, right in combinations_with_replacement(centred, 2)
    ]
    covariance = np.zeros((num_features, num_features))
    covariance[np.triu_indices(num_features)] = _weighted_means(
        points, products, weight_col
    )

    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    variances, components = (
        variances[::-1][:num_components].clip(0),
        eigenvectors.T[::-1][:num_components],
    )
    # Round so that the first loading determines the sign when magnitudes differ only by floating-point error.
    signs = [
        np.sign(component[np.abs(component).round(12).argmax()])
        for component in components
    ]
    total_variance = covariance.trace()
    return PrincipalComponents(
        features=list(features),
        means=means,
        loadings=[
            (sign * component).tolist()
            for sign, component in zip(signs, components, strict=True)
        ],
        variance_shares=[
            float(variance / total_variance) if total_variance > 0 else None
            for variance in variances
        ],
    )


def _weighted_means(
    points: DataFrame, exprs: Sequence[str], weight_col: str
) -> list[float]:
    """Return the weighted mean of each SQL expression, or 0 if there are no points."""
    sum_exprs = [
        f"sum(double({expr}) * {quoted(weight_col)})" for expr in ("1", *exprs)
    ]
    total_weight, *weighted_sums = points.selectExpr(*sum_exprs).first()
    return [
        weighted_sum / total_weight if total_weight else 0.0
        for weighted_sum in weighted_sums
    ]
