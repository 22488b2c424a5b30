"""Fixed-effects regression: the variance explained by categorical factors, individually and jointly.

The model is an intercept plus one effect per factor level. Spark aggregates the rows to one cell per
combination of levels and absorbs the highest-cardinality factor by demeaning (Frisch-Waugh-Lovell),
so that factor may have any number of levels. Only the cross-products of the other factors' levels
are collected to the driver to solve the least-squares problem.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    to_json,
    var_pop,
)

from tallyhouse.functions.columns import column
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.sources.scratch import checkpoint

# Maximum total levels across all factors except the largest. Its square bounds the rows collected.
MAX_LEVELS = 1000


@dataclass(frozen=True)
class _NormalEquations:
    """Per-level cross-products (X'X) and sums (X'y), and the parts absorbed by the ``largest`` factor."""

    largest: str
    factor_of_level: list[str]
    squares: float
    products: np.ndarray
    sums: np.ndarray
    absorbed_squares: float
    absorbed_products: np.ndarray
    absorbed_sums: np.ndarray

    def share(self, factors: Collection[str]) -> float:
        xtx = self.products
        xty = self.sums
        explained_ss = 0.0
        if self.largest in factors:
            xtx = xtx - self.absorbed_products
            xty = xty - self.absorbed_sums
            explained_ss = self.absorbed_squares
        indices = np.flatnonzero([factor in factors for factor in self.factor_of_level])
        scale = np.sqrt(np.diag(self.products)[indices])
        eigenvalues, eigenvectors = np.linalg.eigh(
            xtx[np.ix_(indices, indices)] / np.outer(scale, scale)
        )
        # Collinear levels produce eigenvalues that are zero up to floating-point error.
        nonzero = eigenvalues > 1e-11
        explained_ss += (
            np.square(eigenvectors[:, nonzero].T @ (xty[indices] / scale))
            / eigenvalues[nonzero]
        ).sum()
        return min(1.0, float(explained_ss / self.squares))


@dataclass(frozen=True)
class FixedEffectsFit:
    """A fitted model, with its row count (``rows``) and each factor's cardinality (``levels``)."""

    rows: int
    levels: dict[str, int]
    _equations: _NormalEquations | None

    def share(self, factors: Collection[str]) -> float | None:
        """Return the R-squared of ``factors``, or `None` if there are fewer than two distinct values."""
        return self._equations and min(
            self._equations.share(factors), self._equations.share(self.levels)
        )


def fit_fixed_effects(
    df: DataFrame, value_col: str, factors: Sequence[str]
) -> FixedEffectsFit:
    """Fit the model in one scan, skipping rows with a null ``value_col``. Null is a valid factor level."""
    agg_funcs = {
        "rows": count,
        "mean": avg,
        "variance": var_pop,
        "least": F.min,
        "greatest": F.max,
    }
    cell_stats = struct(
        *(
            agg_func(column(value_col)).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    labels = [
        struct(lit(name).alias("factor"), to_json(array(column(name))).alias("level"))
        for name in factors
    ]
    cells = (
        df.filter(column(value_col).isNotNull())
        .groupBy(*map(column, factors))
        .agg(cell_stats.alias("_cell"))
    )
    cells = checkpoint(cells.select(array(*labels).alias("labels"), "_cell.*"))

    row_count, mean, has_variance, *level_counts = cells.agg(
        sum_or_zero("rows"),
        F.sum(col("rows") * col("mean")) / F.sum("rows"),
        F.min("least") < F.max("greatest"),
        *(count_distinct(col("labels")[i]) for i in range(len(factors))),
    ).first()
    levels = dict(zip(factors, level_counts, strict=True))
    if sum(level_counts) - max(level_counts) > MAX_LEVELS:
        raise ValueError(
            f"all factors but one may have {MAX_LEVELS} levels together, but they have {levels}"
        )
    centred = cells.withColumn("deviation", col("rows") * (col("mean") - lit(mean)))
    return FixedEffectsFit(
        row_count,
        levels,
        (
            _build_normal_equations(
                centred, factors, level_counts.index(max(level_counts))
            )
            if has_variance
            else None
        ),
    )


def _build_normal_equations(
    cells: DataFrame, factors: Sequence[str], largest_index: int
) -> _NormalEquations:
    row_count = col("rows")
    deviation = col("deviation")
    group = col("labels")[largest_index]
    cells = cells.withColumns({"group": group, "labels": array_remove("labels", group)})
    group_stats = cells.groupBy("group").agg(
        F.sum(row_count).alias("size"),
        F.sum(deviation).alias("shift"),
        F.sum(row_count * col("variance") + deviation**2 / row_count).alias("squares"),
    )
    total_ss, absorbed_ss = group_stats.agg(
        F.sum("squares"), F.sum(col("shift") ** 2 / col("size"))
    ).first()

    by_level = cells.withColumn("a", explode("labels"))
    raw_terms = by_level.select("a", explode("labels").alias("b"), row_count, deviation)
    # The self-join sees at most one row per group and level, regardless of the group's size.
    level_counts = by_level.groupBy("group", "a").agg(F.sum(row_count).alias("of_a"))
    level_pairs = level_counts.join(
        level_counts.toDF("group", "b", "of_b"), "group"
    ).join(group_stats, "group")
    weight = col("of_a") / col("size")
    absorbed_terms = level_pairs.select(
        "a", "b", weight * col("of_b"), weight * col("shift")
    ).toDF("a", "b", "x", "y")
    pair_sums = (
        raw_terms.unionByName(absorbed_terms, allowMissingColumns=True)
        .groupBy("a", "b")
        .sum()
        .fillna(0)
        .collect()
    )

    label_to_index = {
        label: i for i, label in enumerate(sorted({row.a for row in pair_sums}))
    }
    matrices = np.zeros((4, len(label_to_index), len(label_to_index)))
    for a, b, *sums in pair_sums:
        matrices[:, label_to_index[a], label_to_index[b]] = sums
    return _NormalEquations(
        largest=factors[largest_index],
        factor_of_level=[label.factor for label in label_to_index],
        squares=total_ss,
        products=matrices[0],
        sums=np.diag(matrices[1]),
        absorbed_squares=absorbed_ss,
        absorbed_products=matrices[2],
        absorbed_sums=np.diag(matrices[3]),
    )
