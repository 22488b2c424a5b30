"""Segmentation: project features onto two principal components, then cluster the scores with k-means."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyhouse.functions.columns import column, quoted
from tallyhouse.operators.kmeans import Centroids, fit_centroids, nearest_centroid
from tallyhouse.operators.pca import PrincipalComponents, fit_pca
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.stored_table import VersionedTable

WEIGHT_COL = "_copies"


@dataclass(frozen=True)
class Segments:
    """A fitted segmentation model: principal components and k-means centroids."""

    axes: PrincipalComponents
    centres: Centroids

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 0
    ) -> "Segments":
        """Fit the model on the rows with no null ``features``, scanning ``df`` once."""
        weighted_df = count_feature_combinations(df, features)
        pca = fit_pca(weighted_df, features, WEIGHT_COL)
        scores = pca.scores()
        return cls(
            pca,
            fit_centroids(
                weighted_df.withColumns(scores), list(scores), WEIGHT_COL, k, seed
            ),
        )

    @classmethod
    def load(cls, model_table: VersionedTable) -> "Segments":
        """Load the most recently saved model."""
        fields = model_table.read().first().asDict()
        centroids = fields.pop("centres")
        return cls(PrincipalComponents(**fields), centroids)

    def save(self, model_table: VersionedTable) -> None:
        """Save the model as a single-row table, overwriting any previous model."""
        fields = {**asdict(self.axes), "centres": self.centres}
        model_df = model_table.spark.range(1, numPartitions=1).select(
            *(lit(fields[name]).alias(name) for name in fields)
        )
        model_table.replace(
            model_df.withColumn(
                "variance_shares", col("variance_shares").cast("array<double>")
            )
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Drop rows with null features, and add ``pca0``, ``pca1`` and ``cluster``."""
        scores = self.axes.scores()
        scored_df = drop_null_features(df, self.axes.features).withColumns(scores)
        # The cluster is never null, but making it non-nullable stops a join on it from
        # duplicating the whole expression in an inferred null filter.
        cluster = zeroifnull(nearest_centroid(list(scores), self.centres)["cluster"])
        return scored_df.withColumn("cluster", cluster)

    def with_centres(self, df: DataFrame) -> DataFrame:
        """Add ``centre0`` and ``centre1``, the centroid coordinates of each row's ``cluster``."""
        coords_by_axis = zip(*self.centres, strict=True)
        return df.withColumns(
            {
                f"centre{axis}": lit(list(coords))[col("cluster")]
                for axis, coords in enumerate(coords_by_axis)
            }
        )


def drop_null_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``features``."""
    return df.dropna(subset=[quoted(name) for name in features])


def count_feature_combinations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows per distinct non-null feature combination into `WEIGHT_COL`, and checkpoint the result.

    Flags and grades have low cardinality, so the result is small and cheap to fit on.
    """
    grouped = drop_null_features(df, features).groupBy(*map(column, features))
    return checkpoint(grouped.agg(count("*").alias(WEIGHT_COL)))
