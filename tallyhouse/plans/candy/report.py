"""The candy report: a PCA scatter plot (taste map) and a shortlist of the top candies per cluster."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, lit, posexplode, struct

from tallyhouse.operators.jitter import with_jitter
from tallyhouse.operators.ordering import top_k_per_group
from tallyhouse.operators.pca import PrincipalComponents
from tallyhouse.operators.segmentation import Segments
from tallyhouse.plans.report import Report
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Source, load

NAME = "competitorname"
SCORE_COLUMNS = ("pca0", "pca1")

# A win percentage outside this range marks a candy that was not in the poll.
VALID_WIN_RANGE = (0.0, 100.0)

_SHORTLIST_LENGTH = 3


class CandyReport(Report):
    """A segmentation fitted on all candies and reported for those with ``winpercent`` in ``win_range``.

    The filter is applied after fitting, so narrowing the range does not change scores or clusters.
    """

    TABLES = ("variance", "taste_map", "shortlist")

    def __init__(
        self,
        spark: SparkSession,
        candies: Source,
        win_range: tuple[float, float] = VALID_WIN_RANGE,
        seed: int = 0,
    ):
        self._spark = spark
        self._candies = load(spark, candies)
        self._in_range = win_percent_between(*win_range)
        self._seed = seed

    @cached_property
    def segments(self) -> Segments:
        """The segmentation model, fitted on first access."""
        return Segments.fit(
            self._candies, get_feature_columns(self._candies), seed=self._seed
        )

    @cached_property
    def clustered(self) -> DataFrame:
        """All candies with no null features, with their PCA scores and cluster."""
        return self.segments.assign(self._candies)

    @cached_property
    def variance(self) -> DataFrame:
        return build_explained_variance_table(self._spark, self.segments.axes)

    @cached_property
    def taste_map(self) -> DataFrame:
        jittered_df = with_jitter(self.clustered, NAME, SCORE_COLUMNS, seed=self._seed)
        plot_df = jittered_df.withColumns(
            {name: col(f"{name}_jittered") for name in SCORE_COLUMNS}
        )
        return plot_df.select(self.clustered.columns).filter(self._in_range)

    @cached_property
    def shortlist(self) -> DataFrame:
        candidates_df = self.clustered.filter(self._in_range).select(
            "cluster", NAME, "winpercent"
        )
        top_df = top_k_per_group(
            candidates_df, _SHORTLIST_LENGTH, ["cluster"], [desc("winpercent"), NAME]
        )
        cluster_sizes_df = self.clustered.groupBy("cluster").agg(
            count("*").alias("cluster_size")
        )
        ranked_df = top_df.select("cluster", "position", NAME, "winpercent")
        return self.segments.with_centres(ranked_df).join(cluster_sizes_df, "cluster")


def get_feature_columns(candies: DataFrame) -> list[str]:
    """Return the names of the nine feature columns that follow the name column."""
    return candies.columns[1:10]


def win_percent_between(lower: float, upper: float) -> Column:
    """Return a predicate for ``winpercent`` being within the inclusive bounds; false if it is null."""
    return col("winpercent").isNotNull() & col("winpercent").between(lower, upper)


def build_explained_variance_table(
    spark: SparkSession, pca: PrincipalComponents
) -> DataFrame:
    """Return one row per ``component``, with its ``variance_share`` and ``loadings``."""
    components = [
        struct(
            lit(share).cast("double").alias("variance_share"),
            lit(loadings).alias("loadings"),
        )
        for share, loadings in zip(pca.variance_shares, pca.loadings, strict=True)
    ]
    exploded_components = posexplode(array(*components)).alias("component", "axis")
    return (
        spark.range(1, numPartitions=1)
        .select(exploded_components)
        .select("component", "axis.*")
    )


def train_on_rated(candies: DataFrame, model_path: str, seed: int = 0) -> None:
    """Fit the segmentation model on the rated candies only, and save it to ``model_path``."""
    model = Segments.fit(
        candies.filter(win_percent_between(*VALID_WIN_RANGE)),
        get_feature_columns(candies),
        seed=seed,
    )
    model.save(VersionedTable(candies.sparkSession, model_path))


def score(candies: DataFrame, model_path: str) -> DataFrame:
    """Assign PCA scores and clusters to both rated and unrated candies using a saved model."""
    scored_df = Segments.load(VersionedTable(candies.sparkSession, model_path)).assign(
        candies
    )
    return scored_df.select(
        NAME,
        win_percent_between(*VALID_WIN_RANGE).alias("rated"),
        *SCORE_COLUMNS,
        "cluster",
    )
