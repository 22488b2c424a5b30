"""Candy segmentation queries on the ``candies`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.jitter import with_jitter
from tallyhouse.operators.pca import PrincipalComponents, fit_pca
from tallyhouse.operators.segmentation import (
    WEIGHT_COL,
    drop_null_features,
    count_feature_combinations,
)
from tallyhouse.plans.candy import report
from tallyhouse.plans.candy.report import NAME, SCORE_COLUMNS, CandyReport
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table


def candy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated candies with their cluster and jittered PCA scores."""
    return CandyReport(spark, _candies(spark, data_dir)).taste_map


def candy_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components and their explained variance ratios."""
    return report.build_explained_variance_table(
        spark, _fit_candy_pca(_candies(spark, data_dir))
    )


def candy_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candy's scores on the first two principal components."""
    candies = _candies(spark, data_dir)
    pca = _fit_candy_pca(candies)
    return (
        drop_null_features(candies, pca.features)
        .withColumns(pca.scores())
        .select(NAME, *SCORE_COLUMNS)
    )


def candy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candy's PCA scores, cluster and cluster centroid."""
    candy_report = CandyReport(spark, _candies(spark, data_dir))
    return candy_report.segments.with_centres(
        candy_report.clustered.select(NAME, *SCORE_COLUMNS, "cluster")
    )


def candy_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candies per cluster by win percentage."""
    return CandyReport(spark, _candies(spark, data_dir)).shortlist


def candy_segment_scoring(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a model on the rated candies, save it (to a scratch folder by default), and score all candies."""
    candies = _candies(spark, data_dir)
    path = path or create_scratch_folder(spark, "candy-model")
    report.train_on_rated(candies, path)
    return report.score(candies, path)


def jitter_columns(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each candy's sugar and price percentiles with deterministic jitter, for a scatter plot."""
    points_df = _candies(spark, data_dir).withColumnsRenamed(
        {"sugarpercent": "sugar", "pricepercent": "price"}
    )
    jittered_df = with_jitter(points_df, NAME, ["sugar", "price"], seed=seed)
    return jittered_df.select(
        NAME, "sugar_sd", "price_sd", "sugar_jittered", "price_jittered"
    )


def _candies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candies")


def _fit_candy_pca(candies: DataFrame) -> PrincipalComponents:
    feature_cols = report.get_feature_columns(candies)
    return fit_pca(
        count_feature_combinations(candies, feature_cols), feature_cols, WEIGHT_COL
    )
