"""Tests that the segmentation queries match NumPy reference implementations."""

import numpy as np
import pytest

from tallyhouse.plans.candy import queries as candy
from tallyhouse.plans.candy.report import NAME, CandyReport
from tallyhouse.plans.listings.queries import REVIEW_SCORES, listing_review_segments
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, rows
from tests.numeric import best_clustering_cost, clustering_cost, principal_axes, project


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sweets(spark, folder):
    return [
        row
        for row in rows(read_table(spark, folder, "candies"))
        if None not in row[1:10]
    ]


@pytest.fixture
def flags(sweets):
    return np.array([row[1:10] for row in sweets], dtype=float)


@pytest.fixture
def rated(sweets):
    return np.array([row[-1] is not None and 0 <= row[-1] <= 100 for row in sweets])


def collect_feature_matrix(df):
    """Collect all but the first column as a float matrix, with rows sorted by the first column."""
    return np.array([row[1:] for row in rows(df)], dtype=float)


def assert_well_clustered(points, labels):
    assert set(labels) == {0, 1, 2, 3}
    assert clustering_cost(points, labels) <= 1.01 * best_clustering_cost(points)


def test_pca_components_and_scores(spark, folder, flags):
    loadings, variance_ratios = principal_axes(flags)
    expected = [
        (index, float(variance_ratios[index]), loadings[index].tolist())
        for index in range(2)
    ]
    assert_same_rows(candy.candy_pca_variance(spark, folder).collect(), expected)
    assert collect_feature_matrix(
        candy.candy_pca_scores(spark, folder)
    ) == pytest.approx(project(flags, flags))


def test_cluster_assignments_and_shortlist(spark, folder, sweets, flags, rated):
    result = collect_feature_matrix(candy.candy_clusters(spark, folder))
    scores = result[:, :2]
    labels = result[:, 2].astype(int)
    assigned_centroids = result[:, 3:]
    centroids = np.unique(assigned_centroids, axis=0)
    assert scores == pytest.approx(project(flags, flags))
    assert (
        ((scores[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert_well_clustered(scores, labels)

    expected = []
    for label, centroid in enumerate(centroids):
        ranked = sorted(
            (-sweets[i][-1], sweets[i][0])
            for i in np.flatnonzero(rated & (labels == label))
        )
        for rank, (neg_win_pct, name) in enumerate(ranked[:3], 1):
            expected.append(
                (label, rank, name, -neg_win_pct, *centroid, (labels == label).sum())
            )
    assert_same_rows(candy.candy_shortlist(spark, folder).collect(), expected)


def test_segments_apply_pca_and_jitter_before_filtering(
    spark, folder, sweets, flags, rated
):
    result = rows(candy.candy_segments(spark, folder))
    assert [row[:13] for row in result] == [
        row for row, is_rated in zip(sweets, rated) if is_rated
    ]
    scores = project(flags, flags)
    noise = (np.array([row[13:15] for row in result]) - scores[rated]) / (
        0.05 * scores.std(axis=0, ddof=1)
    )
    tolerance = 4 / len(noise) ** 0.5
    assert np.abs(noise.mean(axis=0)).max() < tolerance
    assert np.abs(noise.std(axis=0) - 1).max() < tolerance


def test_coordinates_are_independent_of_win_range_and_source_format(
    spark, small_dir, tmp_path
):
    write_csv(read_table(spark, small_dir, "candies"), f"{tmp_path}/export")
    popular_df = CandyReport(spark, f"{tmp_path}/export", win_range=(50, 100)).taste_map
    assert_same_rows(
        popular_df.collect(),
        candy.candy_segments(spark, small_dir).filter("winpercent >= 50").collect(),
    )


def test_persisted_model_is_trained_on_rated_candies_only(spark, folder, flags, rated):
    result = collect_feature_matrix(candy.candy_segment_scoring(spark, folder))
    assert (result[:, 0] == rated).all()
    assert result[:, 1:3] == pytest.approx(project(flags, flags[rated]))
    assert_well_clustered(result[rated, 1:3], result[rated, 3])


def test_jitter_preserves_nulls_and_reports_stddev_per_column(spark, folder):
    values = collect_feature_matrix(
        read_table(spark, folder, "candies").select(
            NAME, "sugarpercent", "pricepercent"
        )
    )
    result = collect_feature_matrix(candy.jitter_columns(spark, folder))
    stddevs = np.nanstd(values, axis=0, ddof=1)
    assert np.unique(result[:, :2], axis=0).ravel() == pytest.approx(stddevs)
    assert (np.isnan(result[:, 2:]) == np.isnan(values)).all()
    assert np.nanstd(result[:, 2:] - values, axis=0) == pytest.approx(
        0.05 * stddevs, rel=4 / len(values) ** 0.5
    )


def test_review_segments(spark, folder):
    features = collect_feature_matrix(
        read_table(spark, folder, "listings")
        .select("listing_id", *REVIEW_SCORES)
        .dropna()
    )
    result = collect_feature_matrix(listing_review_segments(spark, folder))
    assert result[:, :2] == pytest.approx(project(features, features))
    assert_well_clustered(result[:, :2], result[:, 2])
