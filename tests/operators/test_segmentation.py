import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.jitter import with_jitter
from tallyhouse.operators.kmeans import fit_centroids
from tallyhouse.operators.segmentation import Segments
from tallyhouse.sources.stored_table import VersionedTable
from tests.helpers import make_df, rows


def test_recovers_true_clusters_on_held_out_rows(spark):
    rng = np.random.default_rng(7)
    true_centroids = np.array([[0, 0, 0], [9, 0, 9], [0, 7, 0], [9, 7, 9]]) + 1e6
    true_labels = rng.choice(4, 600, p=[0.7, 0.2, 0.07, 0.03])
    records = [
        (int(label), *(true_centroids[label] + rng.normal(0, 0.2, 3)))
        for label in true_labels
    ]
    schema = "planted int, `x.1` double, y double, z double"

    segments = Segments.fit(make_df(spark, schema, records[:300]), ["x.1", "y", "z"])
    pairs = rows(
        segments.assign(make_df(spark, schema, records[300:]))
        .select("planted", "cluster")
        .distinct()
    )
    assert (
        [label for label, _ in pairs]
        == sorted(cluster for _, cluster in pairs)
        == [0, 1, 2, 3]
    )


@pytest.mark.parametrize(
    "points", [[(1, 1)] * 3, [(0, 1), (1, 0), (0, 1)], [(0, 0), (0, 1), (3, 1)]]
)
def test_fewer_distinct_points_than_clusters(spark, tmp_path, points):
    df = make_df(spark, "x int, y int", [*points, (None, 5)])
    segments = Segments.fit(df, ["x", "y"])
    assigned = rows(segments.assign(df))
    assert len(assigned) == len(points)
    assert len({row[-1] for row in assigned}) == len(set(points))

    model_table = VersionedTable(spark, str(tmp_path))
    segments.save(model_table)
    assert Segments.load(model_table) == segments


def test_no_empty_clusters_when_outlier_coarsens_grid(spark):
    points = [(0.0, 0.0, 50), (1.0, 0.0, 50), (0.0, 1.0, 50), (1e6, 1e6, 1)]
    centroids = fit_centroids(
        make_df(spark, "x double, y double, n int", points), ["x", "y"], "n", 4
    )
    assert centroids == sorted([x, y] for x, y, _ in points)


def test_jitter_is_gaussian_independent_and_deterministic(spark):
    num_rows = 20_000
    points = spark.range(num_rows).withColumns({"x": col("id") % 7, "y": col("id") % 7})

    def collect_noise(df, seed):
        jittered = with_jitter(df, "id", ["x", "y"], seed=seed)
        noise_cols = [
            (col(f"{name}_jittered") - col(name)) / (0.05 * col(f"{name}_sd"))
            for name in "xy"
        ]
        return np.array(jittered.orderBy("id").select(noise_cols).collect())

    noise = collect_noise(points, 0)
    other_seed_noise = collect_noise(points, 1)
    assert collect_noise(points.repartition(5), 0) == pytest.approx(noise, abs=1e-9)
    tolerance = 5 / num_rows**0.5
    assert np.abs(noise.mean(axis=0)).max() < tolerance
    assert (
        np.abs(
            np.cov(np.hstack([noise, other_seed_noise, np.roll(noise, 1, axis=0)]).T)
            - np.eye(6)
        ).max()
        < tolerance
    )
    assert (np.abs(noise) < 1).mean() == pytest.approx(0.6827, abs=0.01)
