"""Check that ranking and window operators match plain-Python references regardless of partitioning."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators.crossovers import Averages, with_crossovers
from tallyhouse.operators.ordering import (
    BLOCK_COL,
    head_and_tail,
    add_global_row_number,
    sort_into_blocks,
    top_k,
    top_k_per_group,
)
from tallyhouse.operators.streaks import label_streaks, merge_streaks, summarise_streaks
from tallyhouse.operators.windows import (
    apply_chunked_window,
    with_lag_difference,
    with_running_total,
)
from tests.helpers import assert_same_rows, day, make_df, rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_top_k_breaks_ties_by_next_sort_key(spark):
    scores = make_df(
        spark,
        "name string, score int",
        [("c", 5), ("b", 5), (None, 5), ("a", 9), ("d", None)],
    )
    assert rows(top_k(scores, 3, [desc("score"), "name"])) == [
        (1, "a", 9),
        (2, None, 5),
        (3, "b", 5),
    ]


@pytest.mark.parametrize("threshold", [1000, 1])
def test_top_k_per_group(spark, threshold):
    df = spark.range(50, numPartitions=4).withColumn("odd", col("id") % 2)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = rows(top_k_per_group(df, 2, ["odd"], [desc("id")]))
    assert top_rows == [(46, 0, 2), (47, 1, 2), (48, 0, 1), (49, 1, 1)]


def test_head_and_tail_may_overlap(spark):
    result = head_and_tail(make_df(spark, "n int", [(8,), (None,), (3,)]), 2, ["n"])
    assert rows(result) == [
        ("head", 1, None),
        ("head", 2, 3),
        ("tail", 2, 3),
        ("tail", 3, 8),
    ]


def test_row_numbers_are_consecutive_across_blocks(spark):
    rng = random.Random(1)
    records = [(rng.randrange(4), row_id) for row_id in range(500)]
    numbered = add_global_row_number(
        make_df(spark, "size int, id int", records), [desc("size"), "id"]
    )
    sorted_records = sorted(records, key=lambda record: (-record[0], record[1]))
    assert_same_rows(
        numbered.collect(),
        [(*record, row_number) for row_number, record in enumerate(sorted_records, 1)],
    )


def test_duplicate_sort_keys_do_not_skew_blocks(spark):
    skewed_df = spark.range(16_000, numPartitions=16).select(
        (col("id") * (col("id") % 2)).alias("n")
    )
    block_sizes = [
        size
        for _, size in rows(
            sort_into_blocks(skewed_df, ["n"]).groupBy(BLOCK_COL).count()
        )
    ]
    assert sum(block_sizes) == 16_000
    assert max(block_sizes) < 4000


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_with_hot_key_and_duplicates(spark, keys):
    rng = random.Random(2)
    records = [
        (rng.choice([None, 1, 1, 1, 2]), rng.randrange(9), rng.choice([None, -1, 2]))
        for _ in range(300)
    ]
    records += [(1, 4, 2)] * 200 + [(0, 0, None)] * 100
    rng.shuffle(records)

    totals, expected = Counter(), []
    for key, position, units in sorted(
        records, key=lambda r: (r[1], r[2] or -9, -1 if r[0] is None else r[0])
    ):
        group = key if keys else "all"
        totals[group] += units or 0
        expected.append((key, position, units, totals[group]))

    df = make_df(spark, "key int, at int, units int", records)
    assert_same_rows(
        with_running_total(df, "units", "sum", ["at", "units", "key"], keys).collect(),
        expected,
    )


def test_running_total_is_unchanged_after_shuffle_output_loss(spark):
    ticks = spark.range(3000, numPartitions=6).select(
        (col("id") % 5).alias("at"), lit(1).alias("units")
    )
    result = with_running_total(ticks.repartition(4), "units", "sum", ["at"]).select(
        "sum"
    )
    for _ in range(2):
        # Simulate executor loss by unregistering its map outputs, as the scheduler does.
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert rows(result) == [(total,) for total in range(1, 3001)]


def test_lag_difference_skips_missing_periods(spark):
    months = make_df(
        spark, "key int, month int, n int", [(1, 3, 25), (1, 1, 10), (2, 2, 7)]
    )
    assert rows(
        with_lag_difference(months, "n", "change", ["month"], ["key"]).select(
            "n", "change"
        )
    ) == [
        (7, None),
        (10, None),
        (25, 15),
    ]


def expected_crossovers(values, fast, slow):
    def moving_average(end, length):
        window = values[max(0, end - length + 1) : end + 1]
        return (
            Fraction(sum(window), length)
            if len(window) == length and None not in window
            else None
        )

    for i in range(len(values)):
        means = curr_fast, curr_slow, prev_fast, prev_slow = [
            moving_average(e, n) for e in (i, i - 1) for n in (fast, slow)
        ]
        is_crossover = (
            None not in means and curr_fast > curr_slow and prev_fast <= prev_slow
        )
        yield [
            None if m is None else float(m)
            for m in (curr_fast, curr_slow, curr_fast if is_crossover else None)
        ]


@pytest.mark.parametrize("chunk_rows", [7, 8, 50, None])
def test_chunked_crossovers_match_single_pass(spark, chunk_rows):
    rng = random.Random(3)
    series = {
        key: [rng.choice([None, *range(3), *range(3)] + [1] * 30) for _ in range(203)]
        for key in (None, 1)
    }
    records = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    df = make_df(spark, "key int, at int, value int", rng.sample(records, len(records)))

    def add_crossovers(chunked_df, window):
        return with_crossovers(chunked_df, window, "value", Averages(3, 7))

    expected = [
        row for values in series.values() for row in expected_crossovers(values, 3, 7)
    ]
    assert sum(row[-1] is not None for row in expected) > 10
    result = apply_chunked_window(df, add_crossovers, 7, ["at"], ["key"], chunk_rows)
    assert_same_rows(
        result.collect(),
        [(*record, *row) for record, row in zip(records, expected, strict=True)],
    )


def test_no_crossover_on_first_full_window(spark):
    prices = make_df(spark, "at int, value int", list(enumerate([1, 2, 3, 2, 1, 2, 3])))
    signals = with_crossovers(prices, Window.orderBy("at"), "value", Averages(2, 3))
    assert rows(signals.dropna().select("at", "golden_cross")) == [(6, 2.5)]


def test_fast_window_must_be_shorter_than_slow_window():
    with pytest.raises(ValueError, match="fast < slow"):
        Averages(200, 50)


def test_streaks_are_numbered_per_key(spark):
    records = [(1, day(n)) for n in (0, 1, 2, 5, 6)] + [(2, day(7))]
    active_days = make_df(spark, "user int, day date", records)
    assert [row[2:] for row in rows(label_streaks(active_days, ["user"], "day"))] == [
        (None, 1, 1),
        (1, 0, 1),
        (1, 0, 1),
        (3, 1, 2),
        (1, 0, 2),
        (None, 1, 1),
    ]
    assert rows(summarise_streaks(active_days, ["user"], "day")) == [
        (1, 1, 3, day(0), day(2)),
        (1, 2, 2, day(5), day(6)),
        (2, 1, 1, day(7), day(7)),
    ]


def test_merges_nested_adjacent_and_duplicate_streaks(spark):
    intervals = [(1, 9), (2, 3), (5, 5), (10, 10), (12, 13), (12, 13)]
    streaks = make_df(
        spark,
        "user int, start_date date, end_date date",
        [(1, day(a), day(b)) for a, b in intervals],
    )
    assert rows(merge_streaks(streaks, ["user"])) == [
        (1, day(1), day(10), 10),
        (1, day(12), day(13), 2),
    ]
