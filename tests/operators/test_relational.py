"""Tests for the filter, join, aggregate and nested-data operators."""

import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators.aggregates import (
    count_non_nulls,
    first_per_group,
    collect_sorted_lists,
    last_per_group,
    with_pct_total,
)
from tallyhouse.operators.filters import (
    cross_filter,
    filter_by_values,
    filter_min_max,
    filter_relative_month,
)
from tallyhouse.operators.intervals import join_intervals, with_interval_labels
from tallyhouse.operators.joins import join_dimension, validate_unique_key
from tallyhouse.operators.nested import (
    decode_json,
    explode_elements,
    get_malformed_rows,
    flatten_struct,
)
from tests.helpers import assert_same_rows, day, make_df, rows


@pytest.fixture
def letters(spark):
    return make_df(spark, "`a.b` string, n int", [(None, 0), ("x", 1), ("y", 2)])


@pytest.mark.parametrize(
    ("choice", "kept"),
    [
        (None, [0, 1, 2]),
        ([], [0, 1, 2]),
        (["x", "x"], [1]),
        (["z"], []),
        ([None], [0]),
        ([None, "y"], [0, 2]),
    ],
)
def test_filter_by_values_and_cross_filter(spark, letters, choice, kept):
    selection = make_df(spark, "`a.b` string", [(value,) for value in choice or []])
    for filtered in (
        filter_by_values(letters, {"a.b": choice}),
        cross_filter(letters, selection, "a.b"),
    ):
        assert [n for _, n in rows(filtered)] == kept


def test_filter_by_values_rejects_bare_string(letters):
    with pytest.raises(TypeError):
        filter_by_values(letters, {"a.b": "xy"})


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([5, 5, 7, 9, None], [("max", 9), ("min", 5), ("min", 5)]),
        ([4], [("max", 4), ("min", 4)]),
        ([None], []),
    ],
)
def test_filter_min_max_keeps_ties(spark, prices, expected):
    assert (
        rows(
            filter_min_max(
                make_df(spark, "price int", [(price,) for price in prices]), "price"
            )
        )
        == expected
    )


def test_relative_month_is_offset_from_latest_month_in_data(spark):
    january, march = day(1), day(60)
    months = make_df(spark, "month date", [(january,), (march,), (None,)])
    actual = [
        rows(filter_relative_month(months, "month", months_back))
        for months_back in range(3)
    ]
    assert actual == [[(march, 0)], [], [(january, 2)]]


def test_join_dimension_keeps_unmatched_facts_and_renames_conflicting_columns(spark):
    fact_df = make_df(spark, "carrier string", [("A",), ("B",), (None,)])
    dim_df = make_df(
        spark, "code string, CARRIER string", [("A", "Alpha"), (None, "Nobody")]
    )
    joined = join_dimension(fact_df, dim_df, "carrier", "code", suffix=" name")
    assert joined.columns == ["carrier", "CARRIER name"]
    assert rows(joined) == [(None, None), ("A", "Alpha"), ("B", None)]


def test_rejects_duplicate_non_null_keys(spark):
    validate_unique_key(make_df(spark, "id int", [(1,), (None,), (None,)]), "id")
    with pytest.raises(ValueError, match="7 occurs 2 times"):
        validate_unique_key(make_df(spark, "id int", [(7,), (1,), (7,)]), "id")


@pytest.mark.parametrize("bin_days", [1, 7, 1000])
def test_binned_interval_join_matches_brute_force(spark, bin_days):
    rng = random.Random(bin_days)
    dates_near_epoch = [None, *(day(offset) for offset in range(-20_110, -20_070))]
    points = [(point_id, rng.choice(dates_near_epoch)) for point_id in range(80)]
    intervals = [
        (f"s{index}", rng.choice(dates_near_epoch), rng.choice(dates_near_epoch))
        for index in range(12)
    ]
    intervals += [
        ("always", date(1600, 1, 1), date.max),
        ("same bins, later", day(-19_982), day(-19_942)),
    ]
    matches = {
        point_id: sorted(
            name
            for name, start, end in intervals
            if point_date and start and end and start <= point_date <= end
        )
        for point_id, point_date in points
    }
    input_dfs = make_df(spark, "id int, at date", points), make_df(
        spark, "name string, lo date, hi date", intervals
    )

    def run_join(how):
        return join_intervals(*input_dfs, "at", "lo", "hi", how, bin_days)

    matched = [
        (point_id, name) for point_id, names in matches.items() for name in names
    ]
    unmatched = [(point_id, None) for point_id, names in matches.items() if not names]
    assert_same_rows(run_join("inner").select("id", "name").collect(), matched)
    assert_same_rows(
        run_join("left").select("id", "name").collect(), matched + unmatched
    )
    assert (
        run_join("anti").count()
        == len(unmatched)
        == len(points) - run_join("semi").count()
    )
    labelled_df = with_interval_labels(
        *input_dfs, "at", "lo", "hi", "name", "names", bin_days
    )
    assert dict(labelled_df.select("id", "names").collect()) == matches


def test_first_and_last_per_group_return_whole_rows(spark):
    df = make_df(
        spark,
        "note string, key int, at int",
        [("b", 1, 2), (None, 1, 3), ("a", 1, None), ("c", None, 1)],
    )
    assert rows(first_per_group(df, ["key"], ["at"])) == [
        ("a", 1, None),
        ("c", None, 1),
    ]
    assert rows(last_per_group(df, ["key"], ["at"])) == [(None, 1, 3), ("c", None, 1)]


def test_collected_lists_stay_aligned_with_nulls(spark):
    df = make_df(
        spark,
        "key int, at int, a string, b int",
        [(1, 3, "x", 5), (1, 1, "x", None), (1, 2, None, 6)],
    )
    result = collect_sorted_lists(
        df.repartition(3), ["key"], "at", {"all_a": "a", "all_b": "b"}
    )
    assert rows(result) == [(1, ["x", None, "x"], [None, 6, 5])]


def test_counts_non_nulls_per_column(letters):
    assert count_non_nulls(letters).first().asDict() == {"a.b_count": 2, "n_count": 3}


def test_percent_of_total(spark):
    assert rows(
        with_pct_total(make_df(spark, "n int", [(1,), (15,)]), "n", "text")
    ) == [
        (1, 0.0625, "6.3%"),
        (15, 0.9375, "93.8%"),
    ]
    assert rows(with_pct_total(make_df(spark, "n int", [(0,)]), "n")) == [(0, None)]


def test_every_json_row_is_parsed_or_reported_as_malformed(spark):
    # The last value is deliberately truncated JSON.
    raw_df = make_df(
        spark,
        "id int, json string",
        [(1, "[7, 7, null]"), (2, "[]"), (3, None), (4, "[7,")],
    )
    decoded = decode_json(raw_df, "json", "int")
    assert rows(explode_elements(decoded, "json")) == [
        (1, None),
        (1, 7),
        (1, 7),
        (2, None),
        (3, None),
    ]
    assert rows(get_malformed_rows(decoded, "json")) == [(4, "[7,")]
    assert explode_elements(decoded.filter("id < 4"), "json", strict=True).count() == 5
    with pytest.raises(SparkRuntimeException, match="malformed JSON in json"):
        explode_elements(decoded, "json", strict=True).count()


def test_flatten_struct_preserves_column_order(spark):
    nested = make_df(spark, "a int, s struct<x: int, y: int>, z int", [(1, None, 2)])
    assert flatten_struct(nested, "s").first().asDict() == {
        "a": 1,
        "x": None,
        "y": None,
        "z": 2,
    }
    assert flatten_struct(nested, "s").columns == ["a", "x", "y", "z"]
