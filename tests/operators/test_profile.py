import math
import random
import statistics

import pytest

from tallyhouse.functions.sketches import QUARTILES
from tallyhouse.operators.profile import profile_columns, profile_group_sizes
from tests.helpers import day, make_df


def expected_quartiles(values):
    sorted_values = sorted(value for value in values if value is not None)
    return [
        sorted_values[math.floor((len(sorted_values) - 1) * q + 0.5)]
        for q in QUARTILES.values()
    ]


def test_statistics_depend_on_column_type(spark):
    records = [
        (n, n and day(n), text, None)
        for n, text in zip([1, 2, 3, 4, None], ["b", "", "a", None, None])
    ]
    df = make_df(
        spark, "`% of a.b` int, `it's` date, index string, empty double", records
    )
    profile = {row[0]: row[1:] for row in profile_columns(df).collect()}
    stddev = pytest.approx(statistics.stdev([1, 2, 3, 4]))
    assert profile == {
        "% of a.b": (4, 1, 2.5, stddev, 1, 2, 3, 3, 4, None, None),
        "it's": (4, 1, 20090.5, None, 20089, 20090, 20091, 20091, 20092, None, None),
        "index": (3, 2, *[None] * 7, "", "b"),
        "empty": (0, 5, *[None] * 9),
    }


def test_profiles_table_without_numeric_columns(spark):
    profile = profile_columns(make_df(spark, "flag boolean", [(True,)])).first()
    assert tuple(profile) == ("flag", 1, 0, *[None] * 7, "true", "true")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("parts", [65_536, 64])
def test_bucketed_quartiles_match_full_sort(spark, parts):
    rng, num_rows = random.Random(4), 30_011
    columns = {
        "ascending": [float(n) for n in range(num_rows)],
        "long_tail": [rng.paretovariate(0.5) for _ in range(num_rows)],
        "hot_value": [
            rng.choice([0.0, rng.gauss(), rng.gauss()]) for _ in range(num_rows)
        ],
        "one_bucket": [1e12 + rng.random() for _ in range(num_rows)],
        "large_ids": [1e15 + n for n in range(num_rows)],
        "around_zero": [
            rng.choice([0.0, -0.0, 1e-9, -1e-9]) * rng.random() for _ in range(num_rows)
        ],
        "negative": [-rng.paretovariate(0.05) for _ in range(num_rows)],
        "infinite": [
            rng.choice([-math.inf, math.inf, rng.random()]) for _ in range(num_rows)
        ],
        "two_values": [float(n % 2) for n in range(num_rows)],
        **{
            f"only_{count}": [
                rng.random() if n % 14 == 0 and n < 14 * count else None
                for n in range(num_rows)
            ]
            for count in (1, 3, 1999, 2000, 2001, 2002, 2003)
        },
    }
    df = make_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        list(zip(*columns.values())),
    )
    profile = profile_columns(df, parts).select("column_name", *QUARTILES).collect()
    assert {name: quartiles for name, *quartiles in profile} == {
        n: expected_quartiles(v) for n, v in columns.items()
    }


@pytest.mark.parametrize("sizes", [[1, 2, 3, 4], [1] * 50 + [2] * 7 + [9000]])
def test_group_size_statistics(spark, sizes):
    actual = profile_group_sizes(
        make_df(spark, "n bigint", [(size,) for size in sizes]), "n"
    ).first()
    moments = statistics.mean(sizes), statistics.stdev(sizes)
    expected = (
        len(sizes),
        sum(sizes),
        *moments,
        min(sizes),
        *expected_quartiles(sizes),
        max(sizes),
    )
    assert tuple(actual) == pytest.approx(expected)
