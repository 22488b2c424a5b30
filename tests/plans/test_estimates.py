"""Tests that approximate and statistical estimates stay within their error bounds."""

import math
import statistics
from collections import defaultdict
from datetime import date

import pytest

from tallyhouse.functions.sketches import QUARTILES
from tallyhouse.plans.flights.queries import approx_delay_quartiles
from tallyhouse.plans.listings.queries import approx_table_profile, regulation_impact
from tallyhouse.plans.listings.regulation import estimate_impact
from tallyhouse.plans.viewing.queries import approx_monthly_viewers
from tallyhouse.sources.tables import read_table
from tests.helpers import make_df


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quartiles(row, values):
    size = len(values)
    for name, q in QUARTILES.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (q + 0.002) * size + 1
        assert sum(value <= row[name] for value in values) >= (q - 0.002) * size - 1


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_delay_quartiles(spark, folder):
    delays_by_airport = defaultdict(list)
    for flight in (
        read_table(spark, folder, "flights").dropna(subset="departure_delay").collect()
    ):
        delays_by_airport[flight.origin_airport].append(flight.departure_delay)
    for row in approx_delay_quartiles(spark, folder).collect():
        values = delays_by_airport.pop(row.origin_airport)
        assert (row.flights, row.min_delay, row.max_delay) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quartiles(row, values)
    assert not delays_by_airport


def test_table_profile(spark, folder):
    listings = read_table(spark, folder, "listings").collect()
    for row in approx_table_profile(spark, folder).collect():
        values = [
            listing[row.column_name]
            for listing in listings
            if listing[row.column_name] is not None
        ]
        assert (row.non_null, row.nulls) == (len(values), len(listings) - len(values))
        if values:
            exact_stats = min(values), statistics.fmean(values), max(values)
            assert (row.min_value, row.mean, row.max_value) == pytest.approx(
                exact_stats
            )
            assert row.distinct_estimate == approx_count(len(set(values)))
            assert_quartiles(row, values)
        else:
            assert row[3:] == (0, *[None] * 6)


def test_monthly_viewers(spark, folder):
    users_by_month = defaultdict(list)
    for viewing in (
        read_table(spark, folder, "viewings")
        .dropna(subset=["user_id", "view_date"])
        .collect()
    ):
        users_by_month[viewing.view_date.replace(day=1)].append(viewing.user_id)
    cumulative_users, expected = set(), []
    for month, user_ids in sorted(users_by_month.items()):
        cumulative_users.update(user_ids)
        expected.append(
            (
                month,
                len(user_ids),
                approx_count(len(set(user_ids))),
                approx_count(len(cumulative_users)),
            )
        )
    assert (
        sorted(map(tuple, approx_monthly_viewers(spark, folder).collect())) == expected
    )


def test_estimate_impact_separates_treatment_effect_from_common_trend(spark):
    records, log_price_std = [], 0.1
    for city, hosts, fx_rate in [
        ("Ruled", 300, 1),
        ("ruled ", 100, 1),
        ("Free", 200, 40),
        ("Other", 500, 0.1),
    ]:
        is_treated = city.lower().startswith("ruled")
        periods = [
            (2013, 1, 1),
            (2016, 2 * (0.7 if is_treated else 1), 1.1 * (1.25 if is_treated else 1)),
            (2019, 1, 9),
        ]
        for year, growth, inflation in periods:
            for i in range(round(hosts * growth)):
                host_id, price = len(records), 100 * fx_rate * inflation * math.exp(
                    log_price_std * (-1) ** i
                )
                records += [
                    (city, host_id, date(year, 5, 1), amount)
                    for amount in (price, 0.0, None)
                ]
    listings_df = make_df(
        spark, "city string, host_id bigint, host_since date, price double", records
    )

    hosts, price = estimate_impact(listings_df, "Ruled").orderBy("metric").collect()
    assert (
        hosts.before,
        hosts.after,
        hosts.expected,
        hosts.pct_effect,
    ) == pytest.approx((400, 560, 800, -0.3))
    assert hosts.pct_effect_low < -0.3 < hosts.pct_effect_high < 0
    assert price.comparison_cities == 2
    assert (price.pct_change_elsewhere, price.pct_effect) == pytest.approx((0.1, 0.25))
    margin = 1.96 * log_price_std * math.sqrt(1 / 400 + 1 / 560 + 1 / 700 + 1 / 1400)
    expected_interval = [1.25 * math.exp(sign * margin) - 1 for sign in (-1, 1)]
    assert [price.pct_effect_low, price.pct_effect_high] == pytest.approx(
        expected_interval, abs=1e-4
    )

    without_controls = estimate_impact(
        listings_df.filter("city = 'Ruled'"), "Ruled"
    ).first()
    assert (without_controls.comparison_cities, without_controls.pct_effect) == (
        0,
        None,
    )


def test_regulation_impact_is_within_confidence_interval(spark, folder):
    estimates = regulation_impact(spark, folder).collect()
    assert {row.metric for row in estimates} == {"new_hosts", "price"}
    assert all(
        row.pct_effect_low < row.pct_effect < row.pct_effect_high for row in estimates
    )
