"""Tests for secondary report outputs and for report filters and options."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, year

from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.operators.crossovers import Averages
from tallyhouse.plans.flights import queries as flights
from tallyhouse.plans.flights import sql as flights_sql
from tallyhouse.plans.flights.model import FlightFilter
from tallyhouse.plans.flights.report import FlightReport
from tallyhouse.plans.listings.prices import PRICE_DIMENSIONS
from tallyhouse.plans.listings.report import ListingReport
from tallyhouse.plans.prices.report import TrendReport
from tallyhouse.plans.restaurant import sql as restaurant_sql
from tallyhouse.plans.restaurant.orders import publish_order_lines
from tallyhouse.plans.restaurant.report import RestaurantReport
from tallyhouse.plans.retail import kpis, trends
from tallyhouse.plans.retail import queries as retail
from tallyhouse.plans.retail import sql as retail_sql
from tallyhouse.plans.retail.model import SalesFilter, Star, build_calendar_dimension
from tallyhouse.plans.retail.report import RetailReport
from tallyhouse.plans.sql_fragments import profile_sql
from tallyhouse.plans.web_orders.items import flatten_orders
from tallyhouse.sources.tables import load, read_table
from tests.helpers import assert_matches_sql, assert_same_rows, day, make_df, rows
from tests.made_up_tables import CORRUPT_JSON


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def star(table):
    return Star(table("store_sales"), table("products"), table("stores"))


def test_selection_filters_only_downstream_flight_panels(spark, awkward_dir, tmp_path):
    for _ in range(2):
        summary_df = flights.flight_filter_summary(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary_df, flights_sql.FILTER_SUMMARY, awkward_dir)

    base_filter = FlightFilter(cities=[], airlines=["a", None], days=[1, 2, 3])
    combined_filter = FlightFilter(["a", "A"], base_filter.airlines, base_filter.days)
    report = FlightReport(
        summary_df, base_filter, selected=FlightFilter(cities=combined_filter.cities)
    )

    assert_matches_sql(report.filter_options, flights_sql.FILTER_OPTIONS, awkward_dir)
    cities_df = report.cities.select("position", "city", "total")
    assert rows(cities_df) == rows(
        flights.flight_top_cities(spark, awkward_dir, base_filter)
    )
    assert cities_df.count() > len(combined_filter.cities)
    assert rows(report.headline) == rows(
        flights.flight_kpis(spark, awkward_dir, combined_filter)
    )
    expected_sql = f"""
        select status, count(*) as total, count(*) / sum(count(*)) over () as pct_total
        from ({flights_sql.STATUS_MODEL})
        where city in ('a', 'A') and coalesce(airline_name, 'a') = 'a' and day_of_week <= 3 group by status
    """
    assert_matches_sql(report.status_share, expected_sql, awkward_dir)


def test_empty_sales_filter_keeps_all_rows(star):
    report = RetailReport(star, SalesFilter("", []))
    assert sum(row.orders for row in report.monthly.collect()) == star.sales.count()
    assert rows(report.locations) == [(None,), ("High Street",), ("Mall",), ("mall",)]


def test_compared_sales_reconcile_with_kpi_cards(spark, data_dir):
    sales = retail.kpi_compared_sales(spark, data_dir).collect()
    cards_df = retail.retail_kpi_report(spark, data_dir)
    for card in cards_df.collect():
        for period in ("current", "past"):
            amounts = [
                1 if card.metric == "orders" else row[card.metric] or 0
                for row in sales
                if row.period == period
            ]
            assert sum(amounts) == pytest.approx(card[f"{period}_value"])


def test_build_calendar_dimension(spark):
    dates_df = make_df(
        spark, "date_text string", [("3/1/2025",), ("03/02/2025",), ("2/30/2025",)]
    )
    assert rows(build_calendar_dimension(dates_df).drop("date_text")) == [
        (None, None, None),
        (date(2025, 3, 1), date(2025, 3, 1), date(2025, 2, 23)),
        (date(2025, 3, 2), date(2025, 3, 1), date(2025, 3, 2)),
    ]


def test_publish_order_lines_distinguishes_invalid_from_missing_dates(spark, tmp_path):
    lines = ["1,1,3/7/25,9:05:41 PM,4", "2,1,2/30/25,NULL,NULL", "3,1,NULL,,4"]
    (tmp_path / "lines.csv").write_text(
        "\n".join(["order_details_id,order_id,order_date,order_time,item_id", *lines])
    )
    assert rows(
        publish_order_lines(spark, f"{tmp_path}/lines.csv", f"{tmp_path}/stored")
    ) == [
        (1, 1, date(2025, 3, 7), "9:05:41 PM", 4, False),
        (2, 1, None, None, None, True),
        (3, 1, None, None, 4, False),
    ]


def test_bull_phase_spans_null_prices_and_can_be_open_ended(spark):
    closes = [2.0, 1.0, 2.0, None, 3.0, 4.0, 3.0, 2.0, 5.0]
    ticks_df = make_df(
        spark,
        "ts date, value double",
        [(day(i), close) for i, close in enumerate(closes, 1)],
    )
    phases_df = TrendReport(spark, ticks_df, Averages(1, 2)).bull_phases.drop(
        "start_ts", "end_ts"
    )
    assert rows(phases_df) == [(1, 2, 3, 5, 1.5), (2, 5, None, None, None)]


@pytest.mark.parametrize(
    "area", ["neighbourhood", "string(accommodates)"], ids=["free", "determined"]
)
def test_price_factors_match_least_squares(spark, table, area):
    listings_df = table("listings").withColumn("neighbourhood", expr(area))
    priced_df = listings_df.filter("city = 'Paris' and price is not null")
    samples = priced_df.withColumn("host_year", year("host_since")).collect()
    prices = np.array([row.price for row in samples])

    def r_squared(factors):
        levels = {(name, row[name]) for name in factors for row in samples}
        design_matrix = np.array(
            [[row[name] == level for name, level in levels] for row in samples], float
        )
        return 1 - np.var(
            prices - design_matrix @ np.linalg.lstsq(design_matrix, prices)[0]
        ) / np.var(prices)

    expected = [
        (
            name,
            len(samples),
            len({row[name] for row in samples}),
            r_squared([name]),
            r_squared({*PRICE_DIMENSIONS} - {name}),
            r_squared(PRICE_DIMENSIONS),
        )
        for name in PRICE_DIMENSIONS
    ]
    assert_same_rows(
        ListingReport(spark, listings_df, "Paris").price_factors.collect(), expected
    )


def test_kpi_cards_handle_unchanged_negative_and_missing_values(spark):
    monthly_totals = [
        (date(2025, 3, 1), 1250, 1930, -1500),
        (date(2024, 3, 1), 1250, 2000, 0),
        (None, 9, 9, 9),
    ]
    cards_df = kpis.build_kpi_cards(
        make_df(
            spark,
            "start_month date, orders int, revenue int, profit int",
            monthly_totals,
        )
    )
    assert rows(cards_df.select("metric", "value_label", "caption", "direction")) == [
        ("orders", "1.3K", "0.0% change Y-o-Y", "decrease"),
        ("profit", "$-1.5K", None, None),
        ("revenue", "$1.9K", "-3.5% change Y-o-Y", "decrease"),
    ]


def test_publish_model_overwrites_and_rejects_duplicate_keys(spark, star, tmp_path):
    for _ in range(2):
        star.publish_model(str(tmp_path))
    with pytest.raises(ValueError, match="store_id must be unique"):
        Star(star.sales, star.products, star.stores.union(star.stores)).publish_model(
            str(tmp_path)
        )
    assert load(spark, str(tmp_path)).count() == star.sales.count()


def test_monthly_change_filters_by_store(spark, star, awkward_dir):
    monthly_df = decimals_to_floats(
        trends.compute_monthly_change(spark, star.sales, star.products, store_id=0)
    )
    assert_matches_sql(
        monthly_df,
        f"from ({retail_sql.MONTHLY_CHANGE}) where store_id = 0",
        awkward_dir,
    )


def test_menu_profiles(spark, table, awkward_dir):
    report = RestaurantReport(
        spark, table("products"), table("order_details"), category="Coffee"
    )
    for profile_df, condition in [
        (report.menu_profile, "true"),
        (report.category_profile, "category = 'Coffee'"),
    ]:
        menu_sql = f"from ({restaurant_sql.MENU}) where {condition}"
        expected_sql = profile_sql(
            menu_sql, ["product_id", "price"], [], ["item_name", "category"]
        )
        assert_matches_sql(profile_df, expected_sql, awkward_dir)


def test_explicit_order_ids_override_top_orders(spark, table):
    lines_df = table("order_details")
    report = RestaurantReport(spark, table("products"), lines_df, order_ids=[3, 4])
    expected_df = lines_df.filter("order_id in (3, 4)")
    assert rows(report.top_lines.select("order_details_id")) == rows(
        expected_df.select("order_details_id")
    )
    assert rows(report.top_orders.select("position")) == [(1,), (2,)]


def test_listing_report_sorts_sections_and_accepts_explicit_neighbourhood(
    spark, table, awkward_dir
):
    report = ListingReport(spark, table("listings"), "Oslo", neighbourhood="Zoë")
    for section_df, sort_key in [
        (report.by_neighbourhood, "avg_price"),
        (report.by_host_year, "year"),
    ]:
        assert [tuple(row) for row in section_df.select(sort_key).collect()] == rows(
            section_df.select(sort_key)
        )
    expected_sql = """
        select accommodates, count(*) as listings, avg(price) as avg_price
        from listings where city = 'Oslo' and neighbourhood = 'Zoë' group by all
    """
    assert_matches_sql(report.by_capacity, expected_sql, awkward_dir)


def test_malformed_orders_are_quarantined_or_raise(spark, table, tmp_path):
    orders_df = table("sales_orders")
    flatten_orders(spark, orders_df, quarantine=str(tmp_path))
    assert rows(load(spark, str(tmp_path))) == rows(
        orders_df.filter(orders_df.line_items.isin(CORRUPT_JSON))
    )
    with pytest.raises(SparkRuntimeException, match="malformed JSON"):
        flatten_orders(spark, orders_df, strict=True).collect()
    with pytest.raises(ValueError, match="quarantine"):
        flatten_orders(spark, orders_df)
