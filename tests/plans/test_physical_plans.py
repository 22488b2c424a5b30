"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.plans.catalog import QUERIES
from tests.helpers import get_physical_plan, settings


@pytest.fixture
def earlier_plans(monkeypatch):
    """Capture the physical plans of intermediate DataFrames that a query checkpoints or writes."""
    plans = []
    write = DataFrameWriter.parquet
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or write(writer, path),
    )
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


@pytest.fixture
def plan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("listing_price_report", "EqualTo(city,Paris)"),
        ("channel_sales_total", "EqualTo(fulfillment,Online)"),
        ("streak_leaderboard", "EqualTo(view_date,2025-09-28)"),
        (
            "kpi_compared_sales",
            "And(GreaterThanOrEqual(sale_date,2024-09-01),LessThanOrEqual(sale_date,2024-09-30))",
        ),
        ("sales_monthly_summary", "EqualTo(store_location,High Street)"),
        ("cancellation_reasons", "IsNotNull(cancellation_reason)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, earlier_plans, name, pushed):
    all_plans = plan(name) + "".join(earlier_plans)
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: \[(.*?)\]", all_plans)
    )


@pytest.mark.parametrize(
    "name",
    ["listing_price_report", "neighbourhood_price_ends", "listing_price_factors"],
)
def test_listings_are_scanned_once(plan, earlier_plans, name):
    assert (plan(name) + "".join(earlier_plans)).count("FileScan parquet") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["longest_streaks", "streak_leaderboard"])
def test_members_are_filtered_by_broadcast_semi_join_before_shuffle(plan, name):
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?.*members.parquet",
        plan(name),
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("flight_kpis", ["departure_delay cancelled"]),
        ("flight_top_cities", ["origin_airport", "code code_type city"]),
        ("sales_totals", ["product_id units", "product_id product_cost product_price"]),
        ("large_orders", ["order_id"]),
        (
            "orders_with_promo",
            ["order_id order_date fulfillment", "promo_id start_date end_date"],
        ),
    ],
)
def test_unused_tables_and_columns_are_pruned(plan, name, scans):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert [" ".join(re.findall(r"(\w+):", schema)) for schema in read_schemas] == scans


@pytest.mark.parametrize(
    "name",
    [
        "order_items_flat",
        "channel_sales_total",
        "product_monthly_change",
        "amenity_prices",
    ],
)
def test_json_is_parsed_once(plan, earlier_plans, name):
    assert (
        len(
            re.findall(
                "from_json|JsonToStructsEvaluator", plan(name) + "".join(earlier_plans)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flight_status_model", 0),
        ("orders_with_promo", 0),
        ("flight_monthly_status", 1),
        ("viewer_summary", 1),
        ("first_viewing_per_day", 1),
        ("streak_summary", 2),
        ("store_revenue_crossovers", 2),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name))) == shuffles


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["flight_status_model", "viewer_summary", "streak_summary", "orders_with_promo"],
)
def test_large_inputs_are_not_broadcast(plan, name):
    assert "Broadcast" not in plan(name)
