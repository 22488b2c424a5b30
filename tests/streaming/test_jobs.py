"""Tests that streaming jobs match their batch results after late data, a restart and a micro-batch replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, row_number

from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.operators.crossovers import Averages, with_crossovers
from tallyhouse.plans.flights.model import count_flights, with_status
from tallyhouse.plans.prices.signals import SERIES_ORDER, get_closing_prices
from tallyhouse.plans.retail.model import Star
from tallyhouse.plans.viewing.queries import streak_summary
from tallyhouse.plans.viewing.sql import PROGRESS
from tallyhouse.plans.web_orders.items import (
    parse_orders,
    explode_line_items,
    get_malformed_orders,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import load, read_table
from tallyhouse.streaming import flights, prices, sales, viewing
from tallyhouse.streaming.jobs import read_file_stream
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    rows,
    settings,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def run(spark, awkward_dir, tmp_path, as_if_large):
    """Stream a table as three files, simulating a crash after batch two is written but before it is committed."""

    def run_with_replay(table_name, job, *lookup_dfs, **options):
        source = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        input_dir = tmp_path / "feed"
        output_dir = tmp_path / "out"
        input_dir.mkdir()

        def write_and_run(*parts):
            for part in parts:
                pq.write_table(source[part::3], input_dir / f"{part}.parquet")
            return job(
                read_file_stream(spark, str(input_dir), table_name, 1),
                *lookup_dfs,
                str(output_dir),
                **options,
            ).run()

        write_and_run(0, 1)
        commit_files = [
            path
            for path in output_dir.glob("**/_progress/commits/*")
            if path.name in ("1", ".1.crc")
        ]
        assert commit_files
        for path in commit_files:
            path.unlink()
        return write_and_run(2)

    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield run_with_replay


def assert_matches_batch(result_df, batch_df):
    assert_same_rows(
        result_df.collect(),
        decimals_to_floats(batch_df).select(result_df.columns).collect(),
    )


def test_flights_are_ingested_exactly_once(run, table):
    assert_matches_batch(
        run("flights", flights.land_flights), with_status(table("flights")).distinct()
    )


def test_file_count_stays_bounded_across_many_micro_batches(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    for i in range(50):
        records = [
            {"flight_id": flight_id, "flight_date": day(flight_id)}
            for flight_id in (i // 2, i)
        ]
        pq.write_table(
            make_arrow_table(schemas.FLIGHTS, records),
            tmp_path / "feed" / f"{i}.parquet",
        )
    result_df = flights.land_flights(
        read_file_stream(spark, f"{tmp_path}/feed", "flights", 1), f"{tmp_path}/out"
    ).run()
    assert rows(result_df.select("flight_id")) == [
        (flight_id,) for flight_id in range(50)
    ]
    assert (
        len(result_df.inputFiles()) < 16
        and len(list(tmp_path.glob("out/data/*/*.parquet"))) <= 16 + 5
    )
    assert len(list(tmp_path.glob("out/versions/*.json"))) == 5


def test_daily_status(run, table):
    counts_df = count_flights(
        table("flights"), table("flight_codes"), ["flight_date", "airline_name"]
    )
    result_df = run("flights", flights.track_daily_status, table("flight_codes"))
    assert_matches_batch(
        result_df, counts_df.withColumn("pct_delayed", col("delayed") / col("total"))
    )


def test_weekly_revenue(run, table):
    star = Star(
        table("store_sales").dropna(subset="sale_date"),
        table("products"),
        table("stores"),
    )
    result_df = run(
        "store_sales", sales.track_weekly_revenue, star.products, star.stores
    )
    assert_matches_batch(
        result_df, star.summary(["start_week", "store_location", "product_category"])
    )


def test_order_items_are_ingested_and_malformed_orders_quarantined(
    spark, run, table, tmp_path
):
    promotions = table("promotions").dropna(subset=["start_date", "end_date"]).collect()

    def get_active_promo_ids(order_date):
        return sorted(
            p.promo_id
            for p in promotions
            if order_date and p.start_date <= order_date <= p.end_date
        )

    parsed_df = parse_orders(table("sales_orders"))
    items = explode_line_items(parsed_df).drop("fulfillment", "product_price").collect()
    result_df = run("sales_orders", sales.land_order_items, table("promotions"))
    assert_same_rows(
        result_df.collect(),
        [(*item, get_active_promo_ids(item.order_date)) for item in items],
    )
    assert_matches_batch(
        load(spark, f"{tmp_path}/out/quarantine"), get_malformed_orders(parsed_df)
    )


def test_late_arriving_dates_are_merged_into_streaks(spark, run, awkward_dir):
    assert_matches_batch(
        run("viewings", viewing.track_streaks), streak_summary(spark, awkward_dir)
    )


@pytest.mark.usefixtures("as_if_large")
def test_new_dates_do_not_rewrite_old_streak_files(spark, tmp_path):
    def append_and_run(*day_numbers):
        activity = [
            {"user_id": user_id, "view_date": day(n)}
            for user_id in range(20)
            for n in day_numbers
        ]
        make_df(spark, schemas.VIEWINGS, activity).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        return viewing.track_streaks(
            read_file_stream(spark, f"{tmp_path}/feed", "viewings"), f"{tmp_path}/out"
        ).run()

    before_df = append_and_run(*range(1, 80, 2))
    after_df = append_and_run(78, 80)
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 7
    assert rows(after_df.groupBy("streak_len").count()) == [(1, 20 * 38), (4, 20)]


def test_viewer_progress(spark, run, awkward_dir):
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert_matches_sql(run("viewings", viewing.track_progress), PROGRESS, awkward_dir)
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )


def test_latest_signals(run, table):
    series_window = Window.partitionBy("event_type")
    ordered_window = series_window.orderBy(*SERIES_ORDER)
    signals_df = with_crossovers(
        get_closing_prices(table("events")), ordered_window, "close", Averages(20, 90)
    ).withColumns(
        {
            "place": row_number().over(ordered_window),
            "points": count("*").over(series_window),
            "last_ts": col("ts"),
            "bullish": col("ma_20") > col("ma_90"),
        }
    )
    assert_matches_batch(
        run("events", prices.track_signals, averages=Averages(20, 90)),
        signals_df.filter("place = points"),
    )
