"""Test that each CLI command, run on CSV exports, matches its reference SQL on the Parquet tables."""

import json
import shlex
from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.plans.flights import sql as flights
from tallyhouse.plans.listings import sql as listings
from tallyhouse.plans.org_chart import sql as org_chart
from tallyhouse.plans.prices import sql as prices
from tallyhouse.plans.restaurant import sql as restaurant
from tallyhouse.plans.retail import sql as retail
from tallyhouse.plans.viewing import sql as viewing
from tallyhouse.plans.web_orders import sql as web_orders
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import load, read_table
from tests.helpers import assert_matches_sql, day, rows

STAR_SCHEMA_ARGS = (
    "--sales {csv}/store_sales --products {csv}/products --stores {csv}/stores"
)

CASES = {
    "flight-report --flights {csv}/flights --flight-codes {csv}/flight_codes": (
        "headline",
        flights.HEADLINE,
    ),
    f"retail-report {STAR_SCHEMA_ARGS} --location Mall --categories Coffee Bakery": (
        "cards",
        retail.KPI_CARDS,
    ),
    f"retail-checks {STAR_SCHEMA_ARGS}": ("checks", retail.KEY_CHECKS),
    "monthly-sales --sales {csv}/store_sales --products {csv}/products": (
        "monthly_sales",
        retail.MONTHLY_CHANGE,
    ),
    "merge-sales --loads {csv}/store_sales --products {csv}/products --into {tmp} --backfill-before 2025-10-15": (
        "summary",
        retail.CURRENT_MONTHLY_SUMMARY,
    ),
    "restaurant-report --products {csv}/products --lines {csv}/order_details": (
        "top_orders",
        restaurant.TOP_ORDERS,
    ),
    "listing-report --listings {csv}/listings --city Paris": (
        "profile",
        listings.CITY_PROFILE,
    ),
    "flatten-orders --orders {csv}/sales_orders --quarantine {tmp}": (
        "items",
        web_orders.FLAT_ITEMS,
    ),
    "viewer-summary --users {csv}/members --viewings {csv}/viewings": (
        "viewers",
        viewing.VIEWER_SUMMARY,
    ),
    "streak-leaderboard --activity {parquet}/viewings.parquet --users {csv}/members --day 2025-09-28": (
        "leaderboard",
        viewing.LEADERBOARD,
    ),
    "golden-crosses --prices {csv}/prices --split-csv": (
        "golden_crosses",
        prices.GOLDEN_CROSSES,
    ),
    "trend-report --prices {csv}/prices": ("series", prices.MOVING_AVERAGES),
    "org-chart --chart {csv}/chart": ("report_counts", org_chart.REPORT_COUNTS),
    "describe --table {parquet}/listings.parquet": ("profile", listings.WHOLE_PROFILE),
    "query --name sales_totals --data-dir {parquet}": ("sales_totals", retail.TOTALS),
}


@pytest.fixture(scope="module")
def exports(spark, small_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    tables = {
        name: read_table(spark, small_dir, name) for name in schemas.SCHEMAS_BY_TABLE
    }
    tables["prices"] = tables["events"].withColumnRenamed("event_id", "\ufeffevent_id")
    tables["chart"] = (
        tables["members"]
        .select("user_name", "manager_name")
        .toDF("Employee Name", "Manager Name")
    )
    for name, df in tables.items():
        write_csv(df, f"{export_dir}/{name}", "NULL" if name == "order_details" else "")
    return export_dir


@pytest.fixture
def run(spark, small_dir, exports, tmp_path):
    def run(command, table_name):
        arguments = shlex.split(
            command.format(csv=exports, parquet=small_dir, tmp=tmp_path / "kept")
        )
        main([*arguments, "--out", f"{tmp_path}/out"])
        return decimals_to_floats(load(spark, f"{tmp_path}/out/{table_name}"))

    return run


@pytest.mark.parametrize("command", CASES, ids=lambda command: command.split()[0])
def test_command_output_matches_sql(run, small_dir, command):
    table_name, sql = CASES[command]
    assert_matches_sql(run(command, table_name), sql, small_dir)


def test_tag_orders_matches_sql(run, small_dir):
    tagged_df = run(
        "tag-orders --orders {csv}/sales_orders --promotions {csv}/promotions",
        "tagged_orders",
    )
    assert_matches_sql(
        tagged_df.drop("line_items"), web_orders.TAGGED_ORDERS, small_dir
    )


def test_promotion_report_matches_sql(spark, run, small_dir, tmp_path):
    lift_df = run(
        "promotion-report --orders {csv}/sales_orders --promotions {csv}/promotions --channel Online",
        "lift",
    )
    assert_matches_sql(lift_df, web_orders.PROMOTION_LIFT, small_dir)
    assert_matches_sql(
        load(spark, f"{tmp_path}/out/channel_total"), web_orders.ONLINE_TOTAL, small_dir
    )
    assert_matches_sql(
        load(spark, f"{tmp_path}/out/unpromoted_counts"),
        web_orders.UNPROMOTED_COUNTS,
        small_dir,
    )


@pytest.mark.parametrize(
    "command", ["streak-report", "streak-leaderboard --users {log}"]
)
def test_activity_log_with_user_names_yields_one_row_per_streak(run, tmp_path, command):
    lines = [f"1,Ada,2025-01-0{day_num}" for day_num in (1, 3, 4, 4, 5)]
    (log_path := tmp_path / "log.csv").write_text(
        "\n".join(["user_id,user_name,view_date", *lines, "2,,2025-01-05"])
    )
    leaderboard_df = run(
        f"{command.format(log=log_path)} --activity {log_path} --day 2025-01-05",
        "leaderboard",
    )
    assert rows(leaderboard_df) == [
        (1, 1, "Ada", 2, 3, day(3), day(5)),
        (2, 2, None, 1, 1, day(5), day(5)),
    ]


def test_retail_load_uses_calendar_periods_and_rejects_duplicate_dates(
    spark, run, tmp_path
):
    (calendar_path := tmp_path / "calendar.csv").write_text(
        "\ufeffDate\n1/7/2025\n", encoding="utf-8"
    )
    command = (
        f"retail-load {STAR_SCHEMA_ARGS} --calendar {calendar_path} --into {{tmp}}"
    )
    periods_df = (
        run(command, "model")
        .select("sale_date", "start_month", "start_week")
        .dropna()
        .distinct()
    )
    assert (
        rows(periods_df)
        == rows(load(spark, f"{tmp_path}/kept/calendar"))
        == [(day(7), day(1), day(5))]
    )
    calendar_path.write_text("Date\n1/7/2025\n01/07/2025\n")
    with pytest.raises(SystemExit, match="calendar_date must be unique"):
        run(command, "model")


@pytest.mark.parametrize(
    "name",
    [
        "order_items_flat",
        "sales_model",
        "flight_filter_summary",
        "candy_segment_scoring",
    ],
)
def test_query_table_is_persisted_and_overwritten_on_rerun(
    spark, small_dir, tmp_path, name
):
    table = VersionedTable(spark, str(tmp_path))
    counts = []
    for _ in range(2):
        main(
            ["query", "--name", name, "--data-dir", small_dir, "--into", str(tmp_path)]
        )
        counts.append(table.read().count())
    assert table.version() == 2 and counts[0] == counts[1] > 0


def test_array_columns_are_written_to_csv_as_json(run):
    variance_df = run(
        "candy-report --candies {csv}/candies --win-range 20 80 --format csv",
        "variance",
    )
    assert [len(json.loads(row.loadings)) for row in variance_df.collect()] == [9, 9]


def test_stream_matches_sql_and_requires_job_inputs(spark, run, small_dir, tmp_path):
    read_table(spark, small_dir, "viewings").write.parquet(f"{tmp_path}/feed")
    command = f"stream --feed {tmp_path}/feed --into {{tmp}} --job"
    assert_matches_sql(
        run(f"{command} viewer-progress", "viewer-progress"),
        viewing.PROGRESS,
        small_dir,
    )
    with pytest.raises(SystemExit, match="needs --products and --stores"):
        run(f"{command} weekly-revenue", "weekly-revenue")


def test_prints_tables_when_output_dir_is_omitted(spark, small_dir, capsys):
    main(["query", "--name", "order_count", "--data-dir", small_dir])
    assert "|orders|" in capsys.readouterr().out


def test_golden_crosses_accepts_column_mappings(run, tmp_path):
    lines = [
        f"2025-01-0{day_num},{price}"
        for day_num, price in enumerate([3, 2, 1, 2, 3], 1)
    ]
    (tmp_path / "daily.csv").write_text(
        "\n".join(["\ufeffDay,Price", *reversed(lines)]), encoding="utf-8"
    )
    command = f"golden-crosses --prices {tmp_path}/daily.csv Day=ts Price=value --fast 2 --slow 3"
    assert rows(run(command, "golden_crosses")) == [
        (datetime(2025, 1, 5), 3, 2.5, 2, 2.5)
    ]


def test_flight_report_with_separate_lookup_files_and_filters(run, tmp_path):
    files = {
        "flights": [
            "MONTH,DAY_OF_WEEK,AIRLINE,ORIGIN_AIRPORT,DEPARTURE_DELAY,CANCELLED,CANCELLATION_REASON",
            "1,1,X,NOR,,1,X",
            "1,2,X,SOU,,1,X",
        ],
        "airlines": ["id,name", "X,Crosswind"],
        "airports": [
            "id,name,town,state,land,lat,lon",
            "NOR,Field,North,,,1,2",
            "SOU,Strip,South,,,,",
        ],
        "reasons": ["id,name", "X,Fog"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    flights_path, *lookup_paths = (f"{tmp_path}/{name}.csv" for name in files)
    input_args = f"--flights {flights_path} MONTH=flight_month --code-lists {' '.join(lookup_paths)}"
    reasons_df = run(
        f"flight-report {input_args} --airlines Crosswind --select-cities South",
        "reasons",
    )
    assert rows(
        reasons_df.select("cancellation_description", "total", "pct_label")
    ) == [("Fog", 1, "100.0%")]


def test_monthly_sales_filters_by_string_store_id(run, tmp_path):
    lines = [
        "shop,day,paid",
        "Quay,2025-01-05,0.1",
        "Quay,2025-01-06,0.2",
        "Quay,2025-03-01,1",
        "Hill,2025-02-01,9",
    ]
    (tmp_path / "till.csv").write_text("\n".join(lines))
    command = f"monthly-sales --sales {tmp_path}/till.csv shop=store_id day=sale_date paid=revenue --store-id Quay"
    assert rows(run(command, "monthly_sales")) == [
        ("Quay", 2025, 1, 0.3, None),
        ("Quay", 2025, 3, 1.0, 0.7),
    ]


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "order_count: The number of distinct orders." in capsys.readouterr().out


def test_invalid_input_schema_reports_missing_columns(run):
    with pytest.raises(SystemExit, match=r"lacks \['ts', 'value'\]"):
        run("golden-crosses --prices {csv}/stores", "golden_crosses")
