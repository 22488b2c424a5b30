"""Command-line interface with one subcommand per job. Each prints or writes the job's output tables."""

import inspect
from argparse import Action, ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.crossovers import Averages
from tallyhouse.operators.profile import profile_columns
from tallyhouse.plans.candy.report import VALID_WIN_RANGE, CandyReport
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.plans.flights.model import FlightFilter, union_code_lookups
from tallyhouse.plans.flights.report import build_flight_report
from tallyhouse.plans.listings.report import ListingReport
from tallyhouse.plans.org_chart import chart
from tallyhouse.plans.prices.report import TrendReport
from tallyhouse.plans.prices.signals import find_golden_crosses
from tallyhouse.plans.restaurant import report as restaurant
from tallyhouse.plans.retail import checks, corrections, trends
from tallyhouse.plans.retail.loading import load_star_schema
from tallyhouse.plans.retail.model import SalesFilter, Star
from tallyhouse.plans.retail.report import build_retail_report
from tallyhouse.plans.viewing.report import LEADERS, LONGEST, StreakReport
from tallyhouse.plans.viewing.streaks import leaderboard
from tallyhouse.plans.viewing.viewers import summarise_viewers
from tallyhouse.plans.web_orders.items import flatten_orders
from tallyhouse.plans.web_orders.promotions import tag_orders
from tallyhouse.plans.web_orders.report import PromotionReport
from tallyhouse.session import build_session
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import Files, load
from tallyhouse.streaming.flights import land_flights, track_daily_status
from tallyhouse.streaming.jobs import FILES_PER_BATCH, read_file_stream
from tallyhouse.streaming.prices import track_signals
from tallyhouse.streaming.sales import land_order_items, track_weekly_revenue
from tallyhouse.streaming.viewing import track_progress, track_streaks

Tables = Mapping[str, DataFrame]
Command = Callable[[SparkSession, Namespace], Tables]

_COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}


class _AsFiles(Action):
    """Parse a ``PATH [OLD=NEW ...]`` argument into a `Files`."""

    def __call__(
        self,
        parser: ArgumentParser,
        args: Namespace,
        words: Sequence[str],
        option_string: str | None = None,
    ):
        path, *renames = words
        if not all("=" in rename for rename in renames):
            parser.error(
                f"{option_string} takes one path, followed by any renames like Date=sale_date"
            )
        setattr(
            args,
            self.dest,
            Files(path, dict(rename.rsplit("=", 1) for rename in renames)),
        )


_OPTIONAL_INPUT = {
    "action": _AsFiles,
    "nargs": "+",
    "metavar": ("PATH", "OLD=NEW"),
    "help": "Parquet files, CSV files or a stored table, and any columns to rename",
}
_INPUT = {**_OPTIONAL_INPUT, "required": True}
_SPLIT_CSV_HELP = (
    "promise that no CSV field holds a line break, which saves the search for one"
)
_QUERY_HELP = "\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items())
_NAMES_OPTION = {"nargs": "+", "metavar": "NAME"}
_WEEKDAYS_OPTION = {
    "nargs": "+",
    "type": int,
    "choices": range(1, 8),
    "metavar": "DAY",
    "help": "1 is Monday",
}
_DATE_OPTION = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_MOVING_AVERAGE_OPTIONS = {
    "fast": {"type": int, "default": Averages.fast},
    "slow": {"type": int, "default": Averages.slow},
}

# Streaming job name -> (job function, source table, static lookup tables).
_STREAMS = {
    "flights": (land_flights, "flights", ()),
    "flight-status": (track_daily_status, "flights", ("flight_codes",)),
    "weekly-revenue": (track_weekly_revenue, "store_sales", ("products", "stores")),
    "order-items": (land_order_items, "sales_orders", ("promotions",)),
    "streaks": (track_streaks, "viewings", ()),
    "viewer-progress": (track_progress, "viewings", ()),
    "signals": (track_signals, "events", ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    for name, value in vars(args).items():
        if isinstance(value, Files):
            setattr(
                args, name, replace(value, multiline=False if args.split_csv else None)
            )

    try:
        tables = args.command(build_session(), args)
    except (ValueError, FileNotFoundError) as exc:
        raise SystemExit(f"tallyhouse: {exc}") from exc

    for name, df in tables.items():
        if not args.out:
            print(name)
            df.show(truncate=40)
        elif args.format == "csv":
            write_csv(df, f"{args.out}/{name}")
        else:
            df.write.parquet(f"{args.out}/{name}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Run a report, a batch job or a streaming job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option, settings in options.items():
            subparser.add_argument(_to_cli_flag(option), **settings)
        subparser.add_argument(
            "--out", metavar="FOLDER", help="write each table to a new folder in here"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument("--split-csv", action="store_true", help=_SPLIT_CSV_HELP)
    return parser


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _register_command(name: str, /, **options: dict) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command(
    "flight-report",
    flights=_INPUT,
    flight_codes=_OPTIONAL_INPUT,
    code_lists={
        "nargs": 3,
        "metavar": ("AIRLINES", "AIRPORTS", "REASONS"),
        "help": "in place of --flight-codes",
    },
    cities=_NAMES_OPTION,
    airlines=_NAMES_OPTION,
    days=_WEEKDAYS_OPTION,
    select_cities=_NAMES_OPTION,
    select_airlines=_NAMES_OPTION,
    select_days=_WEEKDAYS_OPTION,
)
def _flight_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report flight punctuality. The --select-* options do not filter the city, airline and weekday panels."""
    if bool(args.flight_codes) == bool(args.code_lists):
        raise ValueError("give either --flight-codes or --code-lists")
    codes = args.flight_codes or union_code_lookups(
        *(load(spark, path) for path in args.code_lists)
    )
    report_filter = FlightFilter(args.cities, args.airlines, args.days)
    selection_filter = FlightFilter(
        args.select_cities, args.select_airlines, args.select_days
    )
    return build_flight_report(
        spark, args.flights, codes, report_filter, selection_filter
    ).tables()


@_register_command(
    "retail-report",
    sales=_INPUT,
    products=_INPUT,
    stores=_INPUT,
    location={},
    categories=_NAMES_OPTION,
)
def _retail_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report orders, revenue and profit, with a year-over-year comparison for the latest month."""
    sales_filter = SalesFilter(args.location, args.categories)
    return build_retail_report(
        spark, args.sales, args.products, args.stores, sales_filter
    ).tables()


@_register_command(
    "retail-load",
    sales=_INPUT,
    products=_INPUT,
    stores=_INPUT,
    calendar=_INPUT,
    into={"required": True},
)
def _retail_load(spark: SparkSession, args: Namespace) -> Tables:
    """Load the retail exports and calendar into typed tables, and profile every column."""
    return load_star_schema(
        spark, args.sales, args.products, args.stores, args.calendar, args.into
    ).tables()


@_register_command("retail-checks", sales=_INPUT, products=_INPUT, stores=_INPUT)
def _retail_checks(spark: SparkSession, args: Namespace) -> Tables:
    """Check for duplicate keys, missing values, foreign key violations and unparseable prices."""
    star = Star.load(spark, args.sales, args.products, args.stores)
    return {
        "checks": checks.summarise_checks(star),
        "failing_sales": checks.failing_sales(star),
    }


@_register_command("monthly-sales", sales=_INPUT, products=_OPTIONAL_INPUT, store_id={})
def _monthly_sales(spark: SparkSession, args: Namespace) -> Tables:
    """Compute monthly sales and their change per store. Without --products, each sale must include its revenue."""
    return {
        "monthly_sales": trends.compute_monthly_change(
            spark, args.sales, args.products, args.store_id
        )
    }


@_register_command(
    "merge-sales",
    loads=_INPUT,
    products=_INPUT,
    into={"required": True},
    backfill_before=_DATE_OPTION,
)
def _merge_sales(spark: SparkSession, args: Namespace) -> Tables:
    """Upsert new and corrected sales into the stored sales table and update its monthly summary."""
    loads_df = load(spark, args.loads, schemas.STORE_SALES)
    products_df = load(spark, args.products, schemas.PRODUCTS)
    return {
        "summary": corrections.maintain_summary(
            loads_df, products_df, args.into, args.backfill_before
        )
    }


@_register_command(
    "restaurant-report",
    products=_INPUT,
    lines=_INPUT,
    category={"default": restaurant.FEATURED_CATEGORY},
    large_above={"type": int, "default": restaurant.LARGE_ORDER_THRESHOLD},
    top={"type": int, "default": restaurant.NUM_TOP_ORDERS},
    order_ids={
        "nargs": "+",
        "type": int,
        "default": (),
        "help": "look into these in place of the top orders",
    },
)
def _restaurant_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report on the menu, order sizes, popular dishes and the highest-spending orders."""
    options = args.category, args.large_above, args.top, args.order_ids
    return restaurant.RestaurantReport(
        spark, args.products, args.lines, *options
    ).tables()


@_register_command(
    "listing-report", listings=_INPUT, city={"required": True}, neighbourhood={}
)
def _listing_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report one city's rental prices by neighbourhood, capacity and the year hosts joined."""
    return ListingReport(spark, args.listings, args.city, args.neighbourhood).tables()


@_register_command(
    "candy-report",
    candies=_INPUT,
    win_range={
        "nargs": 2,
        "type": float,
        "default": VALID_WIN_RANGE,
        "metavar": ("LOW", "HIGH"),
    },
    seed={"type": int, "default": 0},
)
def _candy_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report the candy taste map, its segments and a shortlist per segment."""
    return CandyReport(spark, args.candies, args.win_range, args.seed).tables()


@_register_command(
    "flatten-orders",
    orders=_INPUT,
    quarantine={"metavar": "FOLDER"},
    strict={"action": "store_true"},
)
def _flatten_orders(spark: SparkSession, args: Namespace) -> Tables:
    """Flatten orders to one row per JSON line item. Malformed orders are quarantined, or fail a --strict run."""
    return {"items": flatten_orders(spark, args.orders, args.quarantine, args.strict)}


@_register_command("tag-orders", orders=_INPUT, promotions=_INPUT)
def _tag_orders(spark: SparkSession, args: Namespace) -> Tables:
    """Tag each order with the promotions active on its date."""
    return {"tagged_orders": tag_orders(spark, args.orders, args.promotions)}


@_register_command(
    "promotion-report", orders=_INPUT, promotions=_INPUT, channel={"required": True}
)
def _promotion_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report daily sales with and without promotions, one channel's total, and orders with no promotion."""
    return PromotionReport(spark, args.orders, args.promotions, args.channel).tables()


@_register_command("viewer-summary", users=_INPUT, viewings=_INPUT, last_title={})
def _viewer_summary(spark: SparkSession, args: Namespace) -> Tables:
    """Summarise each user's first and last finished film and their viewing counts."""
    return {
        "viewers": summarise_viewers(spark, args.users, args.viewings, args.last_title)
    }


@_register_command(
    "streak-leaderboard",
    activity=_INPUT,
    users=_INPUT,
    day=_DATE_OPTION,
    length={"type": int, "default": 10},
)
def _streak_leaderboard(spark: SparkSession, args: Namespace) -> Tables:
    """Rank the longest streaks of consecutive active days ending on a given day."""
    return {
        "leaderboard": leaderboard(
            spark, args.activity, args.users, args.day, args.length
        )
    }


@_register_command(
    "streak-report",
    activity=_INPUT,
    day=_DATE_OPTION,
    longest={"type": int, "default": LONGEST},
    leaders={"type": int, "default": LEADERS},
)
def _streak_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report all, longest and active streaks, plus the leaderboard, from an activity log with user names."""
    return StreakReport(
        spark, args.activity, args.day, args.longest, args.leaders
    ).tables()


@_register_command("trend-report", prices=_INPUT, **_MOVING_AVERAGE_OPTIONS)
def _trend_report(spark: SparkSession, args: Namespace) -> Tables:
    """Report a full price series with its moving averages, golden crosses and the gain after each cross."""
    return TrendReport(spark, args.prices, Averages(args.fast, args.slow)).tables()


@_register_command("golden-crosses", prices=_INPUT, **_MOVING_AVERAGE_OPTIONS)
def _golden_crosses(spark: SparkSession, args: Namespace) -> Tables:
    """Find where the fast moving average of a price series crosses above the slow one."""
    return {
        "golden_crosses": find_golden_crosses(
            spark, args.prices, Averages(args.fast, args.slow)
        )
    }


@_register_command("org-chart", chart=_INPUT)
def _org_chart(spark: SparkSession, args: Namespace) -> Tables:
    """Compute reporting chains, report counts and integrity errors for an org chart."""
    edges_df = chart.load_org_chart(spark, args.chart)
    jobs = chart.reporting_chains, chart.report_counts, chart.faults
    return {job.__name__: job(edges_df) for job in jobs}


@_register_command("describe", table=_INPUT)
def _describe(spark: SparkSession, args: Namespace) -> Tables:
    """Profile every column of a table using exact statistics."""
    return {"profile": profile_columns(load(spark, args.table))}


@_register_command(
    "stream",
    job={"required": True, "choices": list(_STREAMS)},
    feed={
        "required": True,
        "metavar": "FOLDER",
        "help": "where the Parquet files arrive",
    },
    into={
        "required": True,
        "metavar": "FOLDER",
        "help": "where the result and the progress are kept",
    },
    every={
        "metavar": "INTERVAL",
        "help": "keep running, like '1 minute'; otherwise stop when caught up",
    },
    files_per_batch={"type": int, "default": FILES_PER_BATCH},
    **{
        name: _OPTIONAL_INPUT
        for _, _, lookup_names in _STREAMS.values()
        for name in lookup_names
    },
)
def _stream(spark: SparkSession, args: Namespace) -> Tables:
    """Run a streaming job that updates a stored result as files arrive."""
    job, source_table, lookup_names = _STREAMS[args.job]
    if missing_flags := [
        _to_cli_flag(name) for name in lookup_names if not getattr(args, name)
    ]:
        raise ValueError(f"the job {args.job} also needs {' and '.join(missing_flags)}")
    stream_df = read_file_stream(spark, args.feed, source_table, args.files_per_batch)
    lookup_dfs = [
        load(spark, getattr(args, name), schemas.SCHEMAS_BY_TABLE[name])
        for name in lookup_names
    ]
    return {args.job: job(stream_df, *lookup_dfs, args.into).run(args.every)}


@_register_command(
    "query",
    name={
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": _QUERY_HELP,
    },
    data_dir={
        "required": True,
        "metavar": "FOLDER",
        "help": "holds the tables as NAME.parquet",
    },
    into={
        "metavar": "FOLDER",
        "help": "keeps a query's table, model or quarantine; by default OUT/stored",
    },
)
def _query(spark: SparkSession, args: Namespace) -> Tables:
    """Run a predefined query with its default parameters."""
    query = QUERIES[args.name]
    if "path" in inspect.signature(query).parameters:
        return {
            args.name: query(
                spark,
                args.data_dir,
                path=args.into or (args.out and f"{args.out}/stored"),
            )
        }
    if args.into:
        raise ValueError(f"{args.name} stores nothing; use --out for its result")
    return {args.name: query(spark, args.data_dir)}
