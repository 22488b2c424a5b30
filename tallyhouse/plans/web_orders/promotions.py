"""Range joins between orders and promotions. Promotion start and end dates are inclusive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.money import AMOUNT_PART_COLUMNS, combine_amount_parts
from tallyhouse.operators.aggregates import roll_up
from tallyhouse.operators.intervals import join_intervals, with_interval_labels
from tallyhouse.plans.web_orders.items import compute_daily_sales
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Source, load

PROMOTION_SCHEMA = "promo_id string, start_date date, end_date date"

_RANGE_JOIN_COLUMNS = {"day": "order_date", "start": "start_date", "end": "end_date"}


def tag_orders(spark: SparkSession, orders: Source, promotions: Source) -> DataFrame:
    """Return one row per order and matching promotion. Unmatched orders appear once with a null ``promo_id``."""
    orders = load(spark, orders, "order_date date", keep_others=True)
    promotions = load(spark, promotions, PROMOTION_SCHEMA)
    return join_intervals(orders, promotions, **_RANGE_JOIN_COLUMNS, how="left").select(
        *orders.columns, "promo_id"
    )


def get_unpromoted_orders(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return the `tag_orders` rows with a null ``promo_id``, using an anti join to avoid tagging every order."""
    unmatched_orders = join_intervals(
        orders, promotions, **_RANGE_JOIN_COLUMNS, how="anti"
    )
    return unmatched_orders.withColumn("promo_id", lit(None).cast("string"))


def with_promo_ids(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add a sorted ``promo_ids`` array of matching promotions, without duplicating rows."""
    return with_interval_labels(
        orders, promotions, **_RANGE_JOIN_COLUMNS, label="promo_id", into="promo_ids"
    )


def compute_promotion_results(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute the order count, sales, average daily sales and share of total sales for each promotion with orders.

    Orders are parsed once and pre-aggregated to one row per day before the range join.
    """
    daily = checkpoint(compute_daily_sales(orders))
    promoted = join_intervals(daily, promotions, **_RANGE_JOIN_COLUMNS)
    totals = roll_up(
        promoted,
        ["promo_id", "promo_name", "start_date", "end_date"],
        ["orders", *AMOUNT_PART_COLUMNS],
    )
    sales = col("sales")
    total_sales = combine_amount_parts(
        roll_up(daily, [], AMOUNT_PART_COLUMNS), "sales"
    ).scalar()
    return combine_amount_parts(totals, "sales").select(
        "promo_id",
        "promo_name",
        "orders",
        sales,
        safe_divide(sales, datediff("end_date", "start_date") + 1).alias("daily_sales"),
        safe_divide(sales, total_sales).alias("pct_total"),
    )
