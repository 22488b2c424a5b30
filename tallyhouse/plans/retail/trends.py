"""Sales trends: month-over-month change, date drill-down, running totals and moving averages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month, when, year

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.aggregates import roll_up
from tallyhouse.operators.crossovers import Averages, with_crossovers
from tallyhouse.operators.windows import with_lag_difference, with_running_total
from tallyhouse.plans.retail.model import (
    MEASURES,
    summarise_sales,
    with_amounts,
    with_periods,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import Source, load

_UNIT_SALES_SCHEMA = "sale_date date, store_id bigint, product_id bigint, units bigint"
_REVENUE_SALES_SCHEMA = "sale_date date, store_id string, revenue decimal(38, 18)"


def compute_monthly_change(
    spark: SparkSession,
    sales: Source,
    products: Source | None = None,
    store_id: int | str | None = None,
) -> DataFrame:
    """Aggregate sales by store and month, with the change from the store's previous month with sales.

    If ``products`` is omitted, ``sales`` must have a ``revenue`` column and store IDs may be names.
    If ``store_id`` is given, only that store's rows are read.
    """
    sales = _drop_null_dates(
        load(
            spark,
            sales,
            _REVENUE_SALES_SCHEMA if products is None else _UNIT_SALES_SCHEMA,
        )
    )
    if store_id is not None:
        sales = sales.filter(col("store_id") == store_id)

    group_keys = ["store_id", "start_month"]
    if products is None:
        monthly = roll_up(with_periods(sales), group_keys, ["revenue"])
    else:
        monthly = summarise_sales(
            sales, load(spark, products, schemas.PRODUCTS), group_keys
        )
    monthly = monthly.select(
        "store_id",
        year("start_month").alias("year"),
        month("start_month").alias("month"),
        col("revenue").alias("monthly_sales"),
    )
    return with_lag_difference(
        monthly, "monthly_sales", "mom_sales_diff", ["year", "month"], ["store_id"]
    )


def filter_to_busiest_store(sales: DataFrame) -> DataFrame:
    """Filter to the store with the most sales rows, breaking ties by lowest store ID."""
    store_counts = sales.filter(col("store_id").isNotNull()).groupBy("store_id").count()
    return sales.join(
        store_counts.orderBy(desc("count"), "store_id").limit(1), "store_id", "semi"
    )


def roll_up_date_hierarchy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the measures by month, week within month, and day, with the grain in ``level``."""
    hierarchy = ["start_month", "start_week", "sale_date"]
    level = when(col("start_week").isNull(), "month").when(
        col("sale_date").isNull(), "week"
    )
    return (
        summarise_sales(_drop_null_dates(sales), products, hierarchy)
        .groupingSets([hierarchy[:1], hierarchy[:2], hierarchy], *hierarchy)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .select(level.otherwise("day").alias("level"), "*")
    )


def compute_running_units(sales: DataFrame) -> DataFrame:
    """Return each sale with its store's running total of units, including the current row."""
    order_by = ["sale_date", "sale_id", "loaded_at", "units"]
    return with_running_total(
        sales.select("store_id", *order_by),
        "units",
        "running_units",
        order_by,
        ["store_id"],
    )


def compute_revenue_crossovers(
    sales: DataFrame, products: DataFrame, ma_windows: Averages
) -> DataFrame:
    """Compute daily revenue per store, with moving averages and upward crossovers."""
    # A store sells a product only a few times a day, so pre-aggregating by product is not worth the cost.
    daily = (
        with_amounts(
            _drop_null_dates(sales).filter(col("store_id").isNotNull()), products
        )
        .groupBy("store_id", "sale_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    return with_crossovers(
        daily,
        Window.partitionBy("store_id").orderBy("sale_date"),
        "revenue",
        ma_windows,
    )


def _drop_null_dates(sales: DataFrame) -> DataFrame:
    return sales.filter(col("sale_date").isNotNull())
