"""Streaming jobs for in-store sales and exported orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.retail.model import with_amounts, with_periods
from tallyhouse.plans.web_orders.items import (
    parse_orders,
    explode_line_items,
    get_malformed_orders,
)
from tallyhouse.plans.web_orders.promotions import with_promo_ids
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.stored_table import Batch, VersionedTable
from tallyhouse.streaming.jobs import (
    StreamJob,
    build_merge_writer,
    build_overwrite_writer,
)


def track_weekly_revenue(
    sales: DataFrame, products: DataFrame, stores: DataFrame, path: str
) -> StreamJob:
    """Maintain order count, revenue and profit per week, location and category. The state holds the exact sums."""
    dated_sales_df = with_periods(sales.filter(col("sale_date").isNotNull()))
    weekly_df = (
        join_dimension(with_amounts(dated_sales_df, products), stores, "store_id")
        .groupBy("start_week", "store_location", "product_category")
        .agg(
            count("*").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("profit").alias("profit"),
        )
    )
    table = VersionedTable(sales.sparkSession, path)
    return StreamJob(
        table.spark,
        build_overwrite_writer(decimals_to_floats(weekly_df), table),
        table.read,
    )


def land_order_items(orders: DataFrame, promotions: DataFrame, path: str) -> StreamJob:
    """Append line items with their promotions to ``path/items``, and malformed orders to ``path/quarantine``.

    The job is stateless. Each batch is parsed once for both tables, and each table skips replays independently.
    """
    items_table, quarantine_table = (
        VersionedTable(orders.sparkSession, f"{path}/{name}")
        for name in ("items", "quarantine")
    )
    columns = [
        "order_id",
        "order_date",
        "product_name",
        "quantity",
        "sales",
        "promo_ids",
    ]

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(parse_orders(batch_df)) as parsed_df:
            items_table.append(
                explode_line_items(with_promo_ids(parsed_df, promotions)).select(
                    columns
                ),
                batch,
            )
            quarantine_table.append(get_malformed_orders(parsed_df), batch)
        quarantine_table.tidy()

    return StreamJob(
        items_table.spark,
        build_merge_writer(orders, items_table, append_batch),
        items_table.read,
    )
