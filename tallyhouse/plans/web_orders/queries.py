"""Order queries over the ``sales_orders`` and ``promotions`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import count_non_nulls
from tallyhouse.plans.web_orders import items, promotions
from tallyhouse.plans.web_orders.report import PromotionReport
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table

CHANNEL = "Online"


def order_items_flat(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return one row per line item. Malformed orders are quarantined at ``path``, by default a scratch directory."""
    return items.flatten_orders(
        spark,
        _orders(spark, data_dir),
        path or create_scratch_folder(spark, "quarantine"),
    )


def channel_sales_total(
    spark: SparkSession, data_dir: str, channel: str = CHANNEL
) -> DataFrame:
    """Return the total sales of one fulfilment channel."""
    return items.compute_channel_total(_orders(spark, data_dir), channel)


def product_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantity and sales per product, with the month-over-month change in quantity."""
    return items.compute_monthly_product_sales(_orders(spark, data_dir))


def orders_with_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order, tagged with each promotion active on its order date."""
    return promotions.tag_orders(
        spark, *_read_orders_and_promotions(spark, data_dir)
    ).drop("line_items")


def orders_without_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column non-null counts for the orders that match no promotion."""
    return count_non_nulls(
        promotions.get_unpromoted_orders(*_read_orders_and_promotions(spark, data_dir))
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's order count, sales and share of total sales."""
    return promotions.compute_promotion_results(
        *_read_orders_and_promotions(spark, data_dir)
    )


def promotion_lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's average daily sales on promotion and non-promotion days."""
    return PromotionReport(
        spark, *_read_orders_and_promotions(spark, data_dir), CHANNEL
    ).lift


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_orders")


def _read_orders_and_promotions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _orders(spark, data_dir), read_table(spark, data_dir, "promotions")
