"""Parse, flatten and aggregate order line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, posexplode_outer, zeroifnull

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.json_arrays import parse_json_array
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import combine_amount_parts, sum_amount_parts
from tallyhouse.operators.nested import (
    decode_json,
    explode_elements,
    get_malformed_rows,
    flatten_struct,
)
from tallyhouse.operators.partitioning import repartition_across_cores
from tallyhouse.operators.windows import with_lag_difference
from tallyhouse.sources.scratch import checkpoint_to_parquet
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Source, load

LINE_ITEM_SCHEMA = "struct<product: struct<product_name: string, product_price: double>, quantity: bigint>"


def flatten_orders(
    spark: SparkSession,
    orders: Source,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten ``orders`` with `explode_line_items`, without silently dropping malformed orders.

    Malformed orders are either written eagerly to a table at ``quarantine`` or, with ``strict``, fail the job.
    Each order is parsed once.
    """
    if strict == bool(quarantine):
        raise ValueError("either name a quarantine folder or ask for strict mode")
    parsed_orders = parse_orders(
        load(spark, orders, "line_items string", keep_others=True)
    )
    if quarantine:
        parsed_orders = checkpoint_to_parquet(parsed_orders, "decoded-orders")
        VersionedTable(spark, quarantine).replace(get_malformed_orders(parsed_orders))
    return explode_line_items(parsed_orders, strict)


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse the ``line_items`` JSON for `explode_line_items` and `get_malformed_orders`."""
    return decode_json(repartition_across_cores(orders), "line_items", LINE_ITEM_SCHEMA)


def explode_line_items(parsed_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per line item with its ``sales``. An order without items yields one row with null item columns.

    Malformed orders are dropped, or fail the job if ``strict`` is set.
    """
    items = flatten_struct(
        flatten_struct(
            explode_elements(parsed_orders, "line_items", strict), "line_items"
        ),
        "product",
    )
    return items.withColumn("sales", col("product_price") * col("quantity"))


def get_malformed_orders(parsed_orders: DataFrame) -> DataFrame:
    """Return the original rows of orders whose ``line_items`` is not a valid JSON array of line items."""
    return get_malformed_rows(parsed_orders, "line_items")


def compute_channel_total(orders: DataFrame, channel: str) -> DataFrame:
    """Return a single row with the total ``sales`` of a fulfilment channel. Orders are filtered before parsing."""
    items = explode_line_items(
        parse_orders(orders.filter(col("fulfillment") == channel))
    )
    return combine_amount_parts(items.agg(*_sales_amount_columns()), "sales")


def compute_monthly_product_sales(orders: DataFrame) -> DataFrame:
    """Aggregate quantity and sales by product and month, with the quantity change from the product's previous month."""
    monthly = (
        explode_line_items(parse_orders(orders.filter(col("order_date").isNotNull())))
        .filter(col("product_name").isNotNull())
        .groupBy("product_name", month_start("order_date").alias("start_month"))
        .agg(sum_or_zero("quantity").alias("quantity"), *_sales_amount_columns())
    )
    monthly = combine_amount_parts(monthly, "sales")
    return with_lag_difference(
        monthly, "quantity", "mom_quantity_diff", ["start_month"], ["product_name"]
    )


def compute_daily_sales(orders: DataFrame, *group_keys: str) -> DataFrame:
    """Count orders, including malformed ones, and sum the sales amount parts by ``order_date`` and ``group_keys``."""
    items = posexplode_outer(
        parse_json_array(col("line_items"), LINE_ITEM_SCHEMA)
    ).alias("place", "item")
    return (
        repartition_across_cores(orders)
        .select("order_date", *group_keys, items)
        .select(
            "order_date",
            *group_keys,
            "place",
            "item.product.product_price",
            "item.quantity"
        )
        .groupBy("order_date", *group_keys)
        .agg(
            count_if(zeroifnull("place") == 0).alias("orders"), *_sales_amount_columns()
        )
    )


def _sales_amount_columns() -> list[Column]:
    return sum_amount_parts(col("product_price"), col("quantity"))
