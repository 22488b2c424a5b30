"""Market basket analysis of menu items that are ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.sources.scratch import checkpoint_to_parquet


def dishes_together(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return support, confidence in both directions and lift for each product pair that co-occurs in an order.

    A basket holds an order's distinct items that match ``products``, so its size is bounded by the menu size.
    Identical baskets are grouped and counted before being exploded, and pair counts are partially
    aggregated before the shuffle.
    """
    matched_lines = lines.join(
        products, lines["item_id"] == products["product_id"], "semi"
    )
    itemsets = matched_lines.groupBy("order_id").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    baskets = checkpoint_to_parquet(
        itemsets.groupBy("items").agg(count("*").alias("orders")), "baskets"
    )
    total_orders = baskets.agg(F.sum("orders")).scalar()

    basket_items = baskets.select("*", posexplode("items").alias("place", "item_a"))
    item_b = explode(F.slice("items", col("place") + 2, size("items")))
    pair_counts = (
        basket_items.withColumn("item_b", item_b)
        .groupBy("item_a", "item_b")
        .agg(F.sum("orders").alias("orders"))
    )
    item_counts = basket_items.groupBy(col("item_a").alias("product_id")).agg(
        F.sum("orders").alias("holding")
    )
    item_counts = item_counts.join(
        products.select("product_id", "product_name"), "product_id"
    )
    for suffix in "ab":
        pair_counts = pair_counts.join(
            item_counts.toDF(f"item_{suffix}", f"holding_{suffix}", f"name_{suffix}"),
            f"item_{suffix}",
        )

    order_count = col("orders")
    return pair_counts.select(
        "item_a",
        "item_b",
        "name_a",
        "name_b",
        order_count,
        (order_count / total_orders).alias("support"),
        (order_count / col("holding_a")).alias("confidence_a"),
        (order_count / col("holding_b")).alias("confidence_b"),
        (order_count / col("holding_a") / (col("holding_b") / total_orders)).alias(
            "lift"
        ),
    )
