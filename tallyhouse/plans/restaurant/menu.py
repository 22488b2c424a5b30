"""Build, profile and summarise the restaurant menu."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.measures import mean
from tallyhouse.functions.money import parse_money_columns
from tallyhouse.operators.filters import filter_min_max
from tallyhouse.operators.profile import profile_columns


def build_menu(products: DataFrame) -> DataFrame:
    """Map products to the menu schema: ``product_id``, ``item_name``, ``category`` and a decimal ``price``."""
    return parse_money_columns(products, ["product_price"]).select(
        "product_id",
        col("product_name").alias("item_name"),
        col("product_category").alias("category"),
        col("product_price").alias("price"),
    )


def filter_by_category(menu: DataFrame, category: str) -> DataFrame:
    """Return the menu items in ``category``."""
    return menu.filter(col("category") == category)


def profile(menu: DataFrame, category: str | None = None) -> DataFrame:
    """Profile every column for the full menu (``scope`` is ``all``) and for ``category``, if given."""
    overall = profile_columns(menu).select(lit("all").alias("scope"), "*")
    if category is None:
        return overall
    return overall.union(
        profile_columns(filter_by_category(menu, category)).select(lit(category), "*")
    )


def category_summary(menu: DataFrame) -> DataFrame:
    """Return the item count and average price for each category."""
    return menu.groupBy("category").agg(
        count("*").alias("num_dish"), mean("price").alias("avg_price")
    )


def price_extremes(menu: DataFrame, category: str) -> DataFrame:
    """Return the lowest- and highest-priced items, with ties, overall (``scope`` is ``all``) and in ``category``."""
    overall = filter_min_max(menu, "price").select(lit("all").alias("scope"), "*")
    return overall.union(
        filter_min_max(filter_by_category(menu, category), "price").select(
            lit(category), "*"
        )
    )
