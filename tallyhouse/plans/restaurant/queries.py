"""Restaurant queries over the ``order_details`` and ``products`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.plans.restaurant import menu, orders
from tallyhouse.plans.restaurant.report import FEATURED_CATEGORY, RestaurantReport
from tallyhouse.sources.tables import read_table


def restaurant_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by category for the five highest-spending orders, per order and in total."""
    return decimals_to_floats(_build_report(spark, data_dir).top_orders_spend)


def menu_profile(
    spark: SparkSession, data_dir: str, category: str | None = FEATURED_CATEGORY
) -> DataFrame:
    """Profile the full menu and one category: missing values, range, mean and quartiles."""
    return menu.profile(
        menu.build_menu(read_table(spark, data_dir, "products")), category
    )


def menu_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and average price for each category."""
    return _build_report(spark, data_dir).category_summary


def menu_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced menu items, overall and in the Italian category."""
    return decimals_to_floats(_build_report(spark, data_dir).price_extremes)


def order_lines_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order line column: range, quartiles and missing values."""
    return _build_report(spark, data_dir).lines_profile


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct orders."""
    return _build_report(spark, data_dir).order_count


def order_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the distribution of lines per order."""
    return _build_report(spark, data_dir).size_profile


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by line count."""
    return _build_report(spark, data_dir).ranked_orders


def large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with more than twelve lines."""
    return _build_report(spark, data_dir).large_orders


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines left joined to their menu items."""
    return decimals_to_floats(_build_report(spark, data_dir).dishes)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank menu items from most to least ordered."""
    return _build_report(spark, data_dir).item_popularity


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank menu categories from most to least ordered."""
    return _build_report(spark, data_dir).category_popularity


def dishes_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support, confidence and lift for each pair of menu items that co-occurs in an order."""
    return _build_report(spark, data_dir).dishes_together


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with parallel arrays of item names and categories."""
    return orders.build_baskets(_build_report(spark, data_dir).dishes)


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-spending orders with their items."""
    return decimals_to_floats(_build_report(spark, data_dir).top_orders)


def top_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the highest-spending order."""
    return decimals_to_floats(_build_report(spark, data_dir).top_order_lines)


def top_order_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by category for the highest-spending order."""
    return decimals_to_floats(_build_report(spark, data_dir).top_order_spend)


def top_orders_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend by category across the five highest-spending orders."""
    return decimals_to_floats(
        orders.compute_category_spend(_build_report(spark, data_dir).top_lines)
    )


def top_orders_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by category for each of the five highest-spending orders."""
    return decimals_to_floats(
        orders.compute_category_spend(
            _build_report(spark, data_dir).top_lines, "order_id"
        )
    )


def _build_report(spark: SparkSession, data_dir: str) -> RestaurantReport:
    products = read_table(spark, data_dir, "products")
    lines = read_table(spark, data_dir, "order_details")
    return RestaurantReport(spark, products, lines)
