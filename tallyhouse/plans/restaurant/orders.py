"""Load, enrich and aggregate order lines, which have one row per item ordered."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyhouse.functions.dates import parse_us_date
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.aggregates import collect_sorted_lists
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordering import (
    add_global_row_number,
    add_summary_position,
    top_k,
)
from tallyhouse.operators.profile import profile_group_sizes
from tallyhouse.sources import schemas
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Source, load

# Null marker used in the point-of-sale CSV export.
NULL_TOKEN = "NULL"

_BASKET_LIST_COLUMNS = {"items_ordered": "item_name", "category_ordered": "category"}


def load_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load order lines and parse ``order_date``. ``bad_date`` flags non-null values that failed to parse."""
    raw_date = col("order_date")
    parsed_date = parse_us_date(raw_date, year_digits=2)
    raw_df = load(spark, source, schemas.ORDER_DETAILS, null_token=NULL_TOKEN)
    return raw_df.withColumns(
        {
            "order_date": parsed_date,
            "bad_date": raw_date.isNotNull() & parsed_date.isNull(),
        }
    )


def publish_order_lines(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the parsed order lines and return its new contents."""
    table = VersionedTable(spark, path)
    table.replace(load_order_lines(spark, source))
    return table.read()


def with_menu_items(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Left join order lines to the menu; unmatched lines get null menu columns."""
    return join_dimension(lines, menu, "item_id", "product_id")


def compute_order_sizes(lines: DataFrame) -> DataFrame:
    """Count the lines in each order as ``num_items``."""
    return lines.groupBy("order_id").agg(count("*").alias("num_items"))


def rank_by_size(order_sizes: DataFrame) -> DataFrame:
    """Assign a global row number to each order, from largest to smallest."""
    return add_global_row_number(order_sizes, [desc("num_items"), "order_id"])


def size_profile(order_sizes: DataFrame) -> DataFrame:
    """Return one row with the order count, line count and distribution of lines per order."""
    renames = {
        "groups": "orders",
        "members": "line_count",
        "min_value": "min_items",
        "max_value": "max_items",
    }
    return profile_group_sizes(order_sizes, "num_items").withColumnsRenamed(renames)


def item_popularity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank item names from most to least ordered, each with its alphabetically first category."""
    item_counts = (
        _count_lines_per_dish(lines, menu)
        .groupBy("item_name")
        .agg(F.sum("count").alias("item_freq"), F.min("category").alias("category"))
    )
    return _rank_by_frequency(item_counts, "item_freq", "item_name")


def category_popularity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank categories from most to least ordered."""
    category_counts = (
        _count_lines_per_dish(lines, menu)
        .groupBy("category")
        .agg(F.sum("count").alias("category_freq"))
    )
    return _rank_by_frequency(category_counts, "category_freq", "category")


def build_baskets(enriched_lines: DataFrame) -> DataFrame:
    """Return one row per order with parallel arrays of item names and categories."""
    return collect_sorted_lists(
        enriched_lines,
        ["order_id"],
        "order_details_id",
        _BASKET_LIST_COLUMNS,
        count("*").alias("num_items"),
    )


def get_top_order_lines(enriched_lines: DataFrame, k: int) -> DataFrame:
    """Return the lines of the top ``k`` orders by spend, with each order's ``spend_rank``."""
    order_spend = enriched_lines.groupBy("order_id").agg(
        sum_or_zero("price").alias("spend")
    )
    top_orders = top_k(order_spend, k, [desc("spend"), "order_id"]).select(
        "order_id", col("position").alias("spend_rank")
    )
    return enriched_lines.join(top_orders, "order_id").select(
        *enriched_lines.columns, "spend_rank"
    )


def build_top_baskets(top_lines: DataFrame) -> DataFrame:
    """Return one row per top order with its item and category arrays.

    ``order_time`` is the lexicographic minimum of the time strings, which may not be the earliest time.
    """
    baskets = collect_sorted_lists(
        top_lines,
        ["spend_rank", "order_id"],
        "order_details_id",
        _BASKET_LIST_COLUMNS,
        sum_or_zero("price").alias("order_rev"),
        F.min("order_date").alias("order_date"),
        F.min("order_time").alias("order_time"),
    )
    return baskets.withColumnRenamed("spend_rank", "position")


def compute_category_spend(enriched_lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate spend and line count by category and any extra ``keys``, sorted by spend descending."""
    return (
        enriched_lines.groupBy(*keys, "category")
        .agg(*_spend_aggregates())
        .orderBy(desc("spend"), *keys, "category")
    )


def compute_category_spend_with_totals(top_lines: DataFrame) -> DataFrame:
    """Aggregate category spend for each top order, plus totals across them in rows with a null ``order_id``."""
    group_cols = ["order_id", "spend_rank", "category"]
    return top_lines.groupingSets([group_cols, ["category"]], *group_cols).agg(
        *_spend_aggregates()
    )


def _spend_aggregates() -> list[Column]:
    return [sum_or_zero("price").alias("spend"), count("*").alias("line_count")]


def _count_lines_per_dish(lines: DataFrame, menu: DataFrame) -> DataFrame:
    return with_menu_items(lines.groupBy("item_id").count(), menu)


def _rank_by_frequency(
    counts: DataFrame, frequency_col: str, name_col: str
) -> DataFrame:
    """Rank by descending frequency, then name. ``counts`` is small: at most one row more than the menu."""
    ranked = add_summary_position(counts, [desc(frequency_col), name_col])
    return ranked.withColumn("position", col("position").cast("long"))
