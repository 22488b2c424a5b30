"""Restaurant report covering the menu, order patterns, and the highest-spending orders."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tallyhouse.operators.filters import filter_by_values
from tallyhouse.operators.profile import profile_columns
from tallyhouse.plans.report import Report
from tallyhouse.plans.restaurant import menu, orders, pairs
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Source, load

FEATURED_CATEGORY = "Italian"
LARGE_ORDER_THRESHOLD = 12
NUM_TOP_ORDERS = 5

_MENU_SCHEMA = "product_id bigint, product_name string, product_category string, product_price string"


class RestaurantReport(Report):
    """Report tables built from a product price list and order lines.

    Args:
        category: Menu category to profile separately, including its lowest- and highest-priced items.
        large_above: Orders with more lines than this threshold are classified as large.
        top: Number of highest-spending orders to analyse.
        order_ids: Specific orders to analyse instead of the top orders; they are ranked among themselves.
    """

    TABLES = (
        "menu_profile",
        "category_profile",
        "price_extremes",
        "category_summary",
        "lines_profile",
        "size_profile",
        "order_count",
        "ranked_orders",
        "large_orders",
        "item_popularity",
        "category_popularity",
        "dishes_together",
        "top_orders",
        "top_order_lines",
        "top_order_spend",
        "top_orders_spend",
    )

    def __init__(
        self,
        spark: SparkSession,
        products: Source,
        lines: Source,
        category: str = FEATURED_CATEGORY,
        large_above: int = LARGE_ORDER_THRESHOLD,
        top: int = NUM_TOP_ORDERS,
        order_ids: Sequence[int] = (),
    ):
        self._products = load(
            spark, products, _MENU_SCHEMA, null_token=orders.NULL_TOKEN
        )
        self._lines = orders.load_order_lines(spark, lines).drop("bad_date")
        self._category = category
        self._large_above = large_above
        self._top = len(order_ids) or top
        self._order_ids = order_ids

    @cached_property
    def _menu(self) -> DataFrame:
        return menu.build_menu(self._products)

    @cached_property
    def dishes(self) -> DataFrame:
        """All order lines joined to their menu items."""
        return orders.with_menu_items(self._lines, self._menu)

    @cached_property
    def top_lines(self) -> DataFrame:
        """The `dishes` rows of the top orders, checkpointed so that downstream tables don't recompute them."""
        candidate_lines = filter_by_values(self.dishes, {"order_id": self._order_ids})
        return checkpoint(orders.get_top_order_lines(candidate_lines, self._top))

    @cached_property
    def menu_profile(self) -> DataFrame:
        return profile_columns(self._menu)

    @cached_property
    def category_profile(self) -> DataFrame:
        return profile_columns(menu.filter_by_category(self._menu, self._category))

    @cached_property
    def price_extremes(self) -> DataFrame:
        return menu.price_extremes(self._menu, self._category)

    @cached_property
    def category_summary(self) -> DataFrame:
        return menu.category_summary(self._menu)

    @cached_property
    def lines_profile(self) -> DataFrame:
        return profile_columns(self._lines)

    @cached_property
    def size_profile(self) -> DataFrame:
        return orders.size_profile(orders.compute_order_sizes(self._lines))

    @cached_property
    def order_count(self) -> DataFrame:
        return self._lines.agg(count_distinct("order_id").alias("orders"))

    @cached_property
    def ranked_orders(self) -> DataFrame:
        return orders.rank_by_size(orders.compute_order_sizes(self._lines))

    @cached_property
    def large_orders(self) -> DataFrame:
        return orders.compute_order_sizes(self._lines).filter(
            col("num_items") > self._large_above
        )

    @cached_property
    def item_popularity(self) -> DataFrame:
        return orders.item_popularity(self._lines, self._menu)

    @cached_property
    def category_popularity(self) -> DataFrame:
        return orders.category_popularity(self._lines, self._menu)

    @cached_property
    def dishes_together(self) -> DataFrame:
        return pairs.dishes_together(self._lines, self._products)

    @cached_property
    def top_orders(self) -> DataFrame:
        return orders.build_top_baskets(self.top_lines)

    @cached_property
    def top_order_lines(self) -> DataFrame:
        return self.top_lines.filter(col("spend_rank") == 1).drop("spend_rank")

    @cached_property
    def top_order_spend(self) -> DataFrame:
        return orders.compute_category_spend(self.top_order_lines)

    @cached_property
    def top_orders_spend(self) -> DataFrame:
        return orders.compute_category_spend_with_totals(self.top_lines)
