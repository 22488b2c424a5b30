"""Report on the sales lift from promotions."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    sequence,
    size,
    when,
)

from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.money import AMOUNT_PART_COLUMNS, combine_amount_parts
from tallyhouse.operators.aggregates import count_non_nulls, roll_up
from tallyhouse.plans.report import Report
from tallyhouse.plans.web_orders.items import compute_daily_sales
from tallyhouse.plans.web_orders.promotions import (
    PROMOTION_SCHEMA,
    get_unpromoted_orders,
    with_promo_ids,
)
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Source, load

_ORDER_SCHEMA = "order_date date, fulfillment string, line_items string"


class PromotionReport(Report):
    """Promotion lift per channel, total sales for one ``channel``, and non-null counts for unpromoted orders."""

    TABLES = ("lift", "channel_total", "unpromoted_counts")

    def __init__(
        self, spark: SparkSession, orders: Source, promotions: Source, channel: str
    ):
        self._orders = load(spark, orders, _ORDER_SCHEMA, keep_others=True)
        self._promotions = load(spark, promotions, PROMOTION_SCHEMA)
        self._channel = channel

    @cached_property
    def channel_days(self) -> DataFrame:
        """Orders aggregated by channel and date, checkpointed so that they are parsed only once."""
        return checkpoint(compute_daily_sales(self._orders, "fulfillment"))

    @cached_property
    def lift(self) -> DataFrame:
        """Sales by channel and ``promoted`` flag. ``lift`` is the ratio of daily sales to the non-promotion baseline.

        Day counts cover every date from the first order to the last, including dates with no orders.
        """
        daily = self.channel_days.filter(col("order_date").isNotNull())
        date_range = daily.agg(
            sequence(F.min("order_date"), F.max("order_date")).alias("dates")
        )
        calendar = self._with_promoted(
            date_range.select(explode("dates").alias("order_date"))
        )
        day_counts = calendar.agg(
            array(count_if(~col("promoted")), count_if("promoted"))
        ).scalar()

        placeholder_rows = daily.select(
            "fulfillment", explode(lit([False, True])).alias("promoted")
        )
        padded = self._with_promoted(daily).unionByName(
            placeholder_rows, allowMissingColumns=True
        )
        totals = combine_amount_parts(
            roll_up(
                padded, ["fulfillment", "promoted"], ["orders", *AMOUNT_PART_COLUMNS]
            ),
            "sales",
        )
        baseline = F.max(when(~col("promoted"), col("daily_sales"))).over(
            Window.partitionBy("fulfillment")
        )
        num_days = day_counts[col("promoted").cast("int")]
        return (
            totals.select(
                "fulfillment", "promoted", num_days.alias("days"), "orders", "sales"
            )
            .withColumn("daily_sales", safe_divide(col("sales"), col("days")))
            .withColumn("lift", safe_divide(col("daily_sales"), baseline))
        )

    @cached_property
    def channel_total(self) -> DataFrame:
        channel_sales = self.channel_days.filter(col("fulfillment") == self._channel)
        return combine_amount_parts(
            roll_up(channel_sales, [], AMOUNT_PART_COLUMNS), "sales"
        )

    @cached_property
    def unpromoted_counts(self) -> DataFrame:
        return count_non_nulls(get_unpromoted_orders(self._orders, self._promotions))

    def _with_promoted(self, df: DataFrame) -> DataFrame:
        return with_promo_ids(df, self._promotions).withColumn(
            "promoted", size("promo_ids") > 0
        )
