"""Golden cross performance report for a single price series."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.crossovers import Averages, with_crossovers
from tallyhouse.operators.windows import (
    POSITION_COL,
    apply_chunked_window,
    with_running_total,
)
from tallyhouse.plans.prices.signals import SERIES_ORDER, load_price_series
from tallyhouse.plans.report import Report
from tallyhouse.sources.scratch import checkpoint_to_parquet
from tallyhouse.sources.tables import Source


class TrendReport(Report):
    """Report on a price series: its moving averages, golden crosses and the bull phase after each cross."""

    TABLES = ("series", "golden_crosses", "bull_phases")

    def __init__(self, spark: SparkSession, ticks: Source, averages: Averages):
        self._prices = load_price_series(spark, ticks)
        self._averages = averages

    @cached_property
    def signals(self) -> DataFrame:
        """The series with a row index ``step`` and a ``turns_bearish`` flag, checkpointed for reuse by all tables."""

        def add_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
            trend_df = with_crossovers(
                df, window, "close", self._averages, state="bullish"
            )
            turns_bearish = ~col("bullish") & coalesce(
                lag("bullish").over(window), lit(True)
            )
            return trend_df.withColumns(
                {"step": col(POSITION_COL), "turns_bearish": turns_bearish}
            ).drop("bullish")

        order_cols = [name for name in SERIES_ORDER if name in self._prices.columns]
        return checkpoint_to_parquet(
            apply_chunked_window(
                self._prices, add_signals, self._averages.slow, order_cols
            ),
            "signals",
        )

    @cached_property
    def series(self) -> DataFrame:
        return self.signals.drop("step", "turns_bearish")

    @cached_property
    def golden_crosses(self) -> DataFrame:
        return self.series.filter(col("golden_cross").isNotNull())

    @cached_property
    def bull_phases(self) -> DataFrame:
        """One row per ``phase``, from a golden cross to the next row whose fast average is not above the slow one.

        ``points`` is the row count, including both endpoints. For a phase that is still open, the end
        columns, ``points`` and ``price_ratio`` are null.
        """
        is_start = col("golden_cross").isNotNull()
        price_point = struct("step", "ts", "close")
        transitions = self.signals.filter(is_start | col("turns_bearish")).withColumn(
            "starts", is_start.cast("long")
        )
        start = F.min(when(is_start, price_point))
        end = F.min(when(~is_start, price_point))
        return (
            with_running_total(transitions, "starts", "phase", ["step"])
            .filter(col("phase") > 0)
            .groupBy("phase")
            .agg(
                start["ts"].alias("start_ts"),
                start["close"].alias("start_close"),
                end["ts"].alias("end_ts"),
                end["close"].alias("end_close"),
                (end["step"] - start["step"] + 1).alias("points"),
                safe_divide(end["close"], start["close"]).alias("price_ratio"),
            )
        )
