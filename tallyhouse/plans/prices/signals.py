"""Load a price series and compute its moving average crossover signals."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col

from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.crossovers import Averages, with_crossovers
from tallyhouse.operators.windows import apply_chunked_window
from tallyhouse.sources.tables import Source, load

# Ticks can share a timestamp and event ID, so the price is the final tiebreaker.
SERIES_ORDER = ("ts", "event_id", "close")

_TICK_SCHEMA = "event_id bigint, ts timestamp_ntz, value double"


def get_closing_prices(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null timestamp and replace ``value`` with a decimal ``close`` rounded to cents."""
    return (
        ticks.filter(col("ts").isNotNull())
        .withColumn("close", round_to_cents(col("value")))
        .drop("value")
    )


def load_price_series(spark: SparkSession, ticks: Source) -> DataFrame:
    """Load ticks with a date or timestamp ``ts`` and a ``value``, and apply `get_closing_prices`.

    ``event_id`` is optional because daily prices do not need it.
    """
    return get_closing_prices(load(spark, ticks, _TICK_SCHEMA, optional=["event_id"]))


def compute_moving_averages(
    spark: SparkSession, ticks: Source, ma_windows: Averages
) -> DataFrame:
    """Load the price series and add the fast and slow moving averages and ``golden_cross``."""

    def add_crossovers(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_crossovers(df, window, "close", ma_windows)

    series = load_price_series(spark, ticks)
    order_cols = [name for name in SERIES_ORDER if name in series.columns]
    return apply_chunked_window(series, add_crossovers, ma_windows.slow, order_cols)


def find_golden_crosses(
    spark: SparkSession, ticks: Source, ma_windows: Averages
) -> DataFrame:
    """Return the rows of `compute_moving_averages` where the fast average crosses above the slow one."""
    return compute_moving_averages(spark, ticks, ma_windows).filter(
        col("golden_cross").isNotNull()
    )
