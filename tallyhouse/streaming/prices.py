"""Streaming moving-average trend signals for multiple price series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.operators.crossovers import Averages
from tallyhouse.operators.ordering import top_k_per_group
from tallyhouse.plans.prices.signals import SERIES_ORDER, get_closing_prices
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.stored_table import Batch, VersionedTable
from tallyhouse.streaming.jobs import StreamJob, build_merge_writer

_SERIES_KEY = "event_type"
_SUM_TYPE = DecimalType(38, 2)


def track_signals(
    ticks: DataFrame, path: str, averages: Averages | None = None
) -> StreamJob:
    """Maintain the latest price, both moving averages and the ``bullish`` flag for each ``event_type``.

    Each stored row also holds its series' ``recent`` ticks, up to the length of the slow window.
    That is enough state to handle out-of-order data: an evicted tick can never re-enter the window.
    """
    table, averages = VersionedTable(ticks.sparkSession, path), averages or Averages()

    def combine(partials_df: DataFrame) -> DataFrame:
        return _compute_signals(partials_df, averages)

    def merge_batch(prices_df: DataFrame, batch: Batch) -> None:
        latest_df = top_k_per_group(
            prices_df,
            averages.slow,
            [_SERIES_KEY],
            [desc(name) for name in SERIES_ORDER],
        )
        recent_df = latest_df.select(
            _SERIES_KEY, array(struct(*SERIES_ORDER)).alias("recent")
        )
        counts_df = prices_df.groupBy(_SERIES_KEY).agg(count("*").alias("points"))
        with staged(
            combine(counts_df.unionByName(recent_df, allowMissingColumns=True))
        ) as changes_df:
            table.merge(changes_df, [_SERIES_KEY], combine, batch)

    writer = build_merge_writer(get_closing_prices(ticks), table, merge_batch)
    return StreamJob(table.spark, writer, lambda: table.read().drop("recent"))


def _compute_signals(partials_df: DataFrame, averages: Averages) -> DataFrame:
    """Compute one signal row per series from partial aggregates holding ``points``, ``recent`` ticks or both."""
    newest_first = sort_array(flatten(collect_list("recent")), asc=False)
    series_df = partials_df.groupBy(_SERIES_KEY).agg(
        F.sum("points").alias("points"),
        F.slice(newest_first, 1, averages.slow).alias("recent"),
    )
    latest_tick = get("recent", 0)
    sums = _trailing_sum(averages.fast), _trailing_sum(averages.slow)
    return series_df.withColumns(
        {
            "last_ts": latest_tick["ts"],
            "close": latest_tick["close"].cast("double"),
            **averages.means(*sums),
            "bullish": averages.fast_is_above(*sums),
        }
    )


def _trailing_sum(window_size: int) -> Column:
    """Sum the last ``window_size`` prices. Return null if the window is incomplete or contains a null."""
    closes = F.slice("recent.close", 1, window_size)
    total = aggregate(
        closes, lit(0).cast(_SUM_TYPE), lambda acc, close: (acc + close).cast(_SUM_TYPE)
    )
    return when(size(closes) == window_size, total)
