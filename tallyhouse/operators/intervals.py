"""Binned range joins between dates and the closed date intervals that contain them.

A plain ``between`` join compares every row with every interval. Instead, dates are divided into
bins, each interval is exploded to the bins it overlaps, and a row is compared only with the
intervals in its own bin. This is an equi-join and produces no duplicate pairs.

An interval with a null bound, or one that ends before it starts, matches nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
)

# Performs best when close to the typical interval length.
BIN_DAYS = 32
# Bin IDs wrap around at this count, which caps the fan-out of open-ended intervals (e.g. until year 9999).
_NUM_BINS = 128


def join_intervals(
    rows: DataFrame,
    intervals: DataFrame,
    day: str,
    start: str,
    end: str,
    how: str = "inner",
    bin_days: int = BIN_DAYS,
) -> DataFrame:
    """Join on ``start <= day <= end``; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported kind of join: {how}")
    join_condition = (_bin_id(day, bin_days) == col("_bin")) & col(day).between(
        col(start), col(end)
    )
    return rows.join(
        _explode_to_bins(intervals, start, end, bin_days), join_condition, how
    ).drop("_bin")


def with_interval_labels(
    rows: DataFrame,
    intervals: DataFrame,
    day: str,
    start: str,
    end: str,
    label: str,
    into: str,
    bin_days: int = BIN_DAYS,
) -> DataFrame:
    """Add the array column ``into`` with the sorted ``label`` values of the intervals that contain ``day``.

    ``rows`` is never aggregated, so it may be a streaming DataFrame.
    """
    intervals_by_bin = (
        _explode_to_bins(intervals, start, end, bin_days)
        .groupBy("_bin")
        .agg(sort_array(collect_list(struct(label, start, end))).alias("_nearby"))
    )
    matches = F.filter(
        "_nearby", lambda interval: col(day).between(interval[start], interval[end])
    )
    return (
        rows.join(intervals_by_bin, _bin_id(day, bin_days) == col("_bin"), "left")
        .withColumn(into, coalesce(matches[label], array()))
        .drop("_bin", "_nearby")
    )


def _explode_to_bins(
    intervals: DataFrame, start: str, end: str, bin_days: int
) -> DataFrame:
    first_period = _period_index(start, bin_days)
    periods = sequence(
        first_period, least(_period_index(end, bin_days), first_period + _NUM_BINS - 1)
    )
    exploded_df = intervals.filter(col(start) <= col(end)).withColumn(
        "_bin", explode(periods)
    )
    return exploded_df.withColumn("_bin", pmod("_bin", lit(_NUM_BINS)))


def _bin_id(day: str, bin_days: int) -> Column:
    return pmod(_period_index(day, bin_days), lit(_NUM_BINS))


def _period_index(day: str, bin_days: int) -> Column:
    return floor(unix_date(day) / bin_days)
