"""Streaks of consecutive days (gaps and islands).

``daily_df`` must have one row per key and day. Raw activity can be reduced to that grain with an
ordinary aggregation, which limits skew: no key has more rows than there are days in the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, when


def label_streaks(daily_df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add ``gap_days`` since the key's previous date, ``is_break`` (0 or 1), and a 1-based ``streak`` number."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    return (
        daily_df.withColumn("gap_days", datediff(date_col, lag(date_col).over(window)))
        .withColumn("is_break", when(col("gap_days") == 1, 0).otherwise(1))
        .withColumn(
            "streak",
            F.sum("is_break").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )


def summarise_streaks(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and ``streak``, with its length, start and end dates, and any extra ``aggregates``."""
    return (
        label_streaks(daily_df, keys, date_col)
        .groupBy(*keys, "streak")
        .agg(
            count("*").alias("streak_len"),
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            *aggregates,
        )
    )


def merge_streaks(streaks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent or overlapping ``start_date`` to ``end_date`` intervals."""
    window = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    max_previous_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        streaks_df.withColumn(
            "_is_break",
            when(datediff("start_date", max_previous_end) <= 1, 0).otherwise(1),
        )
        .withColumn("_streak", F.sum("_is_break").over(window))
        .groupBy(*keys, "_streak")
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
        .withColumn("streak_len", datediff("end_date", "start_date").cast("long") + 1)
        .drop("_streak")
    )
