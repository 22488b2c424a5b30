"""Aggregations whose naive Spark form drops nulls, loses ordering or shuffles all rows of a key to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct
from pyspark.sql.types import DecimalType

from tallyhouse.functions.columns import column
from tallyhouse.functions.labels import format_percent
from tallyhouse.functions.measures import safe_divide, sum_or_zero


def roll_up(
    summary: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the additive ``measures`` of a summary to the coarser grain ``keys``."""
    return summary.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by`` ascending with nulls first."""
    return _select_one_per_group(df, keys, order_by, F.min)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, ordered by ``order_by`` ascending with nulls first."""
    return _select_one_per_group(df, keys, order_by, F.max)


def collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    list_columns: Mapping[str, str],
    *measures: Column,
) -> DataFrame:
    """Collect columns into aligned lists sorted by ``order_by``, preserving nulls and duplicates.

    ``list_columns`` maps each output column to its source column. A group's lists must fit in one row.
    """
    entries = sort_array(
        collect_list(struct(col(order_by).alias("_order"), *list_columns.values()))
    )
    return (
        df.groupBy(*keys)
        .agg(*measures, entries.alias("_entries"))
        .withColumns(
            {name: col("_entries")[source] for name, source in list_columns.items()}
        )
        .drop("_entries")
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row with the non-null count of each column, as ``<column>_count``."""
    return df.agg(*(count(column(name)).alias(f"{name}_count") for name in df.columns))


def with_pct_total(
    summary: DataFrame, measure: str, label: str | None = None
) -> DataFrame:
    """Add ``pct_total``, each row's fraction of the total ``measure``, or null if the total is 0.

    Intended for small summaries: the total is computed in one partition to avoid rescanning the fact table.
    If ``label`` is set, also adds a column of that name with the formatted percentage, such as ``41.0%``.
    """
    value = col(measure)
    total = F.sum(measure).over(Window.partitionBy())
    pct_df = summary.withColumn("pct_total", safe_divide(value, total))
    return (
        pct_df.withColumn(label, format_percent(value, total, decimals=1))
        if label
        else pct_df
    )


def decimals_to_floats(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all sums and comparisons, so those stay exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: column(name).cast("double") for name in decimal_columns}
    )


def _select_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per group. Partial aggregation means that each task shuffles only one row per group."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_row = agg_func(struct(*map(column, (*order_by, *other_columns)))).alias(
        "_picked"
    )
    grouped = df.groupBy(*map(column, keys)).agg(selected_row)
    return grouped.select(*map(column, keys), "_picked.*").select(
        *map(column, df.columns)
    )
