"""Row filters based on user selections or on a column's minimum and maximum."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_or,
    col,
    explode,
    last_day,
    lit,
    months_between,
    when,
)

from tallyhouse.functions.columns import column
from tallyhouse.functions.dates import month_start
from tallyhouse.sources.scratch import checkpoint


def filter_by_values(
    df: DataFrame, allowed_values: Mapping[str, Collection | None]
) -> DataFrame:
    """Keep the rows that match one of the allowed values in each listed column.

    An empty or missing collection applies no filter. Include ``None`` in the values to match nulls.
    """
    for col_name, values in allowed_values.items():
        if isinstance(values, str):
            raise TypeError(
                f"the choice for {col_name} must be a list of values, not the text {values!r}"
            )
        if values:
            is_allowed = column(col_name).isin(
                [value for value in values if value is not None]
            )
            df = df.filter(
                is_allowed | column(col_name).isNull() if None in values else is_allowed
            )
    return df


def cross_filter(df: DataFrame, selection_df: DataFrame, key: str) -> DataFrame:
    """Semi-join on ``key`` to the eagerly evaluated ``selection_df``; keep all rows if it is empty."""
    selected_keys = checkpoint(selection_df.select(column(key).alias("_selected")))
    if selected_keys.isEmpty():
        return df
    return df.join(selected_keys, column(key).eqNullSafe(col("_selected")), "semi")


def filter_min_max(df: DataFrame, value_col: str) -> DataFrame:
    """Keep the rows with the minimum or maximum ``value_col``, including ties.

    Prepends an ``extreme`` column set to ``min`` or ``max``; a row that is both appears twice.
    """
    is_min = column(value_col) == df.agg(F.min(column(value_col))).scalar()
    is_max = column(value_col) == df.agg(F.max(column(value_col))).scalar()
    labels = array_compact(array(when(is_min, "min"), when(is_max, "max")))
    labelled_df = df.filter(is_min | is_max).select(labels.alias("extreme"), "*")
    return labelled_df.withColumn("extreme", explode("extreme"))


def filter_relative_month(df: DataFrame, date_col: str, *months_back: int) -> DataFrame:
    """Keep the rows dated ``months_back`` months before the latest month in the data; 0 is that month.

    The latest date is computed eagerly, so the result is one scan with literal date ranges. Adds ``months_back``.
    """
    latest_month = month_start(
        lit(df.agg(F.max(column(date_col))).first()[0]).cast("date")
    )
    month_starts = [add_months(latest_month, -months) for months in months_back]
    filtered_df = df.filter(
        reduce(
            or_,
            (
                column(date_col).between(start, last_day(start))
                for start in month_starts
            ),
        )
    )
    return filtered_df.withColumn(
        "months_back",
        months_between(latest_month, month_start(column(date_col))).cast("int"),
    )


def build_range_predicate(df: DataFrame, col_name: str) -> Column:
    """Build a min/max predicate matching every value of ``col_name``, using literals to allow data skipping."""
    value = column(col_name)
    min_value, max_value, has_nulls = df.agg(
        F.min(value), F.max(value), bool_or(value.isNull())
    ).collect()[0]
    return value.between(min_value, max_value) | (value.isNull() & lit(bool(has_nulls)))
