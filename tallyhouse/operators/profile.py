"""Column profiles: counts, range, mean and quartiles.

An exact quartile of ``n`` sorted values is the value at zero-based position ``(n - 1) * q``, rounded
half up. Spark's exact percentiles hold every distinct value in one task, so they are not used.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    first,
    floor,
    hll_sketch_estimate,
    lit,
    log1p,
    map_from_arrays,
    posexplode,
    rint,
    signum,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.measures import safe_divide, sum_or_zero
from tallyhouse.functions.sketches import QUARTILES, distinct_sketch, approx_quartiles
from tallyhouse.sources.scratch import checkpoint

# Buckets per natural-log unit; each integer up to about 2,000 gets its own bucket.
_BUCKET_DENSITY = 2048
# Sub-buckets per bucket in each refinement scan, which also bounds the rows a task sorts per bucket.
_NUM_SUB_BUCKETS = 65_536


def profile_columns(
    df: DataFrame, num_sub_buckets: int = _NUM_SUB_BUCKETS
) -> DataFrame:
    """Return one row of exact statistics per column.

    Numeric columns get ``mean``, ``stddev``, ``min_value``, the quartiles and ``max_value``. Date
    columns get the same in days since 1970-01-01, but no ``stddev``. All other columns get
    ``min_text`` and ``max_text``.

    The input is never sorted. An eager first scan builds a fine-grained histogram to locate each
    quartile's bucket. While that bucket holds more than one distinct value, another scan splits it
    into ``num_sub_buckets`` between its minimum and maximum.
    """
    value = col("value")
    bucket = rint(signum(value) * log1p(F.abs(value)) * _BUCKET_DENSITY)
    buckets = (
        _unpivot_numeric_columns(df)
        .groupBy("index", bucket)
        .agg(count("*").alias("cells"), *_bucket_statistics(value))
    )
    summary = checkpoint(
        _merge_bucket_statistics(buckets, ["index"], F.sum("cells").alias("cells"))
    )

    exact_stats = summary.join(
        _quartiles_within_buckets(df, summary, num_sub_buckets), "index", "left"
    )
    date_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    numeric_profile = _add_column_names_and_nulls(df, exact_stats).select(
        "column_name",
        "non_null",
        "nulls",
        "mean",
        when(~col("column_name").isin(date_cols), col("stddev")).alias("stddev"),
        "min_value",
        *(col(f"{name}_within").alias(name) for name in QUARTILES),
        "max_value",
        *(lit(None).cast("string").alias(name) for name in ("min_text", "max_text")),
    )
    text_cols = [
        name
        for index, name in enumerate(df.columns)
        if index not in _numeric_column_exprs(df)
    ]
    return (
        numeric_profile.unionByName(
            _profile_text_columns(df, text_cols), allowMissingColumns=True
        )
        if text_cols
        else numeric_profile
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Profile each numeric or date column in one scan, with approximate quartiles and distinct counts."""
    value = col("value")
    distinct_estimate = hll_sketch_estimate(
        distinct_sketch(when(value.isNotNull(), xxhash64(value)))
    )
    summary = (
        _unpivot_numeric_columns(df)
        .groupBy("index")
        .agg(
            count("*").alias("cells"),
            count(value).alias("non_null"),
            distinct_estimate.alias("distinct_estimate"),
            avg(value).alias("mean"),
            F.min(value).alias("min_value"),
            *approx_quartiles(value),
            F.max(value).alias("max_value"),
        )
    )
    profile_df = _add_column_names_and_nulls(df, summary).fillna(
        {"distinct_estimate": 0}
    )
    return profile_df.select(
        "column_name",
        "non_null",
        "nulls",
        "distinct_estimate",
        "mean",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def profile_group_sizes(df: DataFrame, count_col: str) -> DataFrame:
    """Return one row of exact statistics for a column of group sizes, in one scan.

    Sizes that sum to ``n`` have fewer than ``sqrt(2 * n)`` distinct values, so each value can have
    its own bucket.
    """
    buckets = df.groupBy(col(count_col).alias("_size")).agg(
        *_bucket_statistics(col(count_col))
    )
    return _merge_bucket_statistics(
        buckets, [], sum_or_zero(col("_size") * col("rows")).alias("members")
    ).select(
        col("non_null").alias("groups"),
        "members",
        "mean",
        "stddev",
        "min_value",
        *(col(name)["least"].alias(name) for name in QUARTILES),
        "max_value",
    )


def _numeric_column_exprs(df: DataFrame) -> dict[int, str]:
    """Map the index of each numeric or date column to a SQL expression that casts it to double."""
    exprs = {}
    for index, field in enumerate(df.schema):
        if isinstance(field.dataType, NumericType):
            exprs[index] = f"double({quoted(field.name)})"
        elif isinstance(field.dataType, DateType):
            exprs[index] = f"double(unix_date({quoted(field.name)}))"
    return exprs


def _unpivot_numeric_columns(
    df: DataFrame, only: Collection[int] | None = None
) -> DataFrame:
    """Unpivot the numeric and date columns into rows of column ``index`` and ``value``."""
    stack_args = [
        f"{index}, {expr}"
        for index, expr in _numeric_column_exprs(df).items()
        if only is None or index in only
    ]
    if not stack_args:
        return df.limit(0).selectExpr("0 as index", "0d as value")
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (index, value)"
    )


def _add_column_names_and_nulls(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``column_name`` and ``nulls`` to a summary of `_unpivot_numeric_columns`, even if ``df`` is empty."""
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(df.columns)).alias("index", "column_name")
    )
    return (
        columns_df.filter(col("index").isin(list(_numeric_column_exprs(df))))
        .join(summary, "index", "left")
        .fillna({"cells": 0, "non_null": 0})
        .withColumn("nulls", col("cells") - col("non_null"))
    )


def _profile_text_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    string_exprs = [f"string({quoted(name)})" for name in col_names]
    stat_exprs = [
        f"struct(count({expr}) non_null, min({expr}) min_text, max({expr}) max_text)"
        for expr in string_exprs
    ]
    return (
        df.selectExpr("count(*) as cells", f"array({', '.join(stat_exprs)}) as columns")
        .select(
            "cells",
            explode(map_from_arrays(lit(list(col_names)), "columns")).alias(
                "column_name", "found"
            ),
        )
        .select(
            "column_name",
            "found.*",
            (col("cells") - col("found.non_null")).alias("nulls"),
        )
    )


def _bucket_statistics(value: Column) -> list[Column]:
    return [
        count(value).alias("rows"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        avg(value).alias("centre"),
        var_pop(value).alias("variance"),
    ]


def _merge_bucket_statistics(
    buckets: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the bucket statistics per key. Each quartile is returned as its bucket and its ``offset`` within it."""
    row_count = col("rows")
    bucket_mean = col("centre")
    window = Window.partitionBy(*keys)
    cumulative_df = buckets.withColumns(
        {
            "rows_before": F.sum(row_count).over(window.orderBy("least")) - row_count,
            "all_rows": F.sum(row_count).over(window),
            "mean": safe_divide(
                F.sum(row_count * bucket_mean).over(window),
                F.sum(row_count).over(window),
            ),
        }
    )

    def find_quantile_bucket(q: float) -> Column:
        offset = floor((col("all_rows") - 1) * q + 0.5) - col("rows_before")
        return F.max(
            when(
                offset.between(0, row_count - 1),
                struct("least", "greatest", row_count, offset.alias("offset")),
            )
        )

    sum_of_squares = F.sum(
        row_count * (col("variance") + (bucket_mean - col("mean")) ** 2)
    )
    return cumulative_df.groupBy(*keys).agg(
        sum_or_zero(row_count).alias("non_null"),
        first("mean").alias("mean"),
        sqrt(safe_divide(sum_of_squares, F.sum(row_count) - 1)).alias("stddev"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        *(find_quantile_bucket(q).alias(name) for name, q in QUARTILES.items()),
        *extra_aggs,
    )


def _quartiles_within_buckets(
    df: DataFrame, summary: DataFrame, num_sub_buckets: int
) -> DataFrame:
    """Return the exact value of each quartile as ``<quartile>_within``, per column ``index``."""
    targets = summary.unpivot("index", list(QUARTILES), "quartile", "bucket").select(
        "index", "quartile", "bucket.least", "bucket.greatest", "bucket.offset"
    )
    is_unresolved = col("least") < col("greatest")
    # Safe to collect and broadcast: there are at most three rows per column.
    while col_indices := {
        row["index"] for row in targets.filter(is_unresolved).collect()
    }:
        refined = _refine_quartile_buckets(
            _unpivot_numeric_columns(df, only=col_indices),
            targets.filter(is_unresolved),
            num_sub_buckets,
        )
        targets = checkpoint(targets.filter(~is_unresolved).unionByName(refined))
    quartile_aggs = [
        F.min(when(col("quartile") == name, col("least"))).alias(f"{name}_within")
        for name in QUARTILES
    ]
    return targets.groupBy("index").agg(*quartile_aggs)


def _refine_quartile_buckets(
    values_df: DataFrame, targets: DataFrame, num_sub_buckets: int
) -> DataFrame:
    """Narrow each quartile's bucket to the sub-bucket that contains it. Shared buckets are counted once."""
    value, bucket_min, bucket_max, row_count = map(
        col, ("value", "least", "greatest", "rows")
    )
    bucket_keys = ["index", "least", "greatest"]
    sub_buckets = (
        values_df.join(broadcast(targets.select(*bucket_keys).distinct()), "index")
        .filter(value.between(bucket_min, bucket_max))
        .groupBy(
            *bucket_keys,
            floor((value - bucket_min) / (bucket_max - bucket_min) * num_sub_buckets),
        )
        .agg(
            count("*").alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn(
            "rows_before",
            F.sum(row_count).over(Window.partitionBy(*bucket_keys).orderBy("low"))
            - row_count,
        )
    )
    offset = col("offset") - col("rows_before")
    matched_df = sub_buckets.join(broadcast(targets), bucket_keys).filter(
        offset.between(0, row_count - 1)
    )
    return matched_df.select("index", "quartile", "low", "high", offset).toDF(
        *targets.columns
    )
