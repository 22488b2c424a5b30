"""Joins between fact and dimension tables.

These joins use no broadcast hints. Spark broadcasts a dimension whose size is under
``spark.sql.autoBroadcastJoinThreshold``; a larger one is shuffled, and adaptive query execution
splits the skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import column


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    dim_key: str | None = None,
    suffix: str = "_right",
) -> DataFrame:
    """Left-join the dimension's columns onto the facts; unmatched rows get nulls.

    The dimension's join key is dropped, and ``suffix`` is appended to its conflicting column names.
    """
    dim_key = dim_key or key
    fact_columns = {name.lower() for name in fact_df.columns}
    attributes = [
        column(name).alias(name + suffix if name.lower() in fact_columns else name)
        for name in dim_df.columns
        if name != dim_key
    ]
    lookup_df = dim_df.select(column(dim_key).alias("_lookup_key"), *attributes)
    return fact_df.join(lookup_df, column(key) == col("_lookup_key"), "left").drop(
        "_lookup_key"
    )


def validate_unique_key(dim_df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` on duplicate non-null ``key`` values, which would fan out fact rows in a join."""
    keys_df = dim_df.select(column(key).alias("key")).dropna()
    duplicate = keys_df.groupBy("key").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"{key} must be unique, but {duplicate['key']!r} occurs {duplicate['count']} times"
        )
