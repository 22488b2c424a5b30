"""Top-k selection and row numbering.

``order_by`` takes column names or sort expressions such as ``F.desc("total")``. End it with a
unique key as a tiebreaker, or the order of ties is nondeterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.sources.scratch import checkpoint

SortKeys = Sequence[Column | str]

BLOCK_COL = "_block"
ROW_IN_BLOCK_COL = "_row_in_block"

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_k(df: DataFrame, k: int, order_by: SortKeys) -> DataFrame:
    """Return the top ``k`` rows with a leading ``position`` column. Each task emits only its local top ``k``."""
    return add_summary_position(df.orderBy(*order_by).limit(k), order_by).select(
        "position", *df.columns
    )


def top_k_per_group(
    df: DataFrame, k: int, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position`` within the group."""

    def keep_top_k(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return add_summary_position(input_df, order_by, group_cols).filter(
            col("position") <= k
        )

    # Up to this threshold, Spark applies the per-task limit before the shuffle automatically.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_k(
            df.withColumn("_task", spark_partition_id()), [*keys, "_task"]
        ).drop("_task")
    return keep_top_k(df, keys)


def head_and_tail(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first and last ``n`` rows in ascending order (nulls first), without a full sort.

    ``side`` is ``head`` or ``tail``, and ``position`` is the row number within the whole table.
    """
    row_count = df.agg(count("*")).scalar()
    head = top_k(df, n, order_by)
    tail = top_k(df, n, [desc(name) for name in order_by])
    tail = tail.withColumn("position", row_count + 1 - col("position"))
    return head.select(lit("head").alias("side"), "*").union(
        tail.select(lit("tail"), "*")
    )


def add_summary_position(
    summary_df: DataFrame, order_by: SortKeys, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the row number ``position`` to a table known to be small, such as one row per product.

    A single task sorts each window partition; use `add_global_row_number` for fact-sized tables.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return summary_df.withColumn("position", row_number().over(window))


def add_global_row_number(
    df: DataFrame, order_by: SortKeys, output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a table of any size."""
    blocks = sort_into_blocks(df, order_by)
    rows_before = F.sum("count").over(Window.orderBy(BLOCK_COL)) - col("count")
    offsets = (
        blocks.groupBy(BLOCK_COL)
        .count()
        .select(BLOCK_COL, rows_before.alias("_rows_before"))
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return (
        blocks.join(broadcast(offsets), BLOCK_COL)
        .withColumn(output_col, col("_rows_before") + col(ROW_IN_BLOCK_COL) + 1)
        .drop(BLOCK_COL, ROW_IN_BLOCK_COL, "_rows_before")
    )


def sort_into_blocks(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Range-partition into sorted blocks of similar size, adding `BLOCK_COL` and the zero-based `ROW_IN_BLOCK_COL`.

    The input partition ID is the last range key, so even a heavily skewed sort key is spread over
    several blocks. Block boundaries are sampled and differ between evaluations, so the result is
    checkpointed eagerly.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    position_cols = {
        BLOCK_COL: spark_partition_id(),
        ROW_IN_BLOCK_COL: monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1),
    }
    return checkpoint(
        partitioned_df.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
