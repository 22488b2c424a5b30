"""Window calculations over ordered series, including series too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lag,
    sequence,
    zeroifnull,
)

from tallyhouse.functions.columns import null_safe_join_condition
from tallyhouse.operators.ordering import (
    BLOCK_COL,
    ROW_IN_BLOCK_COL,
    SortKeys,
    add_global_row_number,
    sort_into_blocks,
)

# The 1-based global row number, available within `apply_chunked_window`.
POSITION_COL = "_position"

_MIN_CHUNK_ROWS = 16_384


def with_lag_difference(
    summary_df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: SortKeys,
    partition_by: Sequence[str],
) -> DataFrame:
    """Add the difference in ``value_col`` from the previous row; null for the first row of each key.

    Intended for aggregated data with one row per key and period, since a single task processes
    all rows of a key.
    """
    previous_value = lag(value_col).over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return summary_df.withColumn(output_col, col(value_col) - previous_value)


def with_running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: SortKeys,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, including the current row and treating null as 0.

    Each sorted block computes a local running total, then adds the key's total from the preceding
    blocks as an offset.
    """
    blocks_df = sort_into_blocks(df, [*partition_by, *order_by])
    block_keys = [*partition_by, BLOCK_COL]

    offset_window = (
        Window.partitionBy(*partition_by)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*block_keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(*block_keys, F.sum("_sum").over(offset_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(ROW_IN_BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned_df = blocks_df.repartitionById(
        max(1, blocks_df.rdd.getNumPartitions()), BLOCK_COL
    )
    local_totals_df = repartitioned_df.withColumn(
        output_col, zeroifnull(F.sum(value_col).over(running_window))
    )
    # Only a block's first key can continue from earlier blocks, so the broadcast has at most one row per block.
    return (
        local_totals_df.alias("within")
        .join(
            broadcast(offsets_df).alias("carried"),
            null_safe_join_condition("within", "carried", block_keys),
            "left",
        )
        .select("within.*", "_carried")
        .withColumn(output_col, col(output_col) + zeroifnull("_carried"))
        .drop(BLOCK_COL, ROW_IN_BLOCK_COL, "_carried")
    )


def apply_chunked_window(
    df: DataFrame,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback_rows: int,
    order_by: SortKeys,
    partition_by: Sequence[str] = (),
    chunk_rows: int | None = None,
) -> DataFrame:
    """Apply, in parallel, a window calculation that needs at most ``lookback_rows`` preceding rows.

    The sorted rows are split into overlapping chunks, each prefixed with copies of the preceding
    ``lookback_rows`` rows. The copies are dropped after ``window_fn(df, window)`` is applied, so the
    result matches that of a single window over each full series.
    """
    chunk_rows = chunk_rows or max(_MIN_CHUNK_ROWS, 16 * lookback_rows)
    if chunk_rows < lookback_rows:
        raise ValueError(
            f"chunks of {chunk_rows} rows cannot supply {lookback_rows} rows of history"
        )

    row_index = col(POSITION_COL) - 1
    primary_chunk = floor(row_index / chunk_rows)
    last_chunk = floor((row_index + lookback_rows) / chunk_rows)
    numbered_df = add_global_row_number(df, [*partition_by, *order_by], POSITION_COL)
    chunked_df = numbered_df.withColumn(
        "_chunk", explode(sequence(primary_chunk, last_chunk))
    )
    window = Window.partitionBy("_chunk", *partition_by).orderBy(POSITION_COL)
    return (
        window_fn(chunked_df, window)
        .filter(col("_chunk") == primary_chunk)
        .drop("_chunk", POSITION_COL)
    )
