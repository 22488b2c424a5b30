"""Fast and slow moving averages, with golden cross detection (the fast average crossing above the slow one)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when, zeroifnull


@dataclass(frozen=True)
class Averages:
    """Window lengths, in rows, of the fast and slow moving averages."""

    fast: int = 50
    slow: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.fast < self.slow:
            raise ValueError(
                f"expected 0 < fast < slow, got {self.fast} and {self.slow}"
            )

    def means(self, fast_sum: Column, slow_sum: Column) -> dict[str, Column]:
        """Build the ``ma_<fast>`` and ``ma_<slow>`` columns from the two rolling sums."""
        return {
            f"ma_{self.fast}": fast_sum.cast("double") / self.fast,
            f"ma_{self.slow}": slow_sum.cast("double") / self.slow,
        }

    def fast_is_above(self, fast_sum: Column, slow_sum: Column) -> Column:
        """Compare the averages by cross-multiplying, so that rounding cannot break a tie."""
        return fast_sum * self.slow > slow_sum * self.fast


def with_crossovers(
    df: DataFrame,
    window: WindowSpec,
    value_col: str,
    ma_windows: Averages,
    state: str | None = None,
) -> DataFrame:
    """Add both moving averages of ``value_col`` over ``window``, and ``golden_cross``.

    An average is null unless its window is full and has no nulls. ``golden_cross`` is the fast average
    on rows where it crosses above the slow one, and null elsewhere. Each row depends on at most
    ``ma_windows.slow`` preceding rows. If ``state`` is set, a boolean column of that name indicates
    whether the fast average is above the slow one.

    ``value_col`` should be a decimal or integer column. Each rolling sum is the difference of two
    cumulative sums, which costs the same for any window length and is exact for those types.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling_sum(length: int) -> Column:
        count = col("_count") - lag("_count", length, 0).over(window)
        return when(
            count == length, col("_sum") - zeroifnull(lag("_sum", length).over(window))
        )

    fast_sum = col("_fast_sum")
    slow_sum = col("_slow_sum")
    is_crossover = col("_above") & ~lag("_above").over(window)
    return (
        df.withColumns(
            {
                "_sum": F.sum(value_col).over(cumulative_window),
                "_count": F.count(value_col).over(cumulative_window),
            }
        )
        .withColumns(
            {
                "_fast_sum": rolling_sum(ma_windows.fast),
                "_slow_sum": rolling_sum(ma_windows.slow),
            }
        )
        .withColumns(ma_windows.means(fast_sum, slow_sum))
        .withColumn("_above", ma_windows.fast_is_above(fast_sum, slow_sum))
        .withColumn("golden_cross", when(is_crossover, col(f"ma_{ma_windows.fast}")))
        .withColumnRenamed("_above", state or "_above")
        .drop("_sum", "_count", "_fast_sum", "_slow_sum", "_above")
    )
