"""Materialize an operator's intermediate results as Parquet in the cluster's shared checkpoint directory.

If an executor is lost, only the current step is recomputed. Staging also lets Spark plan the next join
from actual sizes and split skewed keys, which it cannot do while one side is still being aggregated.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import staged, checkpoint_to_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly checkpoint ``df`` for the lifetime of the application."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return checkpoint_to_parquet(df, purpose)


@contextmanager
def workspace() -> Iterator[Stage]:
    """Yield a function that eagerly materializes a DataFrame and retains it until the ``with`` block exits."""
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            with _eager_shuffle_cleanup(df.sparkSession):
                return stack.enter_context(staged(df))

        yield stage


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a step's shuffle files without waiting for garbage collection, as they are not read after it is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
