"""Deterministic Gaussian jitter to reduce overplotting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stddev_samp, struct

from tallyhouse.functions.noise import standard_normal

# Standard deviation of the noise, as a fraction of the column's standard deviation.
JITTER_SCALE = 0.05


def with_jitter(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    scale: float = JITTER_SCALE,
    seed: int = 0,
) -> DataFrame:
    """Add ``<column>_sd``, the sample standard deviation, and ``<column>_jittered`` for each column.

    A row's random draws depend only on its unique ``key``, the column name and ``seed``, so they
    are stable across task retries and repartitioning.
    """
    stddevs = df.agg(
        struct(*(stddev_samp(name).alias(name) for name in columns))
    ).scalar()
    df = df.withColumn("_deviations", stddevs)
    for name in columns:
        stddev = col("_deviations")[name]
        noise = scale * stddev * standard_normal(lit(seed), lit(name), col(key))
        df = df.withColumns(
            {f"{name}_sd": stddev, f"{name}_jittered": col(name) + noise}
        )
    return df.drop("_deviations")
