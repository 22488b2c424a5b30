"""Repartitioning to increase parallelism on small inputs."""

from pyspark.sql import DataFrame

# Below this much input per core, there are usually fewer Parquet row groups than cores.
_BYTES_PER_CORE = 16 * 2**20


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Each row group is read by a single task, so an input with few row groups leaves most cores idle.
    The DataFrame is returned unchanged, without a shuffle, unless Spark estimates it to be small.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if int(str(estimated_bytes)) < num_cores * _BYTES_PER_CORE
        else df
    )
