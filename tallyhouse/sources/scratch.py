"""Intermediate results that outlive any executor, in the folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import TempFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return TempFolder(spark, get_checkpoint_root(spark), purpose).path


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` so that all downstream steps see the same rows."""
    get_checkpoint_root(table.sparkSession)
    return table.checkpoint()


def checkpoint_to_parquet(table: DataFrame, purpose: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that Spark plans downstream joins from the actual size.

    A regular checkpoint inherits its plan's size estimate, which iterative self-joins square on
    every iteration.
    """
    return _write_and_read_back(
        table, create_scratch_folder(table.sparkSession, purpose)
    )


@contextmanager
def staged(table: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like `checkpoint_to_parquet`, but clean up on exit so that long-running streams do not leak files."""
    folder = TempFolder(
        table.sparkSession, get_checkpoint_root(table.sparkSession), "staged"
    )
    try:
        yield _write_and_read_back(table, folder.path, partition_by)
    finally:
        folder.remove()


def _write_and_read_back(
    table: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    table.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/rows")
