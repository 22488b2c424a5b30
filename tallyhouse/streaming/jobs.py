"""File stream readers and table writers with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources import schemas
from tallyhouse.sources.stored_table import Batch, VersionedTable

# Limits the work lost to a failure while a job catches up on a backlog.
FILES_PER_BATCH = 1000

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for monitoring, and tracking it costs a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start.

    Attributes:
        read: Returns the current contents of the output table.
        large_state: Whether the state grows with the data, and so is kept in RocksDB rather than on the heap.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    large_state: bool = False

    def start(
        self, trigger_interval: str | None = None, num_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        Args:
            trigger_interval: How often to poll for new files, such as ``1 minute``. By default the job
                processes the files available now and then stops.
            num_partitions: Number of state partitions, by default the session's shuffle partitions.
                This is fixed at the first start, and each partition adds overhead to every micro-batch.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        settings = {
            **(_ROCKSDB_STATE_STORE_CONF if self.large_state else {}),
            **(
                {"spark.sql.shuffle.partitions": str(num_partitions)}
                if num_partitions
                else {}
            ),
        }
        with _temporary_conf(self.spark, settings):
            return self.writer.trigger(**trigger).start()

    def run(
        self, trigger_interval: str | None = None, num_partitions: int | None = None
    ) -> DataFrame:
        """Call `start`, block until the query finishes or fails, and return the output table's contents."""
        query = self.start(trigger_interval, num_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def build_overwrite_writer(
    aggregate_df: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Build a writer that overwrites ``table`` on each micro-batch. Use when the number of groups is bounded."""
    return _build_batch_writer(
        aggregate_df, table, "complete", lambda batch_df, _: table.replace(batch_df)
    )


def build_upsert_writer(
    aggregate_df: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the groups of a streaming aggregate updated by each micro-batch.

    A replayed batch is not skipped: Spark must run it to rebuild its state, and the upsert is
    idempotent.
    """
    return _build_batch_writer(
        aggregate_df, table, "update", lambda batch_df, _: table.upsert(batch_df, keys)
    )


def build_merge_writer(
    stream_df: DataFrame,
    table: VersionedTable,
    merge_batch: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Build a writer that passes ``merge_batch`` each micro-batch of a stateless stream, with an ID to skip replays."""
    return _build_batch_writer(stream_df, table, "append", merge_batch)


def _build_batch_writer(
    stream_df: DataFrame,
    table: VersionedTable,
    output_mode: str,
    write_batch: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints inside the table's folder, so both are reset together."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch("stream", batch_id))
        table.tidy()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    return writer.foreachBatch(process_batch)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A query copies the config on start, so it can be restored right after."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
