"""Streaming jobs for flight reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.filters import build_range_predicate
from tallyhouse.plans.flights.model import (
    status_count_aggregates,
    join_code_lookups,
    with_status,
)
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.stored_table import Batch, VersionedTable
from tallyhouse.streaming.jobs import (
    StreamJob,
    build_merge_writer,
    build_overwrite_writer,
)


def land_flights(reports: DataFrame, path: str) -> StreamJob:
    """Append deduplicated flights with their status, no matter how late a duplicate arrives.

    The stored IDs are the only state. Duplicates are identical in every column, so only stored flights
    within the batch's date range need to be checked. Unlike Spark's streaming deduplication, this
    also reduces large numbers of duplicates before the shuffle.
    """
    table = VersionedTable(reports.sparkSession, path)

    def filter_new_flights(flights_df: DataFrame) -> DataFrame:
        candidates_df = table.read().filter(
            build_range_predicate(flights_df, "flight_date")
        )
        # Semi-join the stored flights against the batch first so that Spark can broadcast a small batch.
        existing_df = candidates_df.join(flights_df, "flight_id", "semi")
        return flights_df.join(existing_df, "flight_id", "anti")

    def append_batch(batch_df: DataFrame, _: Batch) -> None:
        with staged(batch_df.distinct()) as flights_df:
            new_df = filter_new_flights(flights_df) if table.version() else flights_df
            table.append(new_df.sortWithinPartitions("flight_date"))

    columns = [
        "flight_id",
        "flight_date",
        "airline",
        "origin_airport",
        "departure_delay",
        "status",
    ]
    return StreamJob(
        table.spark,
        build_merge_writer(with_status(reports).select(columns), table, append_batch),
        table.read,
    )


def track_daily_status(reports: DataFrame, codes: DataFrame, path: str) -> StreamJob:
    """Maintain status counts per day and airline. These counts are the only state."""
    keys = ["flight_date", "airline_name"]
    counts_df = (
        join_code_lookups(with_status(reports), codes, keys)
        .groupBy(*keys)
        .agg(*status_count_aggregates())
        .withColumn("pct_delayed", safe_divide(col("delayed"), col("total")))
    )
    table = VersionedTable(reports.sparkSession, path)
    return StreamJob(table.spark, build_overwrite_writer(counts_df, table), table.read)
