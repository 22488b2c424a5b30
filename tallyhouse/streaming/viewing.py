"""Streaming jobs for viewing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from tallyhouse.operators.streaks import merge_streaks
from tallyhouse.plans.viewing.streaks import get_active_days
from tallyhouse.plans.viewing.viewers import compute_viewing_progress
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.stored_table import Batch, VersionedTable
from tallyhouse.streaming.jobs import StreamJob, build_merge_writer, build_upsert_writer


def track_progress(viewings: DataFrame, path: str) -> StreamJob:
    """Maintain each user's viewing counts and first and last finished movie. The state is one row per user."""
    table = VersionedTable(viewings.sparkSession, path)
    writer = build_upsert_writer(compute_viewing_progress(viewings), table, ["user_id"])
    return StreamJob(table.spark, writer, table.read, large_state=True)


def track_streaks(viewings: DataFrame, path: str) -> StreamJob:
    """Maintain each user's streaks of active days; a late-arriving day that fills a gap merges the adjacent streaks.

    The stored streaks record exactly which days were active, so they are the only state. They are clustered
    by ``end_date``, so a batch reads and rewrites only recent streaks and skips older files.
    """
    table = VersionedTable(viewings.sparkSession, path)
    keys = ["user_id"]

    def combine(streaks_df: DataFrame) -> DataFrame:
        return merge_streaks(streaks_df, keys)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        view_date = col("view_date")
        one_day_streaks_df = get_active_days(batch_df).withColumns(
            {"start_date": view_date, "end_date": view_date}
        )
        with staged(combine(one_day_streaks_df)) as streaks_df:
            min_start_date = lit(streaks_df.agg(F.min("start_date")).first()[0]).cast(
                "date"
            )
            is_merge_candidate = col("end_date") >= date_sub(min_start_date, 1)
            table.merge(
                streaks_df,
                keys,
                combine,
                batch,
                among=is_merge_candidate,
                cluster_by=["end_date"],
            )

    return StreamJob(
        table.spark,
        build_merge_writer(viewings.select("user_id", "view_date"), table, merge_batch),
        table.read,
    )
