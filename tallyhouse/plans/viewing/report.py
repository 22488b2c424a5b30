"""Streak report for a user activity log."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyhouse.operators.ordering import add_global_row_number, top_k
from tallyhouse.plans.report import Report
from tallyhouse.plans.viewing.streaks import streak_sort_keys, find_named_streaks
from tallyhouse.sources.scratch import checkpoint_to_parquet
from tallyhouse.sources.tables import Source, load

LONGEST, LEADERS = 5, 10


class StreakReport(Report):
    """Streaks and three streak rankings, computed from a log of ``user_id``, ``user_name`` and ``view_date``.

    Args:
        day: As-of date. Leaderboard streaks end on this date; active streaks end on or after it.
        longest: Maximum number of rows in the all-time longest streaks table.
        leaders: Maximum number of rows in the leaderboard.
    """

    TABLES = ("streaks", "longest", "leaderboard", "active")

    def __init__(
        self,
        spark: SparkSession,
        log: Source,
        day: date,
        longest: int = LONGEST,
        leaders: int = LEADERS,
    ):
        self._log = load(spark, log, "user_id bigint, user_name string, view_date date")
        self._day = day
        self._longest = longest
        self._leaders = leaders

    @cached_property
    def streaks(self) -> DataFrame:
        """All streaks, checkpointed so that the other tables reuse the result."""
        return checkpoint_to_parquet(find_named_streaks(self._log), "streaks")

    @cached_property
    def longest(self) -> DataFrame:
        return top_k(self.streaks, self._longest, streak_sort_keys())

    @cached_property
    def leaderboard(self) -> DataFrame:
        return top_k(
            self.streaks.filter(col("end_date") == self._day),
            self._leaders,
            streak_sort_keys(),
        )

    @cached_property
    def active(self) -> DataFrame:
        ranked = add_global_row_number(
            self.streaks.filter(col("end_date") >= self._day), streak_sort_keys()
        )
        return ranked.select("position", *self.streaks.columns)

    def positions(self) -> DataFrame:
        """Return every streak with its position in each of the three rankings, or null where it is unranked."""
        join_keys = ["user_id", "streak"]
        streaks = self.streaks
        # These two rankings are bounded by their row limits, so they are safe to broadcast.
        rankings = {
            "longest": broadcast(self.longest),
            "leaderboard": broadcast(self.leaderboard),
        }
        rankings["active"] = self.active
        for name, ranked in rankings.items():
            streaks = streaks.join(
                ranked.select(*join_keys, col("position").alias(f"{name}_position")),
                join_keys,
                "left",
            )
        return streaks.select(
            *self.streaks.columns, *(f"{name}_position" for name in rankings)
        )
