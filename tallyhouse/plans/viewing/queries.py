"""Viewing queries over the ``viewings`` and ``members`` tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.streaks import label_streaks
from tallyhouse.plans.viewing import streaks, viewers
from tallyhouse.sources.tables import read_table

TITLE = "The Lanterns of Vesmora"
AS_OF = date(2025, 9, 28)


def viewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first and last finished film, with counts of viewings started and finished."""
    return viewers.summarise_viewers(
        spark, _read_members(spark, data_dir), _read_viewings(spark, data_dir)
    )


def viewers_by_last_title(
    spark: SparkSession, data_dir: str, title: str = TITLE
) -> DataFrame:
    """Return the members whose most recently finished film is ``title``."""
    return viewers.summarise_viewers(
        spark, _read_members(spark, data_dir), _read_viewings(spark, data_dir), title
    )


def first_viewing_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first logged viewing for each user and day."""
    return viewers.get_first_viewing_per_day(_read_viewings(spark, data_dir))


def approx_monthly_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative distinct user counts."""
    return viewers.estimate_monthly_audience(_read_viewings(spark, data_dir))


def streak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active days, with the gap since the previous one and the streak number."""
    return label_streaks(
        streaks.get_active_days(_read_viewings(spark, data_dir)),
        ["user_id"],
        "view_date",
    )


def streak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and streak of consecutive active days."""
    return streaks.find_all_streaks(
        _read_viewings(spark, data_dir), _read_members(spark, data_dir)
    )


def longest_streaks(spark: SparkSession, data_dir: str, length: int = 5) -> DataFrame:
    """Return the top ``length`` longest streaks of all time."""
    return streaks.longest(
        _read_viewings(spark, data_dir), _read_members(spark, data_dir), length
    )


def streak_leaderboard(
    spark: SparkSession, data_dir: str, day: date = AS_OF, length: int = 10
) -> DataFrame:
    """Return the top ``length`` longest streaks that end on ``day``."""
    return streaks.leaderboard(
        spark,
        _read_viewings(spark, data_dir),
        _read_members(spark, data_dir),
        day,
        length,
    )


def active_streaks(spark: SparkSession, data_dir: str, day: date = AS_OF) -> DataFrame:
    """Rank all streaks that end on or after ``day``."""
    return streaks.rank_active_streaks(
        _read_viewings(spark, data_dir), _read_members(spark, data_dir), day
    )


def _read_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewings")


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")
