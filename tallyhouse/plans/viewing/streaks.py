"""Per-user streaks of consecutive active days. A day is active if it has any viewing, finished or not."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordering import SortKeys, add_global_row_number, top_k
from tallyhouse.operators.streaks import summarise_streaks
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Source, load

_STREAK_COLUMNS = ("streak", "streak_len", "start_date", "end_date")


def streak_sort_keys() -> SortKeys:
    """Return the sort keys shared by all streak rankings."""
    return [desc("streak_len"), "user_id", "start_date"]


def get_active_days(activity: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` and ``view_date`` pairs."""
    valid_activity = activity.filter(
        col("user_id").isNotNull() & col("view_date").isNotNull()
    )
    return valid_activity.select("user_id", "view_date").distinct()


def find_all_streaks(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Return all streaks for every user, including single-day streaks."""
    return _join_user_names(_summarise_user_streaks(get_active_days(activity)), users)


def find_named_streaks(activity: DataFrame) -> DataFrame:
    """Return all streaks from activity that includes ``user_name``, taking the maximum name within each streak."""
    max_name = F.max("user_name").alias("user_name")
    active_days = (
        activity.dropna(subset=["user_id", "view_date"])
        .groupBy("user_id", "view_date")
        .agg(max_name)
    )
    return summarise_streaks(active_days, ["user_id"], "view_date", max_name).select(
        "user_id", "user_name", *_STREAK_COLUMNS
    )


def longest(activity: DataFrame, users: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` longest streaks of all time."""
    return _get_top_streaks_with_names(
        _summarise_user_streaks(get_active_days(activity)), limit, users
    )


def find_streaks_ending_on(activity: DataFrame, day: date) -> DataFrame:
    """Return the streaks whose end date is exactly ``day``."""
    return _find_streaks_for_active_users(activity, col("view_date") == day).filter(
        col("end_date") == day
    )


def leaderboard(
    spark: SparkSession, activity: Source, users: Source, day: date, limit: int
) -> DataFrame:
    """Return the top ``limit`` longest streaks that end on ``day``.

    ``users`` may contain duplicates, so the activity log can also serve as the user source.
    """
    streaks = find_streaks_ending_on(
        load(spark, activity, "user_id bigint, view_date date"), day
    )
    return _get_top_streaks_with_names(
        streaks, limit, load(spark, users, "user_id bigint, user_name string")
    )


def rank_active_streaks(activity: DataFrame, users: DataFrame, day: date) -> DataFrame:
    """Rank all streaks that end on or after ``day``, longest first."""
    active = _find_streaks_for_active_users(activity, col("view_date") >= day).filter(
        col("end_date") >= day
    )
    with_names = _join_user_names(active, users)
    return add_global_row_number(with_names, streak_sort_keys()).select(
        "position", *with_names.columns
    )


def _summarise_user_streaks(active_days: DataFrame) -> DataFrame:
    return summarise_streaks(active_days, ["user_id"], "view_date")


def _find_streaks_for_active_users(activity: DataFrame, condition: Column) -> DataFrame:
    """Return all streaks of users with a row matching ``condition``. Other users are filtered out before the sort."""
    active_users = activity.filter(condition).select("user_id").distinct()
    return _summarise_user_streaks(
        get_active_days(activity).join(active_users, "user_id", "semi")
    )


def _get_top_streaks_with_names(
    streaks: DataFrame, limit: int, users: DataFrame
) -> DataFrame:
    """Compute the top streaks eagerly, then broadcast them to look up names without shuffling all of ``users``."""
    top_streaks = checkpoint(top_k(streaks, limit, streak_sort_keys()))
    top_users = users.join(broadcast(top_streaks), "user_id", "semi")
    return _join_user_names(
        top_streaks,
        broadcast(
            top_users.groupBy("user_id").agg(F.max("user_name").alias("user_name"))
        ),
    )


def _join_user_names(streaks: DataFrame, users: DataFrame) -> DataFrame:
    joined = join_dimension(streaks, users.select("user_id", "user_name"), "user_id")
    return joined.select(*joined.drop(*_STREAK_COLUMNS).columns, *_STREAK_COLUMNS)
