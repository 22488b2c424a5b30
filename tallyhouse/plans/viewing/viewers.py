"""Per-user viewing progress and audience metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.aggregates import first_per_group
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import Source, load

_USERS_EXPORT_SCHEMA = "user_id bigint, created_at date, country_code string"
_ACTIVITY_EXPORT_SCHEMA = (
    "user_id bigint, view_date date, movie_name string, finished bigint"
)


def load_activity_export(
    spark: SparkSession, users_path: str, activity_path: str
) -> DataFrame:
    """Read the user and activity CSV exports and inner join them on ``user_id``. Both start with an ``id`` column."""
    users = read_csv(spark, users_path, _USERS_EXPORT_SCHEMA, renames={0: "user_id"})
    activity = read_csv(
        spark, activity_path, _ACTIVITY_EXPORT_SCHEMA, renames={"date": "view_date"}
    )
    return users.join(activity, "user_id")


def compute_viewing_progress(viewings: DataFrame) -> DataFrame:
    """Compute each user's ``started`` and ``finished`` counts and their first and last finished film.

    Films are ordered by date (nulls first), then by ``viewing_id``. This is a single aggregation, so skewed
    keys such as shared accounts are partially aggregated before the shuffle, and ``viewings`` may be a stream.
    """
    is_finished = col("finished") == 1
    finished_viewing = when(
        is_finished, struct("view_date", "viewing_id", "movie_name")
    )
    first = F.min(finished_viewing)
    last = F.max(finished_viewing)
    return (
        viewings.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("started"),
            count_if(is_finished).alias("finished"),
            first["view_date"].alias("first_date"),
            first["movie_name"].alias("first_name"),
            last["view_date"].alias("last_date"),
            last["movie_name"].alias("last_name"),
        )
    )


def summarise_viewers(
    spark: SparkSession, users: Source, viewings: Source, last_title: str | None = None
) -> DataFrame:
    """Return the viewing progress and sign-up date of each user in ``users`` with at least one finished film.

    If ``last_title`` is given, keep only users whose last finished film has that title.
    """
    progress = compute_viewing_progress(load(spark, viewings, schemas.VIEWINGS)).filter(
        col("finished") > 0
    )
    if last_title is not None:
        progress = progress.filter(col("last_name") == last_title)
    return progress.join(
        load(spark, users, "user_id bigint, created_at date"), "user_id"
    ).select(
        "user_id",
        "created_at",
        "first_date",
        "first_name",
        "last_date",
        "last_name",
        "started",
        "finished",
    )


def get_first_viewing_per_day(viewings: DataFrame) -> DataFrame:
    """Deduplicate viewings by user and day, keeping the lowest ``viewing_id``."""
    return first_per_group(viewings, ["user_id", "view_date"], ["viewing_id"])


def estimate_monthly_audience(viewings: DataFrame) -> DataFrame:
    """Return monthly viewing counts with approximate monthly and cumulative distinct user counts.

    The cumulative count merges the monthly HyperLogLog sketches, so user IDs are never shuffled.
    """
    monthly = (
        viewings.filter(col("user_id").isNotNull() & col("view_date").isNotNull())
        .groupBy(month_start("view_date").alias("start_month"))
        .agg(count("*").alias("viewings"), distinct_sketch("user_id").alias("users"))
    )
    cumulative_sketch = hll_union_agg("users").over(Window.orderBy("start_month"))
    return monthly.select(
        "start_month",
        "viewings",
        hll_sketch_estimate("users").alias("viewers"),
        hll_sketch_estimate(cumulative_sketch).alias("viewers_to_date"),
    )
