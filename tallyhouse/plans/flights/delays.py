"""Delay statistics not covered by the report: extremes, quartiles and disruption streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.sketches import approx_quartiles
from tallyhouse.operators.filters import filter_min_max
from tallyhouse.operators.streaks import summarise_streaks
from tallyhouse.plans.flights.model import status_count_aggregates, with_status


def get_delay_extremes(flights: DataFrame) -> DataFrame:
    """Return all flights tied for the minimum (``min``) or maximum (``max``) departure delay."""
    departures_df = flights.select(
        "flight_id", "flight_date", "airline", "origin_airport", "departure_delay"
    )
    return filter_min_max(departures_df, "departure_delay")


def compute_delay_quartiles(flights: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate quartiles of non-null delays per origin airport."""
    delay = col("departure_delay")
    return (
        flights.filter(delay.isNotNull())
        .groupBy("origin_airport")
        .agg(
            count("*").alias("flights"),
            F.min(delay).alias("min_delay"),
            *approx_quartiles(delay),
            F.max(delay).alias("max_delay"),
        )
    )


def find_disruption_streaks(flights: DataFrame) -> DataFrame:
    """Find each airport's streaks of days on which more than half the flights were delayed or cancelled."""
    disrupted_days_df = (
        with_status(flights.filter(col("origin_airport").isNotNull()))
        .groupBy("origin_airport", "flight_date")
        .agg(*status_count_aggregates())
        .withColumn("disrupted", col("delayed") + col("canceled"))
        .filter(col("disrupted") > col("ontime"))
    )
    aggregates = [F.sum(name).alias(name) for name in ("total", "disrupted")]
    streaks_df = summarise_streaks(
        disrupted_days_df, ["origin_airport"], "flight_date", *aggregates
    )
    return streaks_df.select(
        "origin_airport", "start_date", "end_date", "streak_len", "total", "disrupted"
    )
