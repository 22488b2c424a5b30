"""Flight queries on the ``flights`` and ``flight_codes`` tables of a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.flights import delays, panels
from tallyhouse.plans.flights.model import (
    ALL_FLIGHTS,
    FlightFilter,
    count_flights,
    build_status_model,
)
from tallyhouse.plans.flights.report import (
    TopKSelection,
    build_flight_report,
    apply_cross_filters,
    publish_summary,
)
from tallyhouse.sources.scratch import checkpoint, create_scratch_folder
from tallyhouse.sources.tables import read_table

MONDAY_TO_FRIDAY = FlightFilter(days=(1, 2, 3, 4, 5))

_FILTER_KEYS = ("city", "airline_name", "day_of_week")


def flight_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its status, airline, origin airport and cancellation reason."""
    return build_status_model(*_read_inputs(spark, data_dir))


def flight_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of all panels for Monday to Friday, with the three busiest cities selected."""
    report = build_flight_report(
        spark, *_read_inputs(spark, data_dir), MONDAY_TO_FRIDAY, TopKSelection(cities=3)
    )
    return report.stacked_counts()


def flight_filter_summary(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the summary table that serves the report under any filter, to a scratch folder by default."""
    return publish_summary(
        spark,
        *_read_inputs(spark, data_dir),
        path or create_scratch_folder(spark, "flight-summary")
    )


def flight_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities, airlines and weekdays that the report can be filtered by."""
    return panels.filter_options(_load_flight_counts(spark, data_dir, _FILTER_KEYS))


def flight_kpis(
    spark: SparkSession, data_dir: str, chosen: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Return the overall counts and shares, with their display labels."""
    return panels.headline(_load_flight_counts(spark, data_dir, [], chosen))


def flight_monthly_status(
    spark: SparkSession, data_dir: str, chosen: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Return the counts and shares of on-time, delayed and cancelled flights by month of the year."""
    return panels.compute_monthly_status(
        _load_flight_counts(spark, data_dir, ["flight_month"], chosen)
    )


def flight_top_cities(
    spark: SparkSession, data_dir: str, chosen: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Return the ten cities with the most departures."""
    return panels.get_top_cities(
        _load_flight_counts(spark, data_dir, ["city"], chosen)
    ).select("position", "city", "total")


def airline_delay_rates(
    spark: SparkSession, data_dir: str, chosen: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Return the ten airlines with the highest share of delayed departures."""
    rates_df = panels.compute_airline_delay_rates(
        _load_flight_counts(spark, data_dir, ["airline_name"], chosen)
    )
    return rates_df.select(
        "position", "airline_name", "total", "delayed", "pct_delayed"
    )


def cancellations_by_weekday(
    spark: SparkSession, data_dir: str, chosen: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Return the distribution of cancellations by day of the week."""
    weekdays_df = panels.compute_cancellations_by_weekday(
        _load_flight_counts(spark, data_dir, ["day_of_week"], chosen)
    )
    return weekdays_df.select("day_of_week", "canceled", "pct_total")


def cancellation_reasons(
    spark: SparkSession, data_dir: str, chosen: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Return the count and share of each cancellation reason."""
    reasons_df = panels.cancellation_reasons(
        _load_flight_counts(spark, data_dir, ["cancellation_description"], chosen)
    )
    return reasons_df.select(
        "cancellation_description",
        col("total").alias("canceled"),
        "pct_total",
        "pct_label",
    )


def flight_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status breakdown, cross-filtered by the top cities, airlines and weekday.

    Selects the ten busiest cities, the ten airlines with the highest delay rates, and the weekday
    with the most cancellations.
    """
    counts_df = checkpoint(_load_flight_counts(spark, data_dir, _FILTER_KEYS))
    return panels.status_share(
        apply_cross_filters(counts_df, TopKSelection(cities=10, airlines=10, days=1))
    )


def flight_delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights tied for the minimum or maximum departure delay."""
    return delays.get_delay_extremes(read_table(spark, data_dir, "flights"))


def approx_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles of departure delay per origin airport."""
    return delays.compute_delay_quartiles(read_table(spark, data_dir, "flights"))


def airport_disruption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's streaks of days on which most departures were delayed or cancelled."""
    return delays.find_disruption_streaks(read_table(spark, data_dir, "flights"))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flights"), read_table(
        spark, data_dir, "flight_codes"
    )


def _load_flight_counts(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str],
    chosen: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    return count_flights(*_read_inputs(spark, data_dir), by, chosen)
