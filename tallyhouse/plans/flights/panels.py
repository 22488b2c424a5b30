"""The panels of the flight report.

Each takes a DataFrame of counts (see `count_flights`) that includes at least the panel's grouping
key, so the same code works on both a direct aggregation of the flights and the published summary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tallyhouse.functions.labels import compact_label, count_label, format_percent
from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.aggregates import with_pct_total
from tallyhouse.operators.ordering import add_summary_position, top_k
from tallyhouse.plans.flights.model import STATUSES, roll_up_counts

PANEL_TOP_K = 10


def filter_options(counts_df: DataFrame) -> DataFrame:
    """Return the distinct cities, airlines and weekdays, each numbered in ascending order with nulls first."""
    dimensions_df = counts_df.select(
        "city",
        col("airline_name").alias("airline"),
        col("day_of_week").cast("string").alias("weekday"),
    )
    options_df = dimensions_df.unpivot(
        [], dimensions_df.columns, "dimension", "option_value"
    ).distinct()
    return add_summary_position(
        options_df, ["option_value"], partition_by=["dimension"]
    )


def headline(counts_df: DataFrame) -> DataFrame:
    """Return a single row of overall counts and shares, with their display labels."""
    total = col("total")
    labels = {
        "total_label": compact_label(total, decimals=2),
        "delayed_label": compact_label(col("delayed"), decimals=2),
        "canceled_label": compact_label(col("canceled")),
        **{f"pct_{name}_label": format_percent(col(name), total) for name in STATUSES},
        "total_text": count_label(total),
    }
    return roll_up_counts(counts_df).withColumns(_status_shares() | labels)


def compute_monthly_status(counts_df: DataFrame) -> DataFrame:
    """Compute status counts and shares per month of the year."""
    return roll_up_counts(counts_df, "flight_month").withColumns(_status_shares())


def get_top_cities(counts_df: DataFrame, k: int = PANEL_TOP_K) -> DataFrame:
    """Return the top ``k`` city names by departures, with their share of flights that have a non-null city."""
    city_counts_df = roll_up_counts(counts_df.filter(col("city").isNotNull()), "city")
    return top_k(with_pct_total(city_counts_df, "total"), k, [desc("total"), "city"])


def compute_airline_delay_rates(
    counts_df: DataFrame, k: int = PANEL_TOP_K
) -> DataFrame:
    """Return the top ``k`` airline names by delay rate. The denominator includes cancelled flights."""
    rates_df = roll_up_counts(counts_df, "airline_name").withColumn(
        "pct_delayed", _status_shares()["pct_delayed"]
    )
    return top_k(rates_df, k, [desc("pct_delayed"), "airline_name"])


def compute_cancellations_by_weekday(counts_df: DataFrame) -> DataFrame:
    """Compute each weekday's share of all cancellations (not its cancellation rate)."""
    return with_pct_total(
        roll_up_counts(counts_df, "day_of_week").filter(col("canceled") > 0), "canceled"
    )


def cancellation_reasons(counts_df: DataFrame) -> DataFrame:
    """Compute each reason's share of the flights with a cancellation reason, including any not cancelled."""
    with_reason_df = counts_df.filter(col("cancellation_description").isNotNull())
    return with_pct_total(
        roll_up_counts(with_reason_df, "cancellation_description"),
        "total",
        label="pct_label",
    )


def status_share(counts_df: DataFrame) -> DataFrame:
    """Return the count and share of each status that has at least one flight."""
    status_cols = [col(name).alias(status) for name, status in STATUSES.items()]
    status_counts_df = roll_up_counts(counts_df).unpivot(
        [], status_cols, "status", "total"
    )
    return with_pct_total(status_counts_df.filter(col("total") > 0), "total")


def _status_shares() -> dict[str, Column]:
    return {f"pct_{name}": safe_divide(col(name), col("total")) for name in STATUSES}
