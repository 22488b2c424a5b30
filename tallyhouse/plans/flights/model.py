"""Flights enriched with their status and code lookups, at row level or aggregated to counts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.operators.aggregates import roll_up
from tallyhouse.operators.filters import filter_by_values
from tallyhouse.operators.joins import join_dimension

# Maps each count column name to its status value.
STATUSES = {"ontime": "On-Time", "delayed": "Delayed", "canceled": "Canceled"}
COUNT_COLUMNS = ("total", *STATUSES)

# All columns that the report filters or groups by.
SUMMARY_KEYS = (
    "city",
    "airline_name",
    "day_of_week",
    "flight_month",
    "cancellation_description",
)


@dataclass(frozen=True)
class _CodeLookup:
    code_type: str
    flight_column: str
    description: str
    details: tuple[str, ...] = ()

    def supplies(self, columns: Collection[str]) -> bool:
        return any(name in columns for name in (self.description, *self.details))


_CODE_LOOKUPS = (
    _CodeLookup("airline", "airline", "airline_name"),
    _CodeLookup(
        "airport",
        "origin_airport",
        "airport_name",
        ("city", "state_code", "country", "latitude", "longitude"),
    ),
    _CodeLookup("cancellation", "cancellation_reason", "cancellation_description"),
)


@dataclass(frozen=True)
class FlightFilter:
    """A filter on origin city, airline name and weekday (1 is Monday). Empty or unset fields are ignored."""

    cities: Sequence[str | None] | None = None
    airlines: Sequence[str | None] | None = None
    days: Sequence[int] | None = None

    def choices(self) -> dict[str, Sequence]:
        """Return the values of the non-empty filters, keyed by column name."""
        values_by_column = {
            "city": self.cities,
            "airline_name": self.airlines,
            "day_of_week": self.days,
        }
        return {name: values for name, values in values_by_column.items() if values}


ALL_FLIGHTS = FlightFilter()


def union_code_lookups(
    airlines: DataFrame, airports: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Union the three lookup tables into a single code table, reading their columns by position.

    Each starts with a code and its description. Airports also have city, state, country, latitude and longitude.
    """
    lookup_dfs = [
        lookup_df.toDF("code", "description", *lookup.details).withColumn(
            "code_type", lit(lookup.code_type)
        )
        for lookup, lookup_df in zip(
            _CODE_LOOKUPS, (airlines, airports, reasons), strict=True
        )
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), lookup_dfs
    )


def with_status(flights: DataFrame) -> DataFrame:
    """Add ``status``. Cancellation takes precedence over a delay, and a null delay counts as on time."""
    status = (
        when(col("cancelled") == 1, STATUSES["canceled"])
        .when(col("departure_delay") > 0, STATUSES["delayed"])
        .otherwise(STATUSES["ontime"])
    )
    return flights.withColumn("status", status)


def status_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for `COUNT_COLUMNS`. They require a ``status`` column."""
    status_counts = [
        count_if(col("status") == status).alias(name)
        for name, status in STATUSES.items()
    ]
    return [count("*").alias("total"), *status_counts]


def join_code_lookups(
    flights: DataFrame, codes: DataFrame, required_cols: Collection[str] | None = None
) -> DataFrame:
    """Join the lookup tables that provide any of ``required_cols``, or all three by default."""
    for lookup in _CODE_LOOKUPS:
        if required_cols is None or lookup.supplies(required_cols):
            lookup_df = codes.filter(col("code_type") == lookup.code_type).select(
                "code", col("description").alias(lookup.description), *lookup.details
            )
            flights = join_dimension(flights, lookup_df, lookup.flight_column, "code")
    return flights


def build_status_model(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Enrich each flight with its status, airline, origin airport and cancellation reason."""
    return join_code_lookups(with_status(flights), codes)


def count_flights(
    flights: DataFrame,
    codes: DataFrame,
    group_by: Sequence[str],
    flight_filter: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    """Compute `COUNT_COLUMNS` for the flights matching ``flight_filter``, grouped by flight or lookup columns.

    Flights are pre-aggregated by code, so hub airports do not skew the joins. Only the lookup tables
    needed for grouping or filtering are joined.
    """
    filter_values = flight_filter.choices()
    required_cols = [*group_by, *filter_values]
    join_keys = [
        lookup.flight_column
        for lookup in _CODE_LOOKUPS
        if lookup.supplies(required_cols)
    ]
    group_keys = [
        name for name in flights.columns if name in (*required_cols, *join_keys)
    ]
    counts_df = (
        with_status(flights).groupBy(*group_keys).agg(*status_count_aggregates())
    )
    return roll_up_counts(
        filter_by_values(
            join_code_lookups(counts_df, codes, required_cols), filter_values
        ),
        *group_by
    )


def roll_up_counts(counts_df: DataFrame, *group_by: str) -> DataFrame:
    """Sum `COUNT_COLUMNS` to a coarser grain."""
    return roll_up(counts_df, group_by, COUNT_COLUMNS)
