"""The flight status report, in which a selection in one panel cross-filters the downstream panels."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators.filters import cross_filter, filter_by_values
from tallyhouse.operators.ordering import top_k
from tallyhouse.plans.flights import panels
from tallyhouse.plans.flights.model import (
    ALL_FLIGHTS,
    COUNT_COLUMNS,
    SUMMARY_KEYS,
    FlightFilter,
    count_flights,
    roll_up_counts,
)
from tallyhouse.plans.report import Report
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Source, load

_FLIGHT_SCHEMA = """
    flight_month int, day_of_week int, airline string, origin_airport string, departure_delay double,
    cancelled int, cancellation_reason string
"""


@dataclass(frozen=True)
class TopKSelection:
    """A selection by rank, for non-interactive runs. Zero disables the filter on that dimension.

    Attributes:
        cities: Number of top cities to select, by departures.
        airlines: Number of top airlines to select, by delay rate, excluding null names.
        days: Number of top weekdays to select, by cancellations.
    """

    cities: int = 0
    airlines: int = 0
    days: int = 0


class FlightReport(Report):
    """All report panels, computed from pre-aggregated counts rather than the raw flights.

    ``flight_filter`` applies to every panel. ``selected`` represents selections in the city, airline and
    weekday panels; it cross-filters only the other panels, so those three still show unselected values.
    """

    TABLES = (
        "filter_options",
        "cities",
        "airlines",
        "weekdays",
        "months",
        "reasons",
        "status_share",
        "headline",
    )

    def __init__(
        self,
        summary: DataFrame,
        flight_filter: FlightFilter = ALL_FLIGHTS,
        selected: FlightFilter | TopKSelection = ALL_FLIGHTS,
    ):
        self._summary = summary
        self._chosen = filter_by_values(summary, flight_filter.choices())
        self._selected = apply_cross_filters(self._chosen, selected)

    @cached_property
    def filter_options(self) -> DataFrame:
        return panels.filter_options(self._summary)

    @cached_property
    def cities(self) -> DataFrame:
        return panels.get_top_cities(self._chosen)

    @cached_property
    def airlines(self) -> DataFrame:
        return panels.compute_airline_delay_rates(self._chosen)

    @cached_property
    def weekdays(self) -> DataFrame:
        return panels.compute_cancellations_by_weekday(self._chosen).orderBy(
            "day_of_week"
        )

    @cached_property
    def months(self) -> DataFrame:
        return panels.compute_monthly_status(self._selected).orderBy("flight_month")

    @cached_property
    def reasons(self) -> DataFrame:
        return panels.cancellation_reasons(self._selected)

    @cached_property
    def status_share(self) -> DataFrame:
        return panels.status_share(self._selected)

    @cached_property
    def headline(self) -> DataFrame:
        return panels.headline(self._selected)

    def stacked_counts(self) -> DataFrame:
        """Union the panels' counts into one DataFrame, keyed by ``panel`` and ``label``."""
        panel_specs = {
            "city": (self.cities, col("city")),
            "airline": (self.airlines, col("airline_name")),
            "weekday": (self.weekdays, col("day_of_week")),
            "month": (
                roll_up_counts(self._selected, "flight_month"),
                col("flight_month"),
            ),
            "reason": (self.reasons, col("cancellation_description")),
            "all": (roll_up_counts(self._selected), lit(None)),
        }
        panel_dfs = [
            panel_df.select(
                lit(name).alias("panel"),
                label.cast("string").alias("label"),
                *COUNT_COLUMNS
            )
            for name, (panel_df, label) in panel_specs.items()
        ]
        return reduce(DataFrame.union, panel_dfs)


def build_flight_report(
    spark: SparkSession,
    flights: Source,
    codes: Source,
    flight_filter: FlightFilter = ALL_FLIGHTS,
    selected: FlightFilter | TopKSelection = ALL_FLIGHTS,
) -> FlightReport:
    """Eagerly aggregate the flights in a single scan, and build the report on the checkpointed summary."""
    return FlightReport(
        checkpoint(_summarise_flights(spark, flights, codes)), flight_filter, selected
    )


def publish_summary(
    spark: SparkSession, flights: Source, codes: Source, path: str
) -> DataFrame:
    """Write the summary table that serves a `FlightReport` under any filter, replacing the previous version."""
    table = VersionedTable(spark, path)
    table.replace(_summarise_flights(spark, flights, codes))
    return table.read()


def apply_cross_filters(
    counts_df: DataFrame, selected: FlightFilter | TopKSelection
) -> DataFrame:
    """Keep the rows that match all selections. Each top-k is ranked on the unfiltered ``counts_df``."""
    if isinstance(selected, FlightFilter):
        return filter_by_values(counts_df, selected.choices())

    filtered_df = counts_df
    if selected.cities:
        filtered_df = cross_filter(
            filtered_df, panels.get_top_cities(counts_df, selected.cities), "city"
        )
    if selected.airlines:
        named_airlines_df = counts_df.filter(col("airline_name").isNotNull())
        filtered_df = cross_filter(
            filtered_df,
            panels.compute_airline_delay_rates(named_airlines_df, selected.airlines),
            "airline_name",
        )
    if selected.days:
        order_by = [desc("canceled"), "day_of_week"]
        top_days_df = top_k(
            panels.compute_cancellations_by_weekday(counts_df), selected.days, order_by
        )
        filtered_df = cross_filter(filtered_df, top_days_df, "day_of_week")
    return filtered_df


def _summarise_flights(
    spark: SparkSession, flights: Source, codes: Source
) -> DataFrame:
    flights = load(spark, flights, _FLIGHT_SCHEMA)
    codes = load(spark, codes, schemas.FLIGHT_CODES)
    return count_flights(flights, codes, SUMMARY_KEYS)
