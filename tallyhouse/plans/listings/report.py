"""Listing price report for a single city."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from tallyhouse.operators.aggregates import count_non_nulls
from tallyhouse.operators.ordering import head_and_tail
from tallyhouse.operators.profile import profile_columns
from tallyhouse.plans.listings import prices
from tallyhouse.plans.report import Report
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Source, load

_LISTING_SCHEMA = (
    "host_since date, neighbourhood string, city string, accommodates int, price double"
)
_PREVIEW_ROWS = 5


class ListingReport(Report):
    """Price report for the listings in ``city``. Zero prices and capacities are counted, not filtered out.

    Prices by capacity are reported for ``neighbourhood``, which defaults to the most expensive one.
    """

    TABLES = (
        "listings",
        "profile",
        "zero_counts",
        "by_neighbourhood",
        "neighbourhood_ends",
        "by_capacity",
        "by_host_year",
        "price_factors",
    )

    def __init__(
        self,
        spark: SparkSession,
        listings: Source,
        city: str,
        neighbourhood: str | None = None,
    ):
        self.listings = load(spark, listings, _LISTING_SCHEMA).filter(
            col("city") == city
        )
        self._neighbourhood = neighbourhood

    @cached_property
    def cells(self) -> DataFrame:
        """The checkpointed price cube, built in one scan and shared by all average price tables."""
        return checkpoint(
            prices.build_price_cube(self.listings, year("host_since").alias("year"))
        )

    @cached_property
    def profile(self) -> DataFrame:
        return profile_columns(self.listings)

    @cached_property
    def zero_counts(self) -> DataFrame:
        return count_non_nulls(
            self.listings.filter((col("accommodates") == 0) | (col("price") == 0))
        )

    @cached_property
    def by_neighbourhood(self) -> DataFrame:
        return prices.roll_up_price_cube(self.cells, "neighbourhood").orderBy(
            "avg_price", "neighbourhood"
        )

    @cached_property
    def neighbourhood_ends(self) -> DataFrame:
        neighbourhood_prices = prices.roll_up_price_cube(
            self.cells, "neighbourhood"
        ).drop("listings")
        return head_and_tail(
            neighbourhood_prices, _PREVIEW_ROWS, ["avg_price", "neighbourhood"]
        )

    @cached_property
    def by_capacity(self) -> DataFrame:
        return self._capacities().orderBy("avg_price", "accommodates")

    @cached_property
    def by_host_year(self) -> DataFrame:
        return self._host_years().orderBy("year")

    @cached_property
    def price_factors(self) -> DataFrame:
        return prices.price_factors(self.listings)

    def stacked_sections(self) -> DataFrame:
        """Union the three price tables into one unsorted DataFrame keyed by ``section`` and ``label``."""
        sections = {
            "neighbourhood": (
                prices.roll_up_price_cube(self.cells, "neighbourhood"),
                "neighbourhood",
            ),
            "capacity": (self._capacities(), "accommodates"),
            "host_year": (self._host_years(), "year"),
        }
        section_dfs = [
            df.select(
                lit(name).alias("section"),
                df[label_col].cast("string").alias("label"),
                "listings",
                "avg_price",
            )
            for name, (df, label_col) in sections.items()
        ]
        return reduce(DataFrame.union, section_dfs)

    def _capacities(self) -> DataFrame:
        if self._neighbourhood is None:
            capacity_prices = prices.get_capacity_prices_in_top_neighbourhoods(
                self.cells
            )
            return capacity_prices.select("accommodates", "listings", "avg_price")
        return prices.roll_up_price_cube(
            self.cells.filter(col("neighbourhood") == self._neighbourhood),
            "accommodates",
        )

    def _host_years(self) -> DataFrame:
        return prices.roll_up_price_cube(
            self.cells.filter(col("year").isNotNull()), "year"
        )
