"""Rental queries over the ``listings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profile import profile_columns, profile_columns_approx
from tallyhouse.operators.segmentation import Segments
from tallyhouse.plans.listings import prices, regulation
from tallyhouse.plans.listings.report import ListingReport
from tallyhouse.sources.tables import read_table

CITY = "Paris"

# The six guest review score columns, each rated out of ten.
REVIEW_SCORES = tuple(
    f"review_scores_{aspect}"
    for aspect in (
        "accuracy",
        "cleanliness",
        "checkin",
        "communication",
        "location",
        "value",
    )
)


def listing_price_report(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return a city's prices by neighbourhood, by capacity in its most expensive one, and by host join year."""
    return _build_report(spark, data_dir, city).stacked_sections()


def city_listings(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Return a city's listings with the five columns used by the report."""
    return _build_report(spark, data_dir, city).listings


def listing_profile(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Profile the five report columns of a city's listings: missing values, range, mean and quartiles."""
    return _build_report(spark, data_dir, city).profile


def listing_zero_counts(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Count the non-null values per column among a city's listings with zero capacity or zero price."""
    return _build_report(spark, data_dir, city).zero_counts


def price_by_neighbourhood(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return a city's neighbourhoods sorted by average price, ascending."""
    return _build_report(spark, data_dir, city).by_neighbourhood.drop("listings")


def neighbourhood_price_ends(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return a city's five cheapest and five most expensive neighbourhoods."""
    return _build_report(spark, data_dir, city).neighbourhood_ends


def price_by_capacity(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return the average price by guest capacity in a city's most expensive neighbourhood."""
    return _build_report(spark, data_dir, city).by_capacity.drop("listings")


def listings_by_host_year(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return a city's average price by host join year. ``new_hosts`` counts listings, not distinct hosts."""
    return _build_report(spark, data_dir, city).by_host_year.withColumnRenamed(
        "listings", "new_hosts"
    )


def listing_price_factors(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return a city's price variance explained by neighbourhood, capacity and host join year, alone and jointly."""
    return _build_report(spark, data_dir, city).price_factors


def city_capacity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price by guest capacity in each city's most expensive neighbourhood."""
    return prices.get_capacity_prices_in_top_neighbourhoods(
        prices.build_price_cube(_read_listings(spark, data_dir))
    )


def amenity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amenity's frequency and average listing price per city."""
    return prices.aggregate_prices_by_amenity(_read_listings(spark, data_dir))


def host_growth_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new hosts, their listings and their prices year over year for each city."""
    return regulation.compute_host_growth(_read_listings(spark, data_dir))


def regulation_impact(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    years: int = regulation.COMPARISON_YEARS,
) -> DataFrame:
    """Estimate the 2015 regulation's effect on a city's new hosts and prices, over ``years`` before and after."""
    return regulation.estimate_impact(
        _read_listings(spark, data_dir), city, years=years
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the listings table."""
    return profile_columns(_read_listings(spark, data_dir))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of the listings' numeric columns, excluding IDs, in one scan."""
    listings = _read_listings(spark, data_dir)
    return profile_columns_approx(
        listings.select(
            [name for name, dtype in listings.dtypes if dtype in ("int", "double")]
        )
    )


def listing_review_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project listings with complete review scores onto two principal components and assign them to four clusters."""
    listings = _read_listings(spark, data_dir)
    return (
        Segments.fit(listings, REVIEW_SCORES)
        .assign(listings)
        .select("listing_id", "pca0", "pca1", "cluster")
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _build_report(spark: SparkSession, data_dir: str, city: str) -> ListingReport:
    return ListingReport(spark, _read_listings(spark, data_dir), city)
