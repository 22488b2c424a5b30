"""Nightly price aggregates by location, capacity and amenity. Averages include zero prices and ignore nulls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    rank,
    struct,
    year,
)

from tallyhouse.functions.json_arrays import parse_json_array
from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.effects import fit_fixed_effects
from tallyhouse.operators.partitioning import repartition_across_cores

PRICE_DIMENSIONS = ("neighbourhood", "accommodates", "host_year")


def aggregate_prices(listings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``listings`` count and ``avg_price`` for each group."""
    return listings.groupBy(*keys).agg(
        count("*").alias("listings"), avg("price").alias("avg_price")
    )


def build_price_cube(listings: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate additive measures by city, neighbourhood, capacity and any extra ``keys`` in one scan."""
    return listings.groupBy("city", "neighbourhood", "accommodates", *keys).agg(
        count("*").alias("listings"),
        F.sum("price").alias("sum"),
        count("price").alias("priced"),
    )


def roll_up_price_cube(price_cube: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of `build_price_cube` to ``keys``, giving the same result as `aggregate_prices`."""
    avg_price = safe_divide(F.sum("sum"), F.sum("priced"))
    return price_cube.groupBy(*keys).agg(
        F.sum("listings").alias("listings"), avg_price.alias("avg_price")
    )


def get_capacity_prices_in_top_neighbourhoods(price_cube: DataFrame) -> DataFrame:
    """Return prices by capacity for the neighbourhood with the highest average price in each city.

    Ties are broken by neighbourhood name, ascending.
    """
    neighbourhood_window = Window.partitionBy("city", "neighbourhood")
    avg_price = safe_divide(
        F.sum("sum").over(neighbourhood_window),
        F.sum("priced").over(neighbourhood_window),
    )
    rank_window = Window.partitionBy("city").orderBy(
        desc("neighbourhood_avg_price"), "neighbourhood"
    )
    top_neighbourhoods = (
        price_cube.filter(col("city").isNotNull() & col("neighbourhood").isNotNull())
        .withColumn("neighbourhood_avg_price", avg_price)
        .filter(col("neighbourhood_avg_price").isNotNull())
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") == 1)
    )
    return roll_up_price_cube(
        top_neighbourhoods,
        "city",
        "neighbourhood",
        "neighbourhood_avg_price",
        "accommodates",
    )


def aggregate_prices_by_amenity(listings: DataFrame) -> DataFrame:
    """Return the listing count, average price and share of the city's listings for each city and amenity."""
    listings = listings.filter(col("city").isNotNull())
    amenities = array_distinct(parse_json_array(col("amenities"), "string"))
    exploded = (
        repartition_across_cores(listings)
        .withColumn("amenity", explode(amenities))
        .filter(col("amenity").isNotNull())
    )
    return (
        aggregate_prices(exploded, "city", "amenity")
        .join(listings.groupBy("city").count(), "city")
        .withColumn("pct_of_city", safe_divide(col("listings"), col("count")))
        .drop("count")
    )


def price_factors(listings: DataFrame) -> DataFrame:
    """Return the share of price variance explained by each of `PRICE_DIMENSIONS`, by the others and by all."""
    effects = fit_fixed_effects(
        listings.withColumn("host_year", year("host_since")), "price", PRICE_DIMENSIONS
    )

    def build_row(factor: str) -> Column:
        models = {
            "share_alone": [factor],
            "share_without": set(PRICE_DIMENSIONS) - {factor},
            "share_all": PRICE_DIMENSIONS,
        }
        return struct(
            lit(factor).alias("factor"),
            lit(effects.rows).cast("long").alias("listings"),
            lit(effects.levels[factor]).cast("long").alias("levels"),
            *(
                lit(effects.share(factors)).cast("double").alias(name)
                for name, factors in models.items()
            ),
        )

    return listings.sparkSession.range(1, numPartitions=1).select(
        inline(array(*map(build_row, PRICE_DIMENSIONS)))
    )
