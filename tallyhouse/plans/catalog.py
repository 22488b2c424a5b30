"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.candy import queries as candy
from tallyhouse.plans.flights import queries as flights
from tallyhouse.plans.listings import queries as listings
from tallyhouse.plans.org_chart import queries as org_chart
from tallyhouse.plans.prices import queries as prices
from tallyhouse.plans.restaurant import queries as restaurant
from tallyhouse.plans.retail import queries as retail
from tallyhouse.plans.viewing import queries as viewing
from tallyhouse.plans.web_orders import queries as web_orders

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        candy,
        flights,
        listings,
        org_chart,
        prices,
        restaurant,
        retail,
        viewing,
        web_orders,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
