"""The retail KPI report."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.filters import filter_by_values
from tallyhouse.plans.report import Report
from tallyhouse.plans.retail import kpis
from tallyhouse.plans.retail.model import ALL_SALES, MEASURES, SalesFilter, Star
from tallyhouse.sources.tables import Source


class RetailReport(Report):
    """KPI cards and monthly trend for the sales matching ``sales_filter``, plus unfiltered overview tables."""

    TABLES = (
        "model",
        "totals",
        "locations",
        "orders_by_category",
        "monthly",
        "cards",
        "compared_sales",
    )

    def __init__(self, star: Star, sales_filter: SalesFilter = ALL_SALES):
        self._star = star
        self._chosen = sales_filter

    @cached_property
    def model(self) -> DataFrame:
        return self._star.model()

    @cached_property
    def totals(self) -> DataFrame:
        return self._star.summary([]).withColumnsRenamed(
            {name: f"total_{name}" for name in MEASURES}
        )

    @cached_property
    def locations(self) -> DataFrame:
        return self._star.stores.select("store_location").distinct()

    @cached_property
    def orders_by_category(self) -> DataFrame:
        return self._star.summary(["product_category"]).select(
            "product_category", "orders"
        )

    @cached_property
    def monthly(self) -> DataFrame:
        return self._star.summary(["start_month"], self._chosen)

    @cached_property
    def cards(self) -> DataFrame:
        return kpis.build_kpi_cards(self.monthly)

    @cached_property
    def compared_sales(self) -> DataFrame:
        return kpis.compared_sales(filter_by_values(self.model, self._chosen.choices()))


def build_retail_report(
    spark: SparkSession,
    sales: Source,
    products: Source,
    stores: Source,
    sales_filter: SalesFilter = ALL_SALES,
) -> RetailReport:
    """Load the given sources and build the retail report."""
    return RetailReport(Star.load(spark, sales, products, stores), sales_filter)
