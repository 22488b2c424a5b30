"""Retail jobs that read the ``store_sales``, ``products`` and ``stores`` tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.operators.crossovers import Averages
from tallyhouse.plans.retail import checks, corrections, kpis, trends
from tallyhouse.plans.retail.model import SalesFilter, Star
from tallyhouse.plans.retail.report import RetailReport, build_retail_report
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table

MALL_CAFES = SalesFilter("Mall", ("Coffee", "Bakery"))
HIGH_STREET = SalesFilter("High Street")
BACKFILL_BEFORE = date(2025, 8, 1)


def sales_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the denormalised sales model to ``path`` (a scratch folder by default) and return it."""
    return decimals_to_floats(
        _star(spark, data_dir).publish_model(
            path or create_scratch_folder(spark, "sales-model")
        )
    )


def retail_kpi_report(
    spark: SparkSession, data_dir: str, chosen: SalesFilter = MALL_CAFES
) -> DataFrame:
    """Return KPI cards comparing the latest month's orders, revenue and profit year over year."""
    star = _star(spark, data_dir)
    return decimals_to_floats(
        build_retail_report(spark, star.sales, star.products, star.stores, chosen).cards
    )


def kpi_compared_sales(
    spark: SparkSession, data_dir: str, chosen: SalesFilter = MALL_CAFES
) -> DataFrame:
    """Return the sales underlying the KPI cards: the latest month and the same month of the prior year."""
    return decimals_to_floats(
        RetailReport(_star(spark, data_dir), chosen).compared_sales
    )


def store_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct store location types available as report filters."""
    return RetailReport(_star(spark, data_dir)).locations


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, revenue and profit across all stores."""
    return decimals_to_floats(RetailReport(_star(spark, data_dir)).totals)


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of sales per product category."""
    return RetailReport(_star(spark, data_dir)).orders_by_category


def sales_monthly_summary(
    spark: SparkSession, data_dir: str, chosen: SalesFilter = HIGH_STREET
) -> DataFrame:
    """Return orders, revenue and profit per month."""
    return decimals_to_floats(RetailReport(_star(spark, data_dir), chosen).monthly)


def sales_yoy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's year-over-year KPIs for every combination of location and category."""
    summary = _star(spark, data_dir).summary([*kpis.SLICE_KEYS, "start_month"])
    return decimals_to_floats(kpis.compute_kpi_cube(summary))


def retail_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with duplicate keys, nulls, unmatched foreign keys or unparseable prices."""
    return checks.summarise_checks(_star(spark, data_dir))


def retail_failing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that fail any data quality check, with the names of the failed checks."""
    return checks.failing_sales(_star(spark, data_dir))


def monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store and month, with the change from the store's previous month."""
    return decimals_to_floats(
        trends.compute_monthly_change(spark, *_read_sales_and_products(spark, data_dir))
    )


def store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and their month-over-month change for the store with the most sales."""
    sales, products = _read_sales_and_products(spark, data_dir)
    return decimals_to_floats(
        trends.compute_monthly_change(
            spark, trends.filter_to_busiest_store(sales), products
        )
    )


def revenue_date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and profit rolled up by month, week and day for drill-down."""
    return decimals_to_floats(
        trends.roll_up_date_hierarchy(*_read_sales_and_products(spark, data_dir))
    )


def store_running_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the running total of units sold by its store."""
    return trends.compute_running_units(read_table(spark, data_dir, "store_sales"))


def store_revenue_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with its 50-day and 200-day moving averages and their upward crossovers."""
    return decimals_to_floats(
        trends.compute_revenue_crossovers(
            *_read_sales_and_products(spark, data_dir), Averages()
        )
    )


def sales_corrections_merge(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the loads into a table with one current row per sale, stored in a scratch folder by default."""
    loads = read_table(spark, data_dir, "store_sales")
    return corrections.maintain_sales(
        loads, path or create_scratch_folder(spark, "sales"), BACKFILL_BEFORE
    )


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally refresh orders and revenue per store and month, stored in a scratch folder by default."""
    loads, products = _read_sales_and_products(spark, data_dir)
    path = path or create_scratch_folder(spark, "sales")
    return decimals_to_floats(
        corrections.maintain_summary(loads, products, path, BACKFILL_BEFORE)
    )


def _read_sales_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "store_sales"), read_table(
        spark, data_dir, "products"
    )


def _star(spark: SparkSession, data_dir: str) -> Star:
    return Star(
        *_read_sales_and_products(spark, data_dir),
        read_table(spark, data_dir, "stores")
    )
