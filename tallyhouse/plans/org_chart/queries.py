"""Org chart queries over the ``members`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.org_chart import chart
from tallyhouse.sources.tables import read_table


def org_reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's level and full reporting chain from the root."""
    return chart.reporting_chains(_read_org_chart(spark, data_dir))


def org_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's direct reports and total reports at any depth."""
    return chart.report_counts(_read_org_chart(spark, data_dir))


def org_chart_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no path to a root, along with the missing manager or cycle responsible."""
    return chart.faults(_read_org_chart(spark, data_dir))


def _read_org_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members").withColumnRenamed(
        "user_name", "employee_name"
    )
