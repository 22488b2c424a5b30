"""Hierarchy transformations for an org chart with a unique ``employee_name`` and a null ``manager_name`` at each root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from tallyhouse.operators import hierarchy
from tallyhouse.sources.tables import Source, load

_EXPORT_SCHEMA = "`Employee Name` string, `Manager Name` string"


def load_org_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Read an export with the headers ``Employee Name`` and ``Manager Name``."""
    return load(spark, source, _EXPORT_SCHEMA).toDF("employee_name", "manager_name")


def reporting_chains(chart: DataFrame) -> DataFrame:
    """Return the root, 1-based level and top-down reporting chain for each employee reachable from a root."""
    return hierarchy.paths_from_root(_to_edges(chart)).select(
        col("node").alias("employee_name"),
        col("root").alias("head_name"),
        size("path").alias("level"),
        col("path").alias("chain"),
    )


def report_counts(chart: DataFrame) -> DataFrame:
    """Count each employee's direct reports and total reports at any depth."""
    return hierarchy.count_descendants(_to_edges(chart)).toDF(
        "employee_name", "direct_reports", "total_reports"
    )


def faults(chart: DataFrame) -> DataFrame:
    """Return employees with no path to a root.

    ``cause_name`` is the missing manager, or the alphabetically first employee in the cycle.
    """
    fault_type = (
        when(col("in_loop"), "in_loop")
        .when(col("end") == hierarchy.LOOP, "below_loop")
        .when(col("parent") == col("cause"), "missing_manager")
        .otherwise("below_missing")
    )
    broken_chains = hierarchy.broken_chains(_to_edges(chart))
    return broken_chains.select("node", fault_type, "cause").toDF(
        "employee_name", "fault", "cause_name"
    )


def _to_edges(chart: DataFrame) -> DataFrame:
    return chart.select(
        col("employee_name").alias("node"), col("manager_name").alias("parent")
    )
