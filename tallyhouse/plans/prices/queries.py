"""Price queries over the ``events`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import decimals_to_floats
from tallyhouse.operators.crossovers import Averages
from tallyhouse.plans.prices import signals
from tallyhouse.plans.prices.report import TrendReport
from tallyhouse.sources.tables import read_table


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its 50-row and 200-row moving averages and the golden cross signal."""
    ticks = read_table(spark, data_dir, "events")
    return decimals_to_floats(signals.compute_moving_averages(spark, ticks, Averages()))


def golden_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the 50-row moving average crosses above the 200-row moving average."""
    ticks = read_table(spark, data_dir, "events")
    return decimals_to_floats(signals.find_golden_crosses(spark, ticks, Averages()))


def bull_phase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and price change of the bull phase following each golden cross."""
    return decimals_to_floats(
        TrendReport(
            spark, read_table(spark, data_dir, "events"), Averages()
        ).bull_phases
    )
