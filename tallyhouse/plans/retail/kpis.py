"""Year-over-year KPIs comparing the latest month with the same month of the prior year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.labels import compact_label, format_percent
from tallyhouse.functions.measures import change_direction, relative_change
from tallyhouse.operators.aggregates import roll_up
from tallyhouse.operators.filters import filter_relative_month
from tallyhouse.plans.retail.model import MEASURES

SLICE_KEYS = ("store_location", "product_category")

_PCT_CHANGE_COLUMNS = {
    "orders": "pct_delta_orders",
    "revenue": "pct_delta_rev",
    "profit": "pct_delta_profit",
}
_MONTHS_PER_YEAR = 12


def build_kpi_cards(monthly_summary: DataFrame) -> DataFrame:
    """Build one labelled KPI row per measure from a summary with one row per ``start_month``.

    If the prior-year value is 0 or missing, ``pct_delta``, ``caption`` and ``direction`` are null.
    """
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            zeroifnull(col("current")[name]).alias("current_value"),
            zeroifnull(col("past")[name]).alias("past_value"),
        )
        for name in MEASURES
    ]
    current = col("current_value")
    past = col("past_value")
    currency = when(col("metric") == "orders", "").otherwise("$")
    cards = _get_latest_and_prior_year(monthly_summary).select(
        inline(array(*metric_structs))
    )
    return cards.withColumns(
        {
            "pct_delta": relative_change(current, past),
            "value_label": concat(currency, compact_label(current)),
            "caption": concat(
                format_percent(current - past, past, decimals=1), lit(" change Y-o-Y")
            ),
            "direction": change_direction(relative_change(current, past)),
        }
    )


def compute_kpi_cube(summary: DataFrame) -> DataFrame:
    """Compute the KPIs for every combination of location and category, where null means all values.

    ``summary`` must be grouped by `SLICE_KEYS` and ``start_month``. The latest month is determined per slice.
    """
    for key in SLICE_KEYS:
        summary = summary.withColumn(
            key, explode(array_distinct(array(key, lit(None))))
        )
    monthly_summary = roll_up(summary, [*SLICE_KEYS, "start_month"], MEASURES)
    current, past = col("current"), col("past")
    return _get_latest_and_prior_year(monthly_summary, SLICE_KEYS).select(
        *SLICE_KEYS,
        "start_month",
        "current.*",
        *(
            relative_change(current[name], past[name]).alias(pct_col)
            for name, pct_col in _PCT_CHANGE_COLUMNS.items()
        ),
    )


def compared_sales(model: DataFrame) -> DataFrame:
    """Return the sales underlying the KPI cards, with a leading ``period`` column (``current`` or ``past``)."""
    period = when(col("months_back") == 0, "current").otherwise("past")
    return filter_relative_month(model, "sale_date", 0, _MONTHS_PER_YEAR).select(
        period.alias("period"), *model.columns
    )


def _get_latest_and_prior_year(
    monthly_summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each key's latest ``start_month`` with its ``current`` and prior-year (``past``) measures."""
    month = col("start_month")
    measures_by_month = map_from_entries(collect_list(struct(month, struct(*MEASURES))))
    return (
        monthly_summary.filter(month.isNotNull())
        .groupBy(*keys)
        .agg(F.max(month).alias("start_month"), measures_by_month.alias("by_month"))
        .select(
            *keys,
            month,
            col("by_month")[month].alias("current"),
            col("by_month")[add_months(month, -_MONTHS_PER_YEAR)].alias("past"),
        )
    )
