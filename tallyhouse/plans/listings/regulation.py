"""Host growth and prices before and after rental regulation took effect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    exp,
    expm1,
    first,
    inline,
    lit,
    log,
    lower,
    sqrt,
    struct,
    trim,
    var_samp,
    when,
)

from tallyhouse.functions.measures import safe_divide, relative_change

REGULATION_YEAR = 2015
COMPARISON_YEARS = 3

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def compute_host_growth(
    listings: DataFrame, regulation_year: int = REGULATION_YEAR
) -> DataFrame:
    """Return listings, hosts and average price by city and host join year, compared with the prior calendar year."""
    yearly_stats = (
        listings.filter(col("city").isNotNull() & col("host_since").isNotNull())
        .groupBy("city", F.year("host_since").alias("year"))
        .agg(
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            avg("price").alias("avg_price"),
        )
    )
    prior_year_window = Window.partitionBy("city").orderBy("year").rangeBetween(-1, -1)
    return yearly_stats.withColumns(
        {
            "pct_delta_hosts": relative_change(
                col("hosts"), first("hosts").over(prior_year_window)
            ),
            "price_ratio": safe_divide(
                col("avg_price"), first("avg_price").over(prior_year_window)
            ),
            "since_rules": col("year") >= regulation_year,
        }
    )


def estimate_impact(
    listings: DataFrame,
    city: str,
    regulation_year: int = REGULATION_YEAR,
    years: int = COMPARISON_YEARS,
) -> DataFrame:
    """Estimate the regulation's effect on ``new_hosts`` and ``price`` in ``city``, one row per metric.

    Uses difference-in-differences: hosts who joined in the ``years`` before ``regulation_year`` are
    compared with those who joined in an equally long period starting that year. The other cities are
    the control group, and their size-weighted change gives the counterfactual ``expected`` value.
    ``pct_effect`` is the relative difference between ``after`` and ``expected``; its 95% confidence
    interval covers sampling error only.

    Changes are ratios and prices are geometric means of the positive prices, which cancels out local
    currencies and limits the influence of outliers. City names are trimmed and lowercased so that
    variants of the treated city's name do not end up in the control group.
    """
    log_changes = _compute_log_changes(listings, regulation_year, years)
    is_treated = col("place") == _normalise_city(lit(city))

    def treated_value(col_name: str) -> Column:
        return F.max(when(is_treated, col(col_name)))

    control_weight = when(~is_treated, col("weight"))
    control_trend = safe_divide(
        F.sum(control_weight * (col("after") - col("before"))), F.sum(control_weight)
    )
    control_variance = safe_divide(
        F.sum(control_weight**2 * col("variance")), F.sum(control_weight) ** 2
    )
    effect = treated_value("after") - treated_value("before") - control_trend
    margin_of_error = _Z_95 * sqrt(treated_value("variance") + control_variance)
    return log_changes.groupBy(lit(city).alias("city"), "metric").agg(
        lit(regulation_year).alias("rule_year"),
        lit(regulation_year - years).alias("first_year"),
        lit(regulation_year + years - 1).alias("last_year"),
        F.round(exp(treated_value("before")), 6).alias("before"),
        F.round(exp(treated_value("after")), 6).alias("after"),
        expm1(treated_value("after") - treated_value("before")).alias("pct_change"),
        count(control_weight).alias("comparison_cities"),
        expm1(control_trend).alias("pct_change_elsewhere"),
        exp(treated_value("before") + control_trend).alias("expected"),
        expm1(effect).alias("pct_effect"),
        expm1(effect - margin_of_error).alias("pct_effect_low"),
        expm1(effect + margin_of_error).alias("pct_effect_high"),
    )


def _normalise_city(city: Column) -> Column:
    return lower(trim(city))


def _compute_log_changes(
    listings: DataFrame, regulation_year: int, years: int
) -> DataFrame:
    """Return log-scale ``before`` and ``after`` values per city and metric, with the change's variance and weight."""
    year = F.year("host_since")
    host_count = count_distinct("host_id")
    price_count = count("log_price")

    def build_metric(
        name: str, log_value: Column, unit_variance: Column, sample_size: Column
    ) -> Column:
        variance = safe_divide(unit_variance, sample_size).alias("variance")
        return struct(
            lit(name).alias("metric"),
            log_value.alias("level"),
            variance,
            sample_size.alias("size"),
        )

    metrics = array(
        build_metric("new_hosts", log(host_count), lit(1), host_count),
        build_metric("price", avg("log_price"), var_samp("log_price"), price_count),
    )
    period_stats = (
        listings.filter(
            col("city").isNotNull()
            & year.between(regulation_year - years, regulation_year + years - 1)
        )
        .withColumn("log_price", log("price"))
        .groupBy(
            _normalise_city(col("city")).alias("place"),
            (year >= regulation_year).alias("since_rules"),
        )
        .agg(metrics.alias("metrics"))
        .select("place", "since_rules", inline("metrics"))
    )
    return period_stats.groupBy("place", "metric").agg(
        F.max(when(~col("since_rules"), col("level"))).alias("before"),
        F.max(when(col("since_rules"), col("level"))).alias("after"),
        when(count("variance") == 2, F.sum("variance")).alias("variance"),
        when(count("level") == 2, 1 / F.sum(safe_divide(lit(1), col("size")))).alias(
            "weight"
        ),
    )
