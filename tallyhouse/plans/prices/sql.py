"""DuckDB reference SQL defining the expected results of the price queries."""

from tallyhouse.plans.sql_fragments import crossovers_sql

SERIES = """
    select
        *, case when isfinite(value) then value::varchar::decimal(18, 2) end as cents,
        row_number() over (order by ts, event_id, cents nulls first) as step
    from events where ts is not null
"""

MOVING_AVERAGES = crossovers_sql(
    SERIES, "event_id, ts, cents::double as close", "cents"
)

GOLDEN_CROSSES = f"from ({MOVING_AVERAGES}) where golden_cross is not null"

_TREND = crossovers_sql(
    SERIES, "step, ts, cents::double as close, 4 * fast_sum > slow_sum as up", "cents"
)

BULL_PHASES = f"""
    with trend as ({_TREND}),
    starts as (
        select *, min(step) filter (not up) over (order by step desc) as end_step from trend
        qualify golden_cross is not null
    )
    select
        row_number() over (order by starts.step) as phase, starts.ts as start_ts, starts.close as start_close,
        trend.ts as end_ts, trend.close as end_close, trend.step - starts.step + 1 as points,
        trend.close / nullif(starts.close, 0) as price_ratio
    from starts left join trend on trend.step = starts.end_step
"""
