"""Reference implementations of the flight queries in DuckDB SQL."""

from tallyhouse.plans.sql_fragments import compact_label_sql

STATUS_MODEL = """
    select
        f.*,
        case when cancelled = 1 then 'Canceled' when departure_delay > 0 then 'Delayed' else 'On-Time' end
            as status,
        carrier.description as airline_name,
        port.description as airport_name,
        port.city, port.state_code, port.country, port.latitude, port.longitude,
        reason.description as cancellation_description
    from flights f
    left join flight_codes carrier on carrier.code_type = 'airline' and carrier.code = f.airline
    left join flight_codes port on port.code_type = 'airport' and port.code = f.origin_airport
    left join flight_codes reason on reason.code_type = 'cancellation' and reason.code = f.cancellation_reason
"""

STATUS_COUNTS = """
    count(*) as total,
    count(*) filter (status = 'On-Time') as ontime,
    count(*) filter (status = 'Delayed') as delayed,
    count(*) filter (status = 'Canceled') as canceled
"""

_SHARES = """
    ontime / nullif(total, 0) as pct_ontime,
    delayed / nullif(total, 0) as pct_delayed,
    canceled / nullif(total, 0) as pct_canceled
"""

FILTER_SUMMARY = f"""
    select city, airline_name, day_of_week, flight_month, cancellation_description, {STATUS_COUNTS}
    from ({STATUS_MODEL}) group by all
"""

FILTER_OPTIONS = f"""
    with model as ({STATUS_MODEL}),
    options as (
        select 'city' as dimension, city as option_value from model
        union select 'airline', airline_name from model
        union select 'weekday', day_of_week::varchar from model
    )
    select *, (row_number() over (partition by dimension order by option_value nulls first))::int as position
    from options
"""

HEADLINE = f"""
    select
        *,
        {_SHARES},
        {compact_label_sql("total", 2)} as total_label,
        {compact_label_sql("delayed", 2)} as delayed_label,
        {compact_label_sql("canceled", 1)} as canceled_label,
        (200 * ontime + total) // nullif(2 * total, 0) || '%' as pct_ontime_label,
        (200 * delayed + total) // nullif(2 * total, 0) || '%' as pct_delayed_label,
        (200 * canceled + total) // nullif(2 * total, 0) || '%' as pct_canceled_label,
        format('{{:,}}', total) as total_text
    from (select {STATUS_COUNTS} from ({STATUS_MODEL}))
"""

MONTHLY_STATUS = f"""
    select *, {_SHARES} from (select flight_month, {STATUS_COUNTS} from ({STATUS_MODEL}) group by all)
"""

TOP_CITIES = f"""
    select (row_number() over (order by count(*) desc, city))::int as position, city, count(*) as total
    from ({STATUS_MODEL}) where city is not null group by city qualify position <= 10
"""

AIRLINE_DELAY_RATES = f"""
    select
        (row_number() over (order by delayed / total desc, airline_name nulls first))::int as position,
        airline_name, total, delayed, delayed / total as pct_delayed
    from (select airline_name, {STATUS_COUNTS} from ({STATUS_MODEL}) group by all)
    qualify position <= 10
"""

CANCELLATIONS_BY_WEEKDAY = """
    select day_of_week, count(*) as canceled, count(*) / sum(count(*)) over () as pct_total
    from flights where cancelled = 1 group by day_of_week
"""

CANCELLATION_REASONS = f"""
    select
        cancellation_description, canceled, canceled / whole as pct_total,
        ((2000 * canceled + whole) // (2 * whole))::bigint * 0.1 || '%' as pct_label
    from (
        select cancellation_description, count(*) as canceled, sum(count(*)) over () as whole
        from ({STATUS_MODEL}) where cancellation_description is not null group by cancellation_description
    )
"""

CROSS_FILTERED_STATUS_SHARE = f"""
    with model as ({STATUS_MODEL}),
    cities as (
        select city from model where city is not null group by city order by count(*) desc, city limit 10
    ),
    airlines as (
        select airline_name from model where airline_name is not null group by airline_name
        order by count(*) filter (status = 'Delayed') / count(*) desc, airline_name limit 10
    ),
    days as (
        select day_of_week from model where status = 'Canceled' group by day_of_week
        order by count(*) desc, day_of_week limit 1
    )
    select status, count(*) as total, count(*) / sum(count(*)) over () as pct_total
    from model
    where (city in (from cities) or not exists (from cities))
        and (airline_name in (from airlines) or not exists (from airlines))
        and (day_of_week in (from days) or not exists (from days))
    group by status
"""

REPORT_COUNTS = f"""
    with chosen as (from ({STATUS_MODEL}) where day_of_week between 1 and 5),
    cities as (
        select city, {STATUS_COUNTS} from chosen where city is not null group by city
        order by total desc, city limit 10
    ),
    airlines as (
        from (select airline_name, {STATUS_COUNTS} from chosen group by airline_name)
        order by delayed / total desc, airline_name nulls first limit 10
    ),
    selected as (
        from chosen
        where city in (select city from cities order by total desc, city limit 3) or not exists (from cities)
    )
    select 'city' as panel, city as label, total, ontime, delayed, canceled from cities
    union all select 'airline', * from airlines
    union all select 'weekday', day_of_week::varchar, {STATUS_COUNTS} from chosen
        group by day_of_week having canceled > 0
    union all select 'month', flight_month::varchar, {STATUS_COUNTS} from selected group by flight_month
    union all select 'reason', cancellation_description, {STATUS_COUNTS} from selected
        where cancellation_description is not null group by cancellation_description
    union all select 'all', null, {STATUS_COUNTS} from selected
"""

DELAY_EXTREMES = """
    select extreme, flight_id, flight_date, airline, origin_airport, departure_delay
    from flights join (
        select 'min' as extreme, min(departure_delay) as departure_delay from flights
        union all select 'max', max(departure_delay) from flights
    ) using (departure_delay)
"""

DISRUPTION_STREAKS = """
    with bad_days as (
        select
            origin_airport, flight_date, count(*) as total,
            count(*) filter (cancelled = 1 or departure_delay > 0) as disrupted
        from flights where origin_airport is not null group by all having 2 * disrupted > total
    ),
    runs as (
        select *, flight_date - (row_number() over (partition by origin_airport order by flight_date))::int as run
        from bad_days
    )
    select
        origin_airport, min(flight_date) as start_date, max(flight_date) as end_date, count(*) as streak_len,
        sum(total)::bigint as total, sum(disrupted)::bigint as disrupted
    from runs group by origin_airport, run
"""
