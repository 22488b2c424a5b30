"""DuckDB reference SQL defining the expected results of the retail queries."""

from tallyhouse.plans.sql_fragments import (
    PRICED_PRODUCTS,
    compact_label_sql,
    crossovers_sql,
)

PRICED_SALES = f"""
    select
        *,
        date_trunc('month', sale_date)::date as start_month,
        sale_date - dayofweek(sale_date)::int as start_week,
        product_price * units as revenue,
        (product_price - product_cost) * units as profit
    from store_sales left join ({PRICED_PRODUCTS}) using (product_id) left join stores using (store_id)
"""

MEASURES = """
    count(*) as orders, coalesce(sum(revenue), 0)::double as revenue, coalesce(sum(profit), 0)::double as profit
"""

SALES_MODEL = f"""
    select
        sale_id, sale_date, units, product_name, product_category, product_cost::double as product_cost,
        product_price::double as product_price, store_name, store_city, store_location, store_open_date,
        start_month, start_week, revenue::double as revenue, profit::double as profit
    from ({PRICED_SALES})
"""

COMPARED_SALES = f"""
    with model as (from ({SALES_MODEL}) where store_location = 'Mall' and product_category in ('Coffee', 'Bakery'))
    select 'current' as period, * from model where start_month = (select max(start_month) from model)
    union all
    select 'past', * from model where start_month = (select max(start_month) - interval 1 year from model)
"""

LOCATIONS = "select distinct store_location from stores"

TOTALS = f"from (select {MEASURES} from ({PRICED_SALES})) as totals (total_orders, total_revenue, total_profit)"

ORDERS_BY_CATEGORY = (
    f"select product_category, count(*) as orders from ({PRICED_SALES}) group by all"
)

HIGH_STREET_MONTHS = f"""
    select start_month, {MEASURES} from ({PRICED_SALES}) where store_location = 'High Street' group by all
"""

KPI_CARDS = f"""
    with kept as (
        select *, date_diff('month', start_month, max(start_month) over ()) as age
        from ({PRICED_SALES}) where store_location = 'Mall' and product_category in ('Coffee', 'Bakery')
    ),
    sums (metric, now, earlier) as (
        select 'orders', count(*) filter (age = 0), count(*) filter (age = 12) from kept
        union all select 'revenue', sum(revenue) filter (age = 0), sum(revenue) filter (age = 12) from kept
        union all select 'profit', sum(profit) filter (age = 0), sum(profit) filter (age = 12) from kept
    ),
    cards as (
        select
            metric, coalesce(now, 0) as latest, coalesce(earlier, 0) as past,
            ((latest - past) * 10000000000)::hugeint as change, nullif((past * 10000000000)::hugeint, 0) as base,
            sign(change) * sign(base) * ((2000 * abs(change) + abs(base)) // (2 * abs(base))) as per_mille
        from sums
    )
    select
        metric, latest::double as current_value, past::double as past_value, change / base as pct_delta,
        if(metric = 'orders', '', '$') || {compact_label_sql("latest", 1)} as value_label,
        per_mille::bigint * 0.1 || '% change Y-o-Y' as caption,
        case when change / base > 0 then 'increase' when base is not null then 'decrease' end as direction
    from cards
"""

KPIS_OF_ALL_SLICES = f"""
    with monthly as (
        select store_location, product_category, start_month, {MEASURES}
        from ({PRICED_SALES}) where sale_date is not null
        group by cube (store_location, product_category), start_month
        having (store_location is not null or grouping(store_location) = 1)
            and (product_category is not null or grouping(product_category) = 1)
    ),
    latest as (
        from monthly qualify start_month = max(start_month) over (partition by store_location, product_category)
    )
    select
        latest.*,
        latest.orders / past.orders - 1 as pct_delta_orders,
        latest.revenue / nullif(past.revenue, 0) - 1 as pct_delta_rev,
        latest.profit / nullif(past.profit, 0) - 1 as pct_delta_profit
    from latest left join monthly past
        on past.store_location is not distinct from latest.store_location
        and past.product_category is not distinct from latest.product_category
        and past.start_month = latest.start_month - interval 1 year
"""

_FAILED_CHECKS = f"""
    select
        s.*,
        list_filter(
            [
                if(count(*) over (partition by sale_id) > 1, 'repeated_sale_id', null),
                if(sale_date is null, 'null_sale_date', null),
                if(units is null, 'null_units', null),
                if(s.store_id is null, 'null_store_id', null),
                if(s.product_id is null, 'null_product_id', null),
                if(s.store_id is not null and stores.store_id is null, 'unknown_store', null),
                if(s.product_id is not null and p.product_id is null, 'unknown_product', null),
                if(p.product_id is not null and p.product_price is null, 'unpriced_product', null)
            ],
            lambda name: name is not null
        ) as failed_checks
    from store_sales s
    left join stores on s.store_id = stores.store_id
    left join ({PRICED_PRODUCTS}) p on s.product_id = p.product_id
"""

FAILING_SALES = f"from ({_FAILED_CHECKS}) where failed_checks <> []"

KEY_CHECKS = f"""
    with failures as (select unnest(failed_checks) as name from ({_FAILED_CHECKS})),
    checks (check_name, failed_rows) as (
        select 'repeated_sale_id', count(*) - count(distinct sale_id) from store_sales
        union all select 'repeated_product_id', count(*) - count(distinct product_id) from products
        union all select 'repeated_store_id', count(*) - count(distinct store_id) from stores
        union all select wanted, (select count(*) from failures where name = wanted)
        from unnest([
            'null_sale_date', 'null_units', 'null_store_id', 'null_product_id', 'unknown_store',
            'unknown_product', 'unpriced_product'
        ]) as names (wanted)
    )
    select *, failed_rows = 0 as passed from checks
"""

MONTHLY_CHANGE = f"""
    select
        store_id, year(start_month)::int as year, month(start_month)::int as month,
        amount::double as monthly_sales,
        (amount - lag(amount) over (partition by store_id order by start_month))::double as mom_sales_diff
    from (
        select store_id, start_month, coalesce(sum(revenue), 0) as amount
        from ({PRICED_SALES}) where sale_date is not null group by all
    )
"""

BUSIEST_STORE_MONTHLY_CHANGE = f"""
    from ({MONTHLY_CHANGE}) where store_id = (
        select store_id from store_sales where store_id is not null
        group by store_id order by count(*) desc, store_id limit 1
    )
"""

DATE_HIERARCHY = f"""
    with dated as (from ({PRICED_SALES}) where sale_date is not null)
    select 'day' as level, start_month, start_week, sale_date, {MEASURES} from dated group by 2, 3, 4
    union all select 'week', start_month, start_week, null, {MEASURES} from dated group by 2, 3
    union all select 'month', start_month, null, null, {MEASURES} from dated group by 2
"""

RUNNING_UNITS = """
    select
        store_id, sale_date, sale_id, loaded_at, units,
        (sum(coalesce(units, 0)) over (
            partition by store_id order by sale_date nulls first, sale_id, loaded_at, units nulls first
            rows unbounded preceding
        ))::bigint as running_units
    from store_sales
"""

_DAILY_REVENUE = f"""
    select store_id, sale_date as step, coalesce(sum(revenue), 0) as amount
    from ({PRICED_SALES}) where store_id is not null and sale_date is not null group by all
"""

REVENUE_CROSSOVERS = crossovers_sql(
    _DAILY_REVENUE,
    "store_id, step as sale_date, amount::double as revenue",
    "amount",
    "partition by store_id",
)

CURRENT_SALES = """
    from store_sales qualify row_number() over (
        partition by sale_id
        order by loaded_at desc, units desc nulls last, sale_date desc nulls last, store_id desc nulls last,
            product_id desc nulls last
    ) = 1
"""

CURRENT_MONTHLY_SUMMARY = f"""
    select
        store_id, date_trunc('month', sale_date)::date as start_month, count(*) as orders,
        coalesce(sum(product_price * units), 0)::double as revenue
    from ({CURRENT_SALES}) left join ({PRICED_PRODUCTS}) using (product_id)
    where sale_date is not null group by all
"""
