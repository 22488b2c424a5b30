"""DuckDB reference SQL defining the expected results of the restaurant queries."""

from tallyhouse.plans.sql_fragments import PRICED_PRODUCTS, profile_sql, quartiles_sql

ORDER_DATE = """
    case when regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') then try_strptime(
        order_date[:-3] || if(order_date[-2:] >= '70', '19', '20') || order_date[-2:], '%m/%d/%Y'
    )::date end
"""

MENU = f"""
    select product_id, product_name as item_name, product_category as category, product_price as price
    from ({PRICED_PRODUCTS})
"""

_DISHES = f"""
    select
        order_details_id, order_id, {ORDER_DATE} as order_date, order_time, item_id, item_name, category, price
    from order_details left join ({MENU}) on item_id = product_id
"""

_SIZES = "select order_id, count(*) as num_items from order_details group by order_id"

_TOP_LINES = f"""
    from ({_DISHES}) join (
        select order_id, (row_number() over (order by coalesce(sum(price), 0) desc, order_id))::int as spend_rank
        from ({_DISHES}) group by order_id qualify spend_rank <= 5
    ) using (order_id)
"""

_SPEND = "coalesce(sum(price), 0)::double as spend, count(*) as line_count"

_LISTS = """
    list(item_name order by order_details_id) as items_ordered,
    list(category order by order_details_id) as category_ordered
"""

CATEGORY_SUMMARY = f"select category, count(*) as num_dish, avg(price) as avg_price from ({MENU}) group by all"

PRICE_EXTREMES = f"""
    with scoped as (
        select 'all' as scope, * from ({MENU})
        union all select 'Italian', * from ({MENU}) where category = 'Italian'
    )
    select scope, extreme, product_id, item_name, category, price::double as price
    from scoped join (
        select scope, 'min' as extreme, min(price) as price from scoped group by scope
        union all select scope, 'max', max(price) from scoped group by scope
    ) using (scope, price)
"""

LINES_PROFILE = profile_sql(
    _DISHES, ["order_details_id", "order_id", "item_id"], ["order_date"], ["order_time"]
)

ORDER_COUNT = "select count(distinct order_id) as orders from order_details"

SIZE_PROFILE = f"""
    select
        count(*) as orders, coalesce(sum(num_items), 0)::bigint as line_count, avg(num_items) as mean,
        stddev_samp(num_items) as stddev, min(num_items) as min_items, {quartiles_sql("num_items")},
        max(num_items) as max_items
    from ({_SIZES})
"""

RANKED_ORDERS = f"select *, row_number() over (order by num_items desc, order_id) as position from ({_SIZES})"

LARGE_ORDERS = f"from ({_SIZES}) where num_items > 12"

ENRICHED_LINES = f"select * replace (price::double as price) from ({_DISHES})"

ITEM_POPULARITY = f"""
    select
        item_name, count(*) as item_freq, min(category) as category,
        row_number() over (order by count(*) desc, item_name nulls first) as position
    from ({_DISHES}) group by item_name
"""

CATEGORY_POPULARITY = f"""
    select
        category, count(*) as category_freq,
        row_number() over (order by count(*) desc, category nulls first) as position
    from ({_DISHES}) group by category
"""

BASKETS = f"select order_id, count(*) as num_items, {_LISTS} from ({_DISHES}) group by order_id"

TOP_ORDERS = f"""
    select
        spend_rank as position, order_id, coalesce(sum(price), 0)::double as order_rev,
        min(order_date) as order_date, min(order_time) as order_time, {_LISTS}
    from ({_TOP_LINES}) group by spend_rank, order_id
"""

TOP_ORDER_LINES = f"""
    select * exclude (spend_rank) replace (price::double as price) from ({_TOP_LINES}) where spend_rank = 1
"""

TOP_ORDER_SPEND = f"select category, {_SPEND} from ({_TOP_LINES}) where spend_rank = 1 group by category"

TOP_ORDERS_SPEND = f"select category, {_SPEND} from ({_TOP_LINES}) group by category"

TOP_ORDERS_BREAKDOWN = f"select order_id, category, {_SPEND} from ({_TOP_LINES}) group by order_id, category"

TOP_ORDERS_SPEND_WITH_TOTALS = f"""
    select order_id, spend_rank, category, {_SPEND} from ({_TOP_LINES}) group by all
    union all select null, null, * from ({TOP_ORDERS_SPEND})
"""

MENU_PROFILE = " union all ".join(
    f"select '{scope}' as scope, * from ({profile_sql(query, ['product_id', 'price'], [], ['item_name', 'category'])})"
    for scope, query in {
        "all": MENU,
        "Italian": f"from ({MENU}) where category = 'Italian'",
    }.items()
)

DISH_PAIRS = """
    with held as (
        select *, count(*) over (partition by item_id) as holding, count(distinct order_id) over () as baskets
        from (select distinct order_id, item_id, product_name from order_details join products on item_id = product_id)
    )
    select
        a.item_id as item_a, b.item_id as item_b, a.product_name as name_a, b.product_name as name_b,
        count(*) as orders, count(*) / a.baskets as support, count(*) / a.holding as confidence_a,
        count(*) / b.holding as confidence_b, count(*) * a.baskets / (a.holding * b.holding) as lift
    from held a join held b on a.order_id = b.order_id and a.item_id < b.item_id
    group by 1, 2, 3, 4, a.baskets, a.holding, b.holding
"""
