"""DuckDB reference SQL defining the expected results of the order queries."""

_DECODED = """
    select
        *,
        case when json_valid(line_items) then from_json(
            line_items,
            '[{"product": {"product_name": "varchar", "product_price": "double"}, "quantity": "bigint"}]'
        ) end as items
    from sales_orders
"""

FLAT_ITEMS = f"""
    select
        order_id, order_date, fulfillment, item.product.product_name as product_name,
        item.product.product_price as product_price, item.quantity as quantity,
        item.product.product_price * item.quantity as sales
    from (
        select *, unnest(if(len(items) > 0, items, [null])) as item
        from ({_DECODED}) where line_items is null or items is not null
    )
"""

ONLINE_TOTAL = f"select coalesce(fsum(sales), 0) as sales from ({FLAT_ITEMS}) where fulfillment = 'Online'"

PRODUCT_MONTHS = f"""
    select *, quantity - lag(quantity) over (partition by product_name order by start_month) as mom_quantity_diff
    from (
        select
            product_name, date_trunc('month', order_date)::date as start_month,
            coalesce(sum(quantity), 0)::bigint as quantity, coalesce(fsum(sales), 0) as sales
        from ({FLAT_ITEMS}) where product_name is not null and order_date is not null group by all
    )
"""

TAGGED_ORDERS = """
    select order_id, order_date, fulfillment, promo_id
    from sales_orders left join promotions on order_date between start_date and end_date
"""

UNPROMOTED_COUNTS = """
    select
        count(order_id) as order_id_count, count(order_date) as order_date_count,
        count(fulfillment) as fulfillment_count, count(line_items) as line_items_count,
        0::bigint as promo_id_count
    from sales_orders where not exists (from promotions where order_date between start_date and end_date)
"""

_AMOUNTS = f"""
    select
        order_date, fulfillment,
        coalesce(list_sum([item.product.product_price * item.quantity for item in items]), 0) as amount
    from ({_DECODED})
"""

PROMOTION_RESULTS = f"""
    with amounts as ({_AMOUNTS})
    select
        promo_id, promo_name, count(*) as orders, fsum(amount) as sales,
        fsum(amount) / (end_date - start_date + 1) as daily_sales,
        fsum(amount) / (select nullif(fsum(amount), 0) from amounts) as pct_total
    from amounts join promotions on order_date between start_date and end_date
    group by promo_id, promo_name, start_date, end_date
"""

PROMOTION_LIFT = f"""
    with dated as (from ({_AMOUNTS}) where order_date is not null),
    calendar as (
        select day, exists (from promotions where day between start_date and end_date) as promoted
        from (select unnest(generate_series(min(order_date), max(order_date), interval 1 day))::date as day from dated)
    ),
    cells as (select fulfillment, unnest([true, false]) as promoted from (select distinct fulfillment from dated)),
    sums as (
        select
            cells.fulfillment, cells.promoted, count(distinct day) as days, count(amount) as orders,
            coalesce(fsum(amount), 0) as sales, sales / nullif(days, 0) as daily_sales
        from cells left join calendar using (promoted)
        left join dated on order_date = day and dated.fulfillment is not distinct from cells.fulfillment
        group by cells.fulfillment, cells.promoted
    )
    select *, daily_sales / nullif(max(daily_sales) filter (not promoted) over (partition by fulfillment), 0) as lift
    from sums
"""
