"""DuckDB reference SQL defining the expected results of the rental queries."""

from tallyhouse.plans.sql_fragments import profile_sql
from tallyhouse.sources import schemas

CITY_LISTINGS = "select host_since, neighbourhood, city, accommodates, price from listings where city = 'Paris'"

CITY_PROFILE = profile_sql(
    CITY_LISTINGS, ["accommodates", "price"], ["host_since"], ["neighbourhood", "city"]
)


def _columns_of_type(*dtypes: str) -> list[str]:
    return [
        name
        for name, dtype in map(str.split, schemas.LISTINGS.split(","))
        if dtype in dtypes
    ]


WHOLE_PROFILE = profile_sql(
    "from listings",
    _columns_of_type("bigint", "int", "double"),
    _columns_of_type("date"),
    _columns_of_type("string"),
)

ZERO_COUNTS = f"""
    select
        count(host_since) as host_since_count, count(neighbourhood) as neighbourhood_count,
        count(city) as city_count, count(accommodates) as accommodates_count, count(price) as price_count
    from ({CITY_LISTINGS}) where accommodates = 0 or price = 0
"""

PRICE_BY_NEIGHBOURHOOD = (
    f"select neighbourhood, avg(price) as avg_price from ({CITY_LISTINGS}) group by all"
)

NEIGHBOURHOOD_ENDS = f"""
    with sorted as (
        select row_number() over (order by avg_price nulls first, neighbourhood nulls first) as position, *
        from ({PRICE_BY_NEIGHBOURHOOD})
    )
    (select 'head' as side, * from sorted order by position limit 5)
    union all (select 'tail', * from sorted order by position desc limit 5)
"""

DEAREST_NEIGHBOURHOOD_CAPACITIES = """
    with dearest as (
        select city, neighbourhood, avg(price) as neighbourhood_avg_price
        from listings where neighbourhood is not null group by city, neighbourhood having count(price) > 0
        qualify row_number() over (partition by city order by avg(price) desc, neighbourhood) = 1
    )
    select city, neighbourhood, neighbourhood_avg_price, accommodates, count(*) as listings, avg(price) as avg_price
    from listings join dearest using (city, neighbourhood) group by all
"""

PRICE_BY_CAPACITY = f"select accommodates, avg_price from ({DEAREST_NEIGHBOURHOOD_CAPACITIES}) where city = 'Paris'"

PRICE_BY_HOST_YEAR = f"""
    select year(host_since)::int as year, count(*) as new_hosts, avg(price) as avg_price
    from ({CITY_LISTINGS}) where host_since is not null group by all
"""

REPORT_SECTIONS = f"""
    select 'neighbourhood' as section, neighbourhood as label, count(*) as listings, avg(price) as avg_price
    from ({CITY_LISTINGS}) group by neighbourhood
    union all select 'capacity', accommodates::varchar, listings, avg_price
    from ({DEAREST_NEIGHBOURHOOD_CAPACITIES}) where city = 'Paris'
    union all select 'host_year', year::varchar, new_hosts, avg_price from ({PRICE_BY_HOST_YEAR})
"""

AMENITY_PRICES = """
    with offers as (
        select distinct listing_id, city, price, unnest(from_json(amenities, '["varchar"]')) as amenity
        from listings where json_valid(amenities)
    )
    select
        city, amenity, count(*) as listings, avg(price) as avg_price,
        count(*) / (select count(*) from listings everything where everything.city = offers.city) as pct_of_city
    from offers where city is not null and amenity is not null group by city, amenity
"""

HOST_GROWTH = """
    with years as (
        select
            city, year(host_since)::int as year, count(*) as listings, count(distinct host_id) as hosts,
            avg(price) as avg_price
        from listings where city is not null and host_since is not null group by all
    )
    select
        years.*, years.hosts / earlier.hosts - 1 as pct_delta_hosts,
        years.avg_price / nullif(earlier.avg_price, 0) as price_ratio, years.year >= 2015 as since_rules
    from years left join years earlier on earlier.city = years.city and earlier.year = years.year - 1
"""
