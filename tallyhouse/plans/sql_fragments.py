"""DuckDB SQL fragments shared by the ``sql`` modules of several domains."""

from collections.abc import Sequence


def _parse_money_sql(expr: str) -> str:
    cleaned = f"replace(replace({expr}, '$', ''), ' ', '')"
    return f"case when regexp_full_match({cleaned}, '-?[0-9]+([.][0-9]+)?') then {cleaned}::decimal(30, 10) end"


PRICED_PRODUCTS = f"""
    select
        product_id, product_name, product_category,
        {_parse_money_sql("product_cost")} as product_cost,
        {_parse_money_sql("product_price")} as product_price
    from products
"""


def compact_label_sql(value: str, decimals: int) -> str:
    """Build SQL that formats ``value`` as a compact label such as ``1.3K``, using decimal arithmetic."""
    branches = " ".join(
        f"when abs({value}) < {1000 ** (power + 1)} "
        f"then round({value}::decimal(24, 6) * {1000.0**-power:.{3 * power}f}, {decimals}) || '{suffix}'"
        for power, suffix in enumerate(("", "K", "M", "B", "T"))
    )
    return f"case {branches} end"


def quartiles_sql(value: str) -> str:
    """Build the ``q25``, ``q50`` and ``q75`` aggregates by indexing into the sorted non-null values."""
    return ", ".join(
        f"list_sort(list({value}) filter ({value} is not null))"
        f"[floor((count({value}) - 1) * {percent / 100} + 0.5)::bigint + 1] as q{percent}"
        for percent in (25, 50, 75)
    )


def profile_sql(
    query: str,
    numeric_cols: Sequence[str],
    date_cols: Sequence[str],
    text_cols: Sequence[str],
) -> str:
    """Build SQL that returns one row of summary statistics for each listed column of ``query``."""

    def stats_sql(
        name: str, numeric_expr: str, stddev_expr: str, text_expr: str
    ) -> str:
        return f"""
            select
                '{name}' as column_name, count({name}) as non_null, count(*) - count({name}) as nulls,
                avg({numeric_expr}) as mean, stddev_samp({stddev_expr}) as stddev,
                min({numeric_expr}) as min_value, {quartiles_sql(numeric_expr)}, max({numeric_expr}) as max_value,
                min({text_expr}) as min_text, max({text_expr}) as max_text
            from profiled
        """

    selects = [
        *(
            stats_sql(name, f"{name}::double", f"{name}::double", "null::varchar")
            for name in numeric_cols
        ),
        *(
            stats_sql(
                name,
                f"({name} - date '1970-01-01')::double",
                "null::double",
                "null::varchar",
            )
            for name in date_cols
        ),
        *(stats_sql(name, "null::double", "null::double", name) for name in text_cols),
    ]
    return f"with profiled as ({query}) " + " union all ".join(selects)


def crossovers_sql(
    query: str, columns: str, value: str, partition_clause: str = ""
) -> str:
    """Build SQL that selects ``columns`` from ``query`` with the golden cross and moving averages over ``step``."""
    return f"""
        with sums as (
            select
                *,
                case when count({value}) over fast = 50 then sum({value}) over fast end as fast_sum,
                case when count({value}) over slow = 200 then sum({value}) over slow end as slow_sum
            from ({query})
            window fast as ({partition_clause} order by step rows 49 preceding),
                slow as ({partition_clause} order by step rows 199 preceding)
        )
        select
            {columns}, fast_sum::double / 50 as ma_50, slow_sum::double / 200 as ma_200,
            case
                when 4 * fast_sum > slow_sum and lag(4 * fast_sum <= slow_sum) over ({partition_clause} order by step)
                then fast_sum::double / 50
            end as golden_cross
        from sums
    """
