"""DuckDB reference SQL defining the expected results of the org chart queries."""

REPORTING_CHAINS = """
    with recursive chains as (
        select user_name, [user_name] as chain from members where manager_name is null
        union all
        select m.user_name, list_append(chain, m.user_name) from chains c join members m on manager_name = c.user_name
    )
    select user_name as employee_name, chain[1] as head_name, len(chain)::int as level, chain from chains
"""

_SUPERIORS = """
    with recursive superiors as (
        select user_name as employee, manager_name as superior from members
        union
        select employee, manager_name from superiors join members on superior = user_name
    )
"""

REPORT_COUNTS = f"""
    {_SUPERIORS}
    select
        boss.user_name as employee_name,
        (select count(*) from members where manager_name = boss.user_name and user_name <> manager_name)
            as direct_reports,
        (select count(*) from superiors where superior = boss.user_name and employee <> superior) as total_reports
    from members boss
"""

FAULTS = f"""
    {_SUPERIORS}
    select
        employee as employee_name, if(superior = manager_name, 'missing_manager', 'below_missing') as fault,
        superior as cause_name
    from superiors join members on employee = user_name
    where superior is not null and superior not in (select user_name from members)
    union all
    select employee, if(bool_or(employee = superior), 'in_loop', 'below_loop'), min(superior)
    from superiors where superior in (select employee from superiors where employee = superior) group by employee
"""
