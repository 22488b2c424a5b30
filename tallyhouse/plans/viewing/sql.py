"""DuckDB reference SQL defining the expected results of the viewing queries."""

PROGRESS = """
    with finishes as (
        select
            user_id, view_date, movie_name,
            row_number() over (partition by user_id order by view_date nulls first, viewing_id) as place
        from viewings where finished = 1
    ),
    counts as (
        select user_id, count(*) as started, count(*) filter (finished = 1) as finished
        from viewings where user_id is not null group by user_id
    )
    select
        counts.*, earliest.view_date as first_date, earliest.movie_name as first_name,
        latest.view_date as last_date, latest.movie_name as last_name
    from counts
    left join finishes earliest on earliest.user_id = counts.user_id and earliest.place = 1
    left join finishes latest on latest.user_id = counts.user_id and latest.place = finished
"""

VIEWER_SUMMARY = f"""
    select user_id, created_at, first_date, first_name, last_date, last_name, started, finished
    from ({PROGRESS}) join members using (user_id) where finished > 0
"""

VIEWERS_OF_LAST_TITLE = (
    f"from ({VIEWER_SUMMARY}) where last_name = 'The Lanterns of Vesmora'"
)

FIRST_OF_EACH_DAY = "from viewings qualify viewing_id = min(viewing_id) over (partition by user_id, view_date)"

_DAYS = "select distinct user_id, view_date from viewings where user_id is not null and view_date is not null"

_RUNS = f"""
    select *, view_date - (row_number() over (partition by user_id order by view_date))::int as run from ({_DAYS})
"""

STREAK_DAYS = f"""
    select
        user_id, view_date,
        (view_date - lag(view_date) over (partition by user_id order by view_date))::int as gap_days,
        (gap_days is distinct from 1)::int as is_break,
        dense_rank() over (partition by user_id order by run) as streak
    from ({_RUNS})
"""

STREAKS = f"""
    select
        user_id, user_name, row_number() over (partition by user_id order by run) as streak,
        count(*) as streak_len, min(view_date) as start_date, max(view_date) as end_date
    from ({_RUNS}) left join members using (user_id) group by user_id, user_name, run
"""

_POSITION = "(row_number() over (order by streak_len desc, user_id, start_date))"

LONGEST_STREAKS = (
    f"select {_POSITION}::int as position, * from ({STREAKS}) qualify position <= 5"
)

LEADERBOARD = f"""
    select {_POSITION}::int as position, * from ({STREAKS}) where end_date = '2025-09-28' qualify position <= 10
"""

ACTIVE_STREAKS = (
    f"select {_POSITION} as position, * from ({STREAKS}) where end_date >= '2025-09-28'"
)
