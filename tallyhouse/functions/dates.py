"""US date parsing and retail calendar helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    dayofweek,
    lit,
    pmod,
    replace,
    substring_index,
    trunc,
    when,
)


def parse_us_date(text: Column, year_digits: int, first_year: int = 1970) -> Column:
    """Parse a month/day/year string, returning null for other formats and invalid dates.

    Leading zeros are optional in the month and day. Two-digit years map to the 100-year range starting
    at ``first_year``, whereas Spark's ``yy`` pattern would parse 95 as 2095.
    """
    if year_digits not in (2, 4):
        raise ValueError(f"year_digits must be 2 or 4, not {year_digits}")
    year = substring_index(text, "/", -1)
    if year_digits == 2:
        year = (first_year + pmod(year.try_cast("int") - first_year, lit(100))).cast(
            "string"
        )
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    is_well_formed = text.rlike(
        rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{{year_digits}}}\z"
    )
    return when(is_well_formed, concat_ws("-", year, month_and_day).try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(day, dayofweek(day) - 1)
