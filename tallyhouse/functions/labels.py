"""Number formatting for report labels.

Labels are rounded half away from zero using integer arithmetic. Floating-point rounding would
format 1,005 as ``1.00K``, because the float nearest to 1.005 is slightly below it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import DecimalType

# Suffixes for successive powers of one thousand.
_MAGNITUDE_SUFFIXES = ("", "K", "M", "B", "T")
_EXACT_DECIMAL_TYPE = DecimalType(38, 6)


def compact_label(value: Column, decimals: int = 1) -> Column:
    """Format a number like ``1.3K`` or ``-2.5M``, returning null if its absolute value is 1e15 or more.

    The suffix is chosen before rounding, so 999,999 is formatted as ``1000.0K``.
    """
    divisor = suffix = lit(None)
    for power, magnitude in reversed(list(enumerate(_MAGNITUDE_SUFFIXES))):
        in_range = F.abs(value) < 1000 ** (power + 1)
        divisor = when(in_range, 1000**power).otherwise(divisor)
        suffix = when(in_range, magnitude).otherwise(suffix)
    return concat(_format_quotient(value, divisor, decimals), suffix)


def format_percent(numerator: Column, denominator: Column, decimals: int = 0) -> Column:
    """Format a ratio as a percentage like ``37%`` or ``-3.5%``, returning null if ``denominator`` is 0."""
    return concat(
        _format_quotient(
            numerator.cast(_EXACT_DECIMAL_TYPE) * 100, denominator, decimals
        ),
        lit("%"),
    )


def count_label(count: Column) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def _format_quotient(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Format the rounded quotient. It is first truncated to one extra digit, which determines the rounding."""
    scale_factor = 10 ** (decimals + 1)
    scaled_quotient = call_function(
        "div",
        dividend.cast(_EXACT_DECIMAL_TYPE) * scale_factor,
        nullif(divisor.cast(_EXACT_DECIMAL_TYPE), lit(0)),
    )
    return (
        (scaled_quotient.cast(DecimalType(20, 0)) / scale_factor)
        .cast(DecimalType(30, decimals))
        .cast("string")
    )
