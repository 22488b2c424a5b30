"""Decimal arithmetic for monetary amounts, so that sums and comparisons do not depend on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnan,
    lit,
    raise_error,
    regexp_extract,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.measures import sum_or_zero

MONEY_TYPE = DecimalType(32, 2)

# Output columns of `sum_amount_parts`.
AMOUNT_PART_COLUMNS = ("_decimal_part", "_float_part")

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_MAX_DIGITS = 24
# Spark preserves this scale through any arithmetic. Larger scales are reduced as results near 38 digits.
_SAFE_SCALE = 6


def is_money(text: Column) -> Column:
    """Check that text like ``$12.45 `` is a plain decimal after stripping ``$`` and spaces. Null stays null."""
    return _strip_currency_format(text).rlike(_PLAIN_DECIMAL_PATTERN)


def parse_money_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as exact decimals. Values that fail `is_money` become null.

    Eagerly scans ``df`` to infer a precision and scale that fit every amount.

    Raises:
        ValueError: If the amounts need more than 24 digits, leaving no headroom for quantities and sums.
    """
    amounts_df = df.select(explode(array(*columns)).alias("text")).filter(
        is_money(col("text"))
    )
    significant_digit_patterns = (r"\A-?0*([0-9]*)", r"\.([0-9]*[1-9])")
    lengths = (
        F.length(regexp_extract(_strip_currency_format(col("text")), pattern, 1))
        for pattern in significant_digit_patterns
    )
    integer_digits, decimal_places = amounts_df.agg(
        *(zeroifnull(F.max(length)) for length in lengths)
    ).collect()[0]
    if integer_digits + decimal_places > _MAX_DIGITS:
        raise ValueError(
            f"amounts with {integer_digits} whole digits and {decimal_places} decimal places cannot be added up exactly"
        )
    scale = (
        decimal_places
        if decimal_places <= _SAFE_SCALE
        else decimal_places + _SAFE_SCALE
    )
    decimal_type = DecimalType(max(1, integer_digits + scale), scale)
    return df.withColumns(
        {
            name: when(
                is_money(col(name)),
                _strip_currency_format(col(name)).cast(decimal_type),
            )
            for name in columns
        }
    )


def multiply_money(amount: Column, quantity: Column, money_type: DecimalType) -> Column:
    """Return the exact product of an integer quantity and a `parse_money_columns` amount (or a difference of two)."""
    if money_type.scale <= _SAFE_SCALE:
        return amount * quantity
    return amount * _cast_or_raise(
        quantity, DecimalType(36 - money_type.precision, 0), "the quantity"
    )


def sum_amount_parts(price: Column, quantity: Column) -> list[Column]:
    """Return aggregates that sum a float price times a quantity into `AMOUNT_PART_COLUMNS`.

    Typical prices are summed as decimals, so refunds cancel out exactly. Any remainder that exceeds the
    decimal's scale or range is summed as a float, so nothing is truncated. Use `combine_amount_parts`
    to get the total.
    """
    decimal_price = price.try_cast(DecimalType(15, _SAFE_SCALE))
    parts = (
        decimal_price * quantity,
        (price - zeroifnull(decimal_price.cast("double"))) * quantity,
    )
    return [
        sum_or_zero(part).alias(name)
        for part, name in zip(parts, AMOUNT_PART_COLUMNS, strict=True)
    ]


def combine_amount_parts(df: DataFrame, output_col: str) -> DataFrame:
    """Replace `AMOUNT_PART_COLUMNS` with their sum in ``output_col``."""
    decimal_part, float_part = map(col, AMOUNT_PART_COLUMNS)
    return df.withColumn(output_col, decimal_part.cast("double") + float_part).drop(
        *AMOUNT_PART_COLUMNS
    )


def round_to_cents(value: Column) -> Column:
    """Round a float half up to two decimal places. NaN and infinities become null; 1e30 or more fails the job."""
    return when(
        ~isnan(value) & (F.abs(value) != float("inf")),
        _cast_or_raise(value, MONEY_TYPE, "the price"),
    )


def _strip_currency_format(text: Column) -> Column:
    return translate(text, "$ ", "")


def _cast_or_raise(
    value: Column, decimal_type: DecimalType, description: str
) -> Column:
    error_message = concat(
        lit(f"{description} "),
        value.cast("string"),
        lit(" is too large for exact arithmetic"),
    )
    return coalesce(
        value.try_cast(decimal_type),
        when(value.isNotNull(), raise_error(error_message)),
    )
