"""Operators that explode JSON arrays into rows and flatten structs into columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    raise_error,
    size,
    when,
)

from tallyhouse.functions.columns import column, quoted
from tallyhouse.functions.json_arrays import parse_json_array

_ELEMENTS_COL = "_elements"


def decode_json(df: DataFrame, col_name: str, element_type: str) -> DataFrame:
    """Parse the JSON arrays in ``col_name`` for `explode_elements` and `get_malformed_rows`.

    The raw string is kept only if malformed. Materialize the result to get both outputs from one parse.
    """
    decoded_df = df.withColumn(
        _ELEMENTS_COL, parse_json_array(column(col_name), element_type)
    )
    return decoded_df.withColumn(
        col_name, when(col(_ELEMENTS_COL).isNull(), column(col_name))
    )


def explode_elements(
    decoded_df: DataFrame, col_name: str, strict: bool = False
) -> DataFrame:
    """Explode the parsed JSON array into one row per element, stored in ``col_name``.

    Null input and empty arrays produce one row with a null element. Malformed JSON produces no rows,
    or fails the job if ``strict``.
    """
    malformed_json = column(col_name)
    elements = col(_ELEMENTS_COL)
    on_malformed = (
        raise_error(concat(lit(f"malformed JSON in {col_name}: "), malformed_json))
        if strict
        else None
    )
    # Branching inside the generator instead of in a filter keeps Spark from parsing the JSON twice.
    array_to_explode = (
        when(size(elements) > 0, elements)
        .when(
            malformed_json.isNull(),
            array(
                lit(None).cast(decoded_df.schema[_ELEMENTS_COL].dataType.elementType)
            ),
        )
        .otherwise(on_malformed)
    )
    return decoded_df.withColumn(col_name, explode(array_to_explode)).drop(
        _ELEMENTS_COL
    )


def get_malformed_rows(decoded_df: DataFrame, col_name: str) -> DataFrame:
    """Return the original rows whose ``col_name`` is not a JSON array of the declared element type."""
    return decoded_df.filter(column(col_name).isNotNull()).drop(_ELEMENTS_COL)


def flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    return df.select(
        *(
            f"{quoted(name)}.*" if name == col_name else column(name)
            for name in df.columns
        )
    )
