"""Strict parsing of JSON arrays stored in string columns."""

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array of ``element_type`` (DDL), returning null unless the entire string is such an array.

    Missing fields are null and extra fields are ignored. Plain ``from_json`` is too lenient: it accepts a
    single object as an array, ignores trailing text, nulls out mistyped values and coerces any value to
    a string. The input is therefore wrapped as the first value of a map that must have exactly two keys.
    The second key is a random sentinel, so the input cannot forge the end of the map. String fields are
    parsed as variants and then type-checked.
    """
    array_type = ArrayType(DataType.fromDDL(element_type))
    sentinel_key = f"k{secrets.token_hex(8)}"
    envelope = from_json(
        concat(
            lit(f'{{"{sentinel_key}":{{"":'), text, lit(f',"{sentinel_key}":null}}}}')
        ),
        StructType()
        .add(
            sentinel_key,
            MapType(StringType(), _replace_strings_with_variants(array_type)),
        )
        .add("fault", StringType()),
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_array(parsed: Column) -> Column:
        elements = get(map_values(parsed[sentinel_key]), 0)
        is_well_formed = parsed["fault"].isNull() & (
            map_keys(parsed[sentinel_key]) == lit(["", sentinel_key])
        )
        return when(
            is_well_formed & _has_valid_string_fields(elements, array_type),
            elements.cast(array_type),
        )

    # Bind the parsed value to a lambda variable so the JSON is parsed once rather than on every reference.
    return transform(array(envelope), extract_valid_array)[0]


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _replace_strings_with_variants(field.dataType))
                for field in data_type
            ]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_valid_string_fields(value: Column, data_type: DataType) -> Column:
    """Check that every value that ``data_type`` declares as a string is a JSON string or null."""
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value,
            lambda element: _has_valid_string_fields(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _has_valid_string_fields(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, StringType):
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
    return lit(True)
