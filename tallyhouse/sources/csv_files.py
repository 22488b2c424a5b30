"""Read and write CSV files with a header row: UTF-8, comma-delimited, with quotes escaped by doubling."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import column
from tallyhouse.sources.layout import (
    conform_to_schema,
    parse_schema_fields,
    apply_renames,
)

# Spark's defaults would treat backslashes and NUL characters as escapes, and trim spaces when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark infers time-only values as timestamps on the current date, and writes only millisecond precision.
_INFER_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX]"
}
_WRITE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    keep_others: bool = False,
    optional: Collection[str] = (),
    renames: Mapping[str | int, str] | None = None,
    null_token: str = "",
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory. Byte-order marks are skipped, and empty fields are read as null.

    A value that cannot be parsed as its column type, or a header mismatch between files, fails
    the job instead of producing nulls.

    Args:
        schema: DDL string of the columns to read, matched case-insensitively by name. If omitted, all
            columns are read, and an extra pass infers integers (as ``bigint``), decimals, ISO
            dates and timestamps.
        keep_others: Also read columns that are not in ``schema``, inferring their types.
        optional: Columns in ``schema`` that may be missing from the files.
        renames: New column names keyed by header name or zero-based position, applied before ``schema``.
        null_token: Additional string to read as null.
        multiline: Whether quoted fields contain line breaks, in which case files are not splittable and each
            is read by a single task. By default, a parallel pre-scan detects this for files with string columns.
    """
    options = {
        **_CSV_OPTIONS,
        "nullValue": null_token,
        "emptyValue": null_token,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    file_schema = spark.read.options(**options, multiLine=True).csv(path).schema
    names = apply_renames(file_schema.names, renames or {})
    declared_fields = parse_schema_fields(schema)

    if multiline is None:
        non_string_cols = {
            name
            for name, field in declared_fields.items()
            if field.dataType != StringType()
        }
        multiline = not non_string_cols.issuperset(
            map(str.lower, names)
        ) and not _has_one_row_per_line(spark, path)
    options["multiLine"] = multiline
    if keep_others or not schema:
        file_schema = (
            spark.read.options(**options, **_INFER_TIMESTAMP_OPTIONS, inferSchema=True)
            .csv(path)
            .schema
        )

    read_schema = StructType()
    for name, field in zip(names, file_schema, strict=True):
        read_schema.add(
            field.name,
            (
                declared_fields[name.lower()].dataType
                if name.lower() in declared_fields
                else _widen_integer_type(field)
            ),
        )
    return conform_to_schema(
        spark.read.options(**options).csv(path, read_schema).toDF(*names),
        schema,
        keep_others,
        optional,
    )


def write_csv(df: DataFrame, path: str, null_token: str = "") -> None:
    """Write ``df`` to a new directory of CSV files readable by `read_csv`. Array columns are serialised as JSON."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialised = df.withColumns({name: to_json(column(name)) for name in array_cols})
    serialised.write.options(
        **_CSV_OPTIONS, **_WRITE_TIMESTAMP_OPTIONS, nullValue=null_token
    ).csv(path)


def _has_one_row_per_line(spark: SparkSession, path: str) -> bool:
    """Check whether the files can be read without ``multiLine``.

    An odd number of quotes means that a line ends inside a quoted field. Whitespace-only lines
    also fail the check, because Spark skips them in single-line mode.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return (
        spark.read.text(path)
        .filter((quote_count % 2 == 1) | line.rlike(r"\A[\x00-\x20]+\z"))
        .isEmpty()
    )


def _widen_integer_type(field: StructField) -> DataType:
    """Widen ``int`` to ``bigint`` so that the inferred type does not depend on the magnitude of the values."""
    return LongType() if field.dataType == IntegerType() else field.dataType
