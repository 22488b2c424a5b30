"""Helpers for building test DataFrames and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def day(day_number: int) -> date:
    """Return the date for ``day_number``, where day 1 is 1 January 2025."""
    return date(2024, 12, 31) + timedelta(days=day_number)


def make_arrow_table(schema: str, records: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or from dicts in which omitted columns are null."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(spark_schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, records: Sequence[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, with a float tolerance of 1e-9."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_python_bytes_returned(df: DataFrame) -> int:
    """Return the bytes received from Python workers for a collected DataFrame whose plan has no join or shuffle."""
    node = df._jdf.queryExecution().executedPlan()
    total_bytes = 0
    while node.children().nonEmpty():
        metric = node.metrics().get("pythonDataReceived")
        total_bytes += metric.get().value() if metric.isDefined() else 0
        node = node.children().head()
    return total_bytes


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes of its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, Spark evicts skipped stages from the status store immediately.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float | Decimal) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return True, [_sort_key(item) for item in value]
    return (False, 0) if value is None else (True, value)


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by exact values first, then by rounded floats, so that floating-point error cannot reorder rows."""
    float_mask = [isinstance(value, float | Decimal) for value in row]
    exact_values = [
        0 if is_float else value
        for value, is_float in zip(row, float_mask, strict=True)
    ]
    return _sort_key(exact_values), [
        round(float(value), 6)
        for value, is_float in zip(row, float_mask, strict=True)
        if is_float
    ]
