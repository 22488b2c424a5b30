"""Helpers for conforming input columns to a job's declared schema."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import quoted


def apply_renames(names: Sequence[str], renames: Mapping[str | int, str]) -> list[str]:
    """Apply column renames, keyed by old name or zero-based position."""
    if unknown := [old for old in renames if old not in (*names, *range(len(names)))]:
        raise ValueError(f"cannot rename {unknown}: the columns are {list(names)}")
    return [
        renames.get(position, renames.get(name, name))
        for position, name in enumerate(names)
    ]


def parse_schema_fields(schema: str | None) -> dict[str, StructField]:
    """Parse a DDL schema string into fields keyed by lowercase name."""
    return (
        {field.name.lower(): field for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )


def conform_to_schema(
    df: DataFrame,
    schema: str | None,
    keep_others: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select and cast the declared columns; ``keep_others`` also keeps undeclared ones, in input order."""
    input_columns = {name.lower() for name in df.columns}
    missing_optional = set(optional) - input_columns
    declared_fields = {
        name: field
        for name, field in parse_schema_fields(schema).items()
        if name not in missing_optional
    }
    if missing := [
        field.name
        for name, field in declared_fields.items()
        if name not in input_columns
    ]:
        raise ValueError(f"the input lacks {missing}: its columns are {df.columns}")

    def build_select_expr(name: str) -> str:
        if field := declared_fields.get(name.lower()):
            return f"cast({quoted(name)} as {field.dataType.simpleString()}) as {quoted(field.name)}"
        return quoted(name)

    return (
        df.selectExpr(
            *map(build_select_expr, df.columns if keep_others else declared_fields)
        )
        if declared_fields
        else df
    )
