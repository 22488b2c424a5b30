"""Load job inputs from DataFrames, files or versioned tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.layout import conform_to_schema, apply_renames
from tallyhouse.sources.stored_table import VersionedTable


@dataclass(frozen=True)
class Files:
    """An input backed by Parquet files, CSV files or a `VersionedTable`.

    Attributes:
        path: Read as CSV if it ends in ``.csv`` or ``.csv.gz``, or is a folder of such files.
        renames: Maps source columns, by name or position, to the names the job expects.
        multiline: Whether CSV fields contain line breaks. By default, `read_csv` detects this.
    """

    path: str
    renames: Mapping[str | int, str] = field(default_factory=dict)
    multiline: bool | None = None


# A job input. A string is treated as the path of a `Files`.
Source = DataFrame | Files | str


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def load(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    *,
    keep_others: bool = False,
    optional: Collection[str] = (),
    null_token: str = "",
) -> DataFrame:
    """Load ``source`` and conform it to ``schema``, or return all columns if no schema is given.

    A missing column is an error unless it is ``optional``. See `read_csv` for the other options;
    ``null_token`` applies to CSV only.
    """
    if isinstance(source, DataFrame):
        return conform_to_schema(source, schema, keep_others, optional)

    file_source = Files(source) if isinstance(source, str) else source
    if file_source.path.endswith((".csv", ".csv.gz")) or Folder(
        spark, file_source.path
    ).has("*.{csv,csv.gz}"):
        options = {
            "renames": file_source.renames,
            "multiline": file_source.multiline,
            "null_token": null_token,
        }
        return read_csv(
            spark,
            file_source.path,
            schema,
            keep_others=keep_others,
            optional=optional,
            **options,
        )

    table = VersionedTable(spark, file_source.path)
    df = table.read() if table.version() else spark.read.parquet(file_source.path)
    return conform_to_schema(
        df.toDF(*apply_renames(df.columns, file_source.renames)),
        schema,
        keep_others,
        optional,
    )
