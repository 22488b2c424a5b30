"""Load the retail star schema and calendar dimension from exports into typed, stored tables."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date, when
from pyspark.sql.types import DateType, NumericType, StructField

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.joins import join_dimension, validate_unique_key
from tallyhouse.plans.report import Report
from tallyhouse.plans.retail.model import (
    Star,
    build_calendar_dimension,
    parse_product_prices,
)
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Source, load

# Maps each foreign key of the sales table to its (dimension table, primary key).
_FOREIGN_KEYS = {
    "store_id": ("stores", "store_id"),
    "product_id": ("products", "product_id"),
    "sale_date": ("calendar", "calendar_date"),
}


def load_star_schema(
    spark: SparkSession,
    sales: Source,
    products: Source,
    stores: Source,
    calendar: Source,
    path: str,
) -> "LoadedStar":
    """Parse the four inputs into typed tables and write them under ``path``, overwriting any existing ones.

    ``calendar`` has a string column ``Date`` with values like ``3/7/2025``.

    Raises:
        ValueError: If a product, store or calendar key is duplicated. Nothing is written in that case.
    """
    star = Star.load(spark, sales, products, stores)
    typed_dfs = {
        "store_sales": star.sales,
        "products": parse_product_prices(star.products),
        "stores": star.stores,
        "calendar": build_calendar_dimension(
            load(spark, calendar, "date string").toDF("date_text")
        ).drop("date_text"),
    }
    for name, key in _FOREIGN_KEYS.values():
        validate_unique_key(typed_dfs[name], key)
    tables = {name: VersionedTable(spark, f"{path}/{name}") for name in typed_dfs}
    for name, table in tables.items():
        table.replace(typed_dfs[name])
    return LoadedStar({name: table.read() for name, table in tables.items()})


class LoadedStar(Report):
    """Column profiles and the sales model for a loaded star schema."""

    TABLES = ("columns", "model")

    def __init__(self, typed_dfs: dict[str, DataFrame]):
        self._typed = typed_dfs

    @cached_property
    def columns(self) -> DataFrame:
        """Null count, distinct count and range of every column, plus the ``unmatched`` row count for foreign keys."""
        profiles = [
            self._profile(name, field)
            for name, df in self._typed.items()
            for field in df.schema
        ]
        return reduce(DataFrame.union, profiles)

    @cached_property
    def model(self) -> DataFrame:
        """The sales model with month and week joined from the calendar; both are null for dates missing from it."""
        base_model = Star(
            *(self._typed[name] for name in ("store_sales", "products", "stores"))
        ).model()
        sales = base_model.drop("start_month", "start_week")
        return join_dimension(
            sales, self._typed["calendar"], "sale_date", "calendar_date"
        ).select(base_model.columns)

    def _profile(self, table_name: str, field: StructField) -> DataFrame:
        """Profile one column in its own scan, pre-aggregating by value to avoid skew in the dimension join."""
        row_count = col("count")
        has_value = col("value").isNotNull()
        value_counts = (
            self._typed[table_name].groupBy(col(field.name).alias("value")).count()
        )
        unmatched_count = lit(None).cast("long")
        if table_name == "store_sales" and field.name in _FOREIGN_KEYS:
            dimension, key = _FOREIGN_KEYS[field.name]
            value_counts = join_dimension(
                value_counts,
                self._typed[dimension].select(key, lit(True).alias("known")),
                "value",
                key,
            )
            unmatched_count = sum_or_zero(
                when(has_value & col("known").isNull(), row_count)
            )
        return value_counts.agg(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(when(~has_value, row_count)).alias("nulls"),
            count("value").alias("distinct_values"),
            (count("value") == sum_or_zero(row_count)).alias("is_key"),
            _numeric_or_null(F.min("value"), field).alias("min_value"),
            _numeric_or_null(F.max("value"), field).alias("max_value"),
            unmatched_count.alias("unmatched"),
        )


def _numeric_or_null(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, DateType):
        return unix_date(value).cast("double")
    return (value if isinstance(field.dataType, NumericType) else lit(None)).cast(
        "double"
    )
