"""Retail star schema: sales enriched with product, store, period, revenue and profit columns.

Amounts are exact decimals throughout; use `decimals_to_floats` to convert the final output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import month_start, parse_us_date, week_start
from tallyhouse.functions.money import multiply_money, parse_money_columns
from tallyhouse.operators.aggregates import roll_up
from tallyhouse.operators.filters import filter_by_values
from tallyhouse.operators.joins import join_dimension, validate_unique_key
from tallyhouse.sources import schemas
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Source, load

MEASURES = ("orders", "revenue", "profit")

_SALES_SCHEMA = (
    "sale_id bigint, sale_date date, store_id bigint, product_id bigint, units bigint"
)


@dataclass(frozen=True)
class SalesFilter:
    """Filter on store location type and product categories. Unset or empty fields are ignored."""

    location: str | None = None
    categories: Sequence[str | None] | None = None

    def choices(self) -> dict[str, Sequence]:
        """Return the non-empty filter values, keyed by column name."""
        filters = {
            "store_location": self.location and [self.location],
            "product_category": self.categories,
        }
        return {name: values for name, values in filters.items() if values}


ALL_SALES = SalesFilter()


@dataclass(frozen=True)
class Star:
    """The sales fact table with its product and store dimensions."""

    sales: DataFrame
    products: DataFrame
    stores: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, sales: Source, products: Source, stores: Source
    ) -> "Star":
        """Load the sales, products and stores sources with their schemas."""
        return cls(
            load(spark, sales, _SALES_SCHEMA),
            load(spark, products, schemas.PRODUCTS),
            load(spark, stores, schemas.STORES),
        )

    def require_unique_keys(self) -> None:
        """Raise ``ValueError`` on duplicate product or store IDs, which would double-count sales."""
        validate_unique_key(self.products, "product_id")
        validate_unique_key(self.stores, "store_id")

    def model(self) -> DataFrame:
        """Return one denormalised row per sale, with product and store attributes in place of their IDs."""
        joined_df = join_dimension(
            with_amounts(self.sales, self.products), self.stores, "store_id"
        )
        return with_periods(joined_df).select(
            "sale_id",
            "sale_date",
            "units",
            *self.products.drop("product_id").columns,
            *self.stores.drop("store_id").columns,
            "start_month",
            "start_week",
            "revenue",
            "profit",
        )

    def publish_model(self, path: str) -> DataFrame:
        """Validate the dimension keys, overwrite the model at ``path``, and return the stored table."""
        self.require_unique_keys()
        table = VersionedTable(self.sales.sparkSession, path)
        table.replace(self.model())
        return table.read()

    def summary(
        self, group_cols: Sequence[str], sales_filter: SalesFilter = ALL_SALES
    ) -> DataFrame:
        """Aggregate the `MEASURES` of the sales matching ``sales_filter``, grouped by the given model columns."""
        filters = sales_filter.choices()
        grain = list(dict.fromkeys([*group_cols, *filters]))
        sales = self.sales
        if any(
            name in self.stores.columns and name not in sales.columns for name in grain
        ):
            sales = join_dimension(sales, self.stores, "store_id")
        return roll_up(
            filter_by_values(
                _aggregate_by_product(sales, self.products, grain), filters
            ),
            group_cols,
            MEASURES,
        )


def parse_product_prices(products: DataFrame) -> DataFrame:
    """Parse string cost and price columns as decimals. Unparseable values become null."""
    string_cols = [
        name
        for name, dtype in products.dtypes
        if name in ("product_cost", "product_price") and dtype == "string"
    ]
    return parse_money_columns(products, string_cols) if string_cols else products


def with_amounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join the product columns and compute ``revenue`` and ``profit`` from each row's ``units``."""
    price = col("product_price")
    cost = col("product_cost")
    units = col("units")
    priced_df = join_dimension(sales, parse_product_prices(products), "product_id")
    money_type = priced_df.schema["product_price"].dataType
    return priced_df.withColumns(
        {
            "revenue": multiply_money(price, units, money_type),
            "profit": multiply_money(price - cost, units, money_type),
        }
    )


def with_periods(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add ``start_month`` and ``start_week``, derived from ``date_col`` to avoid a calendar join."""
    return df.withColumns(
        {"start_month": month_start(date_col), "start_week": week_start(date_col)}
    )


def build_calendar_dimension(raw_dates: DataFrame) -> DataFrame:
    """Build the calendar dimension from ``date_text`` values like ``3/7/2025``."""
    parsed_dates = raw_dates.withColumn(
        "calendar_date", parse_us_date(col("date_text"), year_digits=4)
    )
    return with_periods(parsed_dates, "calendar_date")


def summarise_sales(
    sales: DataFrame, products: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the `MEASURES` by the given period, sales or product columns."""
    return roll_up(
        _aggregate_by_product(sales, products, group_cols), group_cols, MEASURES
    )


def _aggregate_by_product(
    sales: DataFrame, products: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate integer units by product so that the join and decimal arithmetic run on fewer rows."""
    sales = with_periods(sales)
    keys = [name for name in sales.columns if name in (*group_cols, "product_id")]
    product_totals = sales.groupBy(*keys).agg(
        count("*").alias("orders"), F.sum("units").alias("units")
    )
    return with_amounts(product_totals, products)
