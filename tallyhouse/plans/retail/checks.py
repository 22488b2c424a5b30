"""Data quality checks to run on the retail star schema before reporting."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tallyhouse.functions.money import is_money
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.retail.model import Star
from tallyhouse.sources.scratch import checkpoint_to_parquet


def summarise_checks(star: Star) -> DataFrame:
    """Return one row per check, with its ``failed_rows`` count and a ``passed`` flag."""
    checks = _row_checks()
    counts = _join_dimension_keys(star).agg(
        *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items())
    )
    results = [
        _check_duplicate_keys(star.sales, "sale_id"),
        _check_duplicate_keys(star.products, "product_id"),
        _check_duplicate_keys(star.stores, "store_id"),
        counts.unpivot([], list(checks), "check_name", "failed_rows"),
    ]
    return reduce(DataFrame.union, results).withColumn(
        "passed", col("failed_rows") == 0
    )


def failing_sales(star: Star) -> DataFrame:
    """Return the sales that fail any check, with the check names in ``failed_checks``.

    All rows sharing a duplicate ``sale_id`` are returned, since no single one can be identified as invalid.
    """
    duplicate_ids = (
        star.sales.groupBy("sale_id")
        .agg(count("*").alias("_versions"))
        .filter("_versions > 1")
    )
    checks = {"repeated_sale_id": col("_versions").isNotNull(), **_row_checks()}
    failed_checks = array_compact(
        array(*(when(is_invalid, name) for name, is_invalid in checks.items()))
    )
    # Checkpoint first: Spark cannot split a skewed join key while the other side is being aggregated by that key.
    return (
        join_dimension(
            _join_dimension_keys(star),
            checkpoint_to_parquet(duplicate_ids, "repeated-sales"),
            "sale_id",
        )
        .filter(reduce(or_, checks.values()))
        .select(*star.sales.columns, failed_checks.alias("failed_checks"))
    )


def _row_checks() -> dict[str, Column]:
    required_cols = ("sale_date", "units", "store_id", "product_id")
    return {
        **{f"null_{name}": col(name).isNull() for name in required_cols},
        "unknown_store": col("store_id").isNotNull() & col("_store_known").isNull(),
        "unknown_product": col("product_id").isNotNull()
        & col("_product_priced").isNull(),
        "unpriced_product": ~col("_product_priced"),
    }


def _join_dimension_keys(star: Star) -> DataFrame:
    """Join sales to the dimension keys, deduplicating them first because their uniqueness is not yet validated."""
    stores = star.stores.select("store_id", lit(True).alias("_store_known")).distinct()
    has_valid_price = (count_if(is_money(col("product_price"))) > 0).alias(
        "_product_priced"
    )
    products = star.products.groupBy("product_id").agg(has_valid_price)
    return join_dimension(
        join_dimension(star.sales, stores, "store_id"), products, "product_id"
    )


def _check_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    duplicate_count = count("*") - count_distinct(key)
    return df.agg(
        lit(f"repeated_{key}").alias("check_name"), duplicate_count.alias("failed_rows")
    )
