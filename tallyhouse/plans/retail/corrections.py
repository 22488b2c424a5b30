"""Incrementally update stored tables from nightly loads of new, duplicate and corrected sales.

Each step commits independently and records the batches it has applied, so a job can be safely
restarted after an interruption at any point.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import column
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.aggregates import last_per_group, roll_up
from tallyhouse.plans.retail.model import with_amounts, with_periods
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.stored_table import Batch, VersionedTable

# The current version of a sale is the last row when sorted by these columns (ascending, nulls first).
VERSION_ORDER = ("loaded_at", "units", "sale_date", "store_id", "product_id")

_SUMMARY_KEYS = ("start_month", "store_id")
_SUMMARY_MEASURES = ("orders", "revenue")


def merge_loads(
    sales: VersionedTable,
    loads: DataFrame,
    backfill_before: date,
    after_merge: Callable[[], None] = lambda: None,
) -> None:
    """Merge rows loaded before ``backfill_before`` as one batch, then one batch per calendar month.

    Batches already applied are skipped. They are identified by a content fingerprint, so a month is
    merged again whenever any of its rows change. Regardless of the number of batches, ``loads`` is
    scanned twice: once to fingerprint them and once to stage the pending ones.
    """
    loaded_at = col("loaded_at")
    cutoff = lit(backfill_before)
    month_label = concat(
        lit("from-"), greatest(month_start(loaded_at), cutoff).cast("string")
    )
    batch_name = when(loaded_at >= cutoff.cast("timestamp_ntz"), month_label).otherwise(
        f"before-{backfill_before}"
    )
    # Safe to collect: there is only one row per month.
    batches = sorted(
        Batch(*row)
        for row in loads.groupBy(batch_name).agg(_fingerprint(loads.columns)).collect()
    )
    pending = [batch for batch in batches if not sales.has_applied(batch)]
    if not pending:
        if not sales.version():
            sales.replace(loads)
        return

    pending_df = loads.withColumn("batch", batch_name).filter(
        col("batch").isin([batch.source for batch in pending])
    )
    with staged(
        last_per_group(pending_df, ["batch", "sale_id"], VERSION_ORDER),
        partition_by=["batch"],
    ) as staged_df:
        for batch in pending:
            upsert_sales(
                sales,
                staged_df.filter(col("batch") == batch.source).drop("batch"),
                batch,
            )
            after_merge()
            sales.tidy()


def upsert_sales(
    sales: VersionedTable, versions: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert the `current_versions` of a load by ``sale_id``. Loads can be applied in any order."""
    sales.merge(versions, ["sale_id"], current_versions, batch)


def current_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``sale_id``, keeping the current version of each sale."""
    return last_per_group(versions, ["sale_id"], VERSION_ORDER)


def refresh_summary(
    summary: VersionedTable, sales: VersionedTable, products: DataFrame
) -> None:
    """Incrementally refresh orders and revenue per store and month from the stored sales.

    Only the sales files rewritten since the last refresh are read: their old rows are subtracted
    and their new rows added. Falls back to a full rebuild if any price has changed or the previous
    sales version is no longer available.
    """
    sales_batch = Batch("sales", sales.version())
    synced_version = summary.mark("sales")
    price_batch = Batch(
        "prices",
        products.agg(
            _fingerprint(["product_id", "product_cost", "product_price"])
        ).first()[0],
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return roll_up(df, _SUMMARY_KEYS, _SUMMARY_MEASURES)

    def apply_deltas(df: DataFrame) -> DataFrame:
        return aggregate(df).filter(col("orders") > 0)

    if not summary.has_applied(price_batch) or not sales.has_version(synced_version):
        summary.replace(
            aggregate(
                _compute_net_deltas(_to_signed_deltas(sales.read(), 1), products)
            ),
            sales_batch,
            price_batch,
        )
    elif synced_version != sales_batch.mark:
        removed, added = sales.rewritten_since(synced_version)
        with staged(
            aggregate(
                _compute_net_deltas(
                    _to_signed_deltas(removed, -1).union(_to_signed_deltas(added, 1)),
                    products,
                )
            )
        ) as deltas:
            summary.merge(deltas, _SUMMARY_KEYS, apply_deltas, sales_batch)
    summary.tidy()


def maintain_sales(loads: DataFrame, path: str, backfill_before: date) -> DataFrame:
    """Merge pending batches into the table at ``path/sales`` and return its contents."""
    sales = VersionedTable(loads.sparkSession, f"{path}/sales")
    merge_loads(sales, loads, backfill_before)
    return sales.read()


def maintain_summary(
    loads: DataFrame, products: DataFrame, path: str, backfill_before: date
) -> DataFrame:
    """Merge batches as in `maintain_sales`, refreshing ``path/summary`` after each one, and return the summary."""
    sales, summary = (
        VersionedTable(loads.sparkSession, f"{path}/{name}")
        for name in ("sales", "summary")
    )
    merge_loads(
        sales, loads, backfill_before, lambda: refresh_summary(summary, sales, products)
    )
    # A previous run may have been interrupted between its last merge and the refresh.
    refresh_summary(summary, sales, products)
    return summary.read().select("store_id", "start_month", *_SUMMARY_MEASURES)


def _to_signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    dated_sales = with_periods(sales.filter(col("sale_date").isNotNull()))
    return dated_sales.withColumns({"orders": lit(sign), "units": sign * col("units")})


def _compute_net_deltas(signed_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum and price the signed deltas. Unchanged sales cancel out, so they don't update their store and month."""
    net_deltas = roll_up(
        signed_sales, [*_SUMMARY_KEYS, "product_id"], ["orders", "units"]
    )
    return with_amounts(
        net_deltas.filter((col("orders") != 0) | (col("units") != 0)), products
    )


def _fingerprint(column_names: list[str]) -> Column:
    """Combine the row count and the sum of row hashes. Spark's hash skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(
        *(
            expr
            for name in column_names
            for expr in (column(name), column(name).isNull())
        )
    )
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
