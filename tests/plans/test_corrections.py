from datetime import date, datetime

import pytest

from tallyhouse.plans.retail import corrections
from tallyhouse.sources import schemas
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.stored_table import VersionedTable
from tests.helpers import make_df, rows, count_rows_read

CUTOFF_DATE = date(2025, 8, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
JULY = datetime(2025, 7, 31, 23)
AUGUST = datetime(2025, 8, 1)
OCTOBER = datetime(2025, 10, 9)

LOADED_ROWS = [
    (1, JANUARY, 1, 1, 5, JULY),
    (2, JANUARY, None, 1, 1, JULY),
    (1, FEBRUARY, 1, 1, 2, AUGUST),
    (2, JANUARY, None, 1, 3, AUGUST),
    (2, JANUARY, None, 1, None, AUGUST),
    (3, FEBRUARY, 1, 1, 1, OCTOBER),
    (3, FEBRUARY, 1, 1, 1, OCTOBER),
]
CURRENT_ROWS = [LOADED_ROWS[2], LOADED_ROWS[3], LOADED_ROWS[5]]
EXPECTED_SUMMARY = [(None, JANUARY, 1, 30), (1, FEBRUARY, 2, 30)]


@pytest.fixture
def maintain(spark, tmp_path):
    def refresh_summary(records, price="$10"):
        products = make_df(
            spark, schemas.PRODUCTS, [{"product_id": 1, "product_price": price}]
        )
        return corrections.maintain_summary(
            make_df(spark, schemas.STORE_SALES, records),
            products,
            str(tmp_path),
            CUTOFF_DATE,
        )

    return refresh_summary


@pytest.mark.usefixtures("as_if_large")
def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        make_df(spark, schemas.STORE_SALES, records)
        for records in (LOADED_ROWS[:2], LOADED_ROWS[2:5], LOADED_ROWS[5:])
    ]
    sales = VersionedTable(spark, str(tmp_path))
    for batch in [*reversed(batches), batches[1]]:
        corrections.upsert_sales(sales, batch)
    assert rows(sales.read()) == CURRENT_ROWS


def test_merges_only_load_months_with_new_rows(spark, tmp_path, maintain):
    assert rows(maintain(LOADED_ROWS[:3])) == [
        (None, JANUARY, 1, 10),
        (1, FEBRUARY, 1, 20),
    ]
    assert (
        rows(maintain(LOADED_ROWS)) == rows(maintain(LOADED_ROWS)) == EXPECTED_SUMMARY
    )
    assert [
        VersionedTable(spark, f"{tmp_path}/{name}").version()
        for name in ("sales", "summary")
    ] == [4, 4]


def test_merges_distinct_batches_of_equal_size_and_skips_replays(
    spark, tmp_path, maintain
):
    next_load_time = datetime(2025, 8, 2)
    first_batch = [(1, JANUARY, 1, 1, 1, AUGUST), (2, JANUARY, 1, 1, 1, AUGUST)]
    second_batch = [
        (1, JANUARY, 1, 1, 2, next_load_time),
        (3, JANUARY, None, 1, 1, next_load_time),
    ]
    swapped_null_batch = [second_batch[0], (3, JANUARY, 1, None, 1, next_load_time)]
    assert rows(maintain(first_batch)) == [(1, JANUARY, 2, 20)]
    assert (
        rows(maintain(second_batch))
        == rows(maintain(second_batch))
        == [(None, JANUARY, 1, 10), (1, JANUARY, 2, 30)]
    )
    assert VersionedTable(spark, f"{tmp_path}/sales").version() == 2
    assert rows(maintain(swapped_null_batch)) == [(1, JANUARY, 3, 30)]


def test_source_is_scanned_twice_regardless_of_batch_count(spark, tmp_path):
    records = [
        (month, JANUARY, 1, 1, 1, datetime(2025, month, 1)) for month in range(7, 13)
    ] * 1000
    make_df(spark, schemas.STORE_SALES, records).write.parquet(f"{tmp_path}/loads")
    source_df = spark.read.parquet(f"{tmp_path}/loads")
    assert (
        count_rows_read(
            spark,
            lambda: corrections.maintain_sales(source_df, str(tmp_path), CUTOFF_DATE),
        )
        // len(records)
        == 2
    )


def test_price_change_refreshes_months_without_new_rows(maintain):
    maintain(LOADED_ROWS[:5], price="$7")
    assert rows(maintain(LOADED_ROWS)) == EXPECTED_SUMMARY


@pytest.mark.parametrize(
    "commits_before_stop", [2, 3], ids=["within a merge", "between merge and refresh"]
)
def test_resumes_after_interruption(
    spark, tmp_path, maintain, monkeypatch, commits_before_stop
):
    original_publish = Folder.publish_text
    commits = []

    def publish_or_fail(folder, *args, **kwargs):
        if len(commits) == commits_before_stop:
            raise InterruptedError
        commits.append(original_publish(folder, *args, **kwargs))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        maintain(LOADED_ROWS)

    assert rows(VersionedTable(spark, f"{tmp_path}/summary").read()) == [
        (JANUARY, None, 1, 10),
        (JANUARY, 1, 1, 50),
    ]
    assert rows(maintain(LOADED_ROWS)) == EXPECTED_SUMMARY
    sales = VersionedTable(spark, f"{tmp_path}/sales")
    assert (sales.version(), rows(sales.read())) == (3, CURRENT_ROWS)
