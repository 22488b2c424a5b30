from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, lit

from tallyhouse.operators.aggregates import first_per_group
from tallyhouse.sources import scratch
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.stored_table import Batch, VersionedTable
from tallyhouse.sources.tables import load
from tests.helpers import make_df, rows, count_rows_read


@pytest.fixture
def table(spark, tmp_path, as_if_large):
    return VersionedTable(spark, f"{tmp_path}/a table")


def test_replace_preserves_existing_reader_snapshots(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (rows(snapshot_df), rows(table.read())) == ([(0,), (1,)], [(5,)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.merge(
            spark.range(9),
            ["id"],
            lambda df: df.filter(assert_true(df.id < 8).isNull()),
        )
    assert (table.version(), rows(table.read())) == (1, [(0,), (1,)])


def test_merge_raises_on_concurrent_write_conflict(spark, table):
    def commit_concurrent_write(df):
        table.replace(spark.range(1))
        return df

    with pytest.raises(FileExistsError):
        table.merge(spark.range(9), ["id"], commit_concurrent_write)
    assert rows(table.read()) == [(0,)]


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    def merge(changes):
        updates_df = make_df(spark, "key int, value string", changes)
        table.merge(updates_df, ["key"], lambda df: first_per_group(df, ["key"], []))

    merge([(key, "old") for key in [None, *range(400)]])
    initial_files = set(table.read().inputFiles())
    merge([(None, "new"), (399, "new"), (400, "new")])

    assert len(initial_files) == 8
    assert len(initial_files - set(table.read().inputFiles())) == 2
    assert rows(table.read()) == [
        (None, "new"),
        *((key, "old") for key in range(399)),
        (399, "new"),
        (400, "new"),
    ]
    removed_df, added_df = table.rewritten_since(1)
    assert rows(removed_df.exceptAll(added_df)) == [(None, "old"), (399, "old")]


def test_small_merge_skips_files_outside_its_key_range(spark, table):
    table.merge(spark.range(8000), ["id"], lambda df: df)
    rows_read = count_rows_read(
        spark, lambda: table.merge(spark.range(7999, 8001), ["id"], lambda df: df)
    )
    # Only one of the eight files is read: once to match keys, up to twice to sample new key ranges, once to rewrite.
    assert 0 < rows_read // 1000 <= 4


def test_upsert_defers_compaction_until_table_doubles(spark, table):
    def upsert(keys_df, value):
        table.upsert(keys_df.coalesce(1).withColumn("value", lit(value)), ["id"])

    upsert(spark.range(8000), 0)
    initial_files = set(table.read().inputFiles())
    assert count_rows_read(spark, lambda: upsert(spark.range(0, 8000, 1000), 1)) == 8
    assert initial_files < set(table.read().inputFiles())
    assert rows(load(spark, table.path).groupBy("value").count()) == [(0, 7992), (1, 8)]

    upsert(spark.range(1, 9000), 2)
    upsert(spark.range(1, 2), 3)
    assert spark.read.parquet(*map(unquote, table.read().inputFiles())).count() == 9000
    assert rows(table.read().groupBy("value").count()) == [(1, 1), (2, 8998), (3, 1)]


def test_cleanup_deletes_only_superseded_files_from_same_writer(spark, table):
    VersionedTable(spark, table.path).replace(spark.range(1, numPartitions=1))
    other_writer_df = table.read()
    for i in range(8):
        previous_df = table.read()
        table.replace(spark.range(i, i + 1, numPartitions=1))
        table.tidy()
    assert (rows(other_writer_df), rows(previous_df), rows(table.read())) == (
        [(0,)],
        [(6,)],
        [(7,)],
    )
    assert len(list(Path(table.path, "data").iterdir())) == 1 + 5
    with pytest.raises(PermissionError):
        Folder(spark, table.path).remove_own("data")


def test_merge_is_idempotent_per_batch(spark, table):
    for batch in [
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 0),
        Batch("a", 1),
    ]:
        table.merge(spark.range(1), ["id"], lambda df: df, batch)
    assert table.read().count() == 3


def test_staged_writes_under_checkpoint_root_and_cleans_up_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert staged_file.is_relative_to(
            scratch.get_checkpoint_root(spark).removeprefix("file:")
        )
        assert staged_file.exists()
    assert not staged_file.exists()


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(spark)
