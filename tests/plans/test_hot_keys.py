"""Tests that AQE can split skewed partitions when raw rows are joined without a broadcast."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.hierarchy import _pointer_jump, broken_chains, paths_from_root
from tallyhouse.operators.partitioning import repartition_across_cores
from tallyhouse.plans.retail.checks import failing_sales
from tallyhouse.plans.retail.model import Star
from tallyhouse.plans.viewing.viewers import load_activity_export
from tallyhouse.plans.web_orders.promotions import tag_orders
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import read_table
from tests.helpers import get_physical_plan, settings

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def tiny_partitions(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def numbers(spark):
    """Return a skewed DataFrame in which half of the rows have ``key`` 0."""
    return spark.range(NUM_ROWS, numPartitions=8).withColumn(
        "key", col("id") * (col("id") % 2)
    )


def assert_skew_join_on(join_key, df, size):
    assert len(df.collect()) == size
    assert any(
        "skew=true" in line and join_key in line
        for line in get_physical_plan(df).splitlines()
    )


def test_failing_sales_uses_skew_join_on_sale_id(spark, small_dir, numbers):
    sales_df = numbers.selectExpr(
        "key sale_id",
        "date(null) sale_date",
        "id store_id",
        "id product_id",
        "id units",
    )
    star = Star(
        sales_df,
        read_table(spark, small_dir, "products"),
        read_table(spark, small_dir, "stores"),
    )
    assert_skew_join_on("sale_id", failing_sales(star), NUM_ROWS)


def test_tag_orders_uses_skew_join_on_order_date(spark, small_dir, numbers):
    orders_df = numbers.selectExpr("id", "date_from_unix_date(-key) as order_date")
    assert_skew_join_on(
        "order_date",
        tag_orders(spark, orders_df, read_table(spark, small_dir, "promotions")),
        NUM_ROWS,
    )


def test_activity_export_uses_skew_join_on_user_id(spark, numbers, tmp_path):
    users_df = numbers.selectExpr("id", "date(null) created_at", "'NO' country_code")
    activity_df = numbers.selectExpr(
        "id", "key user_id", "date(null) date", "hash(id) movie_name", "1 finished"
    )
    write_csv(users_df, f"{tmp_path}/users")
    write_csv(activity_df, f"{tmp_path}/activity")
    assert_skew_join_on(
        "user_id",
        load_activity_export(spark, f"{tmp_path}/users", f"{tmp_path}/activity"),
        NUM_ROWS,
    )


@pytest.mark.parametrize(
    ("job", "top"), [(paths_from_root, "null"), (broken_chains, "-1")]
)
def test_hierarchy_traversal_uses_skew_join_on_parent(numbers, job, top):
    edges_df = numbers.selectExpr(
        "id as node", f"if(id = 0, {top}, greatest(key - 1, 0)) as parent"
    )
    assert_skew_join_on("parent", job(checkpoint(edges_df)), NUM_ROWS)


def test_only_small_tables_are_repartitioned(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_across_cores(
            spark.range(99, numPartitions=1)
        ).rdd.getNumPartitions()
        == num_cores
    )
    assert "Exchange" not in get_physical_plan(
        repartition_across_cores(spark.range(10**12))
    )


def test_pointer_jump_uses_skew_join_on_ancestor(numbers):
    pointers_df = checkpoint(
        numbers.selectExpr(
            "id as node", "key as above", "id as least", "string(null) as end"
        )
    )
    assert_skew_join_on("above", _pointer_jump(pointers_df, pointers_df), NUM_ROWS)
