"""Check every exact query against its reference SQL on realistic, edge-case and empty tables."""

import pytest

from tallyhouse.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.plans.stated import EXACT_PLANS, APPROXIMATE_PLANS

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_all_catalog_queries_are_covered():
    assert {*EXACT_PLANS, *APPROXIMATE_PLANS} == set(QUERIES.values())


@pytest.mark.parametrize("query", EXACT_PLANS)
def test_matches_sql_on_realistic_tables(spark, data_dir, query):
    result = query(spark, data_dir)
    assert not [name for name in SLOW_OPERATORS if name in get_physical_plan(result)]
    assert_matches_sql(result, EXACT_PLANS[query], data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", EXACT_PLANS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), EXACT_PLANS[query], awkward_dir)


@pytest.mark.parametrize("query", EXACT_PLANS)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), EXACT_PLANS[query], empty_dir)


@pytest.mark.parametrize("query", APPROXIMATE_PLANS)
def test_approximate_queries_handle_empty_tables(spark, empty_dir, query):
    expected_row_counts = {
        "approx_table_profile": 17,
        "candy_pca_variance": 2,
        "listing_price_factors": 3,
    }
    assert len(query(spark, empty_dir).collect()) == expected_row_counts.get(
        query.__name__, 0
    )
