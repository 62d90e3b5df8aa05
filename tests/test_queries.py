"""Test that each query with reference SQL returns the same result as that SQL.

Queries run as they would on a cluster: with sliced windows and salted joins, on multi-file tables.
The recovery tests run the streaming jobs again on single-file tables.
"""

from pathlib import Path

import pytest

from tests.support import assert_same_table, configured, run_duckdb, run_concurrently
from weirgate.plans.sizing import BROADCAST_SETTING, SMALL_INPUT_SETTING
from weirgate.queries.catalog import all_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def assert_query_matches_sql(spark, data_dir, name):
    expected = run_duckdb(data_dir, get_reference_sql(QUERIES_WITH_SQL[name]))
    assert expected.num_rows, "an empty expectation proves nothing"
    assert_same_table(QUERIES_WITH_SQL[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def checks_on_large_plans(request, spark, split_dir):
    with configured(spark, {SMALL_INPUT_SETTING: "0", BROADCAST_SETTING: "0"}):
        return run_concurrently(
            request, lambda name: assert_query_matches_sql(spark, split_dir, name)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks_on_large_plans, name):
    checks_on_large_plans[name].result()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in docs] == []
