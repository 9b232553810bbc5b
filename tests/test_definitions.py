"""Check that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from shoptally.definitions import has_definition, build_sql_definition
from shoptally.registry import discover_queries
from tests.support import assert_equals_sql

QUERIES = discover_queries()

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_definition(name)]
)


def test_matches_sql_on_sample_data(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    assert_equals_sql(QUERIES[name](spark, folder), folder, build_sql_definition(name))


def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_lake, nothing_is_small, name
):
    assert_equals_sql(
        QUERIES[name](spark, odd_lake), odd_lake, build_sql_definition(name)
    )
