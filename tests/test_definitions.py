"""Tests that every query with an exact result matches its SQL definition."""

from pathlib import Path

import pytest

from indexfeed.definitions import has_sql_definition, get_sql_definition
from indexfeed.registry import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_auto_broadcast_disabled(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = QUERIES[name](spark, awkward_dir)
    assert assert_matches_sql(result, get_sql_definition(name), awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, get_sql_definition(name), empty_dir)
    else:
        assert result.collect() == []
