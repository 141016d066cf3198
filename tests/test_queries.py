"""Test the named queries against their reference SQL statements."""

import pytest

from nadirflow.plans import sql
from nadirflow.plans.catalog import get_named_queries
from tests.comparing import assert_tables_equal, run_sql

QUERIES = get_named_queries()
STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_tables_equal(result_df, run_sql(STATEMENTS[name], empty_dir))
    else:
        assert result_df.collect() == []
