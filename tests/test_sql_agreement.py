"""Check that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from tonesift.plans import sql
from tonesift.plans.catalog import named_queries


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, data_dir), sql.render_sql(name), data_dir
    )
