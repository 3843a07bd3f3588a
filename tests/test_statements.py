"""Tests that each query with a corresponding `.sql` file returns the same rows as that SQL statement."""

from __future__ import annotations

import pytest

from civic_metrics.query_index import all_queries
from civic_metrics.statements import SQL_LIBRARY_DIR, load_statement
from tests.support.tables import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(
    {path.stem for path in SQL_LIBRARY_DIR.rglob("*.sql")} & set(all_queries())
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(spark, any_dir, name):
    assert_same_rows(
        all_queries()[name](spark, any_dir), run_sql(any_dir, load_statement(name))
    )
