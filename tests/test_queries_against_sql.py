"""Check every query that has a SQL equivalent against DuckDB on edge-case data."""

import pytest

from rentlens.queries import sql
from rentlens.queries.index import all_queries
from tests.compare import assert_same_rows
from tests.market import run_sql

QUERY_NAMES = sorted(sql.names() & set(all_queries()))


@pytest.mark.parametrize(
    "name",
    [pytest.param(name, marks=pytest.mark.odd_results(name)) for name in QUERY_NAMES],
)
def test_query_matches_reference_sql(odd_results, odd_dir, name):
    assert_same_rows(odd_results[name], run_sql(odd_dir, name), tolerance=1e-8)
