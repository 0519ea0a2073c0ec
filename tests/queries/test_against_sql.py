"""Tests that each query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from slatewright.queries import catalog
from slatewright.queries.sql import STATEMENTS
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", [name for name in catalog() if name in STATEMENTS])
def test_query_matches_reference_sql(name, result, stated):
    actual, expected = result(name), stated(name)
    assert_same_rows(actual, expected)
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
