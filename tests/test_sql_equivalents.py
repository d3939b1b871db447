"""Tests that every query with a SQL equivalent returns the same result as running that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

import prepmill.plans
from prepmill.plans.equivalents import equivalent_sql
from tests.support import assert_same_rows

_MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.walk_packages(prepmill.plans.__path__, "prepmill.plans.")
]
_QUERIES = [
    member
    for module in _MODULES
    for member in vars(module).values()
    if getattr(member, "__module__", None) == module.__name__ and equivalent_sql(member)
]


@pytest.mark.parametrize("query", _QUERIES, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, data, setting, query):
    setting("spark.sql.session.timeZone", "Europe/Berlin")
    result = query(spark, data.path)
    expected = data.sql(equivalent_sql(query))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected, tolerance=1e-6)
