"""Test that every built-in query exactly matches its reference SQL on realistic, dirty and empty input."""

import inspect
from importlib import import_module

import pytest

from tests.support import (
    SQL,
    assert_matches_sql,
    run_selected_checks,
    check_result_schema,
)

PACKAGES = ("extraction", "bronze", "silver", "gold", "plans", "quality", "analytics")
QUERIES = {
    name: function
    for package in PACKAGES
    for name, function in inspect.getmembers(
        import_module(f"dealerlake.{package}.queries"), inspect.isfunction
    )
    if name in SQL
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, dirty, empty):
    dataset_dirs = {"sample": sample, "dirty": dirty, "empty": empty}

    def check_query(name: str, data: str) -> None:
        result_df = check_result_schema(name, QUERIES[name](spark, dataset_dirs[data]))
        assert_matches_sql(result_df, dataset_dirs[data], SQL.statement(name))

    return run_selected_checks(request, check_query)


@pytest.mark.parametrize("data", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()
