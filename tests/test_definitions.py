"""Tests that each entry point with a SQL definition returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from rental_lake.sql_definitions import list_definition_names, build_sql_statement
from tests.support import assert_same_rows, get_data_dir, collect_dicts, run_sql

PACKAGES = ("ingest", "occupancy", "metrics", "geo", "serving", "monitoring", "plans")

ENTRY_POINTS = {
    name: function
    for module in (
        import_module(f"rental_lake.{package}.queries") for package in PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Other test modules check these against a brute-force implementation or hand-computed results.
ENTRY_POINTS_WITHOUT_SQL = {
    "search_url_filters",
    "skipped_responses",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected entry points concurrently, since a single query leaves most cores idle."""

    def run_entry_point(name):
        return collect_dicts(ENTRY_POINTS[name](spark, get_data_dir("sf0.01")))

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_entry_point, name) for name in names}
    pool.shutdown(cancel_futures=True)


def test_every_entry_point_has_sql_definition_or_is_exempt():
    assert ENTRY_POINTS.keys() - list_definition_names() == ENTRY_POINTS_WITHOUT_SQL


@pytest.mark.parametrize("name", sorted(ENTRY_POINTS.keys() - ENTRY_POINTS_WITHOUT_SQL))
def test_entry_point_matches_sql_definition(results, name):
    expected = run_sql(build_sql_statement(name), get_data_dir("sf0.01"))
    assert expected
    assert_same_rows(results.pop(name).result(), expected)
