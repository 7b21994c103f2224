"""Tests that compare every named query that has an exact result with its reference SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import milepost
from milepost.catalog import get_named_queries
from milepost.sql_definitions import load_sql_definition
from tests.support.comparison import assert_matches_sql
from tests.support.inspection import get_query_plan

PACKAGE_BY_QUERY = {
    path.stem: path.parts[-3]
    for path in sorted(Path(milepost.__file__).parent.glob("*/sql/*.sql"))
}

# Approximate and model-based queries are covered by accuracy tests instead.
INEXACT_QUERIES = {
    "approx_distinct_streets",
    "approx_measure_quantiles",
    "description_severity_classifier",
    "description_topics",
    "duration_regression",
    "severity_classifier",
    "state_count_forecast",
    "station_fault_detection",
    "weather_regimes",
}


def assert_query_matches_sql(spark: SparkSession, name: str, tables_dir: str) -> None:
    result_df = get_named_queries()[name](spark, tables_dir)

    assert_matches_sql(
        result_df, load_sql_definition(PACKAGE_BY_QUERY[name], name), tables_dir
    )
    plan = get_query_plan(result_df, "simple")
    assert [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ] == []


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:

        def submit_comparison(name: str, tables: str) -> Future:
            return pool.submit(
                assert_query_matches_sql,
                spark.newSession(),
                name,
                request.getfixturevalue(tables),
            )

        yield {
            (case["name"], case["tables"]): submit_comparison(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_every_query_has_reference_sql_or_is_inexact():
    assert set(get_named_queries()) == PACKAGE_BY_QUERY.keys() | INEXACT_QUERIES


def test_every_query_has_docstring():
    assert [
        name for name, query in get_named_queries().items() if not query.__doc__
    ] == []


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
