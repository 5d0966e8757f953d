"""Test every query against its reference SQL on realistic, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from traceback import walk_stack

import pytest
from pyspark.sql import DataFrame

from gurney.queries import star
from gurney.queries.catalog import QUERIES, get_reference_sql
from gurney.sources import csv_files
from tests.building import writes_recorded
from tests.comparing import assert_same_table, connect_duckdb, plan_of

# Maps each scenario to its Spark session fixture and data directory fixture.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_unbroadcast": ("cluster_like", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# These queries assign arbitrary IDs, so their reference SQL covers only the other columns.
SQL_WITHOUT_IDS = {
    "star_initial_load": star.LOADED_FACTS_WITHOUT_IDS_SQL,
    "fact_append": star.BUILD_FACT_SQL,
}
# The test case running on the current thread. Streaming micro-batches run outside any case.
CURRENT_CASE = ContextVar("case", default=None)


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Return disallowed operators in the plan. CSV writes also disallow all Python operators."""
    plan = plan_of(df)
    operators = UNSCALABLE_OPERATORS
    if any(frame.f_globals is vars(csv_files) for frame, _ in walk_stack(None)):
        operators += ("Python", "Pandas", "Arrow")
    return [operator for operator in operators if operator in plan]


@pytest.fixture(scope="module")
def written_plans():
    """Record the test case and unscalable operators for each intermediate table write."""
    with writes_recorded(
        lambda df: (CURRENT_CASE.get(), find_unscalable_operators(df))
    ) as writes:
        yield writes


@pytest.fixture(scope="module")
def results(request, written_plans):
    """Run all selected cases concurrently, since Spark overhead dominates on tables this small."""

    def run_query(name, scenario, spark, data_dir):
        CURRENT_CASE.set((name, scenario))
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), find_unscalable_operators(result_df)

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    futures = {}
    for item in selected_tests:
        name, scenario = item.callspec.params["name"], item.callspec.params["setting"]
        if scenario != "sample" or "TEST_DATA_DIR" in os.environ:
            fixtures = map(request.getfixturevalue, FIXTURES_BY_SCENARIO[scenario])
            futures[name, scenario] = pool.submit(run_query, name, scenario, *fixtures)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
def test_query_matches_reference_sql(request, results, written_plans, name, setting):
    data_dir = request.getfixturevalue(FIXTURES_BY_SCENARIO[setting][1])
    actual, unscalable_operators = results.pop((name, setting)).result()
    assert not unscalable_operators
    assert not [
        operators
        for case, operators in written_plans
        if operators and case in ((name, setting), None)
    ]

    conn = connect_duckdb(data_dir)
    if name in SQL_WITHOUT_IDS:
        expected = conn.sql(SQL_WITHOUT_IDS[name]).to_arrow_table()
        assert_same_table(actual.select(expected.column_names), expected)
        assert len(actual["fact_id"].unique()) == actual.num_rows
    elif get_reference_sql(name):
        assert_same_table(actual, conn.sql(get_reference_sql(name)).to_arrow_table())
    elif setting == "empty":
        assert actual.num_rows == 0
    if setting != "empty":
        assert actual.num_rows > 0
