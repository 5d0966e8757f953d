"""Tests that jobs on tables too large for one task stay correct with few shuffles and rewrites."""

import pytest

from gurney.operators import staging
from gurney.plans.replay import replay_quarantined_rows
from gurney.queries.catalog import QUERIES, get_reference_sql
from gurney.schemas import PATIENTS
from gurney.session import get_shuffle_partitions
from gurney.sources import extracts
from gurney.sources.tables import read_table
from tests.building import (
    day,
    assign_fact_ids,
    make_fact_series,
    staged,
    table,
    write_tables,
    writes_recorded,
)
from tests.comparing import assert_matches_sql, plan_of, rows_of

FACTS = "fact_ed_daily"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Two months of facts for four installations and an orphan ID. Two batches revise both months."""

    def make_staging_row(
        name: str, day_offset: int, value: int, extraction_day: int = 50
    ) -> tuple:
        return staged(
            name,
            date=str(day(day_offset)),
            value=str(value),
            extraction_date=str(day(extraction_day)),
        )

    first_batch = [
        make_staging_row("A", 1, 70),
        make_staging_row("B", 35, 71),
        make_staging_row("New", 2, 72),
    ]
    second_batch = [
        make_staging_row("A", 1, 80, 51),
        make_staging_row("C", 3, 81),
        make_staging_row("C", 36, 82),
        make_staging_row("Z", 4, 83),
    ]
    late_rows = [
        make_staging_row("A", offset, offset % 3, 45) for offset in range(40)
    ] * 5
    wrong_year_row = staged("D", date="2026-06-10", extraction_date="2026-01-05")
    history = [
        make_fact_series(installation_id, PATIENTS, range(40))
        for installation_id in range(1, 6)
    ]
    duplicates = [
        make_fact_series(2, PATIENTS, {7: 1}),
        *[make_fact_series(4, PATIENTS, {38: None})] * 2,
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        dim_region=[("01", "Rive-Est")],
        dim_installation=[
            (installation_id, name, "01", 10)
            for installation_id, name in enumerate("ABCD", start=1)
        ],
        fact_ed_daily=assign_fact_ids(*history, *duplicates),
        staging_batches=[(day(186), *row) for row in first_batch]
        + [(day(193), *row) for row in second_batch],
        raw_installation=[*first_batch, *second_batch, *late_rows, wrong_year_row],
        raw_region=[],
        date_corrections=[],
        merge_decisions=[(1, 1, 2, None), (2, 2, 3, day(60))],
    )


def run_and_check_query(
    name: str, spark, data_dir: str
) -> tuple[str, list[tuple[list[str], str, int]]]:
    """Check a query against its SQL. Return its plan and each write's columns, plan and shuffle partitions."""

    def describe_write(df):
        return df.columns, plan_of(df), get_shuffle_partitions(df.sparkSession)

    with writes_recorded(describe_write) as writes:
        result_df = QUERIES[name](spark, data_dir)
    plan = plan_of(result_df)
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    return plan, writes


def test_refresh_and_replay_shuffle_once_for_row_numbering_and_once_for_merge(
    spark, folder
):
    _, writes = run_and_check_query("quarantine_replay", spark, folder)
    step_columns = [{"_row", "metric"}, {"action", "fact_id"}]
    plans = [
        plan
        for columns, plan, _ in writes
        if any(required <= {*columns} for required in step_columns)
    ]
    assert [plan.count("partitioning(") for plan in plans] == [1] * 4


def test_weekly_refresh_joins_names_without_sort(cluster_like, folder):
    plan, _ = run_and_check_query("weekly_refresh", cluster_like, folder)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_get_latest_values_handles_boundary_values_without_decimal_type(spark):
    candidates_by_name = {
        "date": [("9999-12-31", None, "False"), ("9999-12-30", "999999999", "True")],
        "flag": [
            ("9999-12-31", "999999999", "True"),
            ("9999-12-31", "999999999", "False"),
        ],
        "null": [("0001-01-01", "-999999999", "False"), ("0001-01-01", None, "True")],
        "value": [("2025-06-09", "1", "False"), ("2025-06-09", "0", "True")],
    }
    rows = [
        staged(
            name, extraction_date=extraction_date, value=value, is_region_total=is_total
        )
        for name, candidates in candidates_by_name.items()
        for extraction_date, value, is_total in candidates
    ]
    latest_df = staging.get_latest_values(
        staging.filter_valid_dates(table(spark, "raw_installation", rows))
    )
    assert "decimal" not in plan_of(latest_df)
    expected = [(None, 0), (-999999999, 0), (1, 0), (999999999, 1)]
    assert rows_of(latest_df, "value", "is_region_total") == expected
