"""Test sketch-based estimates against exact aggregates."""

import numpy as np
import pytest

from gurney.operators.sketches import (
    QUANTILES,
    build_overload_sketches,
    estimate_overloaded_facilities,
)
from gurney.queries import exploration
from tests.comparing import connect_duckdb


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT if(grouping(region_code) = 1, 'all', 'region'), region_code, metric, list(value)
        FROM fact_ed_daily LEFT JOIN dim_installation USING (installation_id)
        WHERE is_region_total = 0 AND value IS NOT NULL GROUP BY metric, ROLLUP (region_code)
    """)
    values_by_group = {row[:3]: np.array(row[3]) for row in exact.fetchall()}
    estimates = exploration.approx_region_quantiles(spark, folder).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row[:3]]
        assert row.n == len(values) and row.q1 <= row.median <= row.q3 <= row.p95
        for name, p in QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (p + 0.01) * row.n + 1
            assert (values <= row[name]).sum() >= (p - 0.01) * row.n - 1


def test_approx_distinct_facility_counts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT region_code, date_trunc('week', date)::DATE AS week, count(*),
               count(DISTINCT installation_id)
        FROM fact_ed_daily JOIN dim_installation USING (installation_id)
        WHERE metric = 'taux_occupation' AND is_region_total = 0 AND value > 100
          AND region_code IS NOT NULL
        GROUP BY CUBE (region_code, week)
    """)
    counts_by_group = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = exploration.approx_overloaded_facilities(spark, folder).collect()
    assert len(estimates) == len(counts_by_group)
    for level, region, week, n_facts, estimate in estimates:
        assert level == (
            "_".join(["region"] * bool(region) + ["week"] * bool(week)) or "all"
        )
        assert n_facts == counts_by_group[region, week][0]
        assert estimate == pytest.approx(
            counts_by_group[region, week][1], rel=0.05, abs=2
        )


def test_high_cardinality_sketches_count_facilities_once_across_weeks(spark):
    facts_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS installation_id",
        "DATE '2025-06-02' + int(id % 2 * 7) AS date",
        "'taux_occupation' AS metric",
        "120D AS value",
        "0 AS is_region_total",
    )
    installations_df = spark.range(200_000).selectExpr(
        "id AS installation_id", "'07' AS region_code"
    )
    for row in estimate_overloaded_facilities(
        build_overload_sketches(facts_df, installations_df)
    ).collect():
        assert row.approx_facilities == pytest.approx(200_000, rel=0.05)
