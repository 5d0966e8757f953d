"""Test models against held-out data, brute-force results and their mathematical properties."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from gurney.models import effects, overload, patients, peers, profiles, regression
from gurney.queries import models
from gurney.queries.sql import CURRENT_FACTS_CTE
from gurney.schemas import METRICS, OCCUPANCY, PATIENTS, STAYS_24H
from gurney.sources.tables import read_facts
from tests.building import (
    day,
    make_facts_df,
    assign_fact_ids,
    make_fact_series,
    table,
    write_tables,
)
from tests.comparing import connect_duckdb, rows_of

KEY_COLUMNS = ["installation_id", "date"]


def read_current_facts(data_dir: str, metric: str | None = None) -> pd.DataFrame:
    query = f"WITH {CURRENT_FACTS_CTE} SELECT * FROM facility_facts ORDER BY installation_id, date"
    facts_pd = connect_duckdb(data_dir).sql(query).df()
    return facts_pd[facts_pd.metric == metric] if metric else facts_pd


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def keys(df: pd.DataFrame) -> list[tuple]:
    return sorted(zip(df.installation_id, df.date))


def perturb_facts(facts_df, condition):
    """Alter the values of facts matching the condition and repartition the result."""
    value = when(condition, col("value") * 3 + 500).otherwise(col("value"))
    return facts_df.withColumn("value", value).repartition(5)


def test_forecast_beats_facility_mean_without_data_leakage(spark, sample_dir):
    counts = read_current_facts(sample_dir, PATIENTS)
    test_week = pd.date_range(end=counts.date.max(), periods=7)
    train_stats = (
        counts[counts.date < test_week[0]]
        .groupby("installation_id")
        .value.agg(["mean", "count"])
    )
    result_df = models.patient_forecast(spark, sample_dir)
    result_pd = to_pandas(result_df)

    assert keys(result_pd) == [
        (i, date)
        for i in train_stats.index[train_stats["count"] >= 28]
        for date in test_week
    ]
    np.testing.assert_array_equal(
        result_pd.actual, result_pd.merge(counts, "left", KEY_COLUMNS).value
    )
    assert (result_pd.predicted >= 0).all()
    baseline_mae = (
        (result_pd.actual - result_pd.installation_id.map(train_stats["mean"]))
        .abs()
        .mean()
    )
    assert (result_pd.actual - result_pd.predicted).abs().mean() < 0.95 * baseline_mae

    perturbed_df = perturb_facts(
        read_facts(spark, sample_dir), col("date") >= test_week[0].date()
    )
    rerun_df = patients.forecast_week(perturbed_df, lit(test_week[0].date()))
    assert rows_of(rerun_df, *KEY_COLUMNS, "predicted") == rows_of(
        result_df, *KEY_COLUMNS, "predicted"
    )


def test_next_week_forecast_follows_weekday_pattern_and_is_non_negative(
    spark, tmp_path
):
    busy_weekdays = make_fact_series(1, PATIENTS, [20, 20, 20, 20, 20, 8, 8] * 30)
    facts = assign_fact_ids(busy_weekdays, make_fact_series(2, PATIENTS, [-1] * 30))
    forecast = rows_of(
        models.next_week_forecast(spark, write_tables(tmp_path, fact_ed_daily=facts))
    )
    assert [row[:2] for row in forecast] == [
        (i, day(210 + offset)) for i in (1, 2) for offset in range(7)
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        [20] * 5 + [8] * 2 + [0] * 7, rel=0.15
    )


def test_imputation_beats_facility_mean_without_data_leakage(spark, sample_dir):
    counts = read_current_facts(sample_dir, PATIENTS)
    is_training = counts.value.notna() & (counts.fact_id % 11 != 0)
    means = counts[is_training].groupby("installation_id").value.mean()
    result_df = models.missing_value_model(spark, sample_dir)
    result_pd = to_pandas(result_df)

    assert keys(result_pd) == keys(
        counts[~is_training & counts.installation_id.isin(means.index)]
    )
    np.testing.assert_array_equal(
        result_pd.actual, result_pd.merge(counts, "left", KEY_COLUMNS).value
    )
    assert (result_pd.estimate >= 0).all()
    baseline_mae = (
        (result_pd.actual - result_pd.installation_id.map(means)).abs().mean()
    )
    assert (result_pd.actual - result_pd.estimate).abs().mean() <= 0.95 * baseline_mae

    is_held_out = col("fact_id") % 11 == 0
    rerun_df = patients.estimate_unreported(
        perturb_facts(read_facts(spark, sample_dir), is_held_out), is_held_out
    )
    assert rows_of(rerun_df, *KEY_COLUMNS, "estimate") == rows_of(
        result_df, *KEY_COLUMNS, "estimate"
    )


def test_overload_risk_beats_base_rate_without_lookahead(spark, sample_dir):
    rates = read_current_facts(sample_dir, OCCUPANCY)
    first_test_date = rates.date.max() - pd.Timedelta(days=27)
    rates = rates.dropna(subset="value")
    examples = rates[
        rates.groupby("installation_id").date.diff() == pd.Timedelta(days=1)
    ]
    is_test = examples.date >= first_test_date
    result_df = models.overload_risk(spark, sample_dir)
    result_pd = to_pandas(result_df)

    assert keys(result_pd) == keys(examples[is_test])
    assert (
        result_pd.overloaded == (result_pd.merge(examples, on=KEY_COLUMNS).value > 100)
    ).all()
    assert result_pd.probability.between(0, 1).all()
    baseline_brier = (
        (result_pd.overloaded - (examples.value[~is_test] > 100).mean()) ** 2
    ).mean()
    assert (
        (result_pd.overloaded - result_pd.probability) ** 2
    ).mean() <= 0.85 * baseline_brier

    cutoff_date = (first_test_date + pd.Timedelta(days=9)).date()
    rerun_df = overload.backtest_risk(
        perturb_facts(read_facts(spark, sample_dir), col("date") >= cutoff_date)
    )
    predictions = [
        rows_of(df.where(df.date <= cutoff_date), *KEY_COLUMNS, "probability")
        for df in (result_df, rerun_df)
    ]
    assert predictions[0] == predictions[1]


def test_next_day_risk_matches_backtest(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    backtest_pd = to_pandas(overload.backtest_risk(facts_df, test_days=1))
    forecast_pd = to_pandas(
        overload.predict_next_day_risk(
            facts_df.where(col("date") < backtest_pd.date[0].date())
        )
    )
    assert len(backtest_pd) > 50 and set(forecast_pd.date) == set(backtest_pd.date)
    joined_pd = backtest_pd.merge(forecast_pd, "left", KEY_COLUMNS)
    np.testing.assert_allclose(joined_pd.probability_x, joined_pd.probability_y)


@pytest.fixture
def barely_overlapping_dir(tmp_path):
    """Facts where consecutive facilities overlap by one day, plus one facility with no overlap."""
    overlapping_series = [
        make_fact_series(
            i,
            OCCUPANCY,
            {2 * i + offset: (i * 37 + offset * 53) % 190 for offset in range(3)},
        )
        for i in range(8)
    ]
    return write_tables(
        tmp_path,
        fact_ed_daily=assign_fact_ids(
            *overlapping_series, make_fact_series(99, OCCUPANCY, {400: 5, 401: 9})
        ),
    )


@pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "barely_overlapping_dir"]
)
def test_fixed_effects_have_zero_mean_residual_per_facility_and_date(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    rates = (
        read_current_facts(data_dir, OCCUPANCY)
        .dropna(subset="value")
        .assign(date=lambda df: df.date.dt.date)
    )
    effect_rows = effects.fit_facility_day_effects(
        read_facts(spark, data_dir)
    ).collect()
    effects_by_key = {
        key: {row[key]: row for row in effect_rows if row[key] is not None}
        for key in KEY_COLUMNS
    }
    assert len(effect_rows) == sum(map(len, effects_by_key.values()))

    residuals = rates.value - sum(
        np.array([effects_by_key[key][k].effect for k in rates[key]])
        for key in KEY_COLUMNS
    )
    for key in KEY_COLUMNS:
        assert {k: row.n for k, row in effects_by_key[key].items()} == rates[
            key
        ].value_counts().to_dict()
        assert residuals.groupby(rates[key]).mean().abs().max() < 0.01
    assert abs(np.mean([row.effect for row in effects_by_key["date"].values()])) < 0.01


def test_weekday_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    counts = read_current_facts(sample_dir, PATIENTS)
    means = counts.pivot_table(
        "value", "installation_id", counts.date.dt.weekday
    ).dropna()
    means = means[means.mean(axis=1) > 0]
    result_df = models.weekday_profile_clusters(spark, sample_dir)
    result_pd = to_pandas(result_df).set_index("installation_id").sort_index()
    labels = result_pd.pop("cluster").to_numpy()
    assert list(result_pd.index) == list(means.index) and set(labels) == {0, 1, 2, 3}
    np.testing.assert_allclose(result_pd, means.div(means.mean(axis=1), axis=0))

    points = result_pd.to_numpy()
    centroids = result_pd.groupby(labels).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(0)) ** 2
    ).sum()

    repartitioned_df = profiles.build_weekday_profiles(
        read_facts(spark, sample_dir)
    ).repartition(7)
    assert rows_of(profiles.cluster_profiles(repartitioned_df)) == rows_of(result_df)


def test_rare_outlier_profiles_form_separate_cluster(spark):
    rng = np.random.default_rng(0)
    points = 1 + rng.normal(0, 0.003, (100_000, 7))
    points[np.arange(100_000), rng.integers(4, size=100_000)] += 0.06
    points[rng.choice(100_000, 30, replace=False)] = [0, 0, 0, 0, 0, 0, 7]
    profiles_pd = pd.DataFrame(points, columns=profiles.DAY_COLUMNS).rename_axis(
        "installation_id"
    )
    result_pd = to_pandas(
        profiles.cluster_profiles(
            spark.createDataFrame(pa.table(profiles_pd.reset_index()))
        )
    )
    features = result_pd[list(profiles.DAY_COLUMNS)]
    squared_residuals = (
        features - features.groupby(result_pd.cluster).transform("mean")
    ) ** 2
    assert (
        squared_residuals.to_numpy().sum()
        <= 0.6 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def assert_peers_are_nearest(peers_pd: pd.DataFrame, points: pd.DataFrame) -> None:
    distances = np.sqrt(
        sum((feature[:, None] - feature) ** 2 for feature in points.to_numpy().T)
    )
    np.fill_diagonal(distances, np.inf)
    peers_pd = peers_pd.sort_values(["installation_id", "distance", "peer_id"])
    facility_idx, peer_idx = (
        points.index.get_indexer(peers_pd[column])
        for column in ("installation_id", "peer_id")
    )
    assert list(peers_pd.position) == [1, 2, 3, 4, 5] * len(points)
    assert not peers_pd.duplicated(["installation_id", "peer_id"]).any()
    np.testing.assert_allclose(
        peers_pd.distance, distances[facility_idx, peer_idx], atol=1e-9
    )
    fifth_nearest_distance = np.partition(distances, 4, axis=1)[:, 4]
    assert (
        peers_pd.distance <= fifth_nearest_distance[facility_idx] + 1e-9
    ).mean() >= 0.95


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_peers_are_nearest_by_standardised_means(spark, data_root, scale):
    data_dir = str(data_root / scale)
    means = (
        read_current_facts(data_dir)
        .pivot_table("value", "installation_id", "metric")
        .dropna()
    )
    assert_peers_are_nearest(
        to_pandas(models.peer_facilities(spark, data_dir)),
        (means - means.mean()) / means.std(ddof=0),
    )


def test_peer_search_handles_many_blocks_and_duplicate_profiles(spark):
    points = np.random.default_rng(0).normal(size=(6000, 5))
    points[::3] = 0.25
    profiles_df = table(
        spark,
        "installation_id bigint, profile array<double>",
        enumerate(points.tolist()),
    )
    assert_peers_are_nearest(
        to_pandas(peers.find_nearest_peers(profiles_df)), pd.DataFrame(points)
    )


@pytest.mark.parametrize(
    ("n", "expected"), [(1, []), (2, [(0, 1, 1, 2.0), (1, 1, 0, 2.0)])]
)
def test_peer_search_on_small_input_returns_all_others_and_ignores_constant_metrics(
    spark, n, expected
):
    series = [
        make_fact_series(i, metric, [i if metric == PATIENTS else 7])
        for i in range(n)
        for metric in METRICS
    ]
    assert (
        rows_of(
            peers.find_nearest_peers(
                peers.build_metric_profiles(make_facts_df(spark, *series))
            )
        )
        == expected
    )


def test_linear_trend_fits_exactly_across_date_gaps(spark):
    facts_df = make_facts_df(
        spark,
        make_fact_series(1, OCCUPANCY, {0: 50, 1: 353, 10: 3080}),
        make_fact_series(2, OCCUPANCY, [9] * 3),
    )
    assert rows_of(regression.fit_facility_trends(facts_df)) == [
        (1, 3, 2121, 0, day(10), 3080),
        (2, 3, 0, 0, day(2), 9),
    ]


def test_long_stay_regression_fits_only_when_predictors_are_not_collinear(spark):
    counts = [3, 7, 11, 12]
    regions = {
        1: ([40, 10, 70, 20], [47, 25, 93, 45]),
        2: ([31, 71, 111, 121], [1, 5, 2, 8]),
        3: ([4, 1, 7, 2], [6] * 4),
    }
    series = [
        make_fact_series(i, metric, values)
        for i, (rates, stays) in regions.items()
        for metric, values in (
            (PATIENTS, counts),
            (OCCUPANCY, rates),
            (STAYS_24H, stays),
        )
    ]
    installations_df = table(
        spark, "dim_installation", [(i, f"n{i}", f"0{i}", 1) for i in regions]
    )
    exact, collinear, constant = rows_of(
        regression.fit_long_stay_regression(
            make_facts_df(spark, *series), installations_df
        )
    )
    assert exact[1:] == pytest.approx((4, 1, 2, 1, 1))
    assert collinear == ("02", 4, None, None, None, None)
    assert constant == ("03", 4, 6, 0, 0, None)
