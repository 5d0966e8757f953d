"""Tests for analytical queries, distributions and time series on small, hand-checkable data."""

import pytest

from gurney.operators import capacity, distributions, quality, questions
from gurney.operators import series as over_time
from gurney.schemas import OCCUPANCY, PATIENTS, STAYS_24H, VISITS
from gurney.sources.tables import StarSchema
from tests.building import day, make_facts_df, make_fact_series, table
from tests.comparing import rows_of


def make_star_schema(spark, *fact_series) -> StarSchema:
    installations = [
        (1, "b", "01", 10),
        (2, "a", "02", 3),
        (3, "Total", "01", 10),
        (4, "Z", "01", 10),
    ]
    return StarSchema(
        table(spark, "dim_region", [("01", "Est"), ("02", "Ouest")]),
        table(spark, "dim_installation", installations),
        make_facts_df(spark, *fact_series),
    )


def test_long_stays_are_ranked_by_rounded_mean_then_name(spark):
    star = make_star_schema(
        spark,
        make_fact_series(1, STAYS_24H, [3, 3, 4]),
        make_fact_series(2, STAYS_24H, [2, 3, None]),
        make_fact_series(3, STAYS_24H, [99], level=1),
        make_fact_series(4, STAYS_24H, [None]),
    )
    ranking_df = questions.top_long_stay(star.facts, star.installations)
    assert ranking_df.collect() == [
        (1, "a", 3.0, 2),
        (2, "b", 3.0, 3),
        (3, "Z", None, 0),
    ]


def test_region_occupancy_uses_region_total_row(spark):
    star = make_star_schema(
        spark,
        make_fact_series(1, OCCUPANCY, [50, 200]),
        make_fact_series(3, OCCUPANCY, [80], level=1),
    )
    assert questions.region_occupancy(star).collect() == [("Est", 80.0, 1)]


def test_daily_volume_is_sorted_by_date_and_null_for_days_without_values(spark):
    facts_df = make_facts_df(
        spark,
        make_fact_series(1, PATIENTS, {7: None, 6: 2, 0: 1}),
        make_fact_series(2, PATIENTS, [4]),
    )
    assert questions.daily_volume(facts_df).collect() == [
        (day(0), "Monday", 5.0),
        (day(6), "Sunday", 2.0),
        (day(7), "Monday", None),
    ]


def test_means_round_half_to_even(spark):
    facts_df = make_facts_df(
        spark,
        make_fact_series(1, "a", [0, 0, 0, 1]),
        make_fact_series(1, "b", [0] * 19 + [3]),
    )
    assert rows_of(distributions.metric_summary(facts_df), "metric", "mean") == [
        ("a", 0.2),
        ("b", 0.2),
    ]


def test_peaks_include_ties_and_can_differ_from_global_max(spark):
    star = make_star_schema(
        spark,
        make_fact_series(1, OCCUPANCY, [150, 150, 90, 90, 5, None]),
        make_fact_series(1, VISITS, [400]),
    )
    assert rows_of(distributions.rows_at_global_max(star.facts), "is_occupancy") == [
        (False,)
    ]
    for n, expected in ((1, 2), (3, 4), (9, 5)):
        assert (
            distributions.metric_peaks(star.facts, star.installations, n=n).count()
            == expected
        )


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    stats_df = distributions.box_stats(
        make_facts_df(spark, make_fact_series(1, PATIENTS, [1, 2, 3, 100, None]))
    )
    assert stats_df.collect() == [(4, 1.0, 1.75, 2.5, 27.25, 27.25, 1)]


@pytest.mark.parametrize(("skip_nulls", "first"), [(True, "Est"), (False, "Ouest")])
def test_region_with_null_value_sorts_last_unless_nulls_are_skipped(
    spark, skip_nulls, first
):
    star = make_star_schema(
        spark,
        make_fact_series(1, PATIENTS, [1, None]),
        make_fact_series(2, PATIENTS, [5]),
    )
    ordered_df = distributions.regions_by_median(star, skip_nulls=skip_nulls)
    assert rows_of(ordered_df, "position", "region_name")[0] == (1, first)


def test_histogram_assigns_boundary_value_to_lower_bin(spark):
    bins = rows_of(
        distributions.value_histogram(
            make_facts_df(spark, make_fact_series(1, PATIENTS, [0, 1, 2, 58]))
        )
    )
    assert len(bins) == 30
    assert [row for row in bins if row[3]] == [
        (0, -1, 1, 2),
        (1, 1, 3, 1),
        (29, 57, 59, 1),
    ]


def test_histogram_of_constant_values_has_one_narrow_bin(spark):
    bins_df = distributions.value_histogram(
        make_facts_df(spark, make_fact_series(1, PATIENTS, [4, 4]))
    )
    assert bins_df.collect() == [(0, 3.95, 4.05, 2)]


def test_occupancy_check_tolerates_exactly_one_percentage_point(spark):
    star = make_star_schema(
        spark,
        make_fact_series(1, PATIENTS, [7, 7, 7]),
        make_fact_series(1, OCCUPANCY, [69, 71, 72]),
    )
    mismatches_df = quality.find_occupancy_mismatches(star.facts, star.installations)
    assert rows_of(mismatches_df, "date") == [(day(2),)]


def test_equal_means_share_a_rank(spark):
    rates = [
        make_fact_series(1, OCCUPANCY, [90, 110]),
        make_fact_series(4, OCCUPANCY, [100]),
        make_fact_series(3, OCCUPANCY, [7]),
    ]
    star = make_star_schema(spark, *rates)
    scorecard_df = capacity.build_scorecard(star.facts, star.installations)
    actual = rows_of(
        scorecard_df,
        "installation_id",
        "overload_share",
        "region_median",
        "region_rank",
    )
    assert actual == [(1, 0.5, 100, 1), (3, 0, 100, 3), (4, 0, 100, 1)]


def test_value_superseded_by_null_ends_overload_episode(spark):
    facts_df = make_facts_df(
        spark,
        make_fact_series(1, OCCUPANCY, [120, 120, 130, 101, 100]),
        make_fact_series(1, OCCUPANCY, {2: None}),
    )
    assert rows_of(over_time.find_overload_episodes(facts_df)) == [
        (1, day(0), day(1), 2, 120, day(0)),
        (1, day(3), day(3), 1, 101, day(3)),
    ]


def test_gaps_span_null_values_and_missing_dates(spark):
    facts_df = make_facts_df(
        spark,
        make_fact_series(1, PATIENTS, {0: None, 1: 4, 2: None, 5: 8, 6: 8, 8: None}),
    )
    assert rows_of(over_time.find_reporting_gaps(facts_df)) == [
        (1, day(0), day(0), 1, 0),
        (1, day(2), day(4), 3, 2),
        (1, day(7), day(8), 2, 1),
    ]
    interpolated = rows_of(over_time.interpolate_gaps(facts_df), "date", "value")
    assert interpolated == [
        (day(i), value) for i, value in enumerate([4, 5, 6, 7, 8, 8], start=1)
    ]


def test_level_shift_ties_resolve_to_earliest_date(spark):
    symmetric_values = [3] * 15 + [999_999_937] * 17 + [3] * 15
    facts_df = make_facts_df(
        spark,
        make_fact_series(1, OCCUPANCY, symmetric_values),
        make_fact_series(2, OCCUPANCY, [80] * 40),
        make_fact_series(3, OCCUPANCY, [80] * 20 + [120] * 14),
        make_fact_series(4, OCCUPANCY, range(27)),
    )
    shifts = rows_of(
        over_time.detect_level_shifts(facts_df), "installation_id", "shift_date"
    )
    assert shifts == [(1, day(15)), (2, day(14)), (3, day(20))]
