"""Query tests with small inputs and hand-computed results, covering ties, nulls and boundaries."""

from datetime import date
from hashlib import sha256

import pytest

from gurney.queries.catalog import QUERIES
from gurney.schemas import OCCUPANCY, PATIENTS, SCHEMAS, STAYS_24H, STAYS_48H, VISITS
from tests.building import (
    day,
    facility_page,
    make_first_page,
    make_report_line,
    assign_fact_ids,
    make_fact_series,
    staged,
    write_tables,
)
from tests.comparing import rows_of

# Two region codes share a name; region 09 and installation 8 are missing from the dimensions.
REGIONS = [("01", "Est"), ("02", "Ouest"), ("03", "Est"), ("04", "Vide")]
INSTALLATIONS = [
    (1, "b", "01", 10),
    (2, "Z", "03", 10),
    (3, "TOTAL (02)", "02", 99),
    (4, "nul", "02", 0),
    (5, "vide", "09", None),
    (6, "seul", None, 4),
]


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a helper that runs a query on default dimensions, given facts and table overrides."""

    def run_query(query_name, *facts, columns="", **overrides):
        tables = dict.fromkeys(SCHEMAS, ()) | {
            "dim_region": REGIONS,
            "dim_installation": INSTALLATIONS,
            "fact_ed_daily": assign_fact_ids(*facts),
        }
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables | overrides)
        return rows_of(QUERIES[query_name](spark, data_dir), *columns.split())

    return run_query


def test_installations_per_region_groups_and_breaks_ties_by_name(ask):
    assert ask("installations_per_region") == [("Est", 2, 2, 1), ("Ouest", 2, 1, 2)]


def test_largest_facility_excludes_totals_and_breaks_ties_by_code_point(ask):
    assert ask("largest_facility") == [("Z", 10)]
    assert ask("largest_facility", dim_installation=INSTALLATIONS[2:5:2]) == [
        ("vide", None)
    ]


def test_zero_capacity_check_lists_each_fact_with_patients_but_zero_stretchers(ask):
    facts = [
        make_fact_series(4, PATIENTS, [1, 0, None, -1]),
        make_fact_series(4, PATIENTS, [1]),
    ]
    facts.append(make_fact_series(5, PATIENTS, [3]))
    assert (
        ask("zero_capacity_check", *facts, make_fact_series(4, PATIENTS, [2], None))
        == [("nul", 0)] * 2
    )


def test_capacity_report_numbers_rows_within_each_question(ask):
    assert ask(
        "capacity_questions_report",
        make_fact_series(1, STAYS_24H, [2, 3]),
        make_fact_series(2, STAYS_24H, [None]),
        make_fact_series(3, OCCUPANCY, [100, 101], level=1),
        make_fact_series(4, PATIENTS, [1, None, 2]),
    ) == [
        ("installations", 1, "Est", 2),
        ("installations", 2, "Ouest", 2),
        ("largest", 1, "Z", 10),
        ("long_stay", 1, "b", 3),
        ("long_stay", 2, "Z", None),
        ("occupancy", 1, "Ouest", 101),
        ("volume", 1, "2025-06-02", 1),
        ("volume", 2, "2025-06-03", None),
        ("volume", 3, "2025-06-04", 2),
        ("zero_capacity", 1, "nul", 0),
        ("zero_capacity", 2, "nul", 0),
    ]


def test_surrogate_keys_skip_orphan_ids_and_exclude_undated_rows(ask):
    rows = [
        staged("B", extraction_date="unknown-date"),
        staged("D"),
        staged("C"),
        staged("b"),
    ]
    facts = make_fact_series(1, PATIENTS, [5]), make_fact_series(8, PATIENTS, [1])
    assert ask("surrogate_keys", *facts, raw_installation=rows) == [
        ("dim_installation", 9, "C", None, None, None),
        ("dim_installation", 10, "D", None, None, None),
        ("fact_ed_daily", 9, "C", 3, day(0), PATIENTS),
        ("fact_ed_daily", 10, "D", 4, day(0), PATIENTS),
    ]
    columns = "installation_name installation_id"
    actual = ask("weekly_refresh", *facts, raw_installation=rows, columns=columns)
    assert actual == [("C", 9), ("D", 10), ("b", 1)]


def test_dimension_candidates_compare_text_exactly_and_capacities_numerically(ask):
    rows = [staged("A"), staged("A", civ=" 10"), staged("A", civ="x", region_name=None)]
    assert ask(
        "dimension_candidates", raw_installation=[*rows, staged("B", region_code="1")]
    ) == [
        ("installation", "A", "01", None, 1, 2),
        ("installation", "A", "01", 10, 2, 2),
        ("installation", "B", "1", 10, 1, 1),
        ("region", None, "01", None, 1, 2),
        ("region", "Rive-Est", "01", None, 2, 2),
        ("region", "Rive-Est", "1", None, 1, 1),
    ]


def make_one_fact_per_installation(metric):
    return [
        make_fact_series(
            installation_id, metric, [None], level=int(installation_id == 3)
        )
        for installation_id in (1, 3, 5, 6, 8)
    ]


def test_star_view_drops_facts_without_matching_installation_or_region(ask):
    assert ask("star_view", *make_one_fact_per_installation(VISITS)) == [
        (1, "b", "Est", day(0), VISITS, None),
        (2, "TOTAL (02)", "Ouest", day(0), VISITS, None),
    ]


def test_star_preview_limit_counts_only_matched_facts(ask):
    facts = (
        make_fact_series(8, VISITS, [1] * 25),
        make_fact_series(1, VISITS, [1] * 19),
        make_fact_series(2, VISITS, [1] * 5),
    )
    assert ask("star_preview", *facts, columns="fact_id") == [
        (n,) for n in range(26, 46)
    ]


def test_enrichment_preserves_unmatched_facts(ask):
    columns = "installation_id region_code stretchers installation_is_total region_name"
    expected_facilities = [
        (1, "01", 10, 0, "Est"),
        (5, "09", None, 0, None),
        (6, None, 4, 0, None),
        (8, None, None, None, None),
    ]
    assert (
        ask(
            "enrich_facility_facts",
            *make_one_fact_per_installation(PATIENTS),
            columns=columns
        )
        == expected_facilities
    )
    expected_with_totals = [
        expected_facilities[0],
        (3, "02", 99, 1, "Ouest"),
        *expected_facilities[1:],
    ]
    assert (
        ask("enrich_left", *make_one_fact_per_installation(OCCUPANCY), columns=columns)
        == expected_with_totals
    )


def test_load_row_counts_include_duplicates_and_empty_tables(ask):
    assert ask("load_counts", raw_installation=[staged()] * 2) == [(4, 6, 1, 0, 2)]


def test_table_profile_distinguishes_null_from_empty_string(ask):
    assert ask("table_profile", make_fact_series(1, "", [None, 0], level=None)) == [
        (1, "fact_id", "bigint", 2, 0),
        (2, "installation_id", "bigint", 2, 0),
        (3, "date", "date", 2, 0),
        (4, "metric", "string", 2, 0),
        (5, "value", "double", 2, 1),
        (6, "is_region_total", "int", 2, 2),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(ask):
    """Both in Est and overall the quartiles are 10 and 12, so the IQR fences are 7 and 15."""
    east_facts = make_fact_series(1, PATIENTS, [6, 7, 10, 10, 11, 12, 12, 15, 16])
    facts = east_facts, make_fact_series(8, PATIENTS, [0, 11, 30])
    assert ask(
        "box_outliers",
        *facts,
        make_fact_series(5, PATIENTS, [11]),
        columns="scope value side"
    ) == [
        ("all", 0, "low"),
        ("all", 6, "low"),
        ("all", 16, "high"),
        ("all", 30, "high"),
        ("region", 6, "low"),
        ("region", 16, "high"),
        ("region", 30, "high"),
    ]


def test_quarantine_validates_only_parsed_cells(ask):
    cells = {1: "n/d", 2: " 12 ", 3: "N/D", 9: "junk", 44: " 85%"}
    pages = [
        make_first_page("a"),
        *[facility_page("b", 2, make_report_line("x"), make_report_line("y", cells))]
        * 2,
    ]
    assert ask("bad_cell_quarantine", report_pages=pages) == [
        ("b", 2, 5, 1, "y", "civ", "n/d"),
        ("b", 2, 5, 44, "y", OCCUPANCY, " 85%"),
    ]


def test_reconciles_totals_against_numeric_facility_values(ask):
    rows = [
        staged("A", value="2", region_code="1"),
        staged("B", value="N/D"),
        staged("Total", value="5", is_region_total="True"),
        staged("Total", value="7", is_region_total="TRUE", region_code="02"),
        staged("A", metric=OCCUPANCY),
    ]
    columns = "region_code facility_sum total_sum n_missing difference"
    actual = ask("total_reconciliation", raw_installation=rows, columns=columns)
    assert actual == [("01", 2, 5, 1, 3), ("02", 7, None, 0, None)]


def test_reconciles_region_pages_against_total_rows(ask):
    values = {
        "(01) a": "5",
        "(02) b": "",
        "(03) c": "",
        "(04) d": "1",
        "Total (05)": "5",
    }
    region_rows = [
        (name, "1", "2025-06-02", PATIENTS, value, "2025-06-09")
        for name, value in values.items()
    ]
    total_rows = [
        staged(region_code=code, value=value, is_region_total="True")
        for code, value in {"1": "5", "02": "0", "03": "", "05": "5"}.items()
    ]
    assert ask(
        "region_page_reconciliation",
        raw_region=region_rows,
        raw_installation=total_rows,
        columns="region_code page_sum total_sum status",
    ) == [
        ("02", None, 0, "differs"),
        ("04", 1, None, "page_only"),
        ("05", None, 5, "total_only"),
    ]


def test_stay_order_check_allows_equal_or_withdrawn_values(ask):
    assert ask(
        "stay_order_check",
        make_fact_series(1, PATIENTS, [3, 1, -1]),
        make_fact_series(1, STAYS_24H, [3, 2, 0]),
        make_fact_series(1, STAYS_48H, [3, 3]),
        make_fact_series(1, PATIENTS, {1: None}),
    ) == [
        (1, day(1), "48h_over_24h", None, 2, 3),
        (1, day(2), "24h_over_all", -1, 0, None),
        (1, day(2), "negative", -1, 0, None),
    ]


def test_sample_selects_lowest_hashes_in_large_and_small_strata(ask):
    def build_expected_sample(region_code, fact_ids):
        sampled_ids = sorted(
            fact_ids, key=lambda fact_id: sha256(b"%d" % fact_id).hexdigest()
        )[:20]
        return [
            (region_code, position, fact_id, len(fact_ids))
            for position, fact_id in enumerate(sampled_ids, start=1)
        ]

    facts = (
        make_fact_series(6, VISITS, [1]),
        make_fact_series(8, VISITS, [1, 1]),
        make_fact_series(1, VISITS, [1] * 3000),
    )
    actual = ask(
        "spot_check_sample", *facts, columns="region_code position fact_id stratum_size"
    )
    assert actual == build_expected_sample(None, range(1, 4)) + build_expected_sample(
        "01", range(4, 3004)
    )


def test_revisions_detect_changes_from_previous_report(ask):
    values = [(1, ""), (2, "4"), (2, "3"), (3, "+4"), (4, "5"), (5, "N/D"), (6, None)]
    rows = [
        staged(extraction_date=str(day(offset)), value=value)
        for offset, value in values
    ]
    columns = "extraction_date old_value new_value kind"
    assert ask("report_revisions", raw_installation=rows, columns=columns) == [
        (day(2), None, 4, "filled"),
        (day(4), 4, 5, "changed"),
        (day(5), 5, None, "withdrawn"),
    ]


def test_capacity_change_effect_compares_14_days_before_and_after(ask):
    values_by_day = {
        0: (8, 999),
        1: (8, 120),
        14: (8, ""),
        15: (9, 80),
        28: (9, 90),
        29: (9, 999),
    }
    rows = [
        staged(
            "A",
            metric=OCCUPANCY,
            date=str(day(offset)),
            civ=str(capacity),
            value=str(value),
        )[:-1]
        + (str(day(30)),)
        for offset, (capacity, value) in values_by_day.items()
    ]
    actual = ask("capacity_change_effect", raw_installation=rows)
    assert actual == [("A", day(15), 8, 9, 1, 120, 2, 85)]


def test_monthly_rollup_sums_each_level_and_counts_overload_only_above_capacity(ask):
    facts = (
        make_fact_series(1, PATIENTS, [10, 11, None]),
        make_fact_series(2, PATIENTS, [3]),
        make_fact_series(4, PATIENTS, [5]),
    )
    june = date(2025, 6, 1)
    assert ask(
        "monthly_capacity_rollup", *facts, make_fact_series(6, PATIENTS, [5])
    ) == [
        (june, "all", None, None, 3, 24, 30, 80, 1),
        (june, "facility", "01", 1, 2, 21, 20, 105, 1),
        (june, "facility", "03", 2, 1, 3, 10, 30, 0),
        (june, "region", "01", None, 2, 21, 20, 105, 1),
        (june, "region", "03", None, 1, 3, 10, 30, 0),
    ]


def test_absorbable_overflow_is_capped_at_region_spare_capacity(ask):
    facts = make_fact_series(1, PATIENTS, [15, 10]), make_fact_series(
        2, PATIENTS, [8, -1]
    )
    same_region_installations = [(1, "a", "01", 10), (2, "b", "01", 10)]
    assert ask(
        "region_spare_capacity", *facts, dim_installation=same_region_installations
    ) == [
        ("01", day(0), 2, 1, 5, 2, 2),
        ("01", day(1), 1, 0, 0, 0, 0),
    ]


def test_weekday_peaks_require_complete_weeks_and_include_ties(ask):
    facts = make_fact_series(
        1, PATIENTS, {**dict(enumerate([9, 9, 5, 5, 5, 5, 1])), 7: 10, 14: 11}
    )
    assert ask("weekday_pattern", facts) == [
        ("Friday", 1, 5, None, 0, 0),
        ("Monday", 3, 10, 1, 1, 0),
        ("Saturday", 1, 5, None, 0, 0),
        ("Sunday", 1, 1, None, 0, 1),
        ("Thursday", 1, 5, None, 0, 0),
        ("Tuesday", 1, 9, None, 1, 0),
        ("Wednesday", 1, 5, None, 0, 0),
    ]


def test_previous_position_is_null_after_unranked_week(ask):
    facts = make_fact_series(1, STAYS_24H, {0: 3, 7: 1, 14: 1}), make_fact_series(
        2, STAYS_24H, {0: 2, 6: 3, 14: 0}
    )
    assert ask("weekly_long_stay_ranking", *facts) == [
        (day(0), 1, "Z", 3, None, 1),
        (day(0), 2, "b", 3, None, 1),
        (day(7), 1, "b", 1, 2, 2),
        (day(14), 1, "b", 1, 1, 3),
        (day(14), 2, "Z", 0, None, 2),
    ]


def test_tied_regions_share_rank_and_change_is_null_after_missing_week(ask):
    assert ask(
        "region_weekly_occupancy",
        make_fact_series(1, OCCUPANCY, {0: 100, 7: 90}, level=1),
        make_fact_series(2, OCCUPANCY, {0: 101}, level=1),
        make_fact_series(3, OCCUPANCY, {0: 101, 14: 50}, level=1),
    ) == [
        (day(0), "Est", 2, 101, None, 1),
        (day(0), "Ouest", 1, 101, None, 1),
        (day(7), "Est", 1, 90, -11, 1),
        (day(14), "Ouest", 1, 50, None, 1),
    ]


def test_regression_statistics_are_null_for_constant_factor(ask):
    occupancy_facts = make_fact_series(1, OCCUPANCY, [120], level=1), make_fact_series(
        3, OCCUPANCY, [100], level=1
    )
    assert ask("facility_count_vs_occupancy", *occupancy_facts) == [
        ("facilities", 2, None, None),
        ("stretchers", 2, pytest.approx(1), pytest.approx(2)),
    ]


def test_cumulative_long_stay_share_follows_rank_with_ties_broken_by_id(ask):
    facts = (
        make_fact_series(2, STAYS_24H, [2, -5]),
        make_fact_series(1, STAYS_24H, [1, 1]),
        make_fact_series(8, STAYS_24H, [4]),
    )
    assert ask(
        "long_stay_concentration", *facts, make_fact_series(4, STAYS_24H, [0])
    ) == [
        (1, 2, 2, 0.25, 0.75),
        (2, 2, 3, 0.25, 1),
        (8, 4, 1, 0.5, 0.5),
    ]


def test_rolling_means_use_calendar_day_windows(ask):
    assert ask(
        "rolling_occupancy",
        make_fact_series(1, OCCUPANCY, {0: 10, 6: 20, 7: 60, 28: None}),
    ) == [
        (1, day(0), 10, 1, 10, 1, 10),
        (1, day(6), 20, 2, 15, 2, 15),
        (1, day(7), 60, 2, 40, 3, 30),
        (1, day(28), None, 0, None, 2, 40),
    ]


def test_spike_requires_14_days_of_history_and_value_outside_iqr_fences(ask):
    history = [90, 100] * 7
    assert ask(
        "occupancy_spikes",
        make_fact_series(1, OCCUPANCY, [*history, 116]),
        make_fact_series(2, OCCUPANCY, [*history, 115]),
        make_fact_series(4, OCCUPANCY, [*history, 74]),
        make_fact_series(5, OCCUPANCY, [*history[1:], 999]),
    ) == [(1, day(14), 116, 14, 90, 100, "high"), (4, day(14), 74, 14, 90, 100, "low")]


def test_lag_correlation_joins_visits_to_later_patient_counts_by_date(ask):
    facts = make_fact_series(1, VISITS, [1, 2]), make_fact_series(
        1, PATIENTS, [5, 5, 7, 3]
    )
    assert ask("visits_lag_correlation", *facts) == [
        (1, 0, 2, None),
        (1, 1, 2, pytest.approx(1)),
        (1, 2, 2, pytest.approx(-1)),
        (1, 3, 1, None),
    ]
