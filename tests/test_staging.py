"""Tests for delivery loading and staging transformations. The malformed files are synthetic."""

import csv
import re
from datetime import date, datetime, timezone
from itertools import product

import pytest

from gurney.operators import deliveries, staging
from gurney.plans.staging import load_deliveries, repair_year_rollover
from gurney.schemas import RAW_REGION
from gurney.sources.extracts import read_facility_staging, read_staging
from gurney.sources.store import Store
from gurney.sources.tables import read_table
from tests.building import day, staged, table, write_tables, writes_recorded
from tests.comparing import plan_of, rows_of

HEADER = ",".join(RAW_REGION.names)


def make_landed_file(file_id, *lines, path="n/by_region_1.csv", hour=0, header=HEADER):
    landed_at = datetime(2026, 1, 1, hour, tzinfo=timezone.utc)
    return file_id, path, landed_at, "\r\n".join([header, *lines])


def test_malformed_files_and_lines_are_rejected_with_reason(spark, store):
    lines = ['"a, ""b""",01, x ,"",,z', "", HEADER, 'a"b,1,2,3,4,5', "1,2", '"cut']
    files = [
        make_landed_file(1, *lines, header="\ufeff" + HEADER),
        make_landed_file(
            2, "1;2;3;4;5;6", path="n/by_region_2.csv", header=HEADER.replace(",", ";")
        ),
        make_landed_file(3, "1,2,3,4,5,6", path="by_region_3/notes.csv"),
    ]
    load_deliveries(table(spark, "extract_files", files), store)
    assert rows_of(store.read("raw_region")) == [
        ('a, "b"', "01", " x ", None, None, "z", 1)
    ]
    assert rows_of(
        store.read("refused_deliveries"), "file_id", "line_no", "reason"
    ) == [
        (1, 5, "broken_quoting"),
        (1, 6, "wrong_field_count"),
        (1, 7, "broken_quoting"),
        (2, None, "bad_header"),
        (3, None, "unknown_kind"),
    ]


def test_csv_parsing_follows_rfc_4180_for_all_short_lines(spark):
    lines = ["".join(chars) for n in range(1, 9) for chars in product('é,"', repeat=n)]
    valid_line_pattern = re.compile('(("([^"]|"")*"|[^",]*),)+')
    expected = {
        line: (
            next(csv.reader([line]))
            if valid_line_pattern.fullmatch(f"{line},")
            else None
        )
        for line in lines
    }
    validated_df = deliveries.validate_files(
        table(spark, "extract_files", [make_landed_file(1, *lines)])
    )
    assert (
        dict(deliveries.split_lines(validated_df).select("line", "fields").collect())
        == expected
    )


def test_only_newer_delivery_updates_staging(spark, store):
    def load(*files):
        load_deliveries(table(spark, "extract_files", files), store)
        return [region for (region,) in rows_of(store.read("raw_region"), "region")]

    initial_files = make_landed_file(5, "first,,,,,", hour=1), make_landed_file(
        6, "other,,,,,", path="by_region_2.csv"
    )
    assert load(*initial_files) == ["first", "other"]
    assert load(*initial_files, make_landed_file(7, "older,,,,,", hour=0)) == [
        "first",
        "other",
    ]
    assert load(make_landed_file(1, "newer,,,,,", hour=2)) == ["newer", "other"]


def test_redelivery_rewrites_only_partitions_of_superseded_file(spark, store):
    def load(*files):
        load_deliveries(table(spark, "extract_files", files), store)
        return store.locations("raw_region", ["2026-01-12"])

    unaffected_locations = load(
        make_landed_file(1, "old,,,,,2026-01-05", "old,,,,,", "cut"),
        make_landed_file(
            2, "neighbour,,,,,2026-01-05", "cut too", path="m/by_region_1.csv"
        ),
        make_landed_file(3, "later,,,,,2026-01-12", path="n/by_region_2.csv"),
    )
    assert (
        load(make_landed_file(4, "new,,,,,2026-01-05", hour=1)) == unaffected_locations
    )
    assert rows_of(store.read("raw_region"), "region") == [
        ("later",),
        ("neighbour",),
        ("new",),
    ]
    assert rows_of(store.read("refused_deliveries"), "line") == [("cut too",)]


def test_file_content_is_parsed_once_and_never_shuffled(cluster_like, tmp_path):
    folder = write_tables(tmp_path, extract_files=[make_landed_file(1, "a,,,,,")])
    files_df = read_table(cluster_like, folder, "extract_files")
    with writes_recorded() as written_dfs:
        load_deliveries(files_df, Store(cluster_like, folder))
    (parse_plan,) = [plan for plan in map(plan_of, written_dfs) if "content" in plan]
    assert "BroadcastHashJoin" in parse_plan
    assert "Exchange" not in parse_plan[: parse_plan.index("FileScan")]


def test_saved_extract_files_are_read_as_strings(spark, tmp_path):
    (tmp_path / "east_by_region_2026-01-05.csv").write_text(
        f'{HEADER}\r\n"a, b",01,,,,\r\n'
    )
    (tmp_path / "east_by_installation_2026-01-05.csv").write_text("another,kind")
    rows = rows_of(read_staging(spark, str(tmp_path), "raw_region"))
    assert rows == [("a, b", "01", None, None, None, None)]

    (tmp_path / "west_by_region_2026-01-05.csv").write_text(
        "a,b,c,d,e,f\r\n1,2,3,4,5,6"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_staging(spark, str(tmp_path), "raw_region").collect()


@pytest.mark.parametrize(("ignore_flag_case", "n_totals"), [(False, 1), (True, 2)])
def test_case_insensitive_total_flag_is_opt_in(
    spark, tmp_path, ignore_flag_case, n_totals
):
    rows = [staged(is_region_total=flag) for flag in ("True", "TRUE", "FALSE")]
    folder = write_tables(tmp_path, raw_installation=rows)
    typed_df = staging.typed(
        read_facility_staging(spark, folder, ignore_flag_case=ignore_flag_case)
    )
    assert typed_df.where("is_region_total = 1").count() == n_totals


def test_deduplication_keeps_latest_row_and_breaks_ties_by_largest_values(spark):
    boundary_values = (None, -999_999_999, 0, 999_999_999)
    ascending_rows = list(
        product(
            (date(1, 1, 1), day(0), day(1), date(9999, 12, 31)),
            boundary_values,
            boundary_values,
        )
    )
    rows = [
        (key, *row)
        for key in range(len(ascending_rows))
        for row in ascending_rows[: key + 1]
    ]
    for input_rows in (rows, rows[::-1]):
        typed_df = table(
            spark, "key int, extraction_date date, a int, b int", input_rows
        )
        latest_rows = rows_of(staging.newest(typed_df, ["key"], ["a", "b"]))
        assert latest_rows == [(key, *row) for key, row in enumerate(ascending_rows)]


def test_reverting_to_earlier_capacity_starts_new_period(spark):
    capacities = ["", "10", " 10", "12", "10"]
    rows = [
        staged("A", civ=civ, extraction_date=str(day(offset)))
        for offset, civ in enumerate(capacities)
    ]
    assert rows_of(
        staging.build_capacity_periods(table(spark, "raw_installation", rows * 2))
    ) == [
        ("A", day(0), day(1), None, 1),
        ("A", day(1), day(3), 10, 2),
        ("A", day(3), day(4), 12, 1),
        ("A", day(4), None, 10, 1),
    ]


def test_year_rollover_repair_is_idempotent(spark, tmp_path):
    dates = {
        "2024-12-30": "2023-12-30",
        "2024-02-29": "2024-02-29",
        "2024-01-09": "2024-01-09",
    }
    input_rows = [staged(date=old, extraction_date="2024-01-02") for old in dates]
    expected = sorted(
        staged(date=new, extraction_date="2024-01-02") for new in dates.values()
    )
    store = Store(
        spark, write_tables(tmp_path, raw_installation=input_rows, raw_region=[])
    )
    assert rows_of(repair_year_rollover(store), "new_date") == [
        (None,),
        (date(2023, 12, 30),),
    ]
    assert rows_of(store.read("raw_installation")) == expected
    assert rows_of(repair_year_rollover(store), "new_date") == [(None,)]
    assert rows_of(store.read("raw_installation")) == expected


def test_weekly_delivery_audit_matches_hand_computed_results(cluster_like):
    with_data = "header\r\n\r\nrow"
    header_only = "header\r\n\r\n"
    # Each delivery is (path, landing day in January, landing hour in UTC, content).
    files = [
        ("north/by_region_2026-01-05.csv", 6, 23, header_only),
        ("north/by_region_2026-01-05.csv", 6, 23, with_data),
        ("north/by_installation_2026-01-05.csv", 5, 0, with_data),
        ("north/by_installation_2026-01-25.csv", 24, 12, with_data),
        ("north/by_region_2026-01-25.csv", 31, 0, header_only),
        ("north/by_region_2026-01-25.csv", 28, 0, with_data),
        ("south/by_region_2026-01-12.csv", 12, 9, with_data),
        ("south/by_installation_2026-01-13.csv", 13, 9, with_data),
        ("west/by_region_unknown-date.csv", 7, 0, with_data),
        ("east/BY_REGION_2026-03-02.csv", 7, 0, with_data),
    ]
    rows = [
        (
            file_id,
            path,
            datetime(2026, 1, day_of_month, hour, tzinfo=timezone.utc),
            content,
        )
        for file_id, (path, day_of_month, hour, content) in enumerate(files)
    ]
    audit_rows = rows_of(
        deliveries.audit_weekly_deliveries(table(cluster_like, "extract_files", rows))
    )
    week1, week2, week3 = (date(2026, 1, monday) for monday in (5, 12, 19))
    assert audit_rows == [
        ("north", week1, "complete", 3, 1),
        ("north", week2, "missing", 0, None),
        ("north", week3, "incomplete", 3, 3),
        ("south", week1, "missing", 0, None),
        ("south", week2, "incomplete", 2, 0),
        ("south", week3, "missing", 0, None),
        *(("west", monday, "missing", 0, None) for monday in (week1, week2, week3)),
    ]
