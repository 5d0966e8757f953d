"""Tests for the pipeline from report pages to extracts and ranking. Malformed pages are synthetic."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from gurney.operators import reports
from gurney.plans import extraction
from gurney.plans.end_to_end import rank_long_stays
from gurney.plans.staging import repair_year_rollover
from gurney.schemas import METRICS
from gurney.sources.extracts import read_facility_staging
from gurney.sources.store import Store
from tests.building import (
    DATE_LABELS,
    facility_page,
    make_first_page,
    make_report_line,
    stopping_at_publish,
    table,
    write_parquet_file,
)
from tests.comparing import rows_of


def parse_pages_with_dates(spark, pages):
    pages = table(spark, "report_pages", pages)
    parsed_df = reports.parse_pages(reports.deduplicate_pages(pages))
    return reports.with_report_dates(parsed_df, reports.get_report_dates(pages))


def test_report_line_unpivots_to_seven_days_of_five_metrics(spark):
    pages = [
        make_first_page("a"),
        facility_page(
            "a", 2, make_report_line("Clinique\ndu Lac ", {9: "x", 44: "N/D"})
        ),
    ]
    facility_df = reports.facility_rows(parse_pages_with_dates(spark, pages))
    expected = {
        (metric, date(2026, 2, 2 + day)): 2 + 9 * metric_index + day
        for metric_index, metric in enumerate(METRICS)
        for day in range(7)
    }
    expected["taux_occupation", date(2026, 2, 8)] = None
    actual = facility_df.collect()
    assert {(row.metric, row.date): row.value for row in actual} == expected
    assert [(row.installation, row.civ) for row in actual] == [
        ("Clinique du Lac", 1)
    ] * 35


def test_six_date_labels_truncate_first_page_and_drop_facility_page(spark):
    pages = [
        make_first_page(
            "a",
            "9 février 2026",
            make_report_line("(01) Rive-Est"),
            labels=DATE_LABELS[:6],
        ),
        facility_page("a", 2, make_report_line("Clinique"), labels=DATE_LABELS[:6]),
    ]
    dated_df = parse_pages_with_dates(spark, pages)
    assert (
        reports.region_rows(dated_df).count(),
        reports.facility_rows(dated_df).count(),
    ) == (30, 0)


def test_rollover_moves_december_dates_in_january_report_to_previous_year(spark):
    page = make_first_page(
        "a", "3 janvier 2025", make_report_line("Rive-Est"), labels=["31/12", "01/01"]
    )
    dated_df = parse_pages_with_dates(spark, [page])
    for rollover, year in ((False, 2025), (True, 2024)):
        dates = {row.date for row in reports.region_rows(dated_df, rollover).collect()}
        assert dates == {date(year, 12, 31), date(2025, 1, 1)}


def test_audit_counts_each_row_under_first_failed_check(spark):
    rows = [
        make_report_line("Clinique"),
        make_report_line(None),
        None,
        make_report_line("SOURCE : x", width=3),
        make_report_line("Court", width=44),
    ]
    pages_df = table(
        spark,
        "report_pages",
        [facility_page("a", 2, *rows, heading="(07)\n Monts ")] * 2,
    )
    assert rows_of(reports.audit_pages(pages_df)) == [
        ("a", 2, 2, "facility_page", "07", "Monts", ",".join(DATE_LABELS), 2, 1, 1, 1)
    ]


def test_extraction_records_status_of_every_report(spark, store):
    pages = [
        make_first_page("ok", "9 février 2026", make_report_line("Rive-Est")),
        make_first_page("undated", "9 brumaire 2025"),
        make_first_page("bad", "9 février 2026", make_report_line("Rive-Est")),
        facility_page("bad", 3, make_report_line("Clinique", {2: "12.5"})),
        *(
            facility_page(report_id, 2, make_report_line(report_id))
            for report_id in ("ok", "ok", "undated", "bad", "headless")
        ),
    ]
    status_df = extraction.publish_extracts(
        table(spark, "report_pages", pages), store
    ).account
    assert rows_of(status_df) == [
        ("bad", date(2026, 2, 9), "bad_cell", 0, 0),
        ("headless", None, "no_first_page", 0, 0),
        ("ok", date(2026, 2, 9), "ok", 1, 35),
        ("undated", None, "undated", 0, 35),
    ]
    assert rows_of(store.read("rejected_reports")) == [
        ("bad", "bad_cell", date(2026, 2, 9)),
        ("headless", "no_first_page", None),
    ]
    undated_df = store.read("raw_installation", ["unknown-date"])
    assert (
        rows_of(undated_df, "installation", "extraction_date")
        == [("undated", "unknown-date")] * 35
    )


def test_extracts_are_plain_csv(spark, store):
    pages = [
        make_first_page("a"),
        facility_page(
            "a", 2, make_report_line('Total "Est", réseau', {1: "", 2: "N/D"})
        ),
    ]
    extraction.publish_extracts(table(spark, "report_pages", pages), store)
    (partition_dir,) = store.locations("raw_installation", ["2026-02-09"])
    (csv_file,) = Path(urlparse(partition_dir).path).glob("*.csv")
    header, *lines = csv_file.read_bytes().decode("utf-8").split("\r\n")
    assert header.split(",") == store.read("raw_installation").columns
    quoted_name = '"Total ""Est"", réseau"'
    assert (
        f"01,Rive-Est,{quoted_name},,2026-02-02,patients_sur_civiere,,True,2026-02-09"
        in lines
    )


def test_rerun_atomically_overwrites_only_affected_date_partitions(spark, tmp_path):
    def run_extraction(input_name, *pages):
        write_parquet_file(tmp_path / input_name, "report_pages", pages)
        extraction.run(spark, str(tmp_path / input_name), str(tmp_path / "extracts"))

    def make_report(report_id, date_text):
        return make_first_page(report_id, date_text), facility_page(
            report_id, 2, make_report_line(report_id)
        )

    def get_published_counts():
        df = Store(spark, str(tmp_path / "extracts")).read("raw_installation")
        return dict(df.groupBy("installation").count().collect())

    run_extraction(
        "first",
        *make_report("a", "1 mai 2026"),
        *make_report("b", "8 mai 2026"),
        *make_report("c", "9 mai 2026"),
    )
    reissued_pages = (
        *make_report("new b", "8 mai 2026"),
        make_first_page("empty c", "9 mai 2026"),
    )
    with stopping_at_publish():
        run_extraction("second", *reissued_pages)
    assert get_published_counts() == {"a": 35, "b": 35, "c": 35}
    run_extraction("third", *reissued_pages)
    assert get_published_counts() == {"a": 35, "new b": 35}
    recent_df = read_facility_staging(
        spark, str(tmp_path / "extracts"), since=date(2026, 5, 8)
    )
    assert recent_df.count() == 35 and len(recent_df.inputFiles()) == 1


def test_report_status_reconciles_with_extracts_across_runs(spark, store):
    def publish_and_reconcile(*pages):
        extraction.publish_extracts(table(spark, "report_pages", pages), store)
        status_df = store.read("reports").where("installation_rows > 0")
        counts_df = store.read("raw_installation").groupBy("installation").count()
        assert rows_of(status_df, "report_id", "installation_rows") == rows_of(
            counts_df
        )
        return rows_of(store.read("rejected_reports"), "report_id", "reason")

    def make_report(report_id, date_text, cell="1"):
        return make_first_page(report_id, date_text), facility_page(
            report_id, 2, make_report_line(report_id, {2: cell})
        )

    late_pages = make_report("c", "3 mai 2026")
    rejected = [("b", "bad_cell"), ("c", "no_first_page")]
    assert (
        publish_and_reconcile(
            *make_report("a", "1 mai 2026"),
            *make_report("b", "2 mai 2026", "1.5"),
            late_pages[1],
        )
        == rejected
    )
    assert (
        publish_and_reconcile(*make_report("a", "1 mai 2026"))
        == publish_and_reconcile(late_pages[1])
        == rejected
    )
    assert publish_and_reconcile(*make_report("a", "1 mai 2026", "x"), *late_pages) == [
        ("a", "bad_cell"),
        ("b", "bad_cell"),
    ]


def test_repaired_extracts_are_compatible_with_new_extracts(spark, store):
    def extract_report(report_id, date_text):
        page = make_first_page(
            report_id, date_text, make_report_line("Rive-Est"), labels=["31/12"]
        )
        extraction.publish_extracts(table(spark, "report_pages", [page]), store)

    extract_report("january", "3 janvier 2025")
    repair_year_rollover(store)
    extract_report("december", "31 décembre 2023")
    dates = rows_of(store.read("raw_region"), "date")
    assert dates == [("2023-12-31",)] * 5 + [("2024-12-31",)] * 5


def test_pipeline_resumes_after_last_completed_stage(spark, store):
    pages = [
        make_first_page("old", "9 février 2026"),
        facility_page(
            "old",
            2,
            make_report_line("Clinique", {11: "900"}),
            make_report_line("Total (01)"),
        ),
        make_first_page("new", "10 février 2026"),
        facility_page("new", 2, make_report_line("Clinique", {11: "N/D"})),
    ]
    pages = table(spark, "report_pages", pages)
    with stopping_at_publish(2):
        rank_long_stays(pages, store)
    store.reload()
    extract_paths = store.locations("raw_installation")
    assert not store.has("fact_ed_daily")

    assert rows_of(rank_long_stays(pages, store)) == [(1, "Clinique", 15.0, 6)]
    assert store.locations("raw_installation") == extract_paths
    assert (
        store.version == 3
        and "is_region_total" in store.read("dim_installation").columns
    )
