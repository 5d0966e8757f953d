"""End-to-end tests for the weekly CLI workflow."""

import csv
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from gurney.cli import build_parser, main
from gurney.schemas import OCCUPANCY, PATIENTS, RAW_INSTALLATION, SCHEMAS
from gurney.sources.store import Store
from gurney.sources.tables import read_star
from tests.building import (
    day,
    facility_page,
    make_first_page,
    make_report_line,
    assign_fact_ids,
    make_fact_series,
    staged,
    write_parquet_file,
    write_tables,
)
from tests.comparing import rows_of


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def read_csv(location: str) -> list[dict]:
    (path,) = Path(urlparse(location).path).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_extracts_loads_and_queries_reports(spark, run, tmp_path):
    pages_dir, extracts_dir, star_dir, results_dir = map(
        tmp_path.joinpath, ("pages", "extracts", "star", "out")
    )
    report = [
        make_first_page("a"),
        facility_page(
            "a", 2, make_report_line("Clinique du Lac"), make_report_line("Total (01)")
        ),
    ]
    write_parquet_file(pages_dir / "week.parquet", "report_pages", report)

    extract_output = run("extract", pages_dir, extracts_dir)
    locate_output = run("locate", extracts_dir, "raw_installation")
    assert (
        "ok\t1" in extract_output
        and f"raw_installation\t{locate_output}" in extract_output
    )
    assert locate_output.strip().endswith("2026-02-09")
    assert [row["region_code"] for row in read_csv(locate_output.strip())] == [
        "01"
    ] * 70
    run("load", extracts_dir, star_dir, "--ignore-flag-case")
    assert run("migrate", star_dir) == "Flagged 1 total lines.\n"
    assert "Clinique du Lac" in run("questions", star_dir)
    run("query", "top_long_stay", star_dir, "--save-in", results_dir)
    assert rows_of(Store(spark, str(results_dir)).read("top_long_stay")) == [
        (1, "Clinique du Lac", 14)
    ]
    assert "as_of" in run("query", "stream_silent_facilities", star_dir)


def test_questions_command_prints_or_saves_all_rows(spark, run, tmp_path):
    facts = assign_fact_ids(make_fact_series(1, PATIENTS, [1] * 600))
    tables = {
        "dim_region": [],
        "dim_installation": [(1, "A", "01", 0)],
        "fact_ed_daily": facts,
    }
    star_dir = write_tables(tmp_path / "star", **tables)
    assert run("questions", star_dir).endswith("zero_capacity\t600\tA\t0.0\n")
    _, location = run("questions", star_dir, "--save-in", tmp_path / "out").split()
    assert spark.read.parquet(location).count() == 1201


def test_loads_batches_then_indexes_and_exports_star_schema(run, tmp_path):
    empty_tables = dict.fromkeys(SCHEMAS, ())
    star_dir = write_tables(
        tmp_path / "star",
        **empty_tables | {"staging_batches": [(day(9), *staged("A"))]},
    )
    run("catch-up", star_dir, star_dir)
    run("merge-names", star_dir)
    run("index", star_dir, tmp_path / "index")
    assert "1\t1\tA\tRive-Est\t2025-06-02" in run("history", tmp_path / "index", 1)
    assert "dim_region.csv" in run("hand-over", star_dir, star_dir, tmp_path / "csv")

    locations = dict(
        map(str.split, run("export", star_dir, tmp_path / "export").splitlines())
    )
    assert read_csv(locations["dim_region"]) == [
        {"region_code": "1", "region_name": "Rive-Est"}
    ]


def test_star_schema_supports_correction_merge_split_and_rollback(run, tmp_path):
    rows = [staged("A"), staged("B", date="2025-06-31")]
    tables = {
        "staging_batches": [(day(9), *row) for row in rows],
        "date_corrections": [(1, "B", "2025-06-09", "2025-06-31", None, "2025-06-03")],
        "merge_decisions": [(1, 1, 2, None)],
    }
    star_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()) | tables)
    run("catch-up", star_dir, star_dir)
    assert "inserted\t1" in run("replay", star_dir, star_dir)
    assert "moved\t1" in run("merge", star_dir, star_dir)
    assert "kept\t2" in run("split", star_dir, star_dir)
    assert "moved\t1" in run("free", star_dir, 2)
    assert "removed\t1" in run("withdraw", star_dir, star_dir, day(9))
    _, data_line = run("week", star_dir, day(0)).splitlines()
    assert data_line.split("\t")[2:7] == ["B", "Rive-Est", "0", "", "5.0"]


def test_writes_extracts_with_fixed_filenames_without_star_schema(run, tmp_path):
    tables = {
        "report_pages": [make_first_page("a")],
        "raw_installation": [staged()],
        "raw_region": [],
    }
    source_dir = write_tables(tmp_path / "in", **tables)
    assert "by_region_2026-02-09.csv" in run(
        "extract-named", source_dir, tmp_path / "out"
    )
    assert "by_installation_2025-06-09.csv" in run(
        "hand-over", source_dir, tmp_path / "out"
    )


def test_staged_deliveries_update_star_schema_incrementally(spark, run, tmp_path):
    def write_and_stage_delivery(file_id: int, *rows: tuple) -> None:
        content = "\n".join(map(",".join, [RAW_INSTALLATION.names, *rows]))
        file_row = (
            file_id,
            f"by_installation_{file_id}.csv",
            datetime(2026, 1, 1),
            content,
        )
        write_parquet_file(
            deliveries_dir / f"{file_id}.parquet", "extract_files", [file_row]
        )
        run("stage", deliveries_dir, staging_dir)

    deliveries_dir, staging_dir, star_dir = map(
        tmp_path.joinpath, ("deliveries", "staging", "star")
    )
    write_tables(star_dir, dim_region=[], dim_installation=[], fact_ed_daily=[])

    write_and_stage_delivery(
        1, *[staged("A", date="2025-12-30", extraction_date="2025-01-06")] * 2
    )
    assert "raw_installation" in run("repair-years", staging_dir)
    assert "inserted" in run("upsert", staging_dir, star_dir)
    assert run("append", staging_dir, star_dir) == "Appended 2 facts.\n"
    run("compact", star_dir)

    write_and_stage_delivery(2, staged("B"))
    run("consolidate", staging_dir, "raw_installation")
    assert "replaced" not in run(
        "refresh", staging_dir, star_dir, "--since", "2025-06-01"
    )
    facts = rows_of(read_star(spark, str(star_dir)).facts, "installation_id", "date")
    assert facts == [(1, date(2024, 12, 30)), (2, day(0))]


def test_stream_reads_dimensions_from_separate_directory(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    alerts_dir = tmp_path / "alerts"
    star_dir = write_tables(tmp_path / "star", dim_installation=[(1, "A", "01", 10)])
    write_parquet_file(
        landing_dir / "a.parquet",
        "fact_ed_daily",
        assign_fact_ids(make_fact_series(1, OCCUPANCY, [120] * 3)),
    )
    run("stream", "alerts", landing_dir, alerts_dir, "--dimensions", star_dir)
    assert rows_of(Store(spark, str(alerts_dir)).read("overload_alerts")) == [
        (1, day(2), "A", "01")
    ]


def test_imports_star_schema_from_csv_files(spark, tmp_path):
    contents = {
        "dim_region": "region_code,region_name\r\n1,Rive-Est\r\n",
        "dim_installation": (
            "installation_id,installation_name,region_code,stretchers,is_region_total\r\n"
            '1,"Hôpital, aile B",1,0,0\r\n2,00412,1,,0\r\n'
        ),
        "fact_ed_daily": (
            "fact_id,installation_id,date,metric,value,is_region_total\r\n"
            "1,2,2025-06-02,taux_occupation,,0\r\n"
        ),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    main(["import", str(tmp_path), str(tmp_path / "star")])
    assert list(map(rows_of, read_star(spark, str(tmp_path / "star")))) == [
        [("01", "Rive-Est")],
        [(1, "Hôpital, aile B", "01", 0, 0), (2, "00412", "01", None, 0)],
        [(1, 2, day(0), "taux_occupation", None, 0)],
    ]


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="gurney: There is no table dim_region"):
        main(["questions", str(tmp_path)])


def test_extract_uses_default_output_directory():
    assert build_parser().parse_args(["extract", "pages"]).extracts == "weekly_extracts"


def test_rejects_unknown_query_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "data"])
    assert "top_long_stay" in capsys.readouterr().err
