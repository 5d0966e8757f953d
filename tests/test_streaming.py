"""Streaming tests with out-of-order, overlapping batches and failures before or after publish."""

from pathlib import Path
from shutil import copytree, ignore_patterns
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from gurney.cli import STREAMS
from gurney.plans.maintenance import compact_partitions
from gurney.queries import streams
from gurney.schemas import OCCUPANCY, PATIENTS
from gurney.sources.store import Store
from gurney.sources.tables import read_tables, stream_files
from gurney.streaming import ingest, monitors
from tests.building import (
    day,
    facility_page,
    make_first_page,
    make_report_line,
    assign_fact_ids,
    make_fact_series,
    staged,
    stopping_at_publish,
    table,
    write_parquet_file,
)
from tests.comparing import assert_matches_sql, rows_of

# Each job's output table and the reference SQL for its expected final contents.
EXPECTED_OUTPUTS = {
    "reports": ("facility_rows", streams.STREAM_REPORT_INGEST_SQL),
    "staging": ("raw_installation", streams.STREAM_STAGING_DEDUP_SQL),
    "latest-values": ("latest_region_values", streams.STREAM_LATEST_VALUES_SQL),
    "volume": ("region_daily_volume", streams.STREAM_REGION_DAILY_VOLUME_SQL),
    "occupancy": (
        "weekly_region_occupancy",
        streams.STREAM_WEEKLY_REGION_OCCUPANCY_SQL,
    ),
    "alerts": ("overload_alerts", streams.STREAM_OVERLOAD_ALERTS_SQL),
    "silence": ("silent_facilities", streams.STREAM_SILENT_FACILITIES_SQL),
}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_independent_of_arrival_order_batching_and_restarts(
    spark, awkward_dir, landing, store, name
):
    job, source, *dimensions = STREAMS[name]
    source_table = pq.read_table(f"{awkward_dir}/{source}.parquet")
    batch_row_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 3
    )

    def run_batch(batch_index: int) -> None:
        pq.write_table(
            source_table.take(batch_row_indices[batch_index]),
            landing / f"{batch_index}.parquet",
        )
        dimension_dfs = read_tables(spark, awkward_dir, *dimensions)
        job(
            stream_files(spark, str(landing), source),
            *dimension_dfs,
            Store(spark, store.folder),
        )

    with stopping_at_publish():
        run_batch(0)
    with stopping_at_publish(2, after=True):
        run_batch(1)
    # Corrupted on purpose: an already processed file must not be read again.
    (landing / "0.parquet").write_bytes(b"no longer Parquet")
    run_batch(2)

    store.reload()
    output_table, expected_sql = EXPECTED_OUTPUTS[name]
    assert store.version == 3
    assert_matches_sql(
        store.read(output_table).drop("total"), expected_sql, awkward_dir
    )


def test_stream_fails_to_resume_without_checkpoint(spark, landing, store, tmp_path):
    def run_stream(target_store):
        ingest.deduplicate_staging(
            stream_files(spark, str(landing), "raw_installation"), target_store
        )

    write_parquet_file(landing / "a", "raw_installation", [staged()])
    run_stream(store)
    copy_dir = copytree(
        tmp_path / "store", tmp_path / "copy", ignore=ignore_patterns("_streams")
    )
    with pytest.raises(Exception, match="would double rows"):
        run_stream(Store(spark, copy_dir))


def test_stream_resumes_after_table_compaction(spark, landing, store):
    def run_batch(*installations):
        write_parquet_file(
            landing / "-".join(installations),
            "raw_installation",
            map(staged, installations),
        )
        ingest.deduplicate_staging(
            stream_files(spark, str(landing), "raw_installation"), store
        )

    run_batch("A")
    run_batch("A", "B")
    compact_partitions(store, "raw_installation")
    assert len(store.read("raw_installation").inputFiles()) == 1
    run_batch("B", "C")
    assert rows_of(store.read("raw_installation"), "installation") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_pages_are_buffered_until_first_page_arrives(spark, landing, store):
    def run_batch(file_name, *pages):
        write_parquet_file(landing / file_name, "report_pages", pages)
        ingest.ingest_reports(stream_files(spark, str(landing), "report_pages"), store)
        return store.read("facility_rows").count(), store.read("waiting_pages").count()

    facility_pages = [
        facility_page(report, 2, make_report_line("Clinique"))
        for report in ("dated", "undated")
    ]
    assert run_batch("a", *facility_pages) == (0, 2)
    assert run_batch(
        "b", make_first_page("dated"), make_first_page("undated", "?"), *facility_pages
    ) == (35, 0)


def corrupt_table_files(store: Store, table_name: str) -> None:
    """Corrupt a table's current data files so that any job that reads them fails."""
    for file in store.read(table_name).inputFiles():
        Path(urlparse(file).path).write_bytes(b"no longer Parquet")


def test_staging_batch_reads_only_its_report_date_partitions_including_null(
    spark, landing, store
):
    def run_batch(file_name, *rows):
        write_parquet_file(landing / file_name, "raw_installation", rows)
        ingest.deduplicate_staging(
            stream_files(spark, str(landing), "raw_installation"), store
        )

    run_batch("a", staged("A"))
    corrupt_table_files(store, "raw_installation")
    run_batch("b", staged("B", extraction_date=None))
    run_batch("c", staged("B", extraction_date=None), staged("B", extraction_date="?"))
    undated_df = store.read("raw_installation", ["unknown-date"])
    assert rows_of(undated_df, "extraction_date") == [(None,), ("?",)]


def test_page_batch_reads_only_its_report_partitions(spark, landing, store):
    def run_batch(file_name, *pages):
        write_parquet_file(landing / file_name, "report_pages", pages)
        ingest.ingest_reports(stream_files(spark, str(landing), "report_pages"), store)

    run_batch("a", facility_page("one", 2, make_report_line("A")))
    corrupt_table_files(store, "seen_pages")
    corrupt_table_files(store, "waiting_pages")
    run_batch("b", facility_page("two", 2, make_report_line("B")))
    run_batch("c", make_first_page("two"))
    assert rows_of(store.read("facility_rows"), "installation") == [("B",)] * 35
    assert len(store.parts("waiting_pages")) == 1


def test_alert_is_emitted_once_by_batch_that_completes_overload_streak(
    spark, landing, store
):
    def run_batch(file_name, rates):
        write_parquet_file(
            landing / file_name,
            "fact_ed_daily",
            assign_fact_ids(make_fact_series(1, OCCUPANCY, rates)),
        )
        facts_stream = stream_files(spark, str(landing), "fact_ed_daily")
        monitors.alert_on_overload(
            facts_stream, table(spark, "dim_installation", []), store
        )
        return [
            date for (date,) in rows_of(store.read("overload_alerts"), "alert_date")
        ]

    assert run_batch("a", {0: 101, 1: 100, 2: 150}) == []
    assert run_batch("b", {0: 80, 1: 120}) == [day(2)]
    assert run_batch("c", [120] * 70) == [day(offset) for offset in range(2, 70)]


def test_revision_rewrites_only_its_week_partition(spark, landing, store):
    def run_batch(file_name, *facts):
        write_parquet_file(landing / file_name, "fact_ed_daily", facts)
        facts_stream = stream_files(spark, str(landing), "fact_ed_daily")
        monitors.track_region_volume(
            facts_stream, table(spark, "dim_installation", []), store
        )
        return store.locations("current_patients", [str(day(0))])

    first_week_locations = run_batch(
        "a", (1, 1, day(0), PATIENTS, 4, 0), (5, 1, day(7), PATIENTS, 6, 0)
    )
    newer_fact = (9, 1, day(7), PATIENTS, 8, 0)
    older_fact = (2, 1, day(7), PATIENTS, 99, 0)
    assert run_batch("b", newer_fact, older_fact) == first_week_locations
    assert run_batch("c", (10, 1, day(0), OCCUPANCY, 50, 0)) == first_week_locations
    totals = rows_of(store.read("region_daily_volume"), "date", "total_patients")
    assert totals == [(day(0), 4), (day(7), 8)]
