"""Tests for CSV interoperability, using Python's csv module as the reference."""

import csv
import io
from pathlib import Path
from random import Random
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from gurney.operators.constraints import IntegrityError
from gurney.plans.extraction import archive_staging
from gurney.schemas import FACT_ED_DAILY, RAW_REGION, SCHEMAS
from gurney.sources import csv_files, extracts, files
from tests.building import (
    staged,
    table,
    writes_recorded,
)
from tests.comparing import plan_of, rows_of

NAMES = ("a\nb", "a\r\nb", "a\rb", ' "x", y ', "\\", "é")


def read_csv_records(folder: str | Path, header: list[str]) -> list[tuple]:
    """Return the sorted rows of a folder's CSV files, checking each header and trailing CRLF."""
    rows = []
    for path in Path(urlparse(str(folder)).path).glob("*.csv"):
        assert path.read_bytes().endswith(b"\r\n")
        with path.open(newline="", encoding="utf-8") as file:
            actual_header, *records = csv.reader(file, strict=True)
        assert actual_header == header
        rows += map(tuple, records)
    return sorted(rows)


def region_row(name: str, reported: str = "2025-06-09") -> tuple:
    return name, "1", "2025-06-02", "m", "2", reported


def test_both_extracts_round_trip_text_exactly(spark, store):
    rows_by_table = {
        "raw_installation": [*map(staged, NAMES)],
        "raw_region": [*map(region_row, NAMES)],
    }
    archive_staging(
        {name: table(spark, name, rows) for name, rows in rows_by_table.items()}, store
    )
    for name, rows in rows_by_table.items():
        (folder,) = store.locations(name)
        assert read_csv_records(folder, SCHEMAS[name].names) == sorted(rows)
        assert rows_of(store.read(name)) == sorted(rows)
        assert rows_of(extracts.read_staging_csv(spark, folder, name)) == sorted(rows)


def test_each_part_file_has_exactly_one_header(spark, store):
    df = spark.range(25_000, numPartitions=2).withColumn(
        "text", lit(None).cast("string")
    )
    with patch.object(csv_files, "ROWS_PER_FILE", 3_000):
        store.replace_parts("parted", df, col("id") % 2, format="csv")
        store.replace("whole", df, "csv")
    for name, n_files in (("parted", 12), ("whole", 10)):
        actual = [
            row
            for folder in store.locations(name)
            for row in read_csv_records(folder, df.columns)
        ]
        assert sorted(actual) == sorted((str(i), "") for i in range(25_000))
        assert len(store.read(name).inputFiles()) == n_files


@pytest.mark.parametrize("text", ["plain", "two\nlines"])
def test_driver_filesystem_calls_do_not_grow_with_part_file_count(spark, store, text):
    def count_filesystem_calls(n_tasks: int) -> int:
        df = spark.range(4_000, numPartitions=n_tasks)
        df = df.withColumn("text", when(col("id") % 5 == 0, text))
        with patch.object(files, "_locate", wraps=files._locate) as locate_spy:
            store.replace_parts(f"parted{n_tasks}", df, col("id") % 2, format="csv")
            store.replace(f"whole{n_tasks}", df, "csv")
        for name in (f"parted{n_tasks}", f"whole{n_tasks}"):
            folders = [Path(urlparse(folder).path) for folder in store.locations(name)]
            assert (
                sum(len(read_csv_records(folder, df.columns)) for folder in folders)
                == 4_000
            )
            assert all(len(list(folder.glob("*.csv"))) >= n_tasks for folder in folders)
        return locate_spy.call_count

    with writes_recorded(plan_of) as plans:
        assert count_filesystem_calls(2) == count_filesystem_calls(200)
    assert not [plan for plan in plans if "Python" in plan]
    assert text != "plain" or not [plan for plan in plans if "Exchange" in plan]


def test_output_matches_python_csv_writer_for_random_fields(spark, store):
    rng = Random(0)
    fragments = [*"aé𝒜 ,\"\\\r\n\t;'", "\r\n", '""']
    rows = [
        (
            str(i),
            *("".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)),
        )
        for i in range(3_000)
    ]
    texts_df = table(spark, "id string, a string, b string, c string", rows)
    with patch.object(csv_files, "ROWS_PER_FILE", 500):
        round_trip_df = store.replace("texts", texts_df, "csv")
    assert rows_of(round_trip_df.fillna("")) == sorted(rows)
    for file in round_trip_df.inputFiles():
        written = Path(urlparse(file).path).read_bytes().decode()
        expected = io.StringIO()
        csv.writer(expected).writerows(csv.reader(io.StringIO(written, newline="")))
        assert file.endswith(".csv") and written == expected.getvalue()


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    lines = (f'{i},1,2025-06-02,"a, ""b""",,0' for i in range(20_000))
    path = tmp_path / "fact_ed_daily.csv"
    path.write_bytes("\r\n".join([",".join(FACT_ED_DAILY.names), *lines]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    facts_df = csv_files.read_external(session, str(path), FACT_ED_DAILY)
    partition_counts = (
        facts_df.groupBy(spark_partition_id(), "metric").count().collect()
    )
    assert (
        len(partition_counts) > 4
        and sum(row["count"] for row in partition_counts) == 20_000
    )
    assert {row.metric for row in partition_counts} == {'a, "b"'}


def read_regions_by_extract(folder: Path) -> dict[str, list[str]]:
    return {
        path.stem.removeprefix("by_region_"): [
            row[0] for row in read_csv_records(path, RAW_REGION.names)
        ]
        for path in folder.glob("by_region_*.csv")
    }


def read_rejected_reports(folder: Path) -> list[tuple]:
    return read_csv_records(
        folder / "rejected_reports.csv", ["report_id", "reason", "extraction_date"]
    )
