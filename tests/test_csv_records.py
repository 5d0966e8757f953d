"""Tests for reading multiline CSV records across many input splits. All data is synthetic."""

import csv
import io
from datetime import date
from pathlib import Path
from random import Random

import pytest

from gurney.schemas import FACT_ED_DAILY, text_schema
from gurney.sources import csv_files
from tests.building import writes_recorded
from tests.comparing import plan_of, rows_of

TEXT_SCHEMA = text_schema("id", "a", "b")


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def read(small_blocks, tmp_path):
    def write_and_read(*contents: str, schema=TEXT_SCHEMA):
        for i, content in enumerate(contents):
            Path(tmp_path, f"{i}.csv").write_bytes(content.encode())
        return csv_files.read_external(small_blocks, str(tmp_path), schema)

    return write_and_read


def to_csv_text(
    rows: list[tuple], line_terminator: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [TEXT_SCHEMA.names, *rows]
    )
    return buffer.getvalue()


def test_random_fields_round_trip_across_split_boundaries(read):
    rng, fragments = Random(0), [
        *'aé𝒜 ,"\\\r\n\t#',
        "\r\n",
        '""',
        '",',
        "\n\n",
        "id,a,b\n",
    ]
    rows = [
        (
            str(i),
            *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2)),
        )
        for i in range(4_000)
    ]
    quoted_csv_with_bom = "\ufeff" + to_csv_text(rows[2_000:], "\n", csv.QUOTE_ALL)
    with writes_recorded(plan_of) as plans:
        actual_df = read(to_csv_text(rows[:2_000]), quoted_csv_with_bom)
    assert rows_of(actual_df.fillna("")) == sorted(rows)
    assert not [plan for plan in plans if "Python" in plan or "SinglePartition" in plan]


def test_unescaped_quotes_and_blank_lines_do_not_start_a_field(read):
    actual_df = read(
        '\nid,a,b\n1,5" tall,x\n\r\n2,"two\n\nlines",y\n3,6" wide,z\n', "", "id,a,b"
    )
    expected = [
        ("1", '5" tall', "x"),
        ("2", "two\n\nlines", "y"),
        ("3", '6" wide', "z"),
    ]
    assert rows_of(actual_df) == expected


def test_preserves_bare_carriage_return_and_casts_fields_to_schema(read):
    header = ",".join(FACT_ED_DAILY.names)
    facts_df = read(
        f'{header}\r\n{2**60},7,2025-06-02,"a\rb",,0\r\n', schema=FACT_ED_DAILY
    )
    assert rows_of(facts_df) == [(2**60, 7, date(2025, 6, 2), "a\rb", None, 0)]
