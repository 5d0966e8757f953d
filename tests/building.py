"""Builders for small test tables. All hospitals, regions and figures in the tests are synthetic."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gurney.schemas import PATIENTS, RAW_INSTALLATION, SCHEMAS
from gurney.sources.store import Store

BASE_DATE = date(2025, 6, 2)
DATE_LABELS = ("02/02", "03/02", "04/02", "05/02", "06/02", "07/02", "08/02")


def day(number: int) -> date:
    return BASE_DATE + timedelta(number)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a known table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_fact_series(
    installation_id: int, metric: str, values, level: int | None = 0
) -> list[tuple]:
    """Build fact rows without ids from a list of daily values or a dict keyed by day offset."""
    values_by_day = values if isinstance(values, dict) else dict(enumerate(values))
    return [
        (installation_id, day(day_offset), metric, value, level)
        for day_offset, value in values_by_day.items()
    ]


def assign_fact_ids(*fact_series: list[tuple]) -> list[tuple]:
    """Concatenate the fact series and assign sequential ids in load order."""
    return [
        (fact_id, *fact) for fact_id, fact in enumerate(sum(fact_series, []), start=1)
    ]


def make_facts_df(spark: SparkSession, *fact_series: list[tuple]) -> DataFrame:
    return table(spark, "fact_ed_daily", assign_fact_ids(*fact_series))


def staged(installation: str = "Clinique du Lac", **fields: str | None) -> tuple:
    """Build a facility staging row, using valid defaults for unspecified fields."""
    row = {
        "region_code": "01",
        "region_name": "Rive-Est",
        "installation": installation,
        "civ": "10",
        "date": "2025-06-02",
        "metric": PATIENTS,
        "value": "5",
        "is_region_total": "False",
        "extraction_date": "2025-06-09",
        **fields,
    }
    assert list(row) == RAW_INSTALLATION.names
    return tuple(row.values())


def make_report_line(
    name: str | None, overrides: dict[int, str | None] | None = None, width: int = 45
) -> list:
    """Build a report line whose cells default to their column index, unless set in ``overrides``."""
    return [name, *((overrides or {}).get(i, str(i)) for i in range(1, width))]


def make_report_table(
    heading: str | None, *lines: list | None, labels: Sequence[str] = DATE_LABELS
) -> list:
    metric_headers = [f"{label}\njour" for label in labels] + [
        "Cible",
        "Écart\nau 01/04",
    ]
    return [
        [heading],
        ["Lieu", "Civ."],
        [None],
        [None, "", *metric_headers * 5],
        *lines,
    ]


def make_first_page(
    report_id: str,
    report_date: str = "9 février 2026",
    *lines: list,
    labels=DATE_LABELS,
) -> tuple:
    text = f"Bulletin\nMise à jour : {report_date}\nVue du réseau"
    return (
        report_id,
        1,
        text,
        [make_report_table("Vue du réseau", *lines, labels=labels)],
    )


def facility_page(
    report_id: str, page_no: int, *lines, heading="(01) Rive-Est", labels=DATE_LABELS
):
    return (
        report_id,
        page_no,
        "Bulletin",
        [make_report_table(heading, *lines, labels=labels)],
    )


@contextmanager
def stopping_at_publish(number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the n-th publish, and expect the block to raise it."""
    original_publish, calls = Store.publish, []

    def failing_publish(store: Store) -> None:
        calls.append(store)
        if after or len(calls) < number:
            original_publish(store)
        if len(calls) == number:
            raise RuntimeError("stopped for the test")

    with patch.object(Store, "publish", failing_publish):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def writes_recorded(
    describe: Callable[[DataFrame], object] = lambda df: df,
) -> Iterator[list]:
    """Record ``describe(df)`` for each DataFrame written in the block, including scratch tables."""
    writes = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        writes.append(describe(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield writes
