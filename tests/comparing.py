"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gurney.schemas import SCHEMAS
from gurney.sources.store import Store


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_table(
        result.toArrow(), connect_duckdb(data_dir).sql(query).to_arrow_table()
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(left, right)) if a != b
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} is not {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = result.select(*columns) if columns else result
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_committed_rows(store: Store, *table_names: str) -> list[list[tuple]]:
    """Return each table's rows as seen by a new reader, including metadata columns."""
    reader = Store(store.spark, store.folder)
    return [rows_of(reader.read_in_full(name)) for name in table_names]


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
