"""Compare search and resampling queries with reference SQL on sample, edge-case and empty data."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from gurney.llm import queries
from tests.building import table
from tests.comparing import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

TABLES = ("documents", "benchmark", "embeddings")


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    texts = [*EDGE_CASE_TEXTS, *(prose(i % 70, 5 + i % 70) for i in range(200))]
    benchmark_items = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, prose(3, 9)),
        (7, prose(40, 9)),
        (None, prose(50, 30)),
    ]
    invalid_vectors = [None, [0.0] * 8, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7]]
    vectors = [
        *invalid_vectors,
        *np.random.default_rng(0).normal(size=(600, 8)).tolist(),
    ]
    dfs = (
        make_documents_df(spark, texts),
        table(spark, "item_id long, text string", benchmark_items),
        table(spark, "vec_id long, embedding array<float>", enumerate(vectors)),
    )
    path = tmp_path_factory.mktemp(request.param)
    for name, df in zip(TABLES, dfs):
        (df if request.param == "odd" else df.limit(0)).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def run_reference_sql(statement: str, folder: str):
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection.sql(statement).to_arrow_table()


def test_benchmark_search_matches_reference_sql(spark, folder):
    actual = queries.benchmark_search(spark, folder).toArrow()
    assert_same_table(actual, run_reference_sql(queries.BENCHMARK_SEARCH_SQL, folder))


def test_importance_sample_matches_reference_sql(spark, folder):
    actual = queries.importance_sample(spark, folder).toArrow()
    assert_same_table(actual, run_reference_sql(queries.IMPORTANCE_SAMPLE_SQL, folder))


def test_embedding_neighbours_reach_90_percent_recall_with_exact_scores(spark, folder):
    actual = queries.embedding_neighbours(spark, folder).toArrow()
    exact = run_reference_sql(queries.EXACT_NEIGHBOURS_SQL, folder)
    assert (
        actual.schema.types == exact.schema.types and actual.num_rows == exact.num_rows
    )
    matched = actual.join(
        exact, ["query_id", "vec_id"], join_type="inner", right_suffix="_exact"
    )
    assert matched.num_rows >= 0.9 * exact.num_rows
    np.testing.assert_allclose(matched["score"], matched["score_exact"], rtol=1e-12)
