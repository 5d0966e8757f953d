"""Tests for cross-polytope LSH and nearest-neighbour search, checked against brute force."""

from functools import reduce
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gurney.llm import neighbours
from gurney.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from gurney.llm.neighbours import (
    SearchConfig,
    nearest_neighbours,
    nearest_neighbours_between,
)
from tests.building import table
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def random_unit_vectors(seed: int, n: int, dimensions: int = 48) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(n, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_actual_and_expected_neighbours(
    spark, vectors: np.ndarray, query_stride: int, config: SearchConfig
) -> tuple[list, list]:
    rows = list(enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        table(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") % query_stride == 0, config
    )
    return rows_of(result_df), brute_force.find_nearest_neighbours(
        rows, set(range(0, len(rows), query_stride)), config.k
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 5) / np.sqrt(32)
    columns = random_unit_vectors(0, 32)
    np.testing.assert_allclose(
        hadamard_transform(columns), matrix @ columns, atol=1e-12
    )


def test_collision_rate_decreases_with_distance_and_is_zero_for_opposite_vectors():
    lsh = CrossPolytopeLSH(48, 20, 7)
    vectors = random_unit_vectors(0, 300)
    noise = random_unit_vectors(1, 300)
    buckets = lsh.buckets(vectors)
    collision_rates = [
        (lsh.buckets(vectors + scale * noise) == buckets).mean()
        for scale in (0, 0.2, 0.6, 2, 50)
    ]
    assert (
        collision_rates == sorted(collision_rates, reverse=True)
        and collision_rates[0] == 1
    )
    assert collision_rates[-1] == pytest.approx(1 / 128, abs=0.005)
    assert (lsh.buckets(-vectors) != buckets).all()


def test_probes_start_at_query_bucket_and_cover_all_buckets_in_stable_order():
    lsh = CrossPolytopeLSH(48, 3, 9)
    vectors = random_unit_vectors(0, 20)
    all_probes = lsh.probes(vectors, 10_000)
    assert (all_probes[:, :, 0] == lsh.buckets(vectors)).all()
    assert (np.sort(all_probes).reshape(20, -1) == np.arange(3 * 512)).all()
    assert (lsh.probes(vectors, 11) == all_probes[:, :, :11]).all()


@pytest.mark.parametrize(("spread", "most_compared"), [(0.3, 0.15), (50, 0.9)])
def test_reaches_target_recall_within_probe_budget(spark, spread, most_compared):
    vectors = random_unit_vectors(0, 200).repeat(
        20, axis=0
    ) + spread * random_unit_vectors(1, 4_000)
    with patch.object(neighbours, "_look_up", wraps=neighbours._look_up) as lookup_spy:
        actual, expected = get_actual_and_expected_neighbours(
            spark, vectors, 25, SearchConfig(5, bucket_size=8, sample_size=60)
        )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    score_pairs = [
        (score, scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in scores
    ]
    assert len(actual) == len(expected) and len(score_pairs) >= 0.92 * len(expected)
    np.testing.assert_allclose(*zip(*score_pairs), rtol=1e-12)
    (((_, _, lsh, n_probes, _), _),) = lookup_spy.call_args_list
    assert lsh.n_tables * n_probes / 2**lsh.n_bits < most_compared


def test_tiling_buckets_skewed_by_duplicates_preserves_all_neighbours(cluster_like):
    vectors = random_unit_vectors(0, 600)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.01 * vectors[1::3]
    config = SearchConfig(k=4, recall=1, sample_size=300, tile_size=16)
    np.testing.assert_allclose(
        *get_actual_and_expected_neighbours(cluster_like, vectors, 2, config),
        rtol=1e-12,
    )


def test_query_with_too_few_candidates_falls_back_to_full_scan(spark):
    config = SearchConfig(k=30, recall=0.01, n_tables=1, bucket_size=1)
    np.testing.assert_allclose(
        *get_actual_and_expected_neighbours(
            spark, random_unit_vectors(0, 200), 50, config
        ),
        rtol=1e-12,
    )


def test_excludes_invalid_vectors_and_keeps_extreme_or_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (0, [3e300, 4e300]),
        (1, [3e-310]),
        (2, [0, 0, 1.0]),
        *[(3, [-3.0, -4.0])] * 2,
    ]
    rows = [
        *valid_rows,
        (None, [3.0, 4.0]),
        *((3 * i + 6, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows)
    embeddings = embeddings.withColumns(
        {name: lit(0) for name in [*CONFLICTING_COLUMN_NAMES, "vector"]}
    )
    duplicate_hits = [(3, 1, 3, 1), (3, 2, 2, 0), (3, 3, 1, -0.6), (3, 4, 0, -1)]
    expected = [
        (0, 1, 1, 0.6),
        (0, 2, 2, 0),
        (0, 3, 3, -1),
        (0, 4, 3, -1),
        *sorted(2 * duplicate_hits),
    ]
    result_df = nearest_neighbours(embeddings, col("vec_id") % 3 == 0)
    np.testing.assert_allclose(rows_of(result_df), expected)


@pytest.mark.parametrize(("n_rows", "asking"), [(0, True), (1, True), (100, False)])
def test_returns_no_results_without_queries_or_candidates(spark, n_rows, asking):
    embeddings = table(
        spark, EMBEDDINGS_SCHEMA, enumerate(random_unit_vectors(0, n_rows).tolist())
    )
    result_df = nearest_neighbours(embeddings, lit(asking))
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def test_separate_query_table_returns_only_corpus_neighbours(spark):
    corpus = random_unit_vectors(0, 800)
    queries = np.repeat(random_unit_vectors(1, 20), 2, axis=0)
    input_dfs = (
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
        for vectors in (queries, corpus)
    )
    hits = rows_of(nearest_neighbours_between(*input_dfs, SearchConfig(k=5)))
    cosines = queries @ corpus.T
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id in range(40) for rank in range(1, 6)
    ]
    assert [hit[3] for hit in hits] == pytest.approx(
        [cosines[hit[::2]] for hit in hits]
    )
    assert (
        np.mean(
            [
                vec_id in cosines[query_id].argsort()[-5:]
                for query_id, _, vec_id, _ in hits
            ]
        )
        >= 0.9
    )


def test_separate_query_table_handles_overlapping_ids_extra_dimensions_and_empty_inputs(
    spark,
):
    corpus = table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0]), (2, [-2.0]), (3, None)])
    query_rows = [(1, [3.0, *[0.0] * 38, 4.0]), (None, [1.0]), (2, [0.0])]
    queries = table(spark, "vec_id int, embedding array<float>", query_rows)
    assert rows_of(nearest_neighbours_between(queries, corpus)) == [
        (1, 1, 1, 0.6),
        (1, 2, 2, -0.6),
    ]
    assert nearest_neighbours_between(queries, corpus.limit(0)).isEmpty()
    assert nearest_neighbours_between(queries.limit(0), corpus).isEmpty()
