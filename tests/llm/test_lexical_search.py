"""Tests for ball trees and ranked search, checked against brute-force scoring."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gurney.llm import lexical_search
from gurney.llm.ball_tree import BallTree, TopK, SparseRows
from gurney.llm.lexical_search import search
from gurney.llm.queries import BM25_CONFIG
from tests.building import table
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
    rows_made_by,
)


def make_queries_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def check_search(
    matrix: np.ndarray, weights: np.ndarray, k: int, leaf_size: int
) -> float:
    """Assert that tree search matches brute force and return the fraction of leaves scored."""
    row_indices, terms = matrix.nonzero()
    ids = np.random.default_rng(0).permutation(len(matrix))
    tree = BallTree(
        SparseRows(np.bincount(row_indices), terms, matrix[row_indices, terms]),
        ids,
        leaf_size,
    )
    (query_terms,), top_k = weights.nonzero(), TopK(k)
    n_scored = tree.search(query_terms, weights[query_terms], top_k)
    expected = sorted(
        (-score, doc_id) for score, doc_id in zip(matrix @ weights, ids) if score > 0
    )
    assert list(zip(-top_k.scores, top_k.ids)) == expected[:k]
    return n_scored / len(tree.leaves)


@pytest.mark.parametrize("seed", range(20))
def test_pruning_preserves_top_k_with_ties_and_large_values(seed):
    rng = np.random.default_rng(seed)
    base = [0, 10**15][seed % 2]
    matrix = (base + rng.integers(1, 3, (200, 6))) * (
        rng.random((200, 6)) < 0.4 + seed / 25
    )
    matrix[:, 0] += 1
    check_search(matrix, rng.integers(0, 4, 6), k=1 + seed, leaf_size=1 + seed % 3)


def test_rare_term_search_prunes_leaves_without_the_term():
    matrix = np.random.default_rng(0).integers(0, 3, (1_024, 400))
    matrix[5:, :8] = 0
    assert check_search(matrix, np.int64(np.arange(400) < 8), k=3, leaf_size=8) < 0.05


def test_prunes_unrelated_topics_and_duplicates_with_higher_ids():
    rng = np.random.default_rng(0)
    topics = np.kron(np.eye(16, dtype=int), np.ones((64, 10), int))
    matrix = topics * rng.integers(90, 110, topics.shape)
    assert check_search(matrix, topics[0], k=5, leaf_size=8) < 0.15
    assert (
        check_search(np.full((1024, 3), 7), np.array([1, 2, 0]), k=5, leaf_size=8)
        < 0.02
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"leaf_size": 2, "tree_bytes": 6_000, "block_bytes": 2_500}]
)
def test_rankings_match_brute_force_regardless_of_tree_and_block_size(
    cluster_like, sizes
):
    texts = [prose(7, 30) if i % 3 == 0 else prose(i, i % 90) for i in range(300)]
    queries = list(enumerate([*(prose(i, 9) for i in range(12)), "THE the", "absent"]))
    config = BM25_CONFIG._replace(k=7, **sizes)
    result_df = search(
        make_documents_df(cluster_like, texts),
        make_queries_df(cluster_like, queries),
        config,
    )
    assert rows_of(result_df) == brute_force.rank_by_bm25(
        list(enumerate(texts)), queries, 7
    )


def test_edge_case_rows_are_treated_as_separate_documents_and_queries(spark):
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(40, 5)),
        (9, prose(10, 60_000)),
        (3, "one"),
    ]
    queries_df = make_queries_df(spark, queries).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "query"], lit(0))
    )
    expected = brute_force.rank_by_bm25(
        [row[:2] for row in make_edge_case_rows()], queries, BM25_CONFIG.k
    )
    assert Counter(
        rows_of(search(make_edge_case_documents_df(spark), queries_df, BM25_CONFIG))
    ) == Counter(expected)


def test_zero_weight_terms_and_empty_inputs_return_no_results(spark):
    docs = make_documents_df(spark, ["a"] * 600)
    queries = make_queries_df(spark, [(0, "a")])
    for input_dfs in (
        (docs, queries),
        (docs.limit(0), queries),
        (docs, queries.limit(0)),
    ):
        result_df = search(*input_dfs)
        assert (
            result_df.columns == ["item_id", "rank", "doc_id", "score"]
            and result_df.isEmpty()
        )


def test_top_k_threshold_accepts_only_higher_scores_or_ties_with_smaller_ids():
    top_k = TopK(5, bar=(7, 20))
    top_k.offer(np.array([6, 7, 7, 7, 8]), np.array([1, 19, 20, 21, 99]))
    assert list(zip(top_k.scores, top_k.ids)) == [(8, 99), (7, 19)]
    assert top_k.admits(7, 19) and not top_k.admits(7, 20)


def test_later_batches_emit_only_hits_that_outrank_earlier_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    texts = [
        prose(7, 30) if i % 3 == 0 else prose(i, 10 + i % 50) for i in range(2_100)
    ]
    queries = list(
        enumerate([*(prose(i, 9) for i in range(10)), texts[-1].split()[0], "absent"])
    )
    docs = make_documents_df(session, texts).repartition(70, "doc_id")
    k = 5
    with rows_made_by(lexical_search, "_hits") as row_counts:
        result_df = search(
            docs,
            make_queries_df(session, queries),
            BM25_CONFIG._replace(k=k, leaf_size=8),
        )
    assert rows_of(result_df) == brute_force.rank_by_bm25(
        list(enumerate(texts)), queries, k
    )
    assert len(row_counts) == 3 and sum(row_counts) < 70 * k * len(queries) / 3
