"""Tests for sketches and near-duplicate grouping, checked against exact Jaccard similarity."""

from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from gurney.llm import near_duplicates, sketching
from gurney.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.building import table
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    replace_random_words,
    collect_ordered_by_id,
    prose,
    rows_made_by,
)


def random_hashes(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=n, dtype=np.uint64)


@pytest.mark.parametrize("n", [1, 2, 40, 5000])
def test_sketches_have_no_empty_bins_and_merge_to_sketch_of_union(n):
    first = random_hashes(0, n)
    second = random_hashes(1, 3)
    assert sketching.compute_sketch(first).max() < 2**63
    merged = np.minimum(
        sketching.compute_sketch(first), sketching.compute_sketch(second)
    )
    assert (sketching.compute_sketch(np.append(second, first)) == merged).all()


@pytest.mark.parametrize("n", [10, 100, 3000])
def test_sketches_estimate_jaccard_at_least_as_well_as_independent_hashes(n):
    unions = (random_hashes(seed, n) for seed in range(300))
    estimates = [
        (
            sketching.compute_sketch(union[n // 10 :])
            == sketching.compute_sketch(union[: -n // 10])
        ).mean()
        for union in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.std(estimates) <= 1.1 * np.sqrt(0.8 * 0.2 / sketching.SKETCH_SIZE)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    texts = [
        *(
            make_text("a", 0, 22),
            make_text("A", 0, 19),
            make_text("b", 0, 21),
            make_text("b", 0, 18),
        ),
        *(make_text("c", shift, shift + 40) for shift in (6, 0, 3)),
        *("x y", "X\ty", "x", "É", "é", "", ""),
    ]
    groups = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert collect_ordered_by_id(groups, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        7,
        7,
        9,
        10,
        11,
        12,
        13,
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 0.85, cell_nodes=7)]
)
def test_groups_of_edited_copies_match_brute_force_regardless_of_cell_size(
    cluster_like, similarity
):
    rng = Random(0)
    texts = [prose(seed, 100) for seed in range(4)]
    for seed in range(300):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randrange(5)))
    rng.shuffle(texts)
    expected = brute_force.find_connected_components(
        dict(enumerate(texts)),
        similarity.shingle_words,
        Fraction(str(similarity.threshold)),
    )
    groups = group_near_duplicates(make_documents_df(cluster_like, texts), similarity)
    assert collect_ordered_by_id(groups, "component_id") == list(expected.values())
    assert 30 < len(set(expected.values())) < 200


def test_large_duplicate_group_and_shared_boilerplate_skip_cross_cell_comparison(spark):
    duplicate_texts = [
        replace_random_words(prose(0, 200), seed, 1) for seed in range(400)
    ]
    boilerplate_texts = [f"{prose(1, 100)} {prose(seed, 40)}" for seed in range(2, 400)]
    docs = make_documents_df(
        spark, duplicate_texts + boilerplate_texts + [duplicate_texts[5]] * 400
    )
    with patch.object(
        near_duplicates, "_link_across_cells", side_effect=AssertionError
    ):
        deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(cell_nodes=20))
    assert collect_ordered_by_id(deduplicated_df, "text") == [
        duplicate_texts[0],
        *boilerplate_texts,
    ]


def test_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    ids = [None, 7, 7, None, None, None]
    rows = [
        (doc_id, replace_random_words(prose(i // 3), i, 1), "en", "s", 0)
        for i, doc_id in enumerate(ids)
    ]
    assert rows_of(
        drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA, rows)), "doc_id"
    ) == [(None,), (7,)]


def test_merges_split_group_by_comparing_representatives(spark):
    def split_into_two_groups(nodes, shared_buckets=near_duplicates._shared_buckets):
        return shared_buckets(nodes).withColumn("least", col("node") % 2)

    docs = make_documents_df(
        spark, [replace_random_words(prose(0, 200), seed, 1) for seed in range(200)]
    )
    with (
        patch.object(near_duplicates, "_shared_buckets", split_into_two_groups),
        patch.object(
            near_duplicates, "_compare", wraps=near_duplicates._compare
        ) as compare_spy,
    ):
        assert rows_of(
            drop_near_duplicates(docs, SimilarityConfig(cell_nodes=20)), "doc_id"
        ) == [(0,)]
    _, second_pass = (call.args[0] for call in compare_spy.call_args_list)
    assert second_pass.select("node").distinct().count() == 2


def make_templated_pages(n: int, n_values: int) -> list[str]:
    """Generate pages from a 200-word template with ten fields of `n_values` possible values each."""
    rng, words = Random(0), prose(0, 200).split()
    fields = {
        i: [f"f{i}v{value}" for value in range(n_values)] for i in range(9, 200, 20)
    }
    return [
        " ".join(rng.choice(fields.get(i, [word])) for i, word in enumerate(words))
        for _ in range(n)
    ]


def test_templated_page_groups_match_brute_force(spark):
    texts = make_templated_pages(400, 12)
    expected = brute_force.find_connected_components(
        dict(enumerate(texts)), 3, Fraction(85, 100)
    )
    groups = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85, cell_nodes=3)
    )
    assert collect_ordered_by_id(groups, "component_id") == list(expected.values())
    assert 250 < len(set(expected.values())) < 380


def test_few_templated_pages_need_second_comparison_pass(spark):
    docs = make_documents_df(spark, make_templated_pages(8_000, 60))
    with rows_made_by(near_duplicates, "_tiles") as row_counts:
        group_near_duplicates(docs, SimilarityConfig(3, 0.85))
    *_, n_prefix_rows, n_text_rows = row_counts
    assert n_text_rows < 200 and n_prefix_rows < 8_000 * 10


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefix_filter_has_no_false_negatives(threshold):
    rng = Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(120)]
    for pair in combinations(sets + sets[:20], 2):
        if len(set.intersection(*pair)) >= threshold * len(set.union(*pair)):
            prefixes = [
                sorted(items)[: len(items) - ceil(threshold * len(items)) + 1]
                for items in pair
            ]
            components = sketching.connect_by_prefix_filter(
                [0, 1], [*map(len, pair)], prefixes, threshold
            )
            assert list(components) == [(0, 0), (1, 0)]
