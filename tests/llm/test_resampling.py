"""Tests for n-gram CRCs and importance resampling against hashing each n-gram directly."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from gurney.llm import resampling
from gurney.llm.prefix_crc import PrefixCrcs, CrcShifter
from gurney.llm.resampling import ResamplingConfig, resample, weight_and_sample
from tests.building import table
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
    rows_made_by,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def make_target_df(spark, *texts):
    return table(spark, "text string", [(text,) for text in texts])


@pytest.mark.parametrize("length", [0, 1, 63, 64, 4_097, 2**24 + 5])
def test_shifted_prefix_crc_xor_full_crc_equals_suffix_crc(length):
    prefix = b"made up"
    suffix = Random(length).randbytes(length)
    (shifted_crc,) = CrcShifter().shift(np.uint32([crc32(prefix)]), np.array([length]))
    assert shifted_crc ^ crc32(prefix + suffix) == crc32(suffix)


@pytest.mark.parametrize("n_words", [1, 2, 5, 500])
def test_ngram_crcs_match_joined_words_and_respect_document_boundaries(n_words):
    rng = Random(0)
    texts = [
        [rng.randbytes(rng.randint(1, 90)) for _ in range(n)] for n in (0, 1, 7, 0, 40)
    ]
    assert list(zip(*PrefixCrcs(texts, CrcShifter()).runs(n_words))) == [
        (text_index, crc32(b" ".join(words[start : start + n_words])))
        for text_index, words in enumerate(texts)
        for start in range(len(words) - n_words + 1)
    ]


@pytest.mark.parametrize(
    "settings", [ResamplingConfig(1, 7, 0, 100), ResamplingConfig(3, 70_000, 20, 35, 9)]
)
def test_weights_scores_and_ranks_match_brute_force(cluster_like, settings):
    texts = [
        *(prose(seed, seed) for seed in range(80)),
        *EDGE_CASE_TEXTS,
        "A_b-c`d{e\x7ff@G[1]:2/é",
    ]
    targets = [prose(3, 50), None, "a b c d"]
    docs_df = make_documents_df(cluster_like, texts)
    actual_df = weight_and_sample(
        docs_df, make_target_df(cluster_like, *targets), settings
    )
    expected = brute_force.importance_resample(
        list(enumerate(texts)), targets, *settings
    )
    assert rows_of(actual_df, *COLUMNS) == expected


def test_edge_case_rows_are_weighted_and_sampled_individually(spark):
    config = ResamplingConfig(percent=80)
    docs = [row[:2] for row in make_edge_case_rows()]
    actual_df = weight_and_sample(
        make_edge_case_documents_df(spark), make_target_df(spark, prose(20)), config
    )
    expected = brute_force.importance_resample(docs, [prose(20)], *config)
    assert Counter(rows_of(actual_df, *COLUMNS)) == Counter(expected)

    sampled_df = resample(
        make_edge_case_documents_df(spark), make_target_df(spark, prose(20)), config
    )
    assert sampled_df.columns == make_edge_case_documents_df(spark).columns
    assert Counter(row[:5] for row in sampled_df.collect()) == Counter(
        row for row, (*_, rank) in zip(make_edge_case_rows(), expected) if rank
    )


def test_handles_empty_corpus_or_target(spark):
    assert weight_and_sample(
        make_documents_df(spark, []), make_target_df(spark, "a")
    ).isEmpty()
    actual_df = weight_and_sample(
        make_documents_df(spark, ["a b a"]), make_target_df(spark)
    )
    expected = brute_force.importance_resample([(0, "a b a")], [], *ResamplingConfig())
    assert rows_of(actual_df, *COLUMNS) == expected


def test_sample_follows_target_distribution(spark):
    docs_df = make_documents_df(
        spark, ["rare" if i % 10 == 0 else "common" for i in range(100_000)]
    )
    target_df = make_target_df(spark, "rare " * 7_000 + "common " * 3_000)
    config = ResamplingConfig(max_words=1, n_buckets=9, min_words=1, percent=1)
    sample_counts = Counter(
        row.text for row in resample(docs_df, target_df, config).collect()
    )
    assert sample_counts.total() == 1_000 and sample_counts["rare"] == pytest.approx(
        700, abs=45
    )


@pytest.mark.parametrize("percent", [0, 10, 90])
def test_sorted_row_count_stays_close_to_sample_size(spark, percent):
    texts = [prose(i, 20 + i % 40) for i in range(1_000)]
    config = ResamplingConfig(max_words=1, percent=percent)
    with rows_made_by(resampling, "number_rows") as row_counts:
        actual_df = weight_and_sample(
            make_documents_df(spark, texts), make_target_df(spark, *texts[:300]), config
        )
    expected = brute_force.importance_resample(
        [*enumerate(texts)], texts[:300], *config
    )
    assert (
        rows_of(actual_df, *COLUMNS) == expected and sum(row_counts) < 10 * percent + 20
    )
    assert min(row[3] for row in expected) < 0 < max(row[3] for row in expected)
