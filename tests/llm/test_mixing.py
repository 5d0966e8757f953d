"""Tests for corpus mixing: source targets, epochs and weighted sampling."""

from collections import Counter
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when, xxhash64

from gurney.llm.mixing import (
    MixBudget,
    round_robin_weights,
    mix_corpus,
    plan_mix,
    prose_quality,
)
from tests.building import table
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    collect_ordered_by_id,
    prose,
)


def make_sources_df(spark, **doc_counts):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [
        None if source == "null" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, "w " * 10, "en", source, 0) for doc_id, source in enumerate(sources)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def test_redistributes_unused_budget_from_small_sources(cluster_like):
    docs = make_sources_df(cluster_like, null=300, b=100, Z=2, é=40, a=170, c=500)
    plan = plan_mix(docs, round_robin_weights((5, 2, 1)), lit(1), MixBudget(1.5, 2))
    by_source = plan.groupBy("source", "source_size", "target").agg(
        F.sum(col("copies") * col("size")).alias("taken"),
        collect_set("copies").alias("epochs"),
    )
    actual = {row.source: row for row in by_source.collect()}
    sizes = {source: row.source_size for source, row in actual.items()}
    for source, target in brute_force.compute_source_targets(
        sizes, (5, 2, 1), 1.5, 2
    ).items():
        assert actual[source].target == pytest.approx(target)
        assert abs(actual[source].taken - target) <= 5
        assert all(
            abs(copies - target / sizes[source]) < 1 for copies in actual[source].epochs
        )


def test_first_sample_probability_is_proportional_to_quality(spark):
    docs = make_sources_df(spark, **{f"s{i}": 2 for i in range(2000)})
    quality = when(col("doc_id") % 2 == 0, 3).otherwise(1)
    plan = plan_mix(docs, round_robin_weights([1]), quality, MixBudget(scale=0.5))
    copies = collect_ordered_by_id(plan, "copies")
    assert {first + second for first, second in zip(copies[::2], copies[1::2])} == {1}
    assert sum(copies[::2]) / 2000 == pytest.approx(0.75, abs=0.03)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(docs, seed):
        mixed_df = mix_corpus(
            docs, round_robin_weights([1]), lit(1), MixBudget(1.5, 2, seed)
        )
        return rows_of(mixed_df, "doc_id", "epoch")

    docs = make_sources_df(spark, a=100)
    baseline = collect_mix(docs, 0)
    assert Counter(epoch for _, epoch in baseline) == {1: 100, 2: 50}
    assert baseline == collect_mix(docs.repartition(7), 0) != collect_mix(docs, 1)


def test_skips_sources_without_weight_and_ranks_zero_or_null_quality_last(spark):
    def get_source_weight(source, _):
        return when(source == "a", 1).when(source == "b", 0)

    quality = when(col("doc_id") == 1, 0.0).when(col("doc_id") > 1, 0.5)
    plan = plan_mix(
        make_sources_df(spark, a=4, b=2, c=2),
        get_source_weight,
        quality,
        MixBudget(scale=0.25),
    )
    assert collect_ordered_by_id(plan, "copies") == [0, 0, 1, 1, 0, 0, 0, 0]


def test_prose_scores_higher_than_symbols_and_repetition(spark):
    docs = make_documents_df(
        spark, [prose(0), prose(0).replace(" ", "### "), "buy " * 120]
    )
    prose_score, symbol_score, repeat_score = collect_ordered_by_id(
        docs.withColumn("quality", prose_quality()), "quality"
    )
    assert 1 > prose_score > symbol_score > repeat_score > 0


def test_selection_matches_sorting_each_source_by_sampling_key(cluster_like):
    rng = Random(0)
    docs = make_documents_df(
        cluster_like, ["w " * rng.randint(1, 80) for _ in range(300)]
    )
    docs = docs.withColumn("quality", (col("doc_id") % 7 + 1) / 7)
    plan = plan_mix(
        docs, round_robin_weights((5, 2, 1)), col("quality"), MixBudget(1.3, 3, seed=4)
    )
    rows = plan.select("*", xxhash64(lit(4), "key").alias("hash")).collect()

    def sampling_key(row):
        return log((row.hash % 2**64 + 0.5) / 2**64) / ((row.doc_id % 7 + 1) / 7)

    sizes = {row.source: row.source_size for row in rows}
    expected = {}
    for source, target in brute_force.compute_source_targets(
        sizes, (5, 2, 1), 1.3, 3
    ).items():
        epochs, remaining = divmod(target, sizes[source])
        for row in sorted(
            (row for row in rows if row.source == source),
            key=sampling_key,
            reverse=True,
        ):
            expected[row.doc_id] = epochs + (row.size / 2 < remaining)
            remaining -= row.size
    assert {row.doc_id: row.copies for row in rows} == expected
    assert set(expected.values()) == {0, 1, 2, 3}
