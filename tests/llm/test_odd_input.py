"""Test every operator and stage on nulls, blank and long texts, duplicates, column name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from gurney.llm.decontamination import flag_contaminated
from gurney.llm.language_model import TrainingConfig, score_documents
from gurney.llm.mixing import MixBudget, round_robin_weights, plan_mix, prose_quality
from gurney.llm.near_duplicates import group_near_duplicates
from gurney.llm.personal_data import sanitise
from gurney.llm.quality_classifier import classify
from gurney.llm.quality_rules import apply_rules
from gurney.llm.queries import TOKENIZER
from gurney.llm.repeats import remove_repeats
from gurney.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.building import table
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
)

IDS, TEXTS, *_ = map(list, zip(*make_edge_case_rows()))
BENCHMARK = [
    (None, prose(31, 30)),
    (1, None),
    (2, ""),
    (3, prose(40, 30)),
    (3, prose(40, 30)),
]
LABELS = [(3, 0), (20, 1), (20, 1), (30, 1), (30, 0), (10, None), (None, 1), (99, 0)]

OPERATORS = {
    "repeats": remove_repeats,
    "personal_data": sanitise,
    "rules": apply_rules,
    "tokens": lambda docs: count_tokens(docs, resolve_tokenizer_path(TOKENIZER)),
    "benchmark": lambda docs: flag_contaminated(
        docs, table(docs.sparkSession, "item_id long, text string", BENCHMARK)
    ),
    "near_duplicates": group_near_duplicates,
    "classifier": lambda docs: classify(
        docs,
        table(docs.sparkSession, "doc_id long, quality int", LABELS),
        col("source"),
        col("lang"),
    ),
    "mix": lambda docs: plan_mix(
        docs, round_robin_weights([1]), prose_quality(), MixBudget(scale=2)
    ),
    "language_model": lambda docs: score_documents(
        docs, col("doc_id") == 30, TrainingConfig(shard_classes=100)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Run all cases concurrently and yield a function that waits for one case's result rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark = table(spark, "item_id long, text string", BENCHMARK)
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")

    def run_case(kind, name, empty):
        docs = make_edge_case_documents_df(spark.newSession())
        docs = docs.limit(0) if empty else docs
        if kind == "stage":
            return STAGES[name](docs.sparkSession, docs, str(corpus_dir)).collect()
        return OPERATORS[name](docs).collect()

    with ThreadPoolExecutor(7) as pool:
        futures = {
            (kind, name, empty): pool.submit(run_case, kind, name, empty)
            for empty in (False, True)
            for kind, names in (("operator", OPERATORS), ("stage", STAGES))
            for name in names
        }
        yield lambda name, kind="operator", empty=False: futures[
            kind, name, empty
        ].result()


def assert_rows(rows, columns: str, expected) -> None:
    """Assert that each input row has exactly one result row with its ID and the expected values."""
    actual = [(row.doc_id, *(row[name] for name in columns.split())) for row in rows]
    assert Counter(actual) == Counter(
        (doc_id, *values) for doc_id, values in zip(IDS, expected)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(outcome, name):
    assert outcome(name, empty=True) == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(outcome, name):
    assert outcome(name, "stage", empty=True) == []


def test_remove_repeats_deduplicates_by_text_not_id(outcome):
    expected = [
        (remaining_text,)
        for _, remaining_text in brute_force.remove_repeated_spans(TEXTS, 400)
    ]
    assert_rows(outcome("repeats"), "kept", expected)


def test_sanitise_changes_only_texts_with_pii(outcome):
    expected = [(text and text.replace("a@b.example", "[EMAIL]"),) for text in TEXTS]
    assert_rows(outcome("personal_data"), "text", expected)


def test_computes_rule_counts_per_row(outcome):
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words"
    assert_rows(outcome("rules"), columns, map(brute_force.rule_counts, TEXTS))


def test_computes_token_counts_per_row(outcome):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    texts = [text or "" for text in TEXTS]
    expected = [(len(text.encode()), len(tokenizer.encode(text))) for text in texts]
    assert_rows(outcome("tokens"), "n_bytes n_tokens", expected)


def test_contamination_flag_does_not_propagate_across_duplicate_ids(outcome):
    expected = [(text in (prose(31), prose(40)),) for text in TEXTS]
    assert_rows(outcome("benchmark"), "contaminated", expected)


def test_blank_texts_and_null_ids_are_not_grouped_as_duplicates(outcome):
    expected = [
        (len(brute_force.shingles(text, 5)), doc_id, True)
        for doc_id, text in zip(IDS, TEXTS)
    ]
    assert_rows(outcome("near_duplicates"), "n_shingles component_id kept", expected)


def test_classifier_scores_every_row_and_gives_duplicates_equal_scores(outcome):
    rows = outcome("classifier")
    assert Counter(row.doc_id for row in rows) == Counter(IDS)
    assert all(0 < row.quality < 1 for row in rows)
    assert len({row for row in rows if row.doc_id == 20}) == 1


def test_two_epochs_include_each_non_blank_document_twice(outcome):
    sizes = [len(brute_force.words(text)) for text in TEXTS]
    assert_rows(
        outcome("mix"), "size copies", [(size, 2 if size else 0) for size in sizes]
    )


def test_trains_on_rows_where_held_out_is_false_or_null(outcome):
    training_texts = [text for doc_id, text in zip(IDS, TEXTS) if doc_id != 30]
    expected = [
        scores[:3] for scores in brute_force.unigram_scores(training_texts, TEXTS)
    ]
    assert_rows(outcome("language_model"), "n_tokens n_known train_tokens", expected)
    assert all(-1e7 < row.score < 0 for row in outcome("language_model"))


def count_stage_rows(outcome, name: str) -> Counter:
    rows = outcome(name, "stage")
    assert all(
        row[column] == column
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if column != "epoch"
    )
    assert all(len(row) == 5 + len(CONFLICTING_COLUMN_NAMES) + 1 for row in rows)
    return Counter(row[:5] for row in rows)


def test_quality_rules_stage_keeps_prose_regardless_of_other_columns(outcome):
    assert count_stage_rows(outcome, "quality_rules") == Counter(
        make_edge_case_rows()[6:-1]
    )


def test_near_duplicates_stage_drops_only_the_duplicate_row(outcome):
    assert count_stage_rows(outcome, "near_duplicates") == Counter(
        set(make_edge_case_rows())
    )


def test_decontamination_stage_drops_only_texts_containing_benchmark_items(outcome):
    clean_rows = [
        row for row in make_edge_case_rows() if row[1] not in (prose(31), prose(40))
    ]
    assert count_stage_rows(outcome, "decontamination") == Counter(clean_rows)


def test_pii_masking_stage_keeps_every_row(outcome):
    text = f"{prose(20)} write to [EMAIL]"
    expected = [
        (20, text, "en", "s", len(text)) if row[0] == 20 else row
        for row in make_edge_case_rows()
    ]
    assert count_stage_rows(outcome, "personal_data") == Counter(expected)


def test_mixing_stage_includes_small_sources_twice_and_large_source_once(outcome):
    non_blank_rows = [row for row in make_edge_case_rows() if brute_force.words(row[1])]
    expected = [*non_blank_rows, *(row for row in non_blank_rows if row[0] != 10)]
    assert count_stage_rows(outcome, "source_mix") == Counter(expected)
