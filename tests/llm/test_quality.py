"""Tests for the quality rules and classifier. The low-quality examples are synthetic."""

from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from gurney.llm import quality_classifier
from gurney.llm.quality_classifier import classify
from gurney.llm.quality_rules import QualityRule, apply_rules
from gurney.llm.queries import read_corpus_table
from tests.building import table
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    replace_random_words,
    collect_ordered_by_id,
    prose,
)


def test_each_rule_flags_only_its_target_defect(spark):
    words = prose(0).split()
    phrases = [" ".join(words[i : i + 6]) for i in range(0, 120, 6)]
    cases = {
        None: prose(0),
        "too_short": prose(0, 9),
        "repeated_phrases": f"{prose(0)} {prose(0, 30)}",
        "word_length": " ".join(word * 5 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"{word} 1234567{i}" for i, word in enumerate(words)),
        "shouting": prose(0).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\nmenu\nhome\n".join(phrases),
        "short_lines": "\n".join(words),
        "bullet_lines": "".join(f"- {phrase}\n" for phrase in phrases),
        "cut_off_lines": "...\n".join(phrases),
    }
    actual = collect_ordered_by_id(
        apply_rules(make_documents_df(spark, cases.values())), "failed", "kept"
    )
    assert actual == [([name] if name else [], not name) for name in cases]


def test_rule_bounds_are_inclusive(spark):
    rules = [
        QualityRule(
            "symbols", "n_symbols", "n_words", least=0.1, most=0.2, from_words=5
        )
    ]
    texts = ["# a b c d", "# # b c d", "a b c d e", "# #"]
    actual = collect_ordered_by_id(
        apply_rules(make_documents_df(spark, texts), rules), "kept"
    )
    assert actual == [True, False, False, True]


def test_rule_counts_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \r\n", "#é\t", "\u00a0", "😀\x0b"]
    texts = ["".join(rng.choices(fragments, k=i % 60)) for i in range(600)] + [
        "a b " * 100_000
    ]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = collect_ordered_by_id(
        apply_rules(make_documents_df(spark, texts)), *columns
    )
    assert actual == list(map(brute_force.rule_counts, texts))


def test_rules_plan_has_no_shuffle_or_python_udf_and_splits_text_once(
    spark, sample_dir
):
    result_df = apply_rules(read_corpus_table(spark, sample_dir))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("Exchange", "Generate", "Python", "Arrow")
        if operator in plan
    ]
    assert plan.count("split(") == 1


def test_classifier_is_accurate_on_held_out_labels(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    targets = ("quality", "toxic")
    scores = classify(
        docs, labels.where(~held_out), col("source"), col("lang"), targets
    )
    eval_df = scores.join(
        labels.where(held_out).toDF("doc_id", "is_quality", "is_toxic"), "doc_id"
    )
    eval_df = eval_df.toPandas()
    for target, min_accuracy in (("quality", 0.99), ("toxic", 0.97)):
        assert (
            (eval_df[target] > 0.5) == eval_df[f"is_{target}"]
        ).mean() >= min_accuracy


def test_ambiguous_text_falls_back_to_path_host_or_corpus_prior(spark):
    def make_text(seed, is_good):
        return (
            prose(seed, 40) if is_good else prose(seed, 40).upper().replace(" ", "!! ")
        )

    rates = {"good": 0.95, "fine": 0.85, "poor": 0.15, "bad": 0.05}
    sections = [(host, path, rate) for host, rate in rates.items() for path in "abc"]
    rows, labels = [], []
    for host, path, rate in [*sections, ("good", "forum", 0.4)]:
        for i in range(40):
            labels.append((len(rows), int(i < 40 * rate)))
            rows.append((len(rows), make_text(len(rows), i < 40 * rate), path, host, 0))
    host_paths = [
        ("good", "a"),
        ("good", "new"),
        ("new", "new"),
        ("good", "forum"),
        ("bad", "a"),
    ]
    rows += [
        (1000 + i, "Doubtful", path, host, 0)
        for i, (host, path) in enumerate(host_paths)
    ]

    labels_df = table(spark, "doc_id long, quality int", labels)
    scores = classify(
        table(spark, DOCUMENTS_SCHEMA, rows), labels_df, col("source"), col("lang")
    )
    ambiguous_scores = collect_ordered_by_id(
        scores.where("doc_id >= 1000"), "quality", "quality_prior"
    )
    probabilities, priors = np.array(ambiguous_scores).T
    assert list(probabilities) == sorted(set(probabilities), reverse=True)
    assert priors == pytest.approx([0.92, 0.81, 0.49, 0.46, 0.05], abs=0.07)


@pytest.mark.parametrize("n_edits", [0, 1])
def test_labelled_duplicates_do_not_degrade_toxicity_recall_in_any_language(
    spark, n_edits
):
    # The toxic words are synthetic: 40 per language, each appearing in 12 labelled texts.
    languages = ("en", "fr", "de", "es")
    cases = [(f"{lang}grr{i}", lang, 1) for lang in languages for i in range(40)]
    cases += [(f"{lang}hum{i}", lang, 0) for lang in languages for i in range(120)]
    training = [
        (f"{prose(i, 20)} {word}", *rest) for i, (word, *rest) in enumerate(cases * 12)
    ]
    training += [
        (replace_random_words(prose(10**5, 240), i, n_edits), "en", 1)
        for i in range(300)
    ]
    held_out = [
        (f"{prose(i, 20)} {word}", *rest)
        for i, (word, *rest) in enumerate(cases, 10**6)
    ]
    rows = [
        (i, text, lang, "s", 0) for i, (text, lang, _) in enumerate(training + held_out)
    ]
    labels = table(
        spark, "doc_id long, toxic int", [(i, row[2]) for i, row in enumerate(training)]
    )

    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    scores = classify(docs, labels, col("source"), col("lang"), ["toxic"])
    flagged = np.array(collect_ordered_by_id(scores, "toxic")[len(training) :]) > 0.5
    recall = dict(zip(languages, flagged[:160].reshape(4, 40).mean(axis=1)))
    assert min(recall.values()) >= 0.95, recall
    assert not flagged[160:].any()


def test_duplicate_texts_count_as_one_training_example(spark):
    def compute_evidence(n_copies):
        texts = [prose(i, 20 + i) for i in range(40)] + [prose(99)] * n_copies
        labels = [(i, int(i >= 30)) for i in range(len(texts))]
        labels_df = table(spark, "doc_id long, quality int", labels)
        site_columns = col("source"), col("lang")
        scores = classify(
            make_documents_df(spark, texts), labels_df, *site_columns, max_labelled=41
        )
        return collect_ordered_by_id(scores, "quality_evidence")[:41]

    assert compute_evidence(300) == pytest.approx(compute_evidence(1))


def test_probability_defaults_to_half_without_labels(spark):
    empty_labels_df = table(spark, "doc_id long, quality int", [])
    scores = classify(
        make_documents_df(spark, [prose(0), None]),
        empty_labels_df,
        col("source"),
        col("lang"),
    )
    assert collect_ordered_by_id(scores, "quality") == pytest.approx([0.5, 0.5])


def test_priors_match_matrix_anova_reference(spark):
    rng, rows, labels = Random(0), [], []
    for host, path in np.ndindex(6, 3):
        rate = 0.05 + host % 2 / 2 + path / 5
        for doc_id in range(len(rows), len(rows) + rng.randint(20, 80)):
            labels.append((doc_id, int(rng.random() < rate)))
            text = (
                prose(doc_id, 30)
                if labels[-1][1]
                else prose(doc_id, 30).replace(" ", "!! ")
            )
            rows.append((doc_id, text, str(path), str(host), 0))
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    labels_df = table(spark, "doc_id long, quality int", labels)
    with_priors = quality_classifier._with_site_priors
    with patch.object(
        quality_classifier, "_with_site_priors", wraps=with_priors
    ) as priors_spy:
        scores = classify(docs, labels_df, col("source"), col("lang"))
    doc_probs = 1 / (
        1
        + np.exp(
            -np.array(collect_ordered_by_id(priors_spy.call_args.args[0], "quality"))
        )
    )

    # Build a same-group indicator matrix for each level: document, path, host and corpus.
    group_keys = [[row[start:] for row in rows] for start in (0, 2, 3, 4)]
    same_group = [
        np.array([[a == b for b in level] for a in level], float)
        for level in group_keys
    ]
    projections = [matrix / matrix.sum(axis=1) for matrix in same_group]
    contrasts = [
        finer - coarser for finer, coarser in zip(projections, projections[1:])
    ]
    coefficients = [
        [np.trace(contrast @ level) for level in same_group[:3]]
        for contrast in contrasts
    ]
    doc_var, path_var, host_var = np.linalg.solve(
        coefficients, [doc_probs @ c @ doc_probs for c in contrasts]
    )
    priors = doc_probs.mean()
    for peer_mask, strength in (
        (same_group[2] - same_group[1], (doc_var + path_var) / host_var),
        (same_group[1] - same_group[0], doc_var / path_var),
    ):
        assert (
            quality_classifier.MIN_STRENGTH < strength < quality_classifier.MAX_STRENGTH
        )
        priors = (peer_mask @ doc_probs + strength * priors) / (
            peer_mask.sum(axis=1) + strength
        )
    np.testing.assert_allclose(
        collect_ordered_by_id(scores, "quality_prior"), priors, rtol=1e-9
    )
