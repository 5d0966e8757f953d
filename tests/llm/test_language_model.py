"""Tests for the neural language model's normalisation and generalisation to held-out text."""

from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gurney.llm import language_model
from gurney.llm.language_model import TrainingConfig, score_documents
from gurney.llm.log_bilinear import ChoiceEmbeddings, Contexts
from gurney.llm.word_tree import (
    CHOICES_PER_CLASS,
    SUBCLASSES_PER_CLASS,
    WORDS_PER_CLASS,
    WordTree,
    choice_paths,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_ordered_by_id, prose

# Use small sizes so that a few documents span many shards and tiles.
SHARDED_TRAINING = TrainingConfig(
    rounds=2, shard_classes=5, tile_tokens=700, own_contexts=509
)


@pytest.mark.parametrize("n_rare", [0, 29, 30, 2_000, 40_000])
def test_word_probabilities_sum_to_one(n_rare):
    tree = WordTree([(1, n_rare), (900, 2)])
    rng = np.random.default_rng(0)
    masses, (token_indices, targets) = tree.masses(
        np.arange(tree.n_classes)
    ), choice_paths(np.arange(n_rare + 3))
    predicted = np.tile(np.float32([1, 0.5, -2, 1]), (n_rare + 3, 1))

    def compute_probabilities(weight_std):
        choices = ChoiceEmbeddings(rng.normal(0, weight_std, (masses.size, 4)), masses)
        return np.exp(choices.log_probabilities(predicted, token_indices, targets))

    smoothed = np.array([900, 900, *[1] * n_rare, 0]) + 0.1
    np.testing.assert_allclose(
        compute_probabilities(0), smoothed / smoothed.sum(), rtol=1e-5
    )
    assert compute_probabilities(0.7).sum() == pytest.approx(1, rel=1e-5)


def test_context_vectors_are_unique_across_a_million_words():
    group_rows, word_rows = Contexts.untrained(16_381, 2, seed=0).rows_of(
        np.arange(10**6)
    )
    assert len(np.unique(group_rows << 32 | word_rows)) == 10**6


def test_noise_contrastive_training_learns_to_predict_from_context():
    rng = np.random.default_rng(0)
    contexts = Contexts.untrained(11, dimensions=16, seed=0)
    choices = ChoiceEmbeddings(
        np.zeros((CHOICES_PER_CLASS, 16)), WordTree([(100, 8)]).masses(np.arange(1))
    )
    for _ in range(300):
        history = rng.integers(8, size=(256, 2))
        (context_vectors, predicted), targets = (
            contexts.predict(history),
            (history[:, 0] + 3) % 8,
        )
        contexts.learn(history, context_vectors, choices.learn(predicted, targets, rng))
    assert (
        np.exp(choices.log_probabilities(predicted, np.arange(256), targets)).min()
        > 0.8
    )


def test_first_class_matrix_update_matches_row_wise_update():
    rng = np.random.default_rng(0)
    masses = WordTree([(9, 5_000)]).masses(np.arange(1))
    initial_weights, predicted = np.float32(rng.normal(size=(2, CHOICES_PER_CLASS, 4)))
    targets = rng.integers(CHOICES_PER_CLASS, size=CHOICES_PER_CLASS)
    row_model = ChoiceEmbeddings(initial_weights, masses)
    matrix_model = ChoiceEmbeddings(initial_weights, masses)
    expected = row_model.learn(predicted, targets, np.random.default_rng(1))
    actual = matrix_model.learn_first_class(
        predicted, targets, np.random.default_rng(1)
    )
    np.testing.assert_allclose(
        [actual, matrix_model.weights], [expected, row_model.weights], atol=1e-5
    )


def test_held_out_prose_scores_above_unigram_baseline_and_shuffled_text(spark):
    held_out_texts = [prose(seed) for seed in range(20)]
    shuffled = [
        " ".join(Random(0).sample(text.split(), 120)) for text in held_out_texts
    ]
    docs = make_documents_df(
        spark, [*held_out_texts, *shuffled, *map(prose, range(20, 3000))]
    ).repartition(2)
    scores = score_documents(docs, col("doc_id") < 40)
    baseline, neural = np.array(
        collect_ordered_by_id(scores.where("held_out"), "base_score", "score")
    ).T
    assert baseline[:20] == pytest.approx(baseline[20:])
    assert (neural[:20] > baseline[:20]).all() and (neural[20:] < baseline[20:]).all()


def test_context_distinguishes_rare_words_in_large_vocabulary(spark):
    fillers = [f"w{i}" for i in range(40_000)] * 21
    Random(0).shuffle(fillers)
    texts = [" ".join(fillers[i : i + 500]) for i in range(0, len(fillers), 500)]
    texts += ["red wine", "blue sky"] * 3_000 + ["red rubies", "blue lilies"] * 20
    held_out_texts = ["red rubies", "red lilies", "blue lilies", "blue rubies"]
    scores = score_documents(
        make_documents_df(spark, held_out_texts + texts), col("doc_id") < 4
    )
    baseline, neural = np.array(
        collect_ordered_by_id(scores.where("held_out"), "base_score", "score")
    ).T
    assert baseline == pytest.approx(baseline[0])
    assert (neural[::2] > neural[1::2] + 0.5).all()


def compute_reference_scores(
    texts, training_texts, contexts: Contexts, vectors: np.ndarray
) -> list[float]:
    """Compute each text's log10 probability by evaluating every softmax directly."""
    counts = Counter(
        word
        for text in training_texts
        for word in [*brute_force.tokenize_lowercase(text), "END"]
    )
    vocabulary = sorted(counts, key=lambda word: (-counts[word], word.encode()))
    ranks = {word: rank for rank, word in enumerate(vocabulary)}

    def get_path_to_root(rank):
        steps = [divmod(rank, WORDS_PER_CLASS)]
        while steps[-1][0]:
            parent, slot = divmod(steps[-1][0] - 1, SUBCLASSES_PER_CLASS)
            steps.append((parent, WORDS_PER_CLASS + slot))
        return steps

    masses = np.zeros(vectors.shape[:2])
    for rank, word in enumerate([*vocabulary, None]):
        for step in get_path_to_root(rank):
            masses[step] += counts[word] + 0.1
    scores = []
    for text in texts:
        history, score = [len(ranks) + 1] * 2, 0
        for word in [*brute_force.tokenize_lowercase(text), "END"]:
            context_vectors = contexts.weights[
                contexts.rows_of(np.array(history[-2:]))
            ].sum(axis=0)
            predicted = np.r_[1, (context_vectors.ravel() @ contexts.places)[1:]]
            history.append(ranks.get(word, len(ranks)))
            for parent, slot in get_path_to_root(history[-1]):
                weights = masses[parent] * np.exp(vectors[parent] @ predicted)
                score += np.log10(weights[slot] / weights.sum())
        scores.append(score)
    return scores


def test_scores_match_reference_regardless_of_partitioning(spark, cluster_like):
    texts = [*map(prose, range(40)), "É é A a END end \n"]
    held_out = col("doc_id") < 5
    with patch.object(
        language_model, "_score_tail", wraps=language_model._score_tail
    ) as score_tail_spy:
        scores = score_documents(
            make_documents_df(spark, texts).coalesce(1), held_out, SHARDED_TRAINING
        )
    actual = collect_ordered_by_id(
        scores, "n_tokens", "n_known", "train_tokens", "base_score"
    )
    np.testing.assert_allclose(actual, brute_force.unigram_scores(texts[5:], texts))

    _, tail, head, layout = score_tail_spy.call_args.args
    blocks = [np.frombuffer(row.change, np.float16) for row in sorted(tail.collect())]
    vectors = np.concatenate([head.value[1].ravel(), *blocks])
    vectors = vectors.reshape(
        layout.tree.n_classes, CHOICES_PER_CLASS, SHARDED_TRAINING.dimensions
    )
    expected = compute_reference_scores(
        texts, texts[5:], Contexts(head.value[0]), vectors
    )
    assert len(blocks) > 5 and all(block.any() for block in blocks)
    np.testing.assert_allclose(
        collect_ordered_by_id(scores, "score"), expected, rtol=1e-6
    )

    repartitioned = score_documents(
        make_documents_df(cluster_like, texts).repartition(16),
        held_out,
        SHARDED_TRAINING,
    )
    np.testing.assert_allclose(
        collect_ordered_by_id(repartitioned, "score"), expected, rtol=1e-6
    )


def test_scores_documents_when_all_are_held_out(spark):
    scores = score_documents(make_documents_df(spark, ["a b"]), lit(True))
    assert collect_ordered_by_id(
        scores, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0, 0)]
