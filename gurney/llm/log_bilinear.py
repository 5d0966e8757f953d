"""A log-bilinear trigram model with class-factored softmax and noise-contrastive estimation (NCE).

The model follows Mnih and Teh, "A fast and simple algorithm for training neural probabilistic
language models" (2012), factored as in Baltescu and Blunsom, "Pragmatic Neural Language Modelling
in Machine Translation" (2015). The embeddings of the two preceding words are multiplied by their
position matrices and summed into a predicted vector. Each choice (branch) in the ``word_tree`` is
scored by the dot product of its embedding with that vector. A word's probability is the product of
the probabilities of the choices on its path.
"""

from itertools import pairwise

import numpy as np

from gurney.llm.word_tree import CHOICES_PER_CLASS, fast_divmod

CONTEXT_SIZE = 2
NOISE_SAMPLES = 2
LEARNING_RATE = 0.3
# Adagrad's initial sum of squared gradients, which limits the step size for rarely seen vectors.
ADAGRAD_INITIAL_ACCUMULATOR = 1.0
# Words with adjacent ranks have similar frequencies and, if rare, similar prefixes.
GROUP_WORDS = 512
NUM_GROUPS = 8_191
# Sized so that the scores for one batch of rows fit in the CPU cache.
ROW_BATCH_SIZE = 512


class AdagradEmbeddings:
    """An embedding matrix trained with row-wise Adagrad. ``weights`` must have an even width."""

    def __init__(self, weights: np.ndarray) -> None:
        # An unpickled array and its copies have a dtype object that makes ``add.at`` very slow.
        self.weights = np.empty(weights.shape, np.float32)
        self.weights[:] = weights
        self._squares = np.full(len(weights), ADAGRAD_INITIAL_ACCUMULATOR, np.float32)

    def _rates(self, rows: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Accumulate squared gradient norms for ``rows`` and return their learning rates."""
        np.add.at(
            self._squares,
            rows.ravel(),
            np.broadcast_to(squared_grads, rows.shape).ravel(),
        )
        return LEARNING_RATE / np.sqrt(self._squares.take(rows))


class Contexts(AdagradEmbeddings):
    """Context embeddings that predict a vector from the ranks of the preceding words.

    A word's embedding is the sum of a group row and a word row. Beyond the first ``n_own`` words,
    word rows are shared, but no two words share both rows, as in Shi et al., "Compositional
    Embeddings Using Complementary Partitions" (2020). The last rows hold the position matrices.
    """

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__(weights)
        self._first_place = len(weights) - CONTEXT_SIZE * weights.shape[1]
        self.n_own = (self._first_place - NUM_GROUPS) // 2
        self.places = self.weights[self._first_place :]

    @classmethod
    def untrained(cls, n_dedicated: int, dimensions: int, seed: int) -> "Contexts":
        vectors = np.random.default_rng(seed).normal(
            0, 0.05, (NUM_GROUPS + 2 * n_dedicated, dimensions)
        )
        return cls(np.vstack([vectors, *[np.eye(dimensions)] * CONTEXT_SIZE]))

    def rows_of(self, ranks: np.ndarray) -> np.ndarray:
        (_, buckets), (_, groups) = fast_divmod(ranks, self.n_own), fast_divmod(
            ranks // GROUP_WORDS, NUM_GROUPS
        )
        return np.array([groups, NUM_GROUPS + np.minimum(ranks, self.n_own + buckets)])

    def predict(self, context_ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word embeddings and the predicted vector for each context."""
        group_vectors, word_vectors = self.weights.take(
            self.rows_of(context_ranks), axis=0
        )
        inputs = (group_vectors + word_vectors).reshape(
            len(context_ranks), len(self.places)
        )
        predicted = inputs @ self.places
        # Fix this coordinate at 1 so that the first coordinate of a choice embedding is its bias.
        predicted[:, 0] = 1
        return inputs, predicted

    def learn(
        self, context_ranks: np.ndarray, inputs: np.ndarray, grad_predicted: np.ndarray
    ) -> None:
        grad_predicted[:, 0] = 0
        grad_words = (grad_predicted @ self.places.T).reshape(context_ranks.size, -1)
        rows = self.rows_of(context_ranks.ravel())
        grad_positions = inputs.T @ grad_predicted
        for indices, rates in zip(rows, self._rates(rows, _squared_norms(grad_words))):
            _scatter_add(
                self.weights, indices, np.einsum("i,ij->ij", rates, grad_words)
            )
        rates = self._rates(
            np.arange(self._first_place, len(self.weights)),
            _squared_norms(grad_positions),
        )
        self.places += rates[:, None] * grad_positions


class ChoiceEmbeddings(AdagradEmbeddings):
    """Output embeddings for the choices in a contiguous range of classes, indexed from its start.

    Scores are relative to the priors given by ``masses``, so zero weights give the unigram model.
    """

    def __init__(self, weights: np.ndarray, masses: np.ndarray) -> None:
        super().__init__(weights)
        self._priors = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        self._n_possible = np.count_nonzero(masses, axis=1)
        self._odds = (self._priors * self._n_possible[:, None] / NOISE_SAMPLES).astype(
            np.float32
        )

    def learn(
        self, predicted: np.ndarray, choice_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Run one NCE step, contrasting each observed choice with uniform noise from its class.

        Returns the gradient with respect to the predicted vectors.
        """
        rows = self._with_noise(choice_ids, rng)
        vectors = self.weights.take(rows, axis=0)
        grad_scores, steps = self._contrast(
            rows, np.einsum("kij,ij->ki", vectors, predicted), predicted
        )
        _scatter_add(
            self.weights, rows.ravel(), np.einsum("ki,ij->kij", steps, predicted)
        )
        return np.einsum("ki,kij->ij", grad_scores, vectors)

    def learn_first_class(
        self, predicted: np.ndarray, choice_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Like ``learn``, for choices all in class 0, where dense matrix products are faster."""
        rows = self._with_noise(choice_ids, rng)
        vectors = self.weights[:CHOICES_PER_CLASS]
        flat_idx = rows + CHOICES_PER_CLASS * np.arange(len(choice_ids))
        grad_scores, steps = matrices = np.zeros(
            (2, len(choice_ids), CHOICES_PER_CLASS), np.float32
        )
        sparse_values = self._contrast(
            rows, (predicted @ vectors.T).take(flat_idx), predicted
        )
        for matrix, values in zip(matrices, sparse_values):
            np.add.at(matrix.ravel(), flat_idx.ravel(), values.ravel())
        grad_predicted = grad_scores @ vectors
        vectors += steps.T @ predicted
        return grad_predicted

    def log_probabilities(
        self, predicted: np.ndarray, token_idx: np.ndarray, choice_ids: np.ndarray
    ) -> np.ndarray:
        """Return the joint natural log probability of each predicted vector's choices.

        ``token_idx`` maps each choice to its row in ``predicted``.
        """
        classes, slots = fast_divmod(choice_ids, CHOICES_PER_CLASS)
        order = classes.astype(np.min_scalar_type(len(self._priors))).argsort(
            kind="stable"
        )
        offsets = np.append(0, np.bincount(classes).cumsum()).tolist()
        token_idx = token_idx.take(order)
        flat_idx = slots.take(order) + CHOICES_PER_CLASS * np.arange(len(choice_ids))
        probs = self._priors.take(choice_ids.take(order))
        class_weights = self.weights.reshape(
            len(self._priors), CHOICES_PER_CLASS, -1
        ).mT.copy()
        for (low, high), vectors, priors in zip(
            pairwise(offsets), class_weights, self._priors
        ):
            for start in range(low, high, ROW_BATCH_SIZE):
                batch = slice(start, min(start + ROW_BATCH_SIZE, high))
                exp_scores = np.exp(
                    predicted.take(token_idx[batch], axis=0).dot(vectors)
                )
                probs[batch] *= exp_scores.take(
                    flat_idx[batch] - CHOICES_PER_CLASS * start
                ) / exp_scores.dot(priors)
        return np.bincount(token_idx, np.log(probs), len(predicted))

    def _with_noise(
        self, choice_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        classes = choice_ids // CHOICES_PER_CLASS
        slots = rng.random((NOISE_SAMPLES, len(choice_ids))) * self._n_possible.take(
            classes
        )
        return np.vstack(
            [choice_ids, classes * CHOICES_PER_CLASS + slots.astype(np.int64)]
        )

    def _contrast(
        self, rows: np.ndarray, scores: np.ndarray, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each score's NCE gradient and its embedding's step along the predicted vector."""
        odds = np.exp(np.minimum(scores, 40)) * self._odds.take(rows)
        grad_scores = -odds / (1 + odds)
        grad_scores[0] += 1
        return grad_scores, grad_scores * self._rates(
            rows, grad_scores**2 * _squared_norms(predicted)
        )


def joint_train_step(
    contexts: Contexts,
    choices: ChoiceEmbeddings,
    context_ranks: np.ndarray,
    token_idx: np.ndarray,
    choice_ids: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run one training step on both the context and the choice embeddings.

    ``choices`` must start at class 0. The contexts of ``choice_ids`` are
    ``context_ranks[token_idx]``.
    """
    inputs, predicted = contexts.predict(context_ranks)
    is_root = choice_ids < CHOICES_PER_CLASS
    root_choices = np.empty(len(context_ranks), np.int64)
    root_choices[token_idx[is_root]] = choice_ids[is_root]
    grad_predicted = choices.learn_first_class(predicted, root_choices, rng)
    token_idx = token_idx[~is_root]
    choice_ids = choice_ids[~is_root]
    _scatter_add(
        grad_predicted,
        token_idx,
        choices.learn(predicted.take(token_idx, axis=0), choice_ids, rng),
    )
    contexts.learn(context_ranks, inputs, grad_predicted)


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``matrix[rows] += values``, accumulating over duplicate row indices.

    ``np.add.at`` is only fast in one dimension, and twice as fast on float pairs viewed as complex.
    """
    pairs = values.reshape(len(rows), matrix.shape[1]).view(np.complex64)
    for column, updates in zip(matrix.view(np.complex64).T, pairs.T):
        np.add.at(column, rows, updates)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
