"""Frequency-based word class hierarchy for a vocabulary of any size.

Words are identified by frequency *rank*, where 0 is the most frequent. Class 0 holds the first
``WORDS_PER_CLASS`` words and has ``SUBCLASSES_PER_CLASS`` children. The remaining classes are
filled breadth first, so frequent words have short paths. A word's path consists of one *choice*
per class, which selects one of that class's words or subclasses.

The tree is implicit: its structure is computed from ranks, and each rank's count is derived from
the count histogram. A corpus of n tokens has fewer than sqrt(2 n) distinct counts, so no per-word
table is needed.
"""

from collections.abc import Iterable

import numpy as np

WORDS_PER_CLASS = 32
SUBCLASSES_PER_CLASS = 32
# Choice IDs are assigned class by class, with a class's words before its subclasses.
CHOICES_PER_CLASS = WORDS_PER_CLASS + SUBCLASSES_PER_CLASS
SMOOTHING = 0.1


class WordTree:
    """Class tree built from ``(count, number of words)`` pairs, plus an ``unknown`` word rank."""

    def __init__(self, histogram: Iterable[tuple[int, int]]) -> None:
        self._counts, sizes = np.array(
            [*sorted(histogram, reverse=True), (0, 1)], np.int64
        ).T
        self._first_ranks = np.cumsum(sizes) - sizes
        self._tokens_before = np.cumsum(self._counts * sizes) - self._counts * sizes
        self.unknown, self.n_tokens = int(self._first_ranks[-1]), int(
            self._tokens_before[-1]
        )
        self.n_classes = self.unknown // WORDS_PER_CLASS + 1

    def counts(self, ranks: np.ndarray) -> np.ndarray:
        return self._counts[self._first_ranks.searchsorted(ranks, "right") - 1]

    def masses(self, classes: np.ndarray) -> np.ndarray:
        """Return the total smoothed count of the words under each choice of each class."""
        subtree_masses = np.zeros((len(classes), SUBCLASSES_PER_CLASS))
        bounds = classes[:, None] * SUBCLASSES_PER_CLASS + np.arange(
            1, SUBCLASSES_PER_CLASS + 2
        )
        while bounds.min() < self.n_classes:
            subtree_masses += self._between(bounds * WORDS_PER_CLASS)
            bounds = np.minimum(bounds, self.n_classes) * SUBCLASSES_PER_CLASS + 1
        return np.c_[
            self._between(
                classes[:, None] * WORDS_PER_CLASS + np.arange(WORDS_PER_CLASS + 1)
            ),
            subtree_masses,
        ]

    def _between(self, bounds: np.ndarray) -> np.ndarray:
        bounds = np.minimum(bounds, self.unknown + 1)
        bucket = self._first_ranks.searchsorted(bounds, "right") - 1
        bucket_offset = (bounds - self._first_ranks[bucket]) * self._counts[bucket]
        return np.diff(
            self._tokens_before[bucket] + bucket_offset
        ) + SMOOTHING * np.diff(bounds)


def choice_paths(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word index and choice ID for every step on the words' paths."""
    classes, slots = fast_divmod(ranks, WORDS_PER_CLASS)
    word_indices = [np.arange(len(ranks))]
    choices = [classes * CHOICES_PER_CLASS + slots]
    while (non_root := np.flatnonzero(classes)).size:
        classes, slots = fast_divmod(classes[non_root] - 1, SUBCLASSES_PER_CLASS)
        word_indices.append(word_indices[-1][non_root])
        choices.append(classes * CHOICES_PER_CLASS + WORDS_PER_CLASS + slots)
    return np.concatenate(word_indices), np.concatenate(choices)


def fast_divmod(numbers: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``divmod`` using floor division, which is several times faster than NumPy modulo."""
    quotients = numbers // divisor
    return quotients, numbers - quotients * divisor
