"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Implements Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for
Angular Distance" (NIPS 2015). Each hash rotates a vector and returns the nearest signed axis. The
rotation is three rounds of random sign flips and a fast Hadamard transform, which takes O(d log d)
time instead of O(d^2). A bucket id concatenates several hashes. The last one may use fewer axes,
so the number of buckets per table can be any power of two.
"""

from collections.abc import Iterator

import numpy as np

ROTATION_ROUNDS = 3
# With fewer axes than this, sign flips and Hadamard transforms produce too few distinct rotations.
MIN_WIDTH = 32


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (length must be a power of 2)."""
    width = len(columns)
    values = np.ascontiguousarray(columns * width**-0.5)
    buffer = np.empty_like(values)
    for level in range(width.bit_length() - 1):
        src = values.reshape(2**level, 2, -1)
        dst = buffer.reshape(2**level, 2, -1)
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        values, buffer = buffer, values
    return values


class CrossPolytopeLSH:
    """``n_tables`` hash tables of ``2**n_bits`` buckets each, with ids unique across tables."""

    def __init__(
        self, dimensions: int, n_tables: int, n_bits: int, seed: int = 0
    ) -> None:
        self.n_tables, self.n_bits = n_tables, n_bits
        self.width = max(1 << (dimensions - 1).bit_length(), MIN_WIDTH)
        bits_per_hash = self.width.bit_length()
        self._bits = [
            min(bits_per_hash, n_bits - offset)
            for offset in range(0, n_bits, bits_per_hash)
        ]
        shape = len(self._bits), ROTATION_ROUNDS, self.width, n_tables, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket id in each table."""
        buckets = np.tile(np.arange(self.n_tables), (len(unit_vectors), 1))
        for bits, projections in self._nearness_to_axes(unit_vectors):
            buckets = buckets << bits | projections.argmax(axis=-1)
        return buckets

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets most likely to contain a neighbour, per vector and table, best first.

        A bucket's score is the weighted sum of the vector's projections onto the bucket's axes.
        Hashes over more axes are more informative, so they get a higher weight. The top scores can
        only extend the top partial scores, so all other candidates are pruned.
        """
        buckets = np.tile(np.arange(self.n_tables)[:, None], (len(unit_vectors), 1, 1))
        scores = np.zeros(buckets.shape)
        for bits, projections in self._nearness_to_axes(unit_vectors):
            axes = np.argsort(-projections, kind="stable")
            axis_scores = np.take_along_axis(projections, axes, -1) * np.sqrt(bits)
            # The i-th best partial score with the j-th best axis is outranked by i * j - 1 pairs.
            min_ranks = np.outer(
                np.arange(scores.shape[-1]) + 1, np.arange(2**bits) + 1
            )
            prefix_indexes, axis_indexes = np.nonzero(min_ranks <= n_probes)
            candidate_scores = (
                scores[..., prefix_indexes] + axis_scores[..., axis_indexes]
            )
            top_indexes = np.argsort(-candidate_scores, kind="stable")[..., :n_probes]
            scores = np.take_along_axis(candidate_scores, top_indexes, -1)
            buckets = (
                np.take_along_axis(buckets, prefix_indexes[top_indexes], -1) << bits
            )
            buckets |= np.take_along_axis(axes, axis_indexes[top_indexes], -1)
        return buckets

    def _nearness_to_axes(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each hash's bit count and rotated coordinates, by vector, table and signed axis."""
        padded = np.zeros((self.width, 1, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1], 0] = unit_vectors.T
        for bits, signs_by_round in zip(self._bits, self._signs):
            rotated = padded
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[: 2 ** (bits - 1)].T
            yield bits, np.concatenate([coordinates, -coordinates], axis=-1)
