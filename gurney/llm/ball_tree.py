"""Exact maximum inner-product search over sparse integer vectors, using a ball tree.

The bound comes from Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (KDD 2012): for
any vector within radius r of a centroid c, the inner product with q is at most q·c + r |q|.
With thousands of terms, most of that radius comes from terms that are not in the query. Each node
therefore also stores a radius per *slice* of a few terms, and the same bound is summed over the
query's slices.

Bounds are floating-point values that are always rounded up. Leaf scores use integer arithmetic.
"""

import heapq
from typing import NamedTuple

import numpy as np

# Summing n doubles has an error of at most n * 2**-53 of their magnitudes. This covers 2**28 terms.
ROUNDING_TOLERANCE = 2.0**-24
# Minimum fraction of a node's vectors assigned to each child, which bounds the tree depth.
MIN_SPLIT_FRACTION = 1 / 16
SLICE_TERMS = 4


class SparseRows(NamedTuple):
    """Concatenated non-negative sparse vectors. Each is non-empty, with terms sorted ascending."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.terms[entry_mask], self.values[entry_mask]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, np.cumsum(self.sizes) - self.sizes)


class TopK:
    """Track the ``k`` highest scores and their ids, breaking ties by the smaller id.

    A vector is admitted only if it outranks ``bar``, a ``(score, id)`` threshold. Once there are
    ``k`` results, the k-th becomes the threshold. Until then, the default threshold admits any
    positive score.
    """

    def __init__(self, k: int, bar: tuple[int, int] | None = None) -> None:
        self.k = k
        self._bar_score, self._bar_id = bar or (0, np.iinfo(np.int64).min)
        self.scores = self.ids = np.empty(0, np.int64)

    def admits(self, score: int, vector_id: int) -> bool:
        return (score, self._bar_id) > (self._bar_score, vector_id)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        is_candidate = scores + (ids < self._bar_id) > self._bar_score
        if is_candidate.any():
            scores = np.append(self.scores, scores[is_candidate])
            ids = np.append(self.ids, ids[is_candidate])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self._bar_score, self._bar_id = int(self.scores[-1]), int(self.ids[-1])


class BallTree:
    """Binary tree of vectors and their ``ids``, split until no leaf exceeds ``leaf_size``."""

    def __init__(self, vectors: SparseRows, ids: np.ndarray, leaf_size: int) -> None:
        self.leaves: dict[int, tuple[np.ndarray, _InvertedIndex]] = {}
        self._children: dict[int, range] = {}
        self._least_ids = []
        centroids = []
        radii = []
        slice_radii = []
        n_terms = vectors.terms.max() + 1
        queue = [(vectors, ids)]
        while queue:
            (rows, node_ids), node = queue.pop(0), len(radii)
            ball = _BoundingBall(rows, n_terms)
            centroids.append(_to_sparse(ball.centroid))
            slice_radii.append(_to_sparse(ball.slice_radii()))
            radii.append(ball.radius)
            self._least_ids.append(int(node_ids.min()))
            if len(node_ids) <= leaf_size:
                self.leaves[node] = node_ids, _InvertedIndex(rows)
            else:
                first_child, left_mask = node + len(queue) + 1, ball.one_side(node_ids)
                self._children[node] = range(first_child, first_child + 2)
                queue += [
                    (rows.where(mask), node_ids[mask])
                    for mask in (left_mask, ~left_mask)
                ]
        self._centroids, self._slice_radii = (
            _InvertedIndex(SparseRows(*map(np.concatenate, zip(*node_vectors))))
            for node_vectors in (centroids, slice_radii)
        )
        self._radii = np.array(radii)

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with this tree's vectors and return the number of leaves scored.

        Uses best-first search, stopping once the highest remaining bound cannot enter ``top_k``.
        """
        slices, slice_indexes = np.unique(terms // SLICE_TERMS, return_inverse=True)
        slice_margins = self._slice_radii.products(
            slices, np.sqrt(np.bincount(slice_indexes, weights**2.0))
        )
        margins = np.minimum(self._radii * np.linalg.norm(weights), slice_margins)
        bounds = np.floor(
            (self._centroids.products(terms, weights) + margins)
            * (1 + ROUNDING_TOLERANCE)
        ).tolist()
        queue = [(-int(bounds[0]), self._least_ids[0], 0)]
        n_scored = 0
        while queue and top_k.admits(-queue[0][0], queue[0][1]):
            *_, node = heapq.heappop(queue)
            if node in self.leaves:
                ids, leaf_index = self.leaves[node]
                top_k.offer(leaf_index.products(terms, weights), ids)
                n_scored += 1
            for child in self._children.get(node, ()):
                heapq.heappush(
                    queue, (-int(bounds[child]), self._least_ids[child], child)
                )
        return n_scored


def _to_sparse(dense: np.ndarray) -> SparseRows:
    (terms,) = dense.nonzero()
    return SparseRows(np.array([len(terms)]), terms, dense[terms])


class _BoundingBall:
    """The centroid of a set of vectors, and a radius guaranteed to enclose them all."""

    def __init__(self, rows: SparseRows, n_terms: int) -> None:
        self._rows = rows._replace(values=rows.values.astype(float))
        self._squares = rows.row_sums(self._rows.values**2)
        self.centroid = np.bincount(rows.terms, self._rows.values, n_terms) / len(
            rows.sizes
        )
        squared_norm_sums = self._squares + self.centroid @ self.centroid
        self._distances = squared_norm_sums * (
            1 + ROUNDING_TOLERANCE
        ) - 2 * self._products(self.centroid)
        self.radius = np.sqrt(self._distances.max())

    def slice_radii(self) -> np.ndarray:
        """Return each slice's bounding radius. A vector with no terms in it lies at its origin."""
        sizes, terms, values = self._rows
        slices = terms // SLICE_TERMS
        is_start = np.diff(slices, prepend=-1) != 0
        is_start[np.cumsum(sizes)[:-1]] = True
        excess = values * (
            values * (1 + ROUNDING_TOLERANCE) - 2 * self.centroid.take(terms)
        )
        centroid_sq_norms = np.bincount(
            np.arange(len(self.centroid)) // SLICE_TERMS, self.centroid**2
        )
        max_excess = np.zeros_like(centroid_sq_norms)
        np.maximum.at(
            max_excess,
            slices[is_start],
            np.add.reduceat(excess, np.flatnonzero(is_start)),
        )
        return np.sqrt(centroid_sq_norms * (1 + ROUNDING_TOLERANCE) + max_excess)

    def one_side(self, ids: np.ndarray) -> np.ndarray:
        """Split the vectors in two and return the mask of the left side.

        Vectors are projected onto the line between two distant pivots, then split at the point
        that maximizes between-group variance, subject to ``MIN_SPLIT_FRACTION``.
        """
        first_pivot = self._vector(self._distances.argmax())
        first_products = self._products(first_pivot)
        second_pivot = self._vector((self._squares - 2 * first_products).argmax())
        projections = self._products(second_pivot) - first_products
        order = np.lexsort((ids, projections))
        n_left = np.arange(1, len(ids))
        min_sizes = np.minimum(n_left, n_left[::-1])
        split_scores = np.cumsum(projections[order] - projections.mean())[:-1] ** 2 / (
            n_left * n_left[::-1]
        )
        split_index = np.lexsort(
            (min_sizes, split_scores, min_sizes >= MIN_SPLIT_FRACTION * len(ids))
        )[-1]
        return order.argsort() <= split_index

    def _products(self, dense: np.ndarray) -> np.ndarray:
        return self._rows.row_sums(self._rows.values * dense.take(self._rows.terms))

    def _vector(self, row: int) -> np.ndarray:
        sizes, terms, values = self._rows
        row_slice = slice(sizes[:row].sum(), sizes[: row + 1].sum())
        return np.bincount(terms[row_slice], values[row_slice], len(self.centroid))


class _InvertedIndex:
    """Sparse vector entries sorted by term, so inner products read only the query's terms."""

    def __init__(self, rows: SparseRows) -> None:
        order = rows.terms.argsort()
        self._n_rows = len(rows.sizes)
        self._owners = np.repeat(np.arange(self._n_rows, dtype=np.int32), rows.sizes)[
            order
        ]
        self._terms = rows.terms[order]
        self._values = rows.values[order]

    def products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        stops = self._terms.searchsorted(terms, "right")
        counts = stops - self._terms.searchsorted(terms)
        entries = (stops - counts.cumsum()).repeat(counts)
        entries += np.arange(len(entries))
        products = np.zeros(self._n_rows, self._values.dtype)
        np.add.at(
            products,
            self._owners[entries],
            self._values[entries] * weights.repeat(counts),
        )
        return products
