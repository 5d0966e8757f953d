"""Suffix mergesort using polynomial prefix hashes for comparisons.

Any substring's hash can be derived from two prefix hashes, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Comparisons are
vectorized with NumPy across each merge level. The result is verified against the raw bytes, and
the sort is retried with a different base after a hash collision.
"""

from collections.abc import Sequence

import numpy as np

# A prime small enough that the difference of two products of residues fits in 64 bits.
MODULUS = 2**31 - 1


def sort_suffixes(
    suffixes: Sequence[bytes], group_sizes: Sequence[int], modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of consecutive suffixes, and return the suffix array and its LCP array.

    The suffix array holds indices into ``suffixes``, and the sort is stable. The LCP array holds
    each entry's common prefix length with the previous entry, or -1 at the start of a group.
    """
    ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    firsts = ends - np.repeat(group_sizes, group_sizes)
    non_first = np.flatnonzero(np.arange(len(suffixes)) > firsts)
    rng = np.random.default_rng(0)
    while True:
        hashed = _HashedSuffixes(suffixes, int(rng.integers(2, modulus)), modulus)
        order = _mergesort(hashed, firsts, ends)
        lcp = np.full(len(suffixes), -1)
        lcp[non_first] = hashed.common_extension(order[non_first - 1], order[non_first])
        adjacent_pairs = zip(
            order[non_first - 1].tolist(),
            order[non_first].tolist(),
            lcp[non_first].tolist(),
        )
        if all(_verify_order_and_lcp(suffixes, *pair) for pair in adjacent_pairs):
            return order, lcp


class _HashedSuffixes:
    """Concatenated suffixes, with a polynomial hash for every prefix of the concatenation."""

    def __init__(self, suffixes: Sequence[bytes], base: int, modulus: int) -> None:
        self.modulus = modulus
        self.lengths = np.fromiter(map(len, suffixes), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join([*suffixes, b"\0"]), np.uint8).astype(
            np.int16
        )
        self.powers = np.ones(1, np.int64)
        while (remaining := len(self.data) - len(self.powers)) > 0:
            next_powers = (
                self.powers[:remaining] * pow(base, len(self.powers), modulus) % modulus
            )
            self.powers = np.append(self.powers, next_powers)
        self.prefixes = np.append(
            0, np.cumsum(self.data * self.powers % modulus) % modulus
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefixes with matching hashes for each pair."""
        i, j = self.starts[left], self.starts[right]
        low = np.zeros_like(i)
        high = np.minimum(self.lengths[left], self.lengths[right])
        while (low < high).any():
            middle = (low + high + 1) // 2
            # Each hash includes a factor of base**start, so cross-multiply to compare them.
            left_hash = (self.prefixes[i + middle] - self.prefixes[i]) * self.powers[j]
            right_hash = (self.prefixes[j + middle] - self.prefixes[j]) * self.powers[i]
            is_match = (left_hash - right_hash) % self.modulus == 0
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        left_byte = self._byte_after(left, lcp)
        right_byte = self._byte_after(right, lcp)
        return np.where(left_byte == right_byte, left < right, left_byte < right_byte)

    def _byte_after(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.where(
            length < self.lengths[suffix], self.data[self.starts[suffix] + length], -1
        )


def _mergesort(
    hashed: _HashedSuffixes, firsts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Mergesort each group bottom-up, binary searching for each entry's rank in the sibling run."""
    positions = np.arange(len(firsts))
    order, width = positions.copy(), 1
    while width < (ends - firsts).max():
        run = (positions - firsts) // width
        sibling_start = firsts + (run ^ 1) * width
        to_merge = positions[sibling_start < ends]
        low = sibling_start[to_merge]
        high = np.minimum(sibling_start + width, ends)[to_merge]
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_smaller = hashed.precedes(order[middle], order[to_merge[active]])
            low[active[is_smaller]] = middle[is_smaller] + 1
            high[active[~is_smaller]] = middle[~is_smaller]
        order[
            to_merge - (run[to_merge] & 1) * width + low - sibling_start[to_merge]
        ] = order[to_merge]
        width *= 2
    return order


def _verify_order_and_lcp(
    suffixes: Sequence[bytes], left: int, right: int, lcp: int
) -> bool:
    """Check against the raw bytes that ``right`` sorts after ``left`` and ``lcp`` is correct."""
    first, second = suffixes[left], suffixes[right]
    if first == second:
        return left < right and lcp == len(first)
    return first[:lcp] == second[:lcp] and first[lcp:][:1] < second[lcp:][:1]
