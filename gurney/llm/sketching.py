"""Word shingling, fast similarity sketching and exact comparison of small document sets.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). As with
MinHash, two sets match in a coordinate with probability equal to their Jaccard similarity, and the
number of matches obeys Chernoff bounds. Computing t coordinates for n elements takes only
O(n + t log t) hashes instead of n * t.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
from xxhash import xxh3_64_intdigest

SKETCH_SIZE = 256
# Maximum probability that two sets exactly at the similarity threshold share no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = np.uint64(48)
_EMPTY_BIN = np.iinfo(np.uint64).max


def split_words(content: bytes, width: int) -> list[bytes]:
    """Split into words with A-Z lower-cased, padding non-empty texts to at least one shingle."""
    words = content.lower().split()
    return words + [b""] * (width - len(words)) if words else words


def shingle_hashes(content: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    hashes = np.fromiter(map(xxh3_64_intdigest, split_words(content, width)), np.uint64)
    shingles = hashes
    for offset in range(1, width):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + hashes[offset:]
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def compute_sketch(elements: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of 64-bit hashes.

    In each of the first ``size`` rounds, every element is hashed to a bin and a value. A bin keeps
    the minimum value from its earliest round, so the loop can exit once all bins are filled. Round
    ``size + i`` assigns all elements to bin i, which guarantees that no bin stays empty.
    """
    bins = np.full(size, _EMPTY_BIN)
    rounds_per_batch = -(-8 * size // len(elements))
    for start in range(0, size, rounds_per_batch):
        rounds = np.arange(start, min(start + rounds_per_batch, size), dtype=np.uint64)
        bin_indices, values = _hash_to_bins(elements, rounds, size)
        np.minimum.at(bins, bin_indices.ravel(), values.ravel())
        if bins.max() != _EMPTY_BIN:
            return bins
    empty_bins = np.flatnonzero(bins == _EMPTY_BIN)
    _, values = _hash_to_bins(elements, (empty_bins + size).astype(np.uint64), size)
    bins[empty_bins] = values.min(axis=1)
    return bins


def rows_per_band(threshold: float) -> int:
    """Return the longest band (fewest candidates) that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
    lengths = range(1, SKETCH_SIZE + 1)
    valid = [
        rows
        for rows in lengths
        if (1 - threshold**rows) ** (SKETCH_SIZE // rows) <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid, default=1)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """Hash each band to a signed 64-bit key. Values depend on their bin, so keys differ by band."""
    bands = sketch[: len(sketch) // rows * rows].reshape(-1, rows)
    return _splitmix64_finalize(bands).sum(axis=1).view(np.int64)


def connect_by_prefix_filter(
    groups: Sequence[int],
    sizes: Sequence[int],
    prefixes: Sequence[Sequence[int]],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Connect potentially similar documents from different groups using prefix filtering.

    A prefix holds a set's first shingles in a global order and omits less than a ``threshold``
    fraction of the set, as in Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (WWW 2008). Beyond their prefix overlap, two sets can only share shingles that follow
    the prefix that ends first. Yields the index of each connected document with the lowest index
    in its component.
    """
    groups, sizes, roots = np.array(groups), np.array(sizes), np.arange(len(groups))
    suffix_sizes = (sizes * threshold.numerator - 1) // threshold.denominator
    shingles = np.concatenate(prefixes)
    lengths = list(map(len, prefixes))
    order = shingles.argsort(kind="stable")
    postings = np.repeat(roots, lengths)[order]
    posting_ranges = zip(
        order.argsort() + 1, shingles[order].searchsorted(shingles, "right")
    )
    for doc, length in enumerate(lengths):
        matches = np.concatenate(
            [postings[low:high] for low, high in islice(posting_ranges, length)]
        )
        candidates, prefix_overlap = np.unique(matches, return_counts=True)
        max_overlap = prefix_overlap + np.maximum(
            suffix_sizes[candidates], suffix_sizes[doc]
        )
        max_overlap = np.minimum(max_overlap, np.minimum(sizes[candidates], sizes[doc]))
        union = sizes[candidates] + sizes[doc] - max_overlap
        passes_filter = (
            max_overlap * threshold.denominator >= union * threshold.numerator
        )
        _union_groups(
            roots, doc, candidates[passes_filter & (groups[candidates] != groups[doc])]
        )
    return ((doc, roots[doc]) for doc in np.flatnonzero(np.bincount(roots)[roots] > 1))


def merge_similar_groups(
    groups: Sequence[int],
    bands: Sequence[Sequence[int]],
    contents: Sequence[bytes],
    width: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Merge groups whose documents share a band and meet the exact Jaccard similarity threshold.

    Yields each merged group with the group of the first document in its component. Documents that
    are already connected are not compared, so n near-duplicates take n comparisons.
    """
    sizes, bitsets = _build_shingle_bitsets(contents, width)
    keys = np.array(bands)
    _, first_indices, inverse = np.unique(
        groups, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    for doc in range(len(roots) - 1):
        candidates = doc + 1 + np.flatnonzero(roots[doc + 1 :] != roots[doc])
        candidates = candidates[(keys[candidates] == keys[doc]).any(axis=1)]
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[doc]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[doc] - overlap
        _union_groups(
            roots,
            doc,
            candidates[overlap * threshold.denominator >= union * threshold.numerator],
        )
    return ((groups[i], groups[roots[i]]) for i in first_indices if roots[i] != i)


def _union_groups(roots: np.ndarray, doc: int, matches: np.ndarray) -> None:
    if matches.size:
        merged_roots = np.append(roots[matches], roots[doc])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()


def _build_shingle_bitsets(
    contents: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of those it shares with other texts.

    Shingle ids are derived from the words rather than from hashes, so the sets are exact.
    """
    word_ids: dict[bytes, int] = {}
    texts = [
        np.array(
            [
                word_ids.setdefault(word, len(word_ids))
                for word in split_words(content, width)
            ]
        )
        for content in contents
    ]
    shingles = words = np.concatenate(texts)
    for offset in range(1, width):
        _, shingles = np.unique(
            shingles[:-1] * len(word_ids) + words[offset:], return_inverse=True
        )
    doc_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    is_within_doc = doc_indices[: len(shingles)] == doc_indices[width - 1 :]
    pairs = np.unique((shingles * len(texts) + doc_indices[width - 1 :])[is_within_doc])
    shingles, doc_indices = np.divmod(pairs, len(texts))
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    columns, bits = np.divmod((np.cumsum(is_shared) - 1)[shingles[shared_mask]], 64)
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (doc_indices[shared_mask], columns),
        np.uint64(1) << bits.astype(np.uint64),
    )
    return np.bincount(doc_indices), bitsets


def _hash_to_bins(
    elements: np.ndarray, rounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's bin and value per round. Later rounds always give larger values."""
    hashes = _splitmix64_finalize(elements + rounds[:, None] * _HASH_MULTIPLIER)
    bin_indices = (hashes >> _VALUE_BITS) * np.uint64(size) >> (
        np.uint64(64) - _VALUE_BITS
    )
    fractions = hashes & ((np.uint64(1) << _VALUE_BITS) - np.uint64(1))
    return bin_indices.view(np.int64), rounds[:, None] << _VALUE_BITS | fractions


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
