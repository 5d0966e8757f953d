"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the shorter
substring in it with the smallest rolling hash. Equal windows have the same anchor at the same
offset, so only suffixes that start at anchors need sorting, and the anchor hash is the partition
key. Consecutive windows that share an anchor form a *segment*.

1. Count anchors by hash. If an anchor occurs once, its windows are unique and their bytes are
   never shuffled.
2. Deduplicate and count the remaining segments, so a passage with a million copies is sorted as
   one row.
3. Sort each anchor's segments twice with ``suffix_sort``: forward and backward from the anchor.
   Two windows are equal if they share a longest common prefix (LCP) interval in both orders.
4. Reprocess skewed anchors, which have too many distinct segments for one task, with longer
   anchors. In the worst case the anchor is the whole window and its segments collapse to one row.

These steps collect the *unique* windows. Each has exactly one location, so a frequent passage is
never used as a join key.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    struct,
    when,
)

from gurney.llm.columns import KEY_TYPE, document_key, utf8_text
from gurney.llm.execution import Rows, map_groups, map_rows, settle
from gurney.llm.suffix_sort import sort_suffixes
from gurney.operators.joins import join_lookup

# Batch sizes that bound each task's array sizes, regardless of text length.
WINDOW_BATCH_SIZE = 2**15
SEGMENT_BATCH_SIZE = 2_000

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 24
_SEGMENT_SCHEMA = (
    f"anchor long, content binary, offset int, key {KEY_TYPE}, start int, copies long"
)

Range = tuple[int, int]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group: int = 1_000,
    audit_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are read as UTF-8 bytes. All occurrences are removed, including the first and those within
    a single text. Matches never cross document boundaries. ``max_group`` limits the number of
    segments sorted as one group and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as end-exclusive byte offsets,
    and the ``kept`` bytes; a span may end inside a multibyte character. ``n_repeated`` counts the
    bytes covered by duplicate substrings of ``audit_bytes`` bytes (default: ``min_bytes``), and
    ``repeat_words`` is the maximum word count of a contiguous run of them. A smaller
    ``audit_bytes`` requires a second search and reveals duplication that is not removed. Null,
    empty and short texts have nothing removed. Duplicate rows count as repeats of each other,
    regardless of their ids.
    """
    windows = min_bytes, min_bytes if audit_bytes is None else audit_bytes
    if min(windows) < 1:
        raise ValueError("A repeat must be at least one byte long.")
    texts = docs.select(document_key(docs).alias("key"), utf8_text().alias("content"))
    unique_dfs = [
        _find_unique_windows(texts, window, max_group).withColumn("window", lit(window))
        for window in sorted(set(windows))
    ]
    ranges = [
        collect_list(when(col("window") == size, col("ranges"))) for size in windows
    ]
    grouped = reduce(DataFrame.union, unique_dfs).groupBy("key")
    ranges_by_text = grouped.agg(array(*map(flatten, ranges)).alias("ranges"))
    spans_ddl = "spans array<struct<start: long, end: long>>"
    return map_rows(
        texts.join(ranges_by_text, "key", "left").select(
            "key.doc_id", "content", "ranges"
        ),
        partial(_remove_repeated_ranges, windows),
        f"doc_id long, n_bytes long, {spans_ddl}, kept binary, n_repeated long, repeat_words long",
    )


def _find_unique_windows(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return rows of ``key`` and start-offset ``ranges`` that together cover all unique windows."""
    chunks = texts.where(length("content") >= window).select(
        "key", lit(0).alias("start"), lit(1).cast("long").alias("copies"), "content"
    )
    results, choices = [], max(2 * window // 3, 1)
    while True:
        unique_ranges = settle(_find_unique_anchor_ranges(chunks, window, choices))
        segments = settle(
            _find_shared_anchor_segments(chunks, unique_ranges, window, choices)
        )
        group_sizes = segments.groupBy("anchor").count()
        skewed_anchors = settle(group_sizes.where(col("count") > max_group))
        results.append(unique_ranges.select("key", "ranges"))
        if choices == 1 or skewed_anchors.isEmpty():
            return reduce(
                DataFrame.union, results, _find_unique_by_suffix_sort(segments, window)
            )
        flagged = join_lookup(segments, skewed_anchors, "anchor", "left")
        is_skewed = col("count").isNotNull()
        results.append(
            _find_unique_by_suffix_sort(flagged.where(~is_skewed).drop("count"), window)
        )
        chunks = flagged.where(is_skewed).select(chunks.columns)
        choices = max(choices // 16, 1)


def _sum_copies(rows: DataFrame, group_cols: list[str], *extra_cols: str) -> DataFrame:
    """Sum ``copies`` per group. The location columns are only meaningful when the sum is 1."""
    key = struct(
        *(F.min(f"key.{field}").alias(field) for field in ("doc_id", "text_hash"))
    )
    location = [F.min(name).alias(name) for name in ("start", *extra_cols)]
    return rows.groupBy(group_cols).agg(
        key.alias("key"), *location, F.sum("copies").alias("copies")
    )


def _find_unique_anchor_ranges(
    chunks: DataFrame, window: int, choices: int
) -> DataFrame:
    """For each text chunk, return the ``ranges`` of windows whose anchor occurs only once."""

    def extract_anchors(rows: Rows) -> Rows:
        selector = _AnchorSelector(window, choices)
        for key, start, copies, content in rows:
            for hashes, _, lows, highs in selector.segments(
                content, 0, len(content) - window + 1
            ):
                yield key, start, copies, hashes, lows + start, highs + start

    arrays_ddl = "anchor array<long>, low array<long>, high array<long>"
    batches = map_rows(
        chunks, extract_anchors, f"key {KEY_TYPE}, start int, copies long, {arrays_ddl}"
    )
    chunk_cols = ["key", "start", "copies"]
    anchors = batches.select(*chunk_cols, inline(arrays_zip("anchor", "low", "high")))
    unique_anchors = _sum_copies(anchors, ["anchor"], "low", "high").where(
        col("copies") == 1
    )
    return unique_anchors.groupBy(chunk_cols).agg(
        collect_list(array("low", "high")).alias("ranges")
    )


def _find_shared_anchor_segments(
    chunks: DataFrame, unique_ranges: DataFrame, window: int, choices: int
) -> DataFrame:
    """Return the distinct segments whose anchor occurs more than once, with their content."""

    def extract_segments(rows: Rows) -> Rows:
        selector = _AnchorSelector(window, choices)
        for key, start, copies, content, ranges in rows:
            for first, stop in _complement_ranges(
                ranges, start, start + len(content) - window + 1
            ):
                for batch in selector.segments(content, first - start, stop - start):
                    for anchor, position, low, high in zip(
                        *(column.tolist() for column in batch)
                    ):
                        segment = content[low : high + window - 1]
                        yield anchor, segment, position - low, key, start + low, copies

    segments = map_rows(
        chunks.join(unique_ranges, ["key", "start", "copies"], "left"),
        extract_segments,
        _SEGMENT_SCHEMA,
    )
    return _sum_copies(segments, ["anchor", "content", "offset"])


def _find_unique_by_suffix_sort(segments: DataFrame, window: int) -> DataFrame:
    def process_groups(groups: Iterator[list[tuple]]) -> Rows:
        batch, group_sizes = [], []
        for group in groups:
            batch += group
            group_sizes.append(len(group))
            if len(batch) >= SEGMENT_BATCH_SIZE:
                yield from _find_unmatched_windows(batch, group_sizes, window)
                batch, group_sizes = [], []
        if batch:
            yield from _find_unmatched_windows(batch, group_sizes, window)

    return settle(
        map_groups(
            segments, process_groups, f"key {KEY_TYPE}, ranges array<array<long>>"
        )
    )


def _find_unmatched_windows(
    segments: list[tuple], group_sizes: list[int], window: int
) -> Rows:
    """Yield the ranges of windows whose pair of forward and backward LCP intervals is unique."""
    _, contents, offsets, keys, starts, copies = zip(*segments)
    suffixes = [content[offset:] for content, offset in zip(contents, offsets)]
    reversed_prefixes = [
        content[:offset][::-1] for content, offset in zip(contents, offsets)
    ]
    # The matrices have a row per segment, and a column per distance from window start to anchor.
    prefix_lens = np.arange(max(offsets), -1, -1)
    suffix_lens = window - prefix_lens
    is_valid = (prefix_lens <= np.c_[list(offsets)]) & (
        suffix_lens <= np.c_[list(map(len, suffixes))]
    )
    intervals = _lcp_interval_ids(suffixes, group_sizes, suffix_lens) * len(segments)
    intervals += _lcp_interval_ids(reversed_prefixes, group_sizes, prefix_lens)
    _, class_ids = np.unique(
        (intervals * len(prefix_lens) + prefix_lens)[is_valid], return_inverse=True
    )
    occurrences = np.bincount(class_ids, np.repeat(copies, is_valid.sum(axis=1)))
    is_unique = np.zeros(is_valid.shape, np.int8)
    is_unique[is_valid] = occurrences[class_ids] == 1
    rows, edges = np.nonzero(np.diff(is_unique, axis=1, prepend=0, append=0))
    for row, (low, high) in zip(
        rows[::2].tolist(), (edges.reshape(-1, 2) - prefix_lens[0]).tolist()
    ):
        anchor_position = starts[row] + offsets[row]
        yield keys[row], [[anchor_position + low, anchor_position + high]]


def _lcp_interval_ids(
    suffixes: list[bytes], group_sizes: list[int], lengths: np.ndarray
) -> np.ndarray:
    """Return an id per suffix and length, shared by suffixes with the same prefix of that length."""
    order, lcp = sort_suffixes(suffixes, group_sizes)
    return (np.cumsum(lcp[:, None] < lengths, axis=0) - 1)[np.argsort(order)]


def _remove_repeated_ranges(windows: tuple[int, int], rows: Rows) -> Rows:
    for doc_id, content, unique in rows:
        size = len(content)
        kept_ranges, audit_kept_ranges = map(
            partial(_uncovered_ranges, size), windows, unique or ([], [])
        )
        kept_bytes = b"".join(content[low:high] for low, high in kept_ranges)
        repeats = [
            content[low:high]
            for low, high in _complement_ranges(audit_kept_ranges, 0, size)
        ]
        max_words = max((len(repeat.split()) for repeat in repeats), default=0)
        yield doc_id, size, _complement_ranges(kept_ranges, 0, size), kept_bytes, sum(
            map(len, repeats)
        ), max_words


def _uncovered_ranges(size: int, window: int, unique: list[Range]) -> list[Range]:
    """Return the byte ranges outside all repeated windows, given the ``unique`` window starts."""
    repeated = _complement_ranges(unique, 0, size - window + 1)
    return _complement_ranges(
        [(low, high + window - 1) for low, high in repeated], 0, size
    )


def _complement_ranges(
    ranges: Iterable[Range] | None, start: int, stop: int
) -> list[Range]:
    """Return the maximal ranges in ``[start, stop)`` that do not overlap any of ``ranges``."""
    gaps = []
    for low, high in [*sorted(ranges or ()), (stop, stop)]:
        if low > start:
            gaps.append((start, low))
        start = max(start, high)
    return gaps


class _AnchorSelector:
    """Selects each window's anchor: the minimum by hash of ``choices`` equal-length substrings."""

    def __init__(self, window: int, choices: int) -> None:
        self.window, self.choices = window, choices
        max_length = WINDOW_BATCH_SIZE + window
        self.powers = (
            np.cumprod(np.full(max_length, _ROLLING_HASH_BASE, np.uint64))
            * _ROLLING_HASH_BASE
        )
        self.inverses = np.cumprod(
            np.full(max_length, pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
        )
        self.positions = np.arange(max_length)

    def segments(
        self, content: bytes, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of segments for the windows that start in ``[start, stop)``.

        Each batch holds the anchor hashes, the anchor positions, and the inclusive lower and
        exclusive upper bounds of each segment's window starts.
        """
        for offset in range(start, stop, WINDOW_BATCH_SIZE):
            n_windows = min(WINDOW_BATCH_SIZE, stop - offset)
            data = np.frombuffer(content, np.uint8, n_windows + self.window - 1, offset)
            hashes = self._rolling_hashes(data)
            min_positions = self._leftmost_least(hashes)
            changes = np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1
            edges = np.concatenate(([0], changes, [n_windows]))
            anchors = min_positions[edges[:-1]]
            yield hashes[anchors], anchors + offset, edges[:-1] + offset, edges[
                1:
            ] + offset

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        anchor_length = self.window - self.choices + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        shifted = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        return (shifted * self.inverses[: len(shifted)]).view(np.int64)

    def _leftmost_least(self, hashes: np.ndarray) -> np.ndarray:
        mask = 2**_POSITION_BITS - 1
        minima = hashes & ~mask | self.positions[: len(hashes)]
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return minima & mask
