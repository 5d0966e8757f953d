"""Build a corpus vocabulary and join documents to it without key skew.

A few frequent terms make up most of any text, so they are broadcast and joined map-side. Only the
rare terms are shuffled, and none of them is frequent enough to become a hot key.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from gurney.llm.execution import Rows, map_rows, settle

# Number of distinct terms a task accumulates before flushing its partial counts.
TERM_BATCH_SIZE = 400_000
# Per-task memory budget for the broadcast terms, and the overhead per entry excluding its text.
BROADCAST_BYTES = 48 * 2**20
ENTRY_BYTES = 120

# Lower-cases A-Z and maps non-alphanumeric ASCII characters to spaces.
_ALPHANUMERIC_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


def alphanumeric_terms(content: bytes) -> list[bytes]:
    """Split into runs of ASCII alphanumeric and non-ASCII bytes, with A-Z lower-cased."""
    return content.translate(_ALPHANUMERIC_TABLE).split()


def count_terms(texts: DataFrame, tokenize: Callable[..., Iterable]) -> DataFrame:
    """Return each distinct ``term`` and its count ``n`` from a single-column DataFrame of texts."""

    def count_partition(rows: Rows) -> Rows:
        counts = Counter()
        for (text,) in rows:
            counts.update(tokenize(text))
            if len(counts) >= TERM_BATCH_SIZE:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    ((_, text_type),) = texts.dtypes
    partial_counts = map_rows(texts, count_partition, f"term {text_type}, n long")
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def collect_frequent_terms(
    vocabulary: DataFrame, value_col: str, max_bytes: int
) -> dict:
    """Collect the most frequent terms that fit in ``max_bytes``, mapped to their ``value_col``.

    The cutoff comes from a log-scale histogram of the counts with four bins per doubling, so
    equally frequent terms are either all included or all excluded.
    """
    frequency_bin = floor(4 * log2("n"))
    bin_sizes = vocabulary.groupBy(frequency_bin).agg(
        F.sum(octet_length("term") + ENTRY_BYTES)
    )
    cutoff_bin, remaining_bytes = -1, max_bytes
    for bin_index, size in sorted(bin_sizes.collect(), reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            cutoff_bin = bin_index
            break
    frequent_terms = (
        vocabulary.where(frequency_bin > cutoff_bin).select("term", value_col).toArrow()
    )
    return dict(zip(*(column.to_pylist() for column in frequent_terms.columns)))


def add_rare_terms(
    docs: DataFrame, vocabulary: DataFrame, increments: Mapping[str, Column]
) -> DataFrame:
    """Add the contributions of non-broadcast terms to per-document partial sums.

    ``docs`` lists these terms in ``rare``, an array of ``(term, times)``. ``increments`` maps a
    column of ``docs`` to an expression that is added to it once per occurrence. The expressions
    use the vocabulary's columns, which are null for out-of-vocabulary terms.
    """
    indexed = settle(docs.withColumn("row", monotonically_increasing_id()))
    rare_terms = indexed.select("row", inline("rare")).join(vocabulary, "term", "left")
    sums = [
        F.sum(col("times") * increment).alias(name)
        for name, increment in increments.items()
    ]
    rare_sums = rare_terms.groupBy("row").agg(struct(*sums).alias("rest"))
    totals = {name: col(name) + coalesce(f"rest.{name}", lit(0)) for name in increments}
    return (
        indexed.join(rare_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "rare", "rest")
    )
