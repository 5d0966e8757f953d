"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a run of anything but ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a run of letters and digits, so it excludes punctuation.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def utf8_text() -> Column:
    return text_or_empty().cast("binary")


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def document_key(docs: DataFrame) -> Column:
    """Build the join key that links an operator's results back to their documents.

    The text hash distinguishes documents with duplicate or null ids. Struct equality is null-safe
    on fields, so keys with a null id still match.
    """
    doc_id = docs["doc_id"].cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64(docs["text"]).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every element, which makes
    array operations quadratic in the text length. A lambda's own argument is only looked up.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (e.g. running sum or max) by recursive doubling in O(n log n)."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)
