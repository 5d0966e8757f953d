"""Encode texts as token frequency ranks, for a vocabulary of any size.

Each text is tokenized once. Texts are batched (the ``pool`` column is the batch id), and a batch's
distinct terms are hash-partitioned into one packed record per bucket (the ``parcels`` column).
These records are shuffled by bucket twice: to count the terms, then to look up their ranks. Terms
are deduplicated per batch, so there are no hot keys, and the vocabulary always stays distributed.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gurney.llm.execution import ROW_BYTES, Rows, map_sorted, settle
from gurney.llm.word_tree import WordTree
from gurney.operators.ordering import number_rows
from gurney.session import get_shuffle_partitions

# Appended after lower-casing, so it cannot collide with a real token.
END = "END"
POOL_BYTES = 2**23
# A task holds only one bucket's terms in memory at a time.
BUCKETS_PER_TASK = 4

_TERM_BUCKET_TYPE = pa.struct(
    {"bucket": pa.int64(), "terms": pa.binary(), "counts": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]


def rank_dtype(tree: WordTree) -> np.dtype:
    """Return the smallest integer dtype that holds every rank plus one extra value."""
    return np.min_scalar_type(tree.unknown + 1)


def encode(texts: DataFrame) -> tuple[DataFrame, WordTree]:
    """Replace each row's UTF-8 ``content`` with the packed ``ranks`` of its words and an end token.

    Words are split on ASCII whitespace, with A-Z lower-cased. Frequencies are counted over the rows
    that are not ``held_out``, and ties are broken by byte order.
    """
    encoded = settle(
        _encode_batches(texts).withColumn("pool", monotonically_increasing_id())
    )
    term_buckets = encoded.select(inline("parcels"), "pool")
    counts = settle(_count_training_terms(term_buckets))
    tree = WordTree(counts.groupBy("n").count().collect())
    vocabulary = number_rows(counts, [desc("n"), "term"], "rank", after=-1)
    ordered_ranks = sort_array(collect_list(struct("bucket", "ranks")))["ranks"]
    batch_ranks = (
        _lookup_ranks(term_buckets, vocabulary, tree)
        .groupBy("pool")
        .agg(ordered_ranks.alias("ranks"))
    )

    def map_codes_to_ranks(batches: Batches) -> Batches:
        for batch in batches:
            for rows, codes, ranks in zip(
                batch["rows"], batch["codes"], batch["ranks"]
            ):
                rank_by_code = np.frombuffer(b"".join(ranks.as_py()), rank_dtype(tree))
                token_ranks = rank_by_code.take(
                    np.frombuffer(codes.as_buffer(), np.int32)
                )
                records = pa.RecordBatch.from_struct_array(rows.values)
                ranks_by_text = np.split(
                    token_ranks, np.cumsum(records["n_tokens"])[:-1]
                )
                yield records.append_column(
                    "ranks",
                    pa.array([text_ranks.tobytes() for text_ranks in ranks_by_text]),
                )

    schema = encoded.select(inline("rows"), col("codes").alias("ranks")).schema
    return (
        encoded.drop("parcels")
        .join(batch_ranks, "pool")
        .mapInArrow(map_codes_to_ranks, schema),
        tree,
    )


def _encode_batches(texts: DataFrame) -> DataFrame:
    """Dictionary-encode texts into one row per batch.

    Each row holds the batch's ``rows``, its bucketed terms (``parcels``) and each token's index
    into those terms (``codes``).
    """
    n_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(texts.sparkSession)

    def encode_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes + ROW_BYTES * batch.num_rows
            if buffered_bytes >= POOL_BYTES:
                yield _encode_batch(pa.concat_batches(buffer), n_buckets)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield _encode_batch(pa.concat_batches(buffer), n_buckets)

    row_type = (
        texts.drop("content").withColumn("n_tokens", lit(0)).schema.simpleString()
    )
    buckets_type = "array<struct<bucket: long, terms: binary, counts: binary>>"
    return texts.mapInArrow(
        encode_partition,
        f"rows array<{row_type}>, codes binary, parcels {buckets_type}",
    )


def _encode_batch(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    lowercased = pc.ascii_lower(batch["content"].view(pa.string()))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, END, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    lengths = tokens.value_lengths()
    terms = encoded.dictionary.to_numpy(zero_copy_only=False)
    buckets = np.fromiter(map(crc32, terms), np.uint32) % n_buckets
    order = buckets.argsort()
    inverse_order = np.empty(len(terms), np.int32)
    inverse_order[order] = np.arange(len(terms))

    codes = inverse_order.take(encoded.indices)
    held_out = batch["held_out"].to_numpy(zero_copy_only=False)
    counts = np.int32(
        np.bincount(codes[np.repeat(~held_out, lengths)], minlength=len(terms))
    )
    term_buckets = [
        (bucket, b" ".join(terms[order[low:high]]), counts[low:high].tobytes())
        for bucket, (low, high) in enumerate(
            pairwise([0, *np.bincount(buckets).cumsum()])
        )
        if low < high
    ]
    rows = (
        batch.drop_columns("content")
        .append_column("n_tokens", lengths)
        .to_struct_array()
    )
    rows = pa.ListArray.from_arrays([0, len(rows)], rows)
    term_buckets = pa.array([term_buckets], pa.list_(_TERM_BUCKET_TYPE))
    return pa.record_batch(
        {"rows": rows, "codes": [codes.tobytes()], "parcels": term_buckets}
    )


def _count_training_terms(term_buckets: DataFrame) -> DataFrame:
    """Return each ``term`` in the training rows with its ``bucket`` and count ``n``."""

    def count_partition(rows: Rows) -> Rows:
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            totals = {}
            for _, terms, counts, _ in bucket_rows:
                for term, n in zip(
                    terms.split(), np.frombuffer(counts, np.int32).tolist()
                ):
                    totals[term] = totals.get(term, 0) + n
            yield from ((bucket, term, n) for term, n in totals.items() if n)

    return map_sorted(term_buckets, count_partition, "bucket long, term binary, n long")


def _lookup_ranks(
    term_buckets: DataFrame, vocabulary: DataFrame, tree: WordTree
) -> DataFrame:
    """Return the packed ``ranks`` of the terms in each batch and bucket.

    A bucket's vocabulary row has a null ``pool``, so it sorts before the rows that look it up.
    """

    def lookup_partition(rows: Rows) -> Rows:
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            rank_by_term = {}
            for _, vocab_terms, vocab_ranks, terms, batch_id in bucket_rows:
                if batch_id is None:
                    rank_by_term = dict(zip(vocab_terms, vocab_ranks))
                else:
                    ranks = map(rank_by_term.get, terms.split(), repeat(tree.unknown))
                    yield batch_id, bucket, np.fromiter(
                        ranks, rank_dtype(tree)
                    ).tobytes()

    entries = collect_list(struct("term", "rank")).alias("entries")
    vocab_by_bucket = vocabulary.groupBy("bucket").agg(entries)[
        "bucket", "entries.term", "entries.rank"
    ]
    combined = vocab_by_bucket.unionByName(
        term_buckets.drop("counts"), allowMissingColumns=True
    )
    return map_sorted(
        combined,
        lookup_partition,
        "pool long, bucket long, ranks binary",
        order=["pool"],
    )
