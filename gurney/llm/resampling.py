"""Importance resampling of a corpus to match a target distribution.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
corpus and the target are each modelled as a bag of hashed n-grams. A document's weight is its
log-likelihood ratio between the target and corpus models. Adding Gumbel noise to the weights and
taking the top k samples without replacement, in proportion to the likelihood ratio.

Each text is scanned once, by ``prefix_crc``. Its feature buckets are materialized and reused for
both the counts and the weights. Logarithms are stored as integer thousandths, so sums are exact. A
score histogram gives the sample's cutoff, so only documents at or above it need to be sorted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    sha2,
    signum,
    struct,
    substring,
    when,
)

from gurney.llm.columns import KEY_TYPE, document_key, utf8_text
from gurney.llm.execution import (
    Rows,
    distributed_bincount,
    map_rows,
    batch_by_size,
    settle,
)
from gurney.llm.prefix_crc import PrefixCrcs, CrcShifter
from gurney.llm.vocabulary import alphanumeric_terms
from gurney.operators.ordering import number_rows

# Bounds task memory: every task holds an 8-byte count or log ratio per bucket.
MAX_BUCKETS = 2**22
POOL_BYTES = 2**20
BANDS_PER_DOUBLING = 64
_PER_UNIT = 1000


class ResamplingConfig(NamedTuple):
    """Feature hashing and sampling options.

    Features are n-grams of 1 to ``max_words`` words, hashed by CRC-32 into ``n_buckets``. The
    sample size is ``percent`` of the documents with at least ``min_words`` words, rounded down.
    """

    max_words: int = 2
    n_buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 0

    @property
    def bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1)


def weight_and_sample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Compute each document's importance weight against ``target``'s ``text`` and draw a sample.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lower-cased. Returns
    ``key``, ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and
    the 1-based ``rank`` within the sample, which is null for documents that are not sampled.

    A null or blank text has no features and a weight of 0. An empty target is uniform over the
    buckets. The noise depends only on the seed and the id, with a null id treated as an empty
    string. Ties are broken by ascending id, nulls last. Duplicate rows are each counted and can
    each be sampled.
    """
    if config.max_words < 1 or not 1 <= config.n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"Features need at least one word, and 1 to {MAX_BUCKETS} buckets."
        )
    if not 0 <= config.percent <= 100:
        raise ValueError("The draw must be 0 to 100 percent of the documents.")
    features = settle(_hash_features(docs, config))
    target_features = _hash_features(
        target.select(lit(0).alias("doc_id"), "text"), config
    )
    weighted = _compute_importance_weights(
        features, _compute_log_ratios(features, target_features, config), config
    )
    score = col("weight") + _gumbel_noise(col("key.doc_id"), config.seed)
    scored = settle(
        weighted.withColumns({"score": score, "row": monotonically_increasing_id()})
    )

    is_eligible = col("n_words") >= config.min_words
    sample_size, cutoff_band = _sample_size_and_cutoff(
        scored.where(is_eligible), config.percent
    )
    is_candidate = is_eligible & (_band() >= cutoff_band)
    order = [desc("score"), asc_nulls_last("key.doc_id"), "key.text_hash", "row"]
    ranked = number_rows(scored.where(is_candidate), order, "rank")
    all_docs = ranked.unionByName(scored.where(~is_candidate), allowMissingColumns=True)
    rank = when(col("rank") <= sample_size, col("rank")).alias("rank")
    return all_docs.select(
        "key", "key.doc_id", "n_words", "n_features", "weight", "score", rank
    )


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the sampled rows with their original columns.

    Rows with the same id and text are treated as interchangeable, so one represents all of them.
    """
    sampled_keys = (
        weight_and_sample(docs, target, config)
        .where(col("rank").isNotNull())
        .select("key")
    )
    keyed = docs.select(document_key(docs).alias("key"), struct("*").alias("document"))
    deduplicated = keyed.dropDuplicates(["key"])
    return settle(sampled_keys).join(deduplicated, "key").select("document.*")


def _hash_features(docs: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return each document's ``key``, ``n_words`` and packed feature ``buckets``."""

    def hash_partition(rows: Rows) -> Rows:
        shifter = CrcShifter()
        for batch in batch_by_size(rows, POOL_BYTES):
            texts = [alphanumeric_terms(content) for _, content in batch]
            prefix_crcs = PrefixCrcs(texts, shifter)
            buckets_by_length = []
            for n_words in range(1, config.max_words + 1):
                doc_indices, crcs = prefix_crcs.runs(n_words)
                buckets = (crcs % config.n_buckets).astype(config.bucket_type)
                buckets_by_length.append(
                    np.split(buckets, doc_indices.searchsorted(range(1, len(batch))))
                )
            for (key, _), words, *buckets in zip(batch, texts, *buckets_by_length):
                yield key, len(words), b"".join(buckets)

    texts = docs.select(document_key(docs), utf8_text())
    return map_rows(
        texts, hash_partition, f"key {KEY_TYPE}, n_words long, buckets binary"
    )


def _compute_log_ratios(
    corpus: DataFrame, target: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing."""

    def unpack_buckets(rows: Rows) -> Iterator[np.ndarray]:
        for batch in batch_by_size(rows, POOL_BYTES):
            yield np.frombuffer(
                b"".join(packed for (packed,) in batch), config.bucket_type
            )

    corpus_counts, target_counts = (
        distributed_bincount(df.select("buckets"), unpack_buckets, config.n_buckets)
        + 1.0
        for df in (corpus, target)
    )
    ratio = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(_PER_UNIT * np.log(ratio)).astype(np.int64)


def _compute_importance_weights(
    features: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    broadcast_ratios = features.sparkSession.sparkContext.broadcast(log_ratios)

    def sum_log_ratios(rows: Rows) -> Rows:
        for key, n_words, packed in rows:
            buckets = np.frombuffer(packed, config.bucket_type)
            yield key, n_words, len(buckets), broadcast_ratios.value.take(buckets).sum()

    return map_rows(
        features,
        sum_log_ratios,
        f"key {KEY_TYPE}, n_words long, n_features long, weight long",
    )


def _sample_size_and_cutoff(eligible: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the lowest score band needed to fill the sample."""
    band_counts = dict(eligible.groupBy(_band()).count().collect())
    sample_size = remaining = percent * sum(band_counts.values()) // 100
    for band in sorted(band_counts, reverse=True):
        remaining -= band_counts[band]
        if remaining <= 0:
            return sample_size, band
    return 0, 0


def _band() -> Column:
    """Map ``score`` monotonically to a log-scale band. About 8,000 bands cover all longs."""
    magnitude = log2(F.abs(col("score").cast("double")) + 1)
    return floor(signum("score") * BANDS_PER_DOUBLING * magnitude)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_PER_UNIT * log(-log(uniform)))
