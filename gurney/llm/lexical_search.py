"""Top-k document retrieval for a set of text queries, using BM25 in exact integer arithmetic.

A score is the inner product of the query's IDF weights and the document's saturated term
frequencies. Only query terms contribute, so all other terms are dropped from the documents. Each
task then builds ``ball_tree``s over its documents and searches them for every query. Document text
is never shuffled, and each task emits only its local top k for each query.

Tasks run in *waves*, each eight times as large as the last. A query's k-th best hit from earlier
waves is the pruning threshold for the next. A wave therefore emits about 7 * k documents per query
regardless of its task count, unless the corpus is ordered from worse matches to better.

Queries are processed in blocks of bounded size, and each block costs one scan of the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    conv,
    count,
    desc,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
)

from gurney.llm.ball_tree import BallTree, TopK, SparseRows
from gurney.llm.columns import utf8_text
from gurney.llm.execution import (
    ROW_BYTES,
    Rows,
    top_k_per_key,
    distributed_bincount,
    map_rows,
    batch_by_size,
    settle,
)
from gurney.llm.vocabulary import alphanumeric_terms
from gurney.operators.ordering import with_running_totals
from gurney.session import new_scratch_folder, scratch_scope

POOL_BYTES = 2**21
WAVE_GROWTH = 8
# Sentinel for a null id within tasks, chosen so that nulls sort last.
_NO_ID = 2**63 - 1
_BYTES_PER_HIT = 16


class BM25Config(NamedTuple):
    """Settings for top-``k`` retrieval. ``k1`` and ``b`` are the BM25 parameters, scaled by 100.

    For N documents with L terms in total, a term with document frequency df has the IDF weight
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n terms has the length normalization
    factor ``m = 100 - b + (b n N div L)``, and a term with frequency tf in it scores
    ``10**10 tf div (10**4 tf + k1 m)`` times its weight.

    The other settings bound memory usage and do not affect the result.
    """

    k: int = 10
    k1: int = 120
    b: int = 75
    leaf_size: int = 128
    tree_bytes: int = 2**23
    block_bytes: int = 2**23


def search(
    docs: DataFrame, queries: DataFrame, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return the top-k documents for each row of ``queries``, which has ``item_id`` and ``text``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Query
    terms are deduplicated. Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score`` for
    scores above 0. Ties are broken by ascending id, nulls last.

    A null or blank text has no terms: such a query matches nothing, and such a document is excluded
    from results and corpus statistics. Every row is a separate query or document, even with a null
    or duplicate id. If either input is empty, so is the result.
    """
    if min(config.k, config.leaf_size) < 1 or config.k1 < 0 or not 0 <= config.b <= 100:
        raise ValueError(
            "k and leaf_size must be positive, k1 not negative, and b from 0 to 100."
        )
    spark = docs.sparkSession
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NO_ID))
    texts = docs.select(doc_id, utf8_text())
    results = []
    for block in _split_query_blocks(queries, config):
        scratch_dir = new_scratch_folder(spark)
        with scratch_scope(spark):
            hits = _search_block(
                texts, block.select("query", "content").collect(), config
            )
            results.append(
                settle(
                    hits.join(block.select("query", "item_id"), "query"), scratch_dir
                )
            )
    doc_id = nullif("doc_id", lit(_NO_ID)).alias("doc_id")
    return reduce(DataFrame.union, results).select("item_id", "rank", doc_id, "score")


def _split_query_blocks(queries: DataFrame, config: BM25Config) -> Iterator[DataFrame]:
    """Assign query ids and yield blocks that exceed ``block_bytes`` by less than one query."""
    query_bytes = F.length("content") + (ROW_BYTES + _BYTES_PER_HIT * config.k)
    query_texts = queries.select("item_id", utf8_text().alias("content"))
    with_ids = settle(query_texts.withColumn("query", monotonically_increasing_id()))
    with_offsets = with_running_totals(with_ids, ["query"], {"through": query_bytes})
    with_offsets = settle(
        with_offsets.withColumn("block", floor(col("through") / config.block_bytes))
    )
    for (block_id,) in with_offsets.select("block").distinct().collect() or [(0,)]:
        yield with_offsets.where(col("block") == block_id)


def _search_block(
    texts: DataFrame, queries: list[tuple], config: BM25Config
) -> DataFrame:
    term_to_id: dict[bytes, int] = {}
    query_term_ids = {
        query_id: np.int32(
            [term_to_id.setdefault(term, len(term_to_id)) for term in terms]
        )
        for query_id, content in queries
        if (terms := dict.fromkeys(alphanumeric_terms(content)))
    }
    wave = F.length(conv(spark_partition_id().cast("string"), 10, WAVE_GROWTH))
    term_freqs = settle(
        _count_term_frequencies(texts, list(term_to_id)).withColumn("wave", wave)
    )
    n_docs, n_terms, n_waves = term_freqs.agg(
        count("*"), F.sum("n_terms"), F.max("wave")
    ).first()
    candidates = term_freqs.where(F.length("frequencies") > 0)
    doc_freqs = distributed_bincount(
        candidates.select("frequencies"), _iter_term_ids, len(term_to_id)
    )
    idf = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )
    queries_bc = texts.sparkSession.sparkContext.broadcast((query_term_ids, idf))

    def search_trees(thresholds: dict[int, tuple[int, int]], rows: Rows) -> Rows:
        terms_by_query, idf_weights = queries_bc.value
        top_k = {
            query_id: TopK(config.k, thresholds.get(query_id))
            for query_id in terms_by_query
        }
        for batch in batch_by_size(rows, config.tree_bytes):
            tree = _build_ball_tree(batch, n_docs, n_terms, config)
            for query_id, term_ids in terms_by_query.items():
                tree.search(term_ids, idf_weights[term_ids], top_k[query_id])
        return (
            (query_id, top.ids, top.scores)
            for query_id, top in top_k.items()
            if top.ids.size
        )

    order, ranked = [desc("score"), "doc_id"], None
    for wave_number in range(1, (n_waves or 1) + 1):
        wave_docs = candidates.where(col("wave") == wave_number).drop("wave")
        if ranked is None:
            hits = _hits(wave_docs, partial(search_trees, {}))
        else:
            hits = _hits(
                wave_docs, partial(search_trees, _top_k_thresholds(ranked, config.k))
            )
            hits = hits.union(ranked.select(hits.columns))
        ranked = settle(top_k_per_key(hits, "query", order, config.k))
    return ranked


def _hits(docs: DataFrame, search_trees: Callable[[Rows], Rows]) -> DataFrame:
    hit_arrays = map_rows(
        docs, search_trees, "query long, doc_id array<long>, score array<long>"
    )
    return hit_arrays.select("query", inline(arrays_zip("doc_id", "score")))


def _top_k_thresholds(ranked: DataFrame, k: int) -> dict[int, tuple[int, int]]:
    """Return the k-th hit's score and id for each query in the block that has ``k`` hits."""
    kth_hits = ranked.where(col("rank") == k).select("query", "score", "doc_id")
    return {query_id: (score, doc_id) for query_id, score, doc_id in kth_hits.collect()}


def _count_term_frequencies(texts: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Return each document that has terms, with its packed (query term id, frequency) pairs."""
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.binary())
    )

    def count_terms(rows: Rows) -> Rows:
        for batch in batch_by_size(rows, POOL_BYTES):
            terms = pa.array(
                [alphanumeric_terms(text) for _, text in batch], pa.list_(pa.binary())
            )
            term_ids = (
                pc.index_in(terms.flatten(), vocabulary_bc.value)
                .fill_null(-1)
                .to_numpy()
            )
            doc_idx = terms.value_parent_indices().to_numpy()
            keys, counts = np.unique(
                (doc_idx << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            pairs = np.c_[keys, counts].astype(np.int32)
            pairs_by_doc = np.split(
                pairs, keys.searchsorted(np.arange(1, len(batch)) << 32)
            )
            for (doc_id, _), doc_length, doc_pairs in zip(
                batch, terms.value_lengths().to_pylist(), pairs_by_doc
            ):
                if doc_length:
                    yield doc_id, doc_length, doc_pairs.tobytes()

    return map_rows(texts, count_terms, "doc_id long, n_terms long, frequencies binary")


def _unpack_term_frequencies(batch: list[tuple]) -> np.ndarray:
    """Return the concatenated term ids and frequencies of all documents in a batch."""
    return (
        np.frombuffer(b"".join(row[-1] for row in batch), np.int32)
        .reshape(-1, 2)
        .T.copy()
    )


def _iter_term_ids(rows: Rows) -> Iterator[np.ndarray]:
    return (
        _unpack_term_frequencies(batch)[0] for batch in batch_by_size(rows, POOL_BYTES)
    )


def _build_ball_tree(
    batch: list[tuple], n_docs: int, n_terms: int, config: BM25Config
) -> BallTree:
    """Build a ball tree over the saturated term frequencies of a batch of documents."""
    doc_ids, doc_lengths, packed = zip(*batch)
    nnz_per_doc = np.array([len(pairs) // 8 for pairs in packed])
    # Use Python integers because document length times corpus size could overflow int64.
    length_norms = [
        100 - config.b + config.b * length * n_docs // n_terms for length in doc_lengths
    ]
    term_ids, frequencies = _unpack_term_frequencies(batch)
    scaled_tf = 10**4 * frequencies.astype(np.int64)
    saturated_tf = (
        10**6
        * scaled_tf
        // (scaled_tf + config.k1 * np.repeat(length_norms, nnz_per_doc))
    )
    return BallTree(
        SparseRows(nnz_per_doc, term_ids, saturated_tf),
        np.array(doc_ids),
        config.leaf_size,
    )
