"""Approximate nearest neighbour search by cosine similarity, using ``cross_polytope`` LSH.

Each vector is hashed to one bucket per table, and each query to the buckets it probes. A shuffle
co-locates them, and each bucket's vectors are reranked exactly for its queries. Candidate pairs
exist only inside a task's matrix products, and a task emits just the top-k hits per query.

- The number of buckets grows with the corpus. The probe count is tuned: exact neighbours are
  computed for a bounded sample of queries, and probes are added until the target recall is met.
- A skewed bucket is split into *tiles* with bounded numbers of vectors and queries. Each of its
  vectors is still compared with each of its queries, in exactly one tile.
- Ties are broken by the smaller id, so only the first few duplicates of a vector can be returned.
  Only those are indexed, although the other duplicates can still be queries.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from gurney.llm.cross_polytope import CrossPolytopeLSH
from gurney.llm.execution import top_k_per_key, batch_by_size, settle
from gurney.operators.joins import join_lookup
from gurney.operators.ordering import top_k_per_group
from gurney.session import get_shuffle_partitions

# Per-task limits on the elements in a working array, and on the hits buffered before pruning.
NUMBERS_AT_ONCE = 2**19
HITS_AT_ONCE = 2**18
# Tolerance well above the rounding error of a matrix product of unit vectors.
_MARGIN = 1e-9
_HIT_COLUMNS = "query long, query_id long, row long, vec_id long, score double"
_HIT = np.dtype(
    [
        ("query", "i8"),
        ("query_id", "i8"),
        ("row", "i8"),
        ("vec_id", "i8"),
        ("score", "f8"),
    ]
)


class SearchConfig(NamedTuple):
    """Settings for finding ``k`` neighbours per query in ``n_tables`` hash tables.

    A bucket holds about ``bucket_size`` vectors. The probe count is tuned to reach ``recall`` on a
    sample of at most ``sample_size`` queries. A tile holds about ``tile_size`` vectors and as many
    queries; the tile size has no effect on the result.
    """

    k: int = 10
    recall: float = 0.97
    n_tables: int = 12
    bucket_size: int = 64
    sample_size: int = 200
    tile_size: int = 1_024
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the nearest neighbours of each row matching ``is_query``, excluding the row itself.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the cosine similarity of the original vectors in double precision. Ties are broken by
    the smaller id. A query whose probes find fewer than ``k`` rows falls back to brute-force
    search, so it gets fewer only if no more exist.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows with the same id are separate rows
    and can match each other. Without queries the result is empty. Other columns are ignored.
    """
    vectors = settle(_with_row_id(_select_valid_vectors(embeddings, is_query)))
    return _search_neighbours(vectors, search, queries_are_indexed=True)


def nearest_neighbours_between(
    queries: DataFrame, embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Like ``nearest_neighbours``, with a separate query table, e.g. a benchmark against a corpus.

    Queries never match each other, and ids in the two tables are independent. If either table has
    no valid rows, the result is empty.
    """
    vectors = _select_valid_vectors(queries, lit(True)).union(
        _select_valid_vectors(embeddings, lit(False))
    )
    return _search_neighbours(
        settle(_with_row_id(vectors)), search, queries_are_indexed=False
    )


def _search_neighbours(
    vectors: DataFrame, search: SearchConfig, queries_are_indexed: bool
) -> DataFrame:
    if min(search[:-1]) <= 0 or search.recall > 1:
        raise ValueError("All sizes must be positive, and the recall in (0, 1].")
    queries = vectors.where("is_query").drop("is_query")
    candidates = vectors if queries_are_indexed else vectors.where("NOT is_query")
    indexed = settle(
        _limit_duplicate_vectors(candidates.drop("is_query"), search.k + 1)
    )
    n_indexed, (dimensions,) = (
        indexed.count(),
        vectors.agg(F.max(size("vector"))).first(),
    )

    n_bits = (max(n_indexed - 1, 0) // search.bucket_size).bit_length()
    tables = CrossPolytopeLSH(dimensions or 1, search.n_tables, n_bits, search.seed)
    n_probes = _tune_probe_count(queries, indexed, tables, search)
    neighbours = settle(_look_up(queries, indexed, tables, n_probes, search))

    complete_queries = neighbours.where(
        col("rank") == min(search.k, n_indexed - queries_are_indexed)
    )
    incomplete_queries = settle(
        queries.join(complete_queries.select(col("query").alias("row")), "row", "anti")
    )
    if not incomplete_queries.isEmpty():
        single_bucket_lsh = CrossPolytopeLSH(dimensions, n_tables=1, n_bits=0)
        exact_neighbours = _look_up(
            incomplete_queries, indexed, single_bucket_lsh, 1, search
        )
        neighbours = neighbours.join(
            complete_queries.select("query"), "query", "semi"
        ).unionByName(exact_neighbours)
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"),
        (vector if is_float32 else vector.cast("array<double>")).alias("vector"),
        is_query.alias("is_query"),
    )


def _with_row_id(vectors: DataFrame) -> DataFrame:
    return vectors.select(monotonically_increasing_id().alias("row"), "*")


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    hashed = vectors.withColumn("digest", xxhash64("vector"))
    return top_k_per_group(hashed, ["digest", "vector"], ["vec_id", "row"], max_copies)[
        vectors.columns
    ]


class _Vectors(NamedTuple):
    """A batch of vectors as NumPy arrays, each scaled by a power of two to avoid rounding."""

    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.RecordBatch, width: int) -> "_Vectors":
        vector_column = table["vector"]
        values = np.zeros((table.num_rows, width))
        values[np.arange(width) < np.c_[vector_column.value_lengths()]] = (
            vector_column.flatten()
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((values * values).sum(axis=1))
        return cls(table["row"].to_numpy(), table["vec_id"].to_numpy(), values, norms)

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(array[indices] for array in self))


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(max_rows, 1)
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
        )


def _rerank_candidates(
    queries: _Vectors, candidates: _Vectors, k: int
) -> Iterator[np.ndarray]:
    """Yield scored hits that include each query's ``k`` nearest candidates.

    Rounding in a matrix product varies with position, so the product is only used to shortlist
    pairs. Those are then rescored individually, so a pair gets the same score in every tile.
    """
    cosines = queries.units @ candidates.units.T
    is_not_self = queries.rows[:, None] != candidates.rows
    cosines[~is_not_self] = -np.inf
    kth_index = -min(k, len(candidates.rows))
    cutoff = np.partition(cosines, kth_index, axis=1)[:, kth_index, None] - _MARGIN
    pairs = np.argwhere((cosines >= cutoff) & is_not_self)
    chunk_size = NUMBERS_AT_ONCE // queries.values.shape[1] + 1
    for start in range(0, len(pairs), chunk_size):
        left, right = map(
            _Vectors.take, (queries, candidates), pairs[start : start + chunk_size].T
        )
        scores = (left.values * right.values).sum(axis=1) / (left.norms * right.norms)
        hits = np.empty(len(scores), _HIT)
        for name, column in zip(
            _HIT.names, (left.rows, left.ids, right.rows, right.ids, scores)
        ):
            hits[name] = column
        yield hits


def _keep_top_k_hits(
    hit_arrays: Iterable[np.ndarray], k: int
) -> Iterator[pa.RecordBatch]:
    """Batch the hits and yield the top ``k`` distinct hits per query within each batch."""
    for batch in batch_by_size(((hits,) for hits in hit_arrays), HITS_AT_ONCE):
        hits = np.concatenate([hits for (hits,) in batch])
        hits = hits[
            np.lexsort((hits["row"], hits["vec_id"], -hits["score"], hits["query"]))
        ]
        hits = hits[np.append(True, hits[1:] != hits[:-1])]
        queries = hits["query"].copy()
        hits = hits[np.arange(len(hits)) - queries.searchsorted(queries) < k]
        yield pa.record_batch({name: hits[name] for name in _HIT.names})


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(hits.distinct(), "query", [desc("score"), "vec_id", "row"], k)


def _tune_probe_count(
    queries: DataFrame,
    indexed: DataFrame,
    tables: CrossPolytopeLSH,
    search: SearchConfig,
) -> int:
    """Return the minimum probes per table that reach the target recall on a query sample."""
    shuffled_queries = queries.orderBy(
        xxhash64("vec_id", lit(search.seed)), "vec_id", "vector"
    )
    sample_table = shuffled_queries.limit(search.sample_size).toArrow().combine_chunks()
    if not sample_table.num_rows or not tables.n_bits:
        return 1
    sample = _Vectors.of(sample_table.to_batches()[0], tables.width)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            _Vectors.of(tile, tables.width)
            for tile in _slice_batches(batches, search.tile_size)
        )
        hit_arrays = (
            hits
            for tile in tiles
            for hits in _rerank_candidates(sample, tile, search.k)
        )
        return _keep_top_k_hits(hit_arrays, search.k)

    exact_neighbours = _rank_hits(
        indexed.mapInArrow(search_brute_force, _HIT_COLUMNS), search.k
    ).select("query", "row")
    ground_truth = (
        indexed.join(broadcast(settle(exact_neighbours)), "row")
        .toArrow()
        .combine_chunks()
    )
    true_buckets = tables.buckets(
        _Vectors.of(ground_truth.to_batches()[0], tables.width).units
    )
    n_required = int(np.ceil(search.recall * len(true_buckets)))
    n_probes = 1
    while True:
        n_probes, probe_depths = 4 * n_probes, []
        for row, unit_vector in zip(sample.rows, sample.units):
            neighbour_buckets = true_buckets[ground_truth["query"].to_numpy() == row]
            is_probed = (
                neighbour_buckets[:, :, None]
                == tables.probes(unit_vector[None], n_probes)
            ).any(axis=1)
            probe_depths += is_probed.argmax(axis=1)[is_probed.any(axis=1)].tolist()
        if len(probe_depths) >= n_required:
            return sorted(probe_depths)[n_required - 1] + 1


def _look_up(
    queries: DataFrame,
    indexed: DataFrame,
    tables: CrossPolytopeLSH,
    n_probes: int,
    search: SearchConfig,
) -> DataFrame:
    """Return each ``query``'s ranked neighbours among the vectors in its probed buckets."""

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _tiles(batches, tables.width)
        return _keep_top_k_hits(
            (hits for tile in tiles for hits in _rerank_candidates(*tile, search.k)),
            search.k,
        )

    bucketed = settle(
        _with_lsh_buckets(indexed, tables).union(
            _with_lsh_buckets(queries, tables, n_probes)
        )
    )
    tiled = _assign_tiles(
        bucketed.withColumn("bucket", explode("bucket")), search.tile_size
    )
    partitioned = tiled.repartition(get_shuffle_partitions(tiled.sparkSession), "tile")
    return _rank_hits(
        partitioned.sortWithinPartitions("tile").mapInArrow(rerank, _HIT_COLUMNS),
        search.k,
    )


def _with_lsh_buckets(
    vectors: DataFrame, tables: CrossPolytopeLSH, n_probes: int = 0
) -> DataFrame:
    """Add each vector's LSH buckets, or the buckets to probe for queries (flagged by ``asks``)."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements_per_vector = tables.n_tables * (tables.width + n_probes)
        for batch in _slice_batches(batches, NUMBERS_AT_ONCE // elements_per_vector):
            unit_vectors = _Vectors.of(batch, tables.width).units
            buckets = (
                tables.probes(unit_vectors, n_probes)
                if n_probes
                else tables.buckets(unit_vectors)
            )
            offsets = np.arange(0, buckets.size + 1, buckets[0].size)
            yield batch.append_column(
                "bucket", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    schema = vectors.withColumn("bucket", lit(None).cast("array<long>")).schema
    return vectors.mapInArrow(assign_buckets, schema).withColumn(
        "asks", lit(n_probes > 0)
    )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each entry to its tiles, splitting each bucket into a vector-by-query grid."""
    is_query = col("asks")
    grid_sizes = entries.groupBy("bucket").agg(
        ceil(count_if(~is_query) / tile_size).alias("height"),
        ceil(count_if(is_query) / tile_size).alias("breadth"),
    )
    skewed_buckets = settle(grid_sizes.where(greatest("height", "breadth") > 1))
    with_grid_size = join_lookup(entries, skewed_buckets, "bucket", "left").fillna(
        1, ["height", "breadth"]
    )
    block_index = pmod(xxhash64("row", "bucket"), expr("if(asks, breadth, height)"))
    n_replicas = expr("if(asks, height, breadth)")
    replicated = with_grid_size.where(n_replicas > 0).withColumn(
        "at", explode(sequence(lit(0), n_replicas - 1))
    )
    grid_position = when(is_query, F.array("at", block_index)).otherwise(
        F.array(block_index, "at")
    )
    return replicated.select(
        xxhash64("bucket", grid_position).alias("tile"),
        is_query,
        "row",
        "vec_id",
        "vector",
    )


def _tiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[_Vectors, _Vectors]]:
    """Yield the queries and candidates of each tile that has both. Rows must be sorted by tile."""
    for batch in _align_batches_to_tiles(batches):
        vectors = _Vectors.of(batch, width)
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        tile_ids = batch["tile"].to_numpy()
        for indices in np.split(
            np.arange(len(tile_ids)), np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1
        ):
            query_mask = is_query[indices]
            if 0 < query_mask.sum() < len(indices):
                yield vectors.take(indices[query_mask]), vectors.take(
                    indices[~query_mask]
                )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that every batch ends on a tile boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = tile_ids.searchsorted(tile_ids[-1])
        yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending
