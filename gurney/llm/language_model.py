"""Document scoring with a neural language model trained on the corpus itself.

Every word in the training set has its own leaf in the ``word_tree`` and its own embedding in the
``log_bilinear`` model, so the vocabulary size is unbounded. The tree's classes are sharded:

- The first shard, the *head*, holds the frequent words and is on every word's path. It is trained
  in rounds together with the context embeddings, and only those two are ever broadcast.
- The remaining shards, the *tail*, stay in a DataFrame. Tail choices (branches on a word's path)
  are shuffled to their shard along with their contexts, for both training and scoring.

Training runs for one epoch. Each shard's examples are split by document hash into *tiles* of
bounded size. Each tile trains a copy of the weights, and the updates are averaged in fixed-point
arithmetic, so the model is independent of partitioning and task completion order.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from gurney.llm.columns import utf8_text
from gurney.llm.execution import (
    Rows,
    map_groups,
    map_rows,
    map_sorted,
    batch_by_size,
    settle,
)
from gurney.llm.log_bilinear import (
    CONTEXT_SIZE,
    ChoiceEmbeddings,
    Contexts,
    joint_train_step,
)
from gurney.llm.word_ranks import encode, rank_dtype
from gurney.llm.word_tree import (
    CHOICES_PER_CLASS,
    SMOOTHING,
    WordTree,
    fast_divmod,
    choice_paths,
)
from gurney.operators.joins import join_lookup
from gurney.session import new_scratch_folder, scratch_scope

# Training and scoring batch sizes in tokens, and the shuffle buffer size in bytes of packed ranks.
BATCH_TOKENS = 1_024
SCORED_TOKENS = 2**17
POOL_BYTES = 2**20
# Updates are averaged in blocks of this many vectors, quantized to multiples of 1 / ``RESOLUTION``.
BLOCK_ROWS = 1_024
RESOLUTION = 2**12

_TILE = "tile struct<shard: long, split: long>"
# Sentinel split for choices that are scored but not trained on.
_HELD_OUT = -1


class TrainingConfig(NamedTuple):
    """Model size and training hyperparameters. ``dimensions`` must be even.

    A shard has ``shard_classes`` classes, and a tile about ``tile_tokens`` tokens. The
    ``own_contexts`` most frequent words get a dedicated context embedding row; that number should
    be prime.
    """

    dimensions: int = 16
    rounds: int = 4
    shard_classes: int = 1_024
    tile_tokens: int = 2**20
    own_contexts: int = 16_381
    seed: int = 0


class _ShardLayout(NamedTuple):
    """The partitioning of a vocabulary into shards and tiles."""

    tree: WordTree
    training: TrainingConfig

    @property
    def tail_choice(self) -> np.dtype:
        """Record dtype of a tail choice: context ranks, shard-local id and document ``row``."""
        choice_dtype = np.min_scalar_type(
            self.training.shard_classes * CHOICES_PER_CLASS - 1
        )
        context_field = "before", rank_dtype(self.tree), CONTEXT_SIZE
        return np.dtype([context_field, ("made", choice_dtype), ("row", np.int64)])

    def masses(self, shard: int) -> np.ndarray:
        start = shard * self.training.shard_classes
        stop = min(start + self.training.shard_classes, self.tree.n_classes)
        return self.tree.masses(np.arange(start, stop))

    def untrained(self, shard: int) -> ChoiceEmbeddings:
        masses = self.masses(shard)
        return ChoiceEmbeddings(
            np.zeros((masses.size, self.training.dimensions)), masses
        )

    def n_splits(self, shard: int) -> int:
        """Return the number of tiles for a tail shard, based on its training example count."""
        return math.ceil(self.masses(shard).sum() / self.training.tile_tokens)

    def choices(
        self, ranks: np.ndarray, in_head: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``choice_paths`` filtered to either the head or the tail."""
        token_idx, choice_ids = choice_paths(ranks)
        mask = (choice_ids < self.training.shard_classes * CHOICES_PER_CLASS) == in_head
        return token_idx[mask], choice_ids[mask]

    def unpack(self, rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's row index, context ranks and rank, from rows ending in ``ranks``.

        Contexts at the start of a document are padded with a rank that no word uses.
        """
        doc_ranks = [np.frombuffer(row[-1], rank_dtype(self.tree)) for row in rows]
        doc_idx = np.repeat(np.arange(len(doc_ranks)), list(map(len, doc_ranks)))
        ranks = np.concatenate(doc_ranks, dtype=np.int64, casting="unsafe")
        context_ranks = np.full((len(ranks), CONTEXT_SIZE), self.tree.unknown + 1)
        for lag in range(1, CONTEXT_SIZE + 1):
            np.copyto(
                context_ranks[lag:, -lag],
                ranks[:-lag],
                where=doc_idx[lag:] == doc_idx[:-lag],
            )
        return doc_idx, context_ranks, ranks


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    A text is tokenized into words, with A-Z lower-cased, followed by an end-of-text token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (the training set size), ``base_score`` (a unigram model with additive smoothing of 0.1) and
    ``score`` (the neural model). Both scores are log10 probabilities of the whole text, with mass
    reserved for one unknown token. Up to rounding, they are independent of partitioning.

    A null or blank text has only the end-of-text token. Rows with a null ``held_out`` are used for
    training, and duplicate rows are not removed. Without training rows, all tokens are unknown and
    both scores are 0.
    """
    if config.dimensions % 2 or min(config[:-1]) < 1:
        raise ValueError("The model's sizes must be positive, and its dimensions even.")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
        utf8_text().alias("content"),
    )
    scratch_dir = new_scratch_folder(spark)
    with scratch_scope(spark):
        encoded, tree = encode(texts)
        encoded = settle(
            encoded.withColumn("row", monotonically_increasing_id()), scratch_dir
        )

    layout = _ShardLayout(tree, config)
    head = _train_head(encoded.where(~col("held_out")), layout)
    choices = settle(_pack_tail_choices(encoded, layout))
    tail = settle(_train_tail(choices, head, layout))
    tail_scores = settle(_score_tail(choices, tail, head, layout))
    return (
        settle(_score_head(encoded, head, layout))
        .join(tail_scores, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(tree.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            ((col("in_head") + coalesce("in_tail", lit(0))) / math.log(10)).alias(
                "score"
            ),
        )
    )


def _batch_slices(n_rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def _predict(contexts: Contexts, context_ranks: np.ndarray) -> np.ndarray:
    predicted = np.empty((len(context_ranks), contexts.weights.shape[1]), np.float32)
    for batch in _batch_slices(len(context_ranks), BATCH_TOKENS):
        _, predicted[batch] = contexts.predict(context_ranks[batch])
    return predicted


def _train_head(train_df: DataFrame, layout: _ShardLayout) -> Broadcast:
    """Train the context and head choice embeddings, and return their broadcast weights."""
    config = layout.training
    sc = train_df.sparkSession.sparkContext
    contexts = Contexts.untrained(config.own_contexts, config.dimensions, config.seed)
    weights = np.vstack([contexts.weights, layout.untrained(0).weights])
    head = sc.broadcast(np.split(weights, [len(contexts.weights)]))
    splits_per_round = layout.tree.n_tokens // (config.rounds * config.tile_tokens) + 1
    n_splits = config.rounds * splits_per_round
    tile = struct(lit(0).alias("shard"), pmod("draw", lit(n_splits)).alias("split"))
    tiles = train_df.select(tile.alias("tile"), "draw", "ranks")

    def train_tile(shard: int, rows: Rows, rng: np.random.Generator) -> np.ndarray:
        contexts = Contexts(head.value[0])
        choices = ChoiceEmbeddings(head.value[1], layout.masses(shard))
        for chunk in batch_by_size(rows, POOL_BYTES):
            _, context_ranks, ranks = layout.unpack(chunk)
            order = rng.permutation(len(ranks))
            context_ranks = context_ranks.take(order, axis=0)
            ranks = ranks.take(order)
            for batch in _batch_slices(len(ranks), BATCH_TOKENS):
                token_idx, choice_ids = layout.choices(ranks[batch], in_head=True)
                joint_train_step(
                    contexts, choices, context_ranks[batch], token_idx, choice_ids, rng
                )
        return np.vstack([contexts.weights, choices.weights]) - np.vstack(head.value)

    for round_idx in range(config.rounds):
        round_tiles = tiles.where(col("tile.split") % config.rounds == round_idx)
        updates = settle(
            _average_tile_updates(round_tiles, train_tile, config, order=["draw"])
        )
        weights = weights.copy()
        for _, first, update in updates.collect():
            _apply_update(weights, first, update)
        head.unpersist()
        head = sc.broadcast(np.split(weights, [len(contexts.weights)]))
    return head


def _train_tail(choices: DataFrame, head: Broadcast, layout: _ShardLayout) -> DataFrame:
    """Train the zero-initialized tail embeddings, and return them in blocks."""

    def train_tile(shard: int, rows: Rows, rng: np.random.Generator) -> np.ndarray:
        contexts = Contexts(head.value[0])
        embeddings = layout.untrained(shard)
        examples = np.frombuffer(
            b"".join(packed for _, packed in rows), layout.tail_choice
        )
        context_ranks, choice_ids = (
            examples[name].astype(np.int64) for name in ("before", "made")
        )
        # Input order is nondeterministic, so sort by a content hash before the seeded shuffle.
        order = (
            np.c_[context_ranks, choice_ids]
            @ rng.integers(2**63, size=CONTEXT_SIZE + 1)
        ).argsort()
        rng.shuffle(order)
        for batch in _batch_slices(len(order), BATCH_TOKENS):
            _, predicted = contexts.predict(context_ranks.take(order[batch], axis=0))
            embeddings.learn(predicted, choice_ids.take(order[batch]), rng)
        return embeddings.weights

    tiles = choices.where(col("tile.split") != _HELD_OUT).select("tile", "packed")
    return _average_tile_updates(tiles, train_tile, layout.training, order=[])


def _average_tile_updates(
    tiles: DataFrame,
    train_tile: Callable[[int, Rows, np.random.Generator], np.ndarray],
    config: TrainingConfig,
    order: list[str],
) -> DataFrame:
    """Return each vector's mean ``change`` over the tiles that updated it, in blocks."""

    def sum_updates(rows: Rows) -> Rows:
        for shard, shard_rows in groupby(rows, lambda row: row[0]["shard"]):
            sums = 0
            for split, tile_rows in groupby(shard_rows, lambda row: row[0]["split"]):
                rng = np.random.default_rng([config.seed, shard, split])
                quantized = np.rint(
                    train_tile(shard, tile_rows, rng) * RESOLUTION
                ).astype(np.int64)
                sums += np.c_[quantized.any(axis=1), quantized]
            downcast = sums.astype(np.min_scalar_type(-np.abs(sums).max() - 1))
            for block in _batch_slices(len(sums), BLOCK_ROWS):
                yield (shard, block.start), downcast.dtype.str, downcast[
                    block
                ].tobytes()

    def compute_means(rows: Rows) -> Rows:
        for block, partials in groupby(rows, lambda row: row[0]):
            sums = sum(
                np.frombuffer(packed, dtype).astype(np.int64)
                for _, dtype, packed in partials
            )
            n_tiles, totals = np.split(
                sums.reshape(-1, 1 + config.dimensions), [1], axis=1
            )
            means = totals / (RESOLUTION * np.maximum(n_tiles, 1))
            yield *block.values(), means.astype(np.float16).tobytes()

    block_schema = "block struct<shard: long, first: long>"
    partial_sums = map_sorted(
        tiles, sum_updates, f"{block_schema}, kind string, sums binary", order
    )
    return map_sorted(
        partial_sums, compute_means, "shard long, first long, change binary"
    )


def _apply_update(weights: np.ndarray, first: int, update: bytes) -> None:
    block = weights[first : first + BLOCK_ROWS]
    block += np.frombuffer(update, np.float16).reshape(block.shape)


def _pack_tail_choices(encoded: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Group the documents' tail choices by ``tile``, with ``n`` ``packed`` records per row."""

    def pack_by_tile(rows: Rows) -> Rows:
        n_splits = cache(layout.n_splits)
        for chunk in batch_by_size(rows, POOL_BYTES):
            doc_idx, context_ranks, ranks = layout.unpack(chunk)
            token_idx, choice_ids = layout.choices(ranks, in_head=False)
            row_ids, hashes, held_out = np.array([row[:-1] for row in chunk]).T[
                :, doc_idx[token_idx]
            ]
            shards, choice_ids = fast_divmod(
                choice_ids, layout.training.shard_classes * CHOICES_PER_CLASS
            )
            unique_shards, inverse = np.unique(shards, return_inverse=True)
            splits = (
                hashes
                % np.fromiter(map(n_splits, unique_shards.tolist()), np.int64)[inverse]
            )
            splits[held_out == 1] = _HELD_OUT
            choices = np.empty(len(choice_ids), layout.tail_choice)
            choices["before"] = context_ranks.take(token_idx, axis=0)
            choices["made"], choices["row"] = choice_ids, row_ids
            order = np.lexsort((splits, shards))
            starts = np.flatnonzero(np.diff(shards[order]) | np.diff(splits[order])) + 1
            for indices in filter(len, np.split(order, starts)):
                tile = shards[indices[0]], splits[indices[0]]
                yield tile, row_ids[indices[0]], len(indices), choices.take(
                    indices
                ).tobytes()

    docs = encoded.select("row", "draw", "held_out", "ranks")
    return map_rows(
        docs, pack_by_tile, f"{_TILE}, first_row long, n long, packed binary"
    )


def _score_tail(
    choices: DataFrame, tail: DataFrame, head: Broadcast, layout: _ShardLayout
) -> DataFrame:
    """Return the joint log probability of the tail choices for each ``row`` that has any."""

    def score_tiles(tiles: Iterator[list[tuple]]) -> Rows:
        for rows in tiles:
            contexts = Contexts(head.value[0])
            embeddings = layout.untrained(rows[0][0]["shard"])
            for _, update, first in rows:
                if first is not None:
                    _apply_update(embeddings.weights, first, update)
            examples = b"".join(packed for _, packed, first in rows if first is None)
            examples = np.frombuffer(examples, layout.tail_choice)
            for batch in _batch_slices(len(examples), SCORED_TOKENS):
                context_ranks, choice_ids = (
                    examples[name][batch].astype(np.int64)
                    for name in ("before", "made")
                )
                log_probs = embeddings.log_probabilities(
                    _predict(contexts, context_ranks),
                    np.arange(len(choice_ids)),
                    choice_ids,
                )
                row_ids = examples["row"][batch]
                starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
                yield row_ids[starts], np.add.reduceat(log_probs, starts)

    # Held-out documents can skew any shard, so size these tiles from the actual choice counts.
    by_shard = choices.withColumn("shard", col("tile.shard"))
    n_splits = ceil(F.sum("n") / layout.training.tile_tokens).alias("n_splits")
    with_split_counts = join_lookup(
        by_shard, settle(by_shard.groupBy("shard").agg(n_splits)), "shard"
    )
    split = pmod(xxhash64("first_row"), col("n_splits")).alias("split")
    salted = with_split_counts.select(struct("shard", split).alias("tile"), "packed")
    active_tiles = salted.select("tile", "tile.shard").distinct()
    tile_weights = active_tiles.join(tail, "shard").select(
        "tile", col("change").alias("packed"), "first"
    )
    tiles = salted.unionByName(tile_weights, allowMissingColumns=True)
    partial_sums = map_groups(
        tiles, score_tiles, "row array<long>, in_tail array<double>"
    )
    by_row = partial_sums.select(inline(arrays_zip("row", "in_tail"))).groupBy("row")
    return by_row.agg(F.sum("in_tail").alias("in_tail"))


def _score_head(encoded: DataFrame, head: Broadcast, layout: _ShardLayout) -> DataFrame:
    """Return each document's token counts, unigram score and log probability of head choices."""
    tree = layout.tree
    smoothed_total = tree.n_tokens + SMOOTHING * (tree.unknown + 1)

    def score_rows(rows: Rows) -> Rows:
        contexts = Contexts(head.value[0])
        choices = ChoiceEmbeddings(head.value[1], layout.masses(0))
        for chunk in batch_by_size(rows, POOL_BYTES):
            doc_idx, context_ranks, ranks = layout.unpack(chunk)
            counts = tree.counts(ranks)
            head_scores = np.zeros(len(chunk))
            for batch in _batch_slices(len(ranks), SCORED_TOKENS):
                head_choices = layout.choices(ranks[batch], in_head=True)
                log_probs = choices.log_probabilities(
                    _predict(contexts, context_ranks[batch]), *head_choices
                )
                head_scores += np.bincount(doc_idx[batch], log_probs, len(chunk))
            n_known = np.bincount(doc_idx[counts > 0], minlength=len(chunk))
            base_scores = np.bincount(
                doc_idx, np.log10((counts + SMOOTHING) / smoothed_total)
            )
            for row, *metrics in zip(
                chunk, np.bincount(doc_idx), n_known, base_scores, head_scores
            ):
                yield *row[:-1], *metrics

    metrics_schema = "n_tokens long, n_known long, base_score double, in_head double"
    docs = encoded.select("row", "doc_id", "held_out", "ranks")
    return map_rows(
        docs, score_rows, f"row long, doc_id long, held_out boolean, {metrics_schema}"
    )
