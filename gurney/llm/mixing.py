"""Mixing of sources to target weights, using quality-weighted document sampling.

Each source's target is filled with full epochs first. The remainder is a weighted sample without
replacement, following Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006):
each document's sort key is an exponential variate divided by its quality, and documents are
selected in key order until their cumulative size reaches the target. Running totals are computed
over range partitions, so no source has to fit in a single task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gurney.functions.columns import array_literal
from gurney.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_key,
    find_all,
    let,
    safe_ratio,
    text_or_empty,
)
from gurney.llm.execution import settle
from gurney.operators.joins import join_lookup
from gurney.operators.ordering import with_running_totals

MIN_QUALITY = 1e-9

# Maps a source's name and 0-based position (in code point order, nulls last) to its weight.
SourceWeightFn = Callable[[Column, Column], Column]


class MixBudget(NamedTuple):
    """A budget of ``scale`` times the corpus word count, capped at ``max_epochs`` per source.

    A capped source's shortfall is redistributed among the others by weight. If all sources are
    capped, the mix is smaller than the budget.
    """

    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def round_robin_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda _, position: get(
        array_literal(weights, "double"), position % len(weights)
    )


def prose_quality() -> Column:
    """Return a score from 0 to 1 that penalizes low lexical diversity and a high symbol ratio."""
    text = text_or_empty()
    lexical_diversity = let(
        find_all(text, WORD_PATTERN),
        lambda words: log(F.size(array_distinct(words)) + 2) / log(F.size(words) + 2),
    )
    return lexical_diversity * (
        1 - safe_ratio(count_matches(text, r"[^\p{L}\p{M}\s]"), length(text))
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    quality: Column,
    budget: MixBudget = MixBudget(),
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix. ``docs`` needs a ``source``.

    Returns ``key``, ``doc_id``, ``source``, the document's ``size`` in words, the ``source_size``,
    the source's ``target`` and ``copies``. Documents are never split, so a source misses its target
    by at most half a document. The random draws depend only on the seed, ids and texts.

    Null is treated as a separate source. Sources with a null or non-positive weight and texts with
    no words get zero copies. Documents with a null or non-positive ``quality`` are sampled last.
    Duplicate rows are sampled consecutively.
    """
    if budget.scale < 0 or budget.max_epochs < 0:
        raise ValueError("A budget cannot be negative.")
    # Null-safe join key that sorts in the same order as the source, nulls last.
    stratum = coalesce(concat(lit("0"), "source"), lit("1"))
    weight = nanvl(quality.cast("double"), lit(0.0))
    doc_stats = docs.select(
        document_key(docs).alias("key"),
        "source",
        stratum.alias("stratum"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        greatest(weight, lit(MIN_QUALITY)).alias("quality"),
    )
    uniform = (shiftrightunsigned(xxhash64(lit(budget.seed), "key"), 12) + 0.5) / 2**52
    sort_columns = {
        "draw": -log(uniform) / col("quality"),
        "row": monotonically_increasing_id(),
    }
    with_draws = settle(doc_stats.withColumns(sort_columns))
    ranked = with_running_totals(
        with_draws, ["stratum", "draw", "key", "row"], {"through": col("size")}
    )
    with_targets = join_lookup(
        settle(ranked),
        _compute_source_targets(with_draws, weight_fn, budget),
        "stratum",
    )

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = floor(safe_ratio(target, source_size))
    midpoint = col("through") - col("before_source") - size / 2
    copies = full_epochs + (midpoint < target - full_epochs * source_size).cast("long")
    copies = when(size > 0, copies).otherwise(0).alias("copies")
    return with_targets.select(
        "key", "key.doc_id", "source", size, source_size, target, copies
    )


def mix_corpus(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    quality: Column,
    budget: MixBudget = MixBudget(),
) -> DataFrame:
    """Return the mixed corpus, with one row per planned copy, numbered by a 1-based ``epoch``.

    An existing ``epoch`` column is overwritten. Rows with the same id, text and source are
    deduplicated to an arbitrary one, which receives all of their copies.
    """
    join_key = struct("key", "source").alias("identity")
    plan = plan_mix(docs, weight_fn, quality, budget).where(col("copies") > 0)
    keyed = docs.select(
        document_key(docs).alias("key"), "source", struct("*").alias("document")
    )
    deduplicated = keyed.select(join_key, "document").dropDuplicates(["identity"])
    sampled = settle(plan.select(join_key, "copies")).join(deduplicated, "identity")
    exploded = sampled.withColumn("epoch", explode(sequence(lit(1), "copies")))
    doc_with_epoch = col("document").withField("epoch", col("epoch"))
    return exploded.select(doc_with_epoch.alias("document")).select("document.*")


def _compute_source_targets(
    doc_stats: DataFrame, weight_fn: SourceWeightFn, budget: MixBudget
) -> DataFrame:
    """Return each source's size, its ``target``, and the word count of all preceding sources."""
    size = col("source_size")
    source_sizes = settle(
        doc_stats.groupBy("stratum", "source").agg(F.sum("size").alias("source_size"))
    )
    ordered = with_running_totals(
        source_sizes, ["stratum"], {"position": lit(1), "through": size}
    )
    weight = weight_fn(col("source"), (col("position") - 1).cast("int")).cast("double")
    sources = settle(
        ordered.select(
            "stratum",
            size,
            (col("through") - size).alias("before_source"),
            greatest(weight, lit(0.0)).alias("weight"),
            (size * float(budget.max_epochs)).alias("most"),
        )
    )
    target = least(
        "most", col("weight") * _solve_words_per_weight(sources, budget.scale)
    )
    return sources.select("stratum", size, "before_source", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, scale: float) -> float:
    """Return the number of words per unit of weight, found by water-filling.

    Allocates the budget by weight, then redistributes the shortfall of capped sources until no
    further source reaches its cap.
    """
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * words_per_weight < col("most")
        totals = sources.agg(
            (scale * F.sum("source_size")).alias("budget"),
            F.sum(when(is_uncapped, 0.0).otherwise(col("most"))).alias("supplied"),
            F.sum(when(is_uncapped, col("weight"))).alias("weight"),
            count_if(is_uncapped).alias("n_open"),
        ).first()
        if not totals.weight or totals.n_open == n_uncapped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (totals.budget - totals.supplied) / totals.weight
        )
        n_uncapped = totals.n_open
