"""An exact edit distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits cannot affect them all, so any string within k
edits contains one segment unchanged at a nearby position (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). Only strings that share such a segment, and therefore a *bucket*, are compared.

Hospital names share long substrings such as "centre de soins de", so bucket sizes are skewed.
Removing the shared segment from both strings leaves them within k edits, so the same argument
applies to the remainder. It also holds after removing a bucket's common prefix and suffix, which
would otherwise keep several of the next buckets oversized too. Oversized buckets are stripped and
split again in this way until each is small.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from gurney.functions.columns import prevent_pushdown
from gurney.operators.joins import join_lookup
from gurney.session import materialize, new_scratch_folder, scratch_scope

# Buckets with more candidate pairs than this are split again. Affects performance, not results.
MAX_BUCKET_PAIRS = 4096


def edit_distance_join(
    probes: DataFrame,
    entries: DataFrame,
    max_edits: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Return ``(block, probe, entry, distance)`` for all same-block pairs within ``max_edits``.

    Both inputs must have the columns ``block`` (the blocking key) and ``text``.
    """
    result_folder = new_scratch_folder(probes.sparkSession)
    with scratch_scope(probes.sparkSession):
        candidates = _assign_bounded_buckets(
            probes, entries, max_edits, max_bucket_pairs
        )
        left = candidates.where("is_probe").select(
            "bucket", "block", col("text").alias("probe")
        )
        right = candidates.where("NOT is_probe").select(
            "bucket", "block", col("text").alias("entry")
        )
        distance = prevent_pushdown(levenshtein("probe", "entry", max_edits)).alias(
            "distance"
        )
        pairs = left.join(right, ["bucket", "block"]).select(
            "block", "probe", "entry", distance
        )
        return materialize(
            pairs.where(col("distance") >= 0).distinct(), folder=result_folder
        )


def _assign_bounded_buckets(
    probes: DataFrame, entries: DataFrame, max_edits: int, max_bucket_pairs: int
) -> DataFrame:
    length_diffs = explode(lit(list(range(-max_edits, max_edits + 1))))
    expanded_probes = probes.select(
        "block", "text", lit(True).alias("is_probe"), length_diffs.alias("surplus")
    )
    candidates = expanded_probes.union(
        entries.select("block", "text", lit(False), lit(0))
    ).withColumns({"bucket": xxhash64("block"), "rest": col("text")})
    finalized = []
    while True:
        candidates = materialize(_bucket_by_segment(candidates, max_edits).distinct())
        oversized = materialize(
            _find_oversized_buckets(candidates, max_edits, max_bucket_pairs)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, candidates)
        flagged = join_lookup(candidates, oversized, "bucket", "left")
        finalized.append(
            flagged.where(col("crowded").isNull()).select(candidates.columns)
        )
        prefix_len = col("prefix")
        suffix_len = col("suffix")
        stripped = substr(
            "rest", prefix_len + 1, F.length("rest") - prefix_len - suffix_len
        )
        candidates = (
            flagged.where("crowded")
            .withColumn("rest", stripped)
            .select(candidates.columns)
        )


def _bucket_by_segment(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to the bucket of every segment it may share, and remove that segment.

    A probe is segmented like an entry that is ``surplus`` characters shorter. Some segment i is
    unchanged with at most i edits before it and the others after it, which bounds its shift.
    """
    segment_shifts = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    remainder, length_diff, segment, shift = map(
        col, ("rest", "surplus", "segment", "shift")
    )
    length = F.length(remainder) - length_diff
    start = floor(segment * length / (max_edits + 1)).cast("int") + shift
    end = floor((segment + 1) * length / (max_edits + 1)).cast("int") + shift
    segment_text = remainder.substr(start + 1, end - start)
    return (
        candidates.select("*", inline(array(*segment_shifts)))
        .where(
            (col("is_probe") | (shift == 0))
            & (F.abs(length_diff - shift) <= max_edits - segment)
        )
        .where((length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .withColumn("bucket", xxhash64("bucket", length, segment, segment_text))
        .withColumn(
            "rest", concat(F.left(remainder, start), substr(remainder, end + 1))
        )
        .drop("segment", "shift")
    )


def _find_oversized_buckets(
    candidates: DataFrame, max_edits: int, max_pairs: int
) -> DataFrame:
    """Return the buckets too large to join. ``crowded`` is true if both join sides have rows.

    Buckets whose remaining text is too short to split are excluded: they hold few rows, nearly
    all matches. ``prefix`` and ``suffix`` are the lengths of the bucket's common prefix and suffix.
    """
    n_pairs = count_if("is_probe").cast("double") * count_if(~col("is_probe"))
    is_splittable = F.max(F.length("rest") - col("surplus")) > max_edits
    is_oversized = (greatest(n_pairs, count("*")) > max_pairs) & is_splittable
    affix_texts = {"first": col("rest"), "last": reverse("rest")}
    bucket_stats = candidates.groupBy("bucket").agg(
        when(is_oversized, n_pairs > 0).alias("crowded"),
        F.min(F.length("rest")).alias("shortest"),
        *(
            array(F.min(text), F.max(text)).alias(name)
            for name, text in affix_texts.items()
        ),
    )
    return (
        bucket_stats.where(col("crowded").isNotNull())
        .withColumn("prefix", _common_prefix_length("first"))
        .withColumn(
            "suffix",
            least(_common_prefix_length("last"), col("shortest") - col("prefix")),
        )
        .select("bucket", "crowded", "prefix", "suffix")
    )


def _common_prefix_length(min_max_col: str) -> Column:
    """Return the common prefix length of the min and max strings, and so of all between them."""
    min_text = col(min_max_col)[0]
    max_text = col(min_max_col)[1]
    char_matches = zip_with(
        split(min_text, ""), split(max_text, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(char_matches, False).cast("int") - 1
    return when(min_text == max_text, F.length(min_text)).otherwise(first_mismatch)
