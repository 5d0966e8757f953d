"""Exact order statistics from value counts.

Values are integers, so billions of facts aggregate to a small ``(value, n)`` table before any
sort. Even that table is never processed in a single task: it is partitioned into value ranges
(bands), and only the per-band totals are combined across a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from gurney.operators.joins import join_null_safe

# Maximum number of distinct integer values per band.
BAND_WIDTH = 2**16
# A box plot's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, value, n)`` counts. Missing values are counted under a null ``value``."""
    return df.groupBy(*by, "value").agg(count("*").alias("n"))


def merge_value_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge value counts into coarser groups."""
    return counts.groupBy(*by, "value").agg(F.sum("n").alias("n"))


def with_ranks(
    counts: DataFrame, by: Sequence[str], band_width: int = BAND_WIDTH
) -> DataFrame:
    """Add the group's non-null count (``size``) and cumulative count by value (``at_most``)."""
    banded = counts.withColumn("_band", floor(col("value") / band_width))
    group_window = Window.partitionBy(*by)
    band_offsets = (
        banded.groupBy(*by, "_band")
        .agg(F.sum(_non_null_count()).alias("_in_band"))
        .select(
            *by,
            "_band",
            (
                F.sum("_in_band").over(group_window.orderBy("_band")) - col("_in_band")
            ).alias("_below"),
            F.sum("_in_band").over(group_window).alias("size"),
        )
    )
    rank_in_band = F.sum(_non_null_count()).over(
        Window.partitionBy(*by, "_band").orderBy("value")
    )
    joined = join_null_safe(banded, band_offsets, [*by, "_band"])
    return joined.withColumn("at_most", col("_below") + rank_in_band).drop(
        "_band", "_below"
    )


def quantile(p: float) -> Column:
    """Aggregate ``with_ranks`` rows to the linearly interpolated value at index (size - 1) * p."""
    position = (col("size") - 1) * p
    lower = F.min(when(col("at_most") > floor(position), col("value")))
    upper = F.min(when(col("at_most") > ceil(position), col("value")))
    return lower + F.max(position - floor(position)) * (upper - lower)


def summarize(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_missing``, the five-number summary and the ``mean`` for each group."""
    return (
        with_ranks(counts, by)
        .groupBy(*by)
        .agg(
            count_where(col("value").isNotNull()).alias("n"),
            count_where(col("value").isNull()).alias("n_missing"),
            F.min("value").alias("min"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            try_divide(F.sum(col("value") * col("n")), F.max("size")).alias("mean"),
            quantile(0.75).alias("q3"),
            F.max("value").alias("max"),
        )
    )


def box_summary(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extend ``summarize`` with box plot whiskers and ``n_outliers``. ``by`` must not be empty."""
    summary = summarize(counts, by)
    counts_with_stats = join_null_safe(
        counts, summary.withColumnRenamed("n", "size"), by
    )
    inlier_value = when(outlier_side().isNull(), col("value"))
    stat_cols = [name for name in summary.columns if name not in (*by, "n")]
    return counts_with_stats.groupBy(*by).agg(
        F.max("size").alias("n"),
        *(F.max(name).alias(name) for name in stat_cols),
        F.min(least(inlier_value, "q1")).alias("whisker_low"),
        F.max(greatest(inlier_value, "q3")).alias("whisker_high"),
        count_where(outlier_side().isNotNull()).alias("n_outliers"),
    )


def outlier_side(q1: str = "q1", q3: str = "q3") -> Column:
    """Return ``low`` or ``high`` if ``value`` is strictly outside the IQR fences, else null."""
    margin = IQR_MULTIPLIER * (col(q3) - col(q1))
    value = col("value")
    return when(value < col(q1) - margin, "low").when(value > col(q3) + margin, "high")


def count_where(condition: Column) -> Column:
    """Sum the value counts of the rows that match ``condition``."""
    return coalesce(F.sum(when(condition, col("n"))), lit(0))


def _non_null_count() -> Column:
    return when(col("value").isNotNull(), col("n")).otherwise(0)
