"""Compute each group's normal range by iteratively removing IQR outliers."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gurney.operators.figures import pivot_daily_metrics, get_nonstandard_metric_facts
from gurney.operators.joins import join_null_safe, with_region_code
from gurney.operators.quantiles import (
    IQR_MULTIPLIER,
    count_where,
    outlier_side,
    summarize,
    value_counts,
)
from gurney.schemas import METRICS
from gurney.session import materialize

# Groups with at most this many distinct values are trimmed in a single task.
MAX_VALUES_IN_TASK = 1_000_000


def region_baselines(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Compute the normal range of current facility values per region and metric."""
    daily_metrics = with_region_code(pivot_daily_metrics(facts, METRICS), installations)
    standard = daily_metrics.unpivot("region_code", METRICS, "metric", "value")
    nonstandard = with_region_code(
        get_nonstandard_metric_facts(facts), installations
    ).select(*standard.columns)
    by = ["region_code", "metric"]
    return trim_outliers(
        value_counts(standard.union(nonstandard).dropna(subset="value"), by), by
    )


def trim_outliers(
    counts: DataFrame, by: Sequence[str], max_values_in_task: int = MAX_VALUES_IN_TASK
) -> DataFrame:
    """Trim each group of value counts until no outliers remain, and return summary statistics.

    A group's counts almost always fit in a single task, which runs all of its passes. Groups with
    too many distinct values fall back to one distributed job per pass.
    """
    counts = materialize(counts)
    large_groups = (
        counts.groupBy(*by)
        .count()
        .where(col("count") > max_values_in_task)
        .drop("count")
    )
    if large_groups.isEmpty():
        flagged = _trim_per_group(counts, by)
    else:
        flagged = _trim_per_group(
            join_null_safe(counts, large_groups, by, "left_anti"), by
        ).unionByName(
            _trim_distributed(join_null_safe(counts, large_groups, by, "left_semi"), by)
        )
    is_inlier = col("removed_in") == 0
    inlier_value = when(is_inlier, col("value"))
    return flagged.groupBy(*by).agg(
        F.max("removed_in").alias("rounds"),
        count_where(~is_inlier).alias("n_removed"),
        count_where(is_inlier).alias("n_kept"),
        F.min(inlier_value).alias("kept_min"),
        (F.sum(inlier_value * col("n")) / count_where(is_inlier)).alias("kept_mean"),
        F.max(inlier_value).alias("kept_max"),
    )


def _init_removal_pass(counts: DataFrame) -> DataFrame:
    return counts.withColumn("removed_in", lit(0))


def _trim_per_group(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``removed_in``, the pass that removed each value, processing each group in pandas."""

    def trim_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        values = group["value"].to_numpy()
        weights = group["n"].to_numpy()
        removed_in = np.zeros(len(group), np.int32)
        for pass_number in count(1):
            cumulative_counts = np.where(removed_in == 0, weights, 0).cumsum()
            positions = (cumulative_counts[-1] - 1) * np.array([0.25, 0.75])
            lower = values[cumulative_counts.searchsorted(np.floor(positions), "right")]
            upper = values[cumulative_counts.searchsorted(np.ceil(positions), "right")]
            q1, q3 = lower + positions % 1 * (upper - lower)
            is_outlier = (values < q1 - IQR_MULTIPLIER * (q3 - q1)) | (
                values > q3 + IQR_MULTIPLIER * (q3 - q1)
            )
            removed_in[is_outlier & (removed_in == 0)] = pass_number
            if pass_number not in removed_in:
                break
        return group.assign(removed_in=removed_in)

    initialized = _init_removal_pass(counts)
    return initialized.groupBy(*by).applyInPandas(trim_group, initialized.schema)


def _trim_distributed(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``removed_in``, the pass that removed each value, without loading a group into one task."""
    flagged = _init_removal_pass(counts)
    for pass_number in count(1):
        quartiles = summarize(flagged.where(col("removed_in") == 0), by).select(
            *by, "q1", "q3"
        )
        is_new_outlier = (col("removed_in") == 0) & outlier_side().isNotNull()
        removed_in = when(is_new_outlier, pass_number).otherwise(col("removed_in"))
        updated = join_null_safe(flagged, quartiles, by).withColumn(
            "removed_in", removed_in
        )
        flagged = materialize(updated.drop("q1", "q3"))
        if flagged.where(col("removed_in") == pass_number).isEmpty():
            break
    return flagged
