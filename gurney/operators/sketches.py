"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
)

from gurney.functions.dates import week_start
from gurney.operators.figures import filter_by_metric
from gurney.operators.joins import join_lookup
from gurney.schemas import FACILITY, FULL_OCCUPANCY, METRICS, OCCUPANCY

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
# KLL sketches of this size have a rank error of about 0.15%, well within the documented 1%.
KLL_SIZE = 2000
# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def region_quantiles(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Estimate quantiles of each metric's facility values, within 1% rank error.

    Results are per region (scope ``region``) and overall (scope ``all``). The facts are scanned
    once; the overall quantiles come from merging the per-region sketches.
    """
    facility_facts = facts.where(
        (col("is_region_total") == FACILITY) & col("value").isNotNull()
    )
    region_lookup = installations.select("installation_id", "region_code")
    values = facility_facts.select("installation_id", "metric", "value")
    sketches = _build_metric_sketches(
        join_lookup(values, region_lookup, "installation_id", "left")
    )
    scope = when(grouping("region_code") == 1, "all").otherwise("region")
    merged = sketches.groupingSets(
        [["region_code", "metric"], ["metric"]], "region_code", "metric"
    ).agg(
        scope.alias("scope"), kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
    )
    return merged.select(
        "scope",
        "region_code",
        "metric",
        kll_sketch_get_n_double("sketch").alias("n"),
        *(
            kll_sketch_get_quantile_double("sketch", lit(p)).alias(name)
            for name, p in QUANTILES.items()
        ),
    )


def _build_metric_sketches(values: DataFrame) -> DataFrame:
    """Build one KLL sketch per region and metric, as ``(region_code, metric, sketch)``.

    Spark falls back to sort-based aggregation once a task holds sketches for more than 128 groups.
    Aggregating each known metric as a separate column of its region's group stays below that
    threshold; unknown metrics get their own groups.
    """
    unknown_metric = when(~col("metric").isin(*METRICS), col("metric"))
    sketches = [
        struct(
            metric.alias("metric"),
            kll_sketch_agg_double(
                when(col("metric") == metric, col("value")), KLL_SIZE
            ).alias("sketch"),
        )
        for metric in (*map(lit, METRICS), col("other"))
    ]
    return (
        values.withColumn("other", unknown_metric)
        .groupBy("region_code", "other")
        .agg(array(*sketches).alias("sketches"))
        .select("region_code", inline("sketches"))
        .where(kll_sketch_get_n_double("sketch") > 0)
    )


def build_overload_sketches(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Count overloaded facts and build an HLL sketch of their facilities, per region and week."""
    installations_with_region = installations.where(col("region_code").isNotNull())
    return (
        filter_by_metric(facts, OCCUPANCY)
        .where(col("value") > FULL_OCCUPANCY)
        .groupBy("installation_id", week_start("date").alias("week_start"))
        .count()
        .join(installations_with_region, "installation_id")
        .groupBy("region_code", "week_start")
        .agg(
            F.sum("count").alias("n_facts"),
            hll_sketch_agg("installation_id", HLL_LOG_REGISTERS).alias("facilities"),
        )
    )


def estimate_overloaded_facilities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct facilities from ``build_overload_sketches`` at all four cube levels."""
    levels = lit(["region_week", "region", "week", "all"])
    estimates = sketches.cube("region_code", "week_start").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("n_facts").alias("n_facts"),
        hll_sketch_estimate(hll_union_agg("facilities")).alias("approx_facilities"),
    )
    return estimates.select(
        "level", "region_code", "week_start", "n_facts", "approx_facilities"
    )
