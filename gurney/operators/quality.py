"""Data quality checks that reconcile published metrics, plus sampling for manual audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    least,
    lit,
    regexp_extract,
    sha2,
    struct,
    when,
)

from gurney.functions.text import integer, is_total_name, padded_code
from gurney.operators.figures import pivot_daily_metrics
from gurney.operators.joins import join_lookup
from gurney.operators.ordering import top_k_per_group
from gurney.schemas import OCCUPANCY, PATIENTS, STAYS_24H, STAYS_48H
from gurney.session import materialize

_REGION_METRIC_KEY = ("extraction_date", "region_code", "date", "metric")


def _filter_additive_metrics(raw: DataFrame) -> DataFrame:
    """Drop occupancy rates, which are not additive, and parse ``value`` as an integer."""
    return raw.where(col("metric") != OCCUPANCY).withColumn("value", integer("value"))


def _sum_where(condition: Column) -> Column:
    return F.sum(when(condition, col("value")))


def reconcile_totals(raw_installation: DataFrame) -> DataFrame:
    """Compare each region's published totals with the sum of its facilities, per report date."""
    is_total = col("is_region_total") == "True"
    return (
        _filter_additive_metrics(raw_installation)
        .withColumn("region_code", padded_code("region_code"))
        .groupBy(*_REGION_METRIC_KEY)
        .agg(
            _sum_where(~is_total).alias("facility_sum"),
            _sum_where(is_total).alias("total_sum"),
            count_if(~is_total & col("value").isNull()).alias("n_missing"),
        )
        .withColumn("difference", col("total_sum") - col("facility_sum"))
    )


def reconcile_region_pages(
    raw_region: DataFrame, raw_installation: DataFrame
) -> DataFrame:
    """Find mismatched or unmatched values between region pages and facility page totals.

    Both sides are unioned and aggregated once, instead of using two aggregations and an outer join.
    """
    region_page_values = (
        _filter_additive_metrics(raw_region)
        .withColumn("region_code", regexp_extract("region", r"\(([0-9]{2})\)", 1))
        .where(~is_total_name("region") & (col("region_code") != ""))
        .select(*_REGION_METRIC_KEY, "value", lit(True).alias("on_page"))
    )
    facility_page_totals = (
        _filter_additive_metrics(raw_installation)
        .where(col("is_region_total") == "True")
        .withColumn("region_code", padded_code("region_code"))
        .select(*_REGION_METRIC_KEY, "value", lit(False).alias("on_page"))
    )
    on_page = col("on_page")
    page_sum = _sum_where(on_page)
    total_sum = _sum_where(~on_page)
    status = (
        when(bool_and(on_page), "page_only")
        .when(bool_and(~on_page), "total_only")
        .when(~page_sum.eqNullSafe(total_sum), "differs")
    )
    return (
        region_page_values.unionByName(facility_page_totals)
        .groupBy(*_REGION_METRIC_KEY)
        .agg(
            page_sum.alias("page_sum"),
            total_sum.alias("total_sum"),
            status.alias("status"),
        )
        .where(col("status").isNotNull())
    )


def find_occupancy_mismatches(
    facts: DataFrame, installations: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Find facility days where the published occupancy does not match patients / stretchers.

    Differences of up to ``tolerance`` percentage points are allowed.
    """
    capacities = installations.where(col("stretchers") > 0)
    patients = col(PATIENTS)
    published_pct = col(OCCUPANCY)
    stretchers = col("stretchers")
    return (
        pivot_daily_metrics(facts, [PATIENTS, OCCUPANCY])
        .join(capacities, "installation_id")
        .where(
            F.abs(100 * patients - published_pct * stretchers) > tolerance * stretchers
        )
        .select(
            "installation_id",
            "date",
            "stretchers",
            patients.alias("patients"),
            published_pct.alias("published_pct"),
            (100 * patients / stretchers).alias("computed_pct"),
        )
    )


def find_inconsistent_stay_counts(facts: DataFrame) -> DataFrame:
    """Return one row per installation, day and ``rule`` violated by the three patient counts."""
    count_metrics = [PATIENTS, STAYS_24H, STAYS_48H]
    rules = {
        "negative": least(*count_metrics) < 0,
        "24h_over_all": col(STAYS_24H) > col(PATIENTS),
        "48h_over_24h": col(STAYS_48H) > col(STAYS_24H),
    }
    violations = array(*(when(condition, rule) for rule, condition in rules.items()))
    return (
        pivot_daily_metrics(facts, count_metrics, level=None)
        .select(
            "installation_id", "date", explode(violations).alias("rule"), *count_metrics
        )
        .where(col("rule").isNotNull())
    )


def draw_audit_sample(
    facts: DataFrame, installations: DataFrame, per_stratum: int = 20
) -> DataFrame:
    """Draw a deterministic sample, stratified by region and metric.

    Each stratum takes the facts whose ids have the lowest SHA-256 digests. The lowest 1/64 of the
    hash range fills nearly every stratum, so only those rows are joined and sorted. Underfilled
    strata, which are small, are resampled from all their facts.
    """
    stratum = struct("region_code", "metric").alias("stratum")
    join_key = struct("installation_id", "metric").alias("source")
    strata_lookup = materialize(
        facts.groupBy("installation_id", "metric")
        .count()
        .join(installations, "installation_id", "left")
        .select(join_key, stratum, "installation_name", "count")
    )
    digest = sha2(col("fact_id").cast("string"), 256)
    candidates = facts.select(join_key, "fact_id", "date", "value")

    def sample_by_digest(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("digest", digest)
        return top_k_per_group(hashed, ["stratum"], ["digest", "fact_id"], per_stratum)

    prefiltered = materialize(candidates.where(digest < "04"))
    initial_sample = materialize(
        sample_by_digest(join_lookup(prefiltered, strata_lookup, "source"))
    )
    full_strata = initial_sample.where(col("position") == per_stratum)
    underfilled_strata = materialize(
        strata_lookup.join(full_strata, "stratum", "left_anti")
    )
    sample = initial_sample.join(full_strata, "stratum", "left_semi").unionByName(
        sample_by_digest(join_lookup(candidates, underfilled_strata, "source"))
    )
    stratum_sizes = strata_lookup.groupBy("stratum").agg(
        F.sum("count").alias("stratum_size")
    )
    return sample.join(stratum_sizes, "stratum").select(
        "fact_id",
        "stratum.*",
        "position",
        "stratum_size",
        "installation_name",
        "date",
        "value",
    )
