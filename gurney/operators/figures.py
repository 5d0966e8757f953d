"""Filter facts by metric and level, and deduplicate them to the latest version.

Reports overlap and are sometimes loaded twice, so the fact table may hold many facts for one
installation, day and metric. The last one loaded, which has the highest id, is the *current* fact,
even if its value is null. Deduplication is an aggregation, so it benefits from map-side partial
aggregation. Afterwards every installation has at most one row per day and metric, so joins and
windows by installation are bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from gurney.schemas import FACILITY, GRAIN, METRICS


def filter_by_metric(
    facts: DataFrame, metric: str, level: int | None = FACILITY
) -> DataFrame:
    """Return one metric's facts for facilities, region totals, or both if ``level`` is ``None``."""
    filtered = facts.where(col("metric") == metric)
    return (
        filtered if level is None else filtered.where(col("is_region_total") == level)
    )


def latest_date(facts: DataFrame) -> Column:
    """Return the maximum fact date as a scalar subquery, used in place of today's date."""
    return facts.agg(F.max("date")).scalar()


def get_current_values(
    facts: DataFrame, metric: str, level: int = FACILITY
) -> DataFrame:
    """``(installation_id, date, fact_id, value)`` of one metric's current figures, nulls included.

    The level is judged after the choice, because a revision may change the flag too.
    """
    return (
        filter_by_metric(facts, metric, level=None)
        .groupBy("installation_id", "date")
        .agg(
            F.max("fact_id").alias("fact_id"),
            max_by("value", "fact_id").alias("value"),
            max_by("is_region_total", "fact_id").alias("level"),
        )
        .where(col("level") == level)
        .drop("level")
    )


def get_reported_values(
    facts: DataFrame, metric: str, level: int = FACILITY
) -> DataFrame:
    """``(installation_id, date, value)`` of one metric's current figures that have a value."""
    return (
        get_current_values(facts, metric, level)
        .where(col("value").isNotNull())
        .drop("fact_id")
    )


def current_fact_agg(metric: str, column: Column) -> Column:
    """Build an aggregate of ``column`` from a metric's current fact, per installation and date."""
    return max_by(column, when(col("metric") == metric, col("fact_id")))


def metric_pivot_columns(
    metrics: Sequence[str], level: int | None = FACILITY
) -> list[Column]:
    """Build an aggregate for each metric's current value, null if that fact is at another level."""
    value = col("value")
    if level is not None:
        value = when(col("is_region_total") == level, value)
    return [current_fact_agg(metric, value).alias(metric) for metric in metrics]


def pivot_daily_metrics(
    facts: DataFrame, metrics: Sequence[str], level: int | None = FACILITY
) -> DataFrame:
    """Pivot to one row per installation and date, with a column for each metric's current value.

    Deduplication and pivoting share one shuffle, with a row per day rather than per day and metric.
    """
    filtered = facts.where(col("metric").isin(*metrics))
    return filtered.groupBy("installation_id", "date").agg(
        *metric_pivot_columns(metrics, level)
    )


def get_nonstandard_metric_facts(facts: DataFrame) -> DataFrame:
    """Return the current facility facts for metrics other than the five standard ones."""
    current_facts = deduplicate_facts(facts.where(~col("metric").isin(*METRICS)))
    return current_facts.where(col("is_region_total") == FACILITY).select(
        *facts.columns
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact per grain key, with its version count and a value conflict flag."""
    n_versions = count("*")
    n_values = count("value")
    has_conflict = (n_values > 0) & (
        (n_values < n_versions) | (F.min("value") < F.max("value"))
    )
    return facts.groupBy(*GRAIN).agg(
        F.max("fact_id").alias("fact_id"),
        *(
            max_by(name, "fact_id").alias(name)
            for name in facts.drop("fact_id", *GRAIN).columns
        ),
        n_versions.alias("n_versions"),
        has_conflict.alias("conflicting"),
    )
