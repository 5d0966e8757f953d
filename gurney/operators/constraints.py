"""Data quality checks for the star schema's key, not-null and foreign key constraints.

Parquet does not enforce constraints, so jobs count violations before they publish.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gurney.operators.joins import with_region_name
from gurney.operators.star import with_total_flag
from gurney.schemas import GRAIN
from gurney.sources.tables import StarSchema


class IntegrityError(Exception):
    """A job's output failed a check and was not published."""


def region_violations(regions: DataFrame) -> DataFrame:
    """Count duplicate or null region codes, and null region names."""
    return _count_violations(
        "dim_region",
        regions,
        primary_key=F.count("*") - count_distinct("region_code"),
        not_null_region_name=_count_nulls("region_name"),
    )


def installation_violations(installations: DataFrame) -> DataFrame:
    """Count duplicate or null installation ids and names."""
    name_violations = _count_violations(
        "dim_installation",
        installations,
        unique_name=F.count("installation_name") - count_distinct("installation_name"),
        not_null_installation_name=_count_nulls("installation_name"),
    )
    return name_violations.union(
        _count_duplicates(
            "dim_installation", "primary_key", installations, "installation_id"
        )
    )


def fact_violations(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Count duplicate or null fact ids, null grain columns, and facts of unknown installations."""
    per_installation = facts.groupBy("installation_id").agg(
        F.count("installation_id").alias("n_facts"),
        *(_count_nulls(column).alias(f"not_null_{column}") for column in GRAIN),
    )
    known_ids = (
        installations.select("installation_id")
        .distinct()
        .withColumn("known", lit(True))
    )
    violations = _count_violations(
        "fact_ed_daily",
        per_installation.join(known_ids, "installation_id", "left"),
        **{f"not_null_{column}": F.sum(f"not_null_{column}") for column in GRAIN},
        foreign_key=F.sum(when(col("known").isNull(), col("n_facts"))),
    )
    return violations.union(
        _count_duplicates("fact_ed_daily", "primary_key", facts, "fact_id")
    )


def declared_violations(star: StarSchema) -> DataFrame:
    """Return ``(table_name, rule, n_violations)`` for the ten constraints required to publish."""
    return (
        region_violations(star.regions)
        .union(installation_violations(star.installations))
        .union(fact_violations(star.facts, star.installations))
    )


def audit_constraints(star: StarSchema) -> DataFrame:
    """Check the declared constraints, plus two non-blocking ones: known region and unique grain."""
    unmatched = with_region_name(star.installations, star.regions, "left_anti")
    complete_facts = star.facts.dropna(subset=list(GRAIN))
    grain = ("unix_date(date)", "installation_id", "metric")
    return (
        declared_violations(star)
        .union(
            _count_violations(
                "dim_installation", unmatched, foreign_key=F.count("region_code")
            )
        )
        .union(
            _count_duplicates("fact_ed_daily", "unique_grain", complete_facts, *grain)
        )
    )


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``IntegrityError`` if any rule is violated."""
    failures = [row for row in violations.collect() if row["n_violations"]]
    if failures:
        raise IntegrityError(
            "; ".join(f"{table} {rule}: {n}" for table, rule, n in failures)
        )


def require_equal(label: str, actual: int, expected: int) -> None:
    """Raise ``IntegrityError`` if the row counts differ, meaning rows were lost or duplicated."""
    if actual != expected:
        raise IntegrityError(f"{label}: found {actual} rows, expected {expected}")


def count_total_rows(installations: DataFrame) -> DataFrame:
    """Return ``n_totales``, the number of region total rows in the installation dimension."""
    total_count = count_if(col("is_region_total") == 1)
    return with_total_flag(installations).agg(total_count.alias("n_totales"))


def load_counts(star: StarSchema, raw_installation: DataFrame) -> DataFrame:
    """Return the row counts of the star schema and staging tables as a single row."""
    counts = [
        star.regions.agg(F.count("*").alias("n_regions")),
        star.installations.agg(F.count("*").alias("n_installations")),
        count_total_rows(star.installations),
        star.facts.agg(F.count("*").alias("n_fact_rows")),
        raw_installation.agg(F.count("*").alias("n_raw_rows")),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _count_nulls(column: str) -> Column:
    return count_if(col(column).isNull())


def _count_violations(table_name: str, rows: DataFrame, **rules: Column) -> DataFrame:
    """Return one violation count per rule, computed in a single aggregation."""
    rule_counts = [
        struct(lit(rule).alias("rule"), coalesce(count, lit(0)).alias("n_violations"))
        for rule, count in rules.items()
    ]
    aggregated = rows.agg(array(*rule_counts).alias("findings"))
    return aggregated.select(lit(table_name).alias("table_name"), inline("findings"))


def _count_duplicates(
    table_name: str, rule: str, rows: DataFrame, key_expr: str, *group_cols: str
) -> DataFrame:
    """Count rows minus distinct non-null values of SQL ``key_expr``, within ``group_cols``.

    Ids and day numbers are mostly consecutive integers, so they are packed into 64-bit bitmaps
    to reduce the shuffle size.
    """
    bitmaps = rows.groupBy(expr(f"shiftright({key_expr}, 6)"), *group_cols).agg(
        F.count("*").alias("n_rows"),
        expr(f"bit_or(shiftleft(1L, int({key_expr} & 63)))").alias("seen"),
    )
    n_duplicates = col("n_rows") - coalesce(bit_count("seen"), lit(0))
    return _count_violations(table_name, bitmaps, **{rule: F.sum(n_duplicates)})
