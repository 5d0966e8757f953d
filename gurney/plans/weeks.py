"""Look up one reporting week in a stored star schema, pivoted to the source report's layout."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit, max_by, when

from gurney.operators.joins import with_region_name
from gurney.plans import months
from gurney.session import run_concurrently
from gurney.sources.store import Store
from gurney.sources.tables import StarSchema

DAYS_PER_WEEK = 7


def publish_star_by_date(star: StarSchema, store: Store) -> None:
    """Publish all rows of an external star schema, without validation, partitioned for date lookups.

    A star schema written by a load or refresh already has this layout.
    """
    run_concurrently(
        store.spark,
        lambda: store.replace("dim_region", star.regions),
        lambda: store.replace("dim_installation", star.installations),
        lambda: months.write_loaded(store, star.facts),
    )
    store.publish()


def lookup_week(store: Store, start_date: date) -> DataFrame:
    """Return one row per installation and metric with facts in the week, with a column per day.

    Each day takes the value of its latest fact, and ``is_region_total`` comes from the week's
    latest fact. ``n_days`` counts the days with a fact, and ``n_facts`` counts all facts, including
    superseded ones. Names are null when they are missing from the dimension tables.
    """
    facts = months.read_dates(
        store, start_date, start_date + timedelta(DAYS_PER_WEEK - 1)
    )
    fact_ids_by_day = [
        when(col("day") == offset, col("fact_id")) for offset in range(DAYS_PER_WEEK)
    ]
    pivoted = (
        facts.withColumn("day", datediff("date", lit(start_date)))
        .groupBy("installation_id", "metric")
        .agg(
            max_by("is_region_total", "fact_id").alias("is_region_total"),
            *(
                max_by("value", ids).alias(f"day_{day}")
                for day, ids in enumerate(fact_ids_by_day, start=1)
            ),
            expr("bit_count(bit_or(shiftleft(1, day)))").alias("n_days"),
            count("*").alias("n_facts"),
        )
    )
    name_cols = ("installation_name", "region_name")
    installations = with_region_name(
        store.read("dim_installation"), store.read("dim_region"), "left"
    )
    report = pivoted.join(
        installations.select("installation_id", *name_cols), "installation_id", "left"
    )
    return report.select(*pivoted.columns[:2], *name_cols, *pivoted.columns[2:])
