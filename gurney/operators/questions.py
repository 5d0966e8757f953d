"""Standard capacity queries over the star schema.

Facts are not deduplicated here. They are aggregated per installation before any join, so the joins
shuffle one row per installation regardless of how many facts it has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from gurney.functions.dates import weekday_name
from gurney.functions.statistics import pooled_mean, sum_and_count
from gurney.functions.text import is_total_name
from gurney.operators.figures import filter_by_metric
from gurney.operators.joins import with_region_name
from gurney.operators.ordering import (
    rank_small_table,
    repeat_rows,
    with_running_totals,
    top_k,
)
from gurney.schemas import OCCUPANCY, PATIENTS, REGION_TOTAL, STAYS_24H
from gurney.sources.tables import StarSchema


def top_long_stay(facts: DataFrame, installations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` facilities by mean number of patients on a stretcher for 24+ hours.

    Means are rounded to whole patients, as published, before ranking. Ties are broken by name.
    """
    means = (
        filter_by_metric(facts, STAYS_24H)
        .groupBy("installation_id")
        .agg(
            F.round(avg("value")).alias("avg_patients_24h_plus"),
            count("value").alias("n_days"),
        )
    )
    order = [desc("avg_patients_24h_plus"), "installation_name"]
    return top_k(means.join(installations, "installation_id"), order, k).select(
        "position", "installation_name", "avg_patients_24h_plus", "n_days"
    )


def region_occupancy(star: StarSchema) -> DataFrame:
    """Rank regions by mean occupancy, using their published region totals.

    Averaging facility rates would give a three-stretcher clinic the same weight as a teaching
    hospital.
    """
    rates = filter_by_metric(star.facts, OCCUPANCY, REGION_TOTAL)
    sums = rates.groupBy("installation_id").agg(*sum_and_count())
    means = (
        with_region_name(sums.join(star.installations, "installation_id"), star.regions)
        .groupBy("region_name")
        .agg(F.round(pooled_mean()).alias("avg_occupation_pct"))
    )
    return rank_small_table(means, [desc("avg_occupation_pct"), "region_name"])


def daily_volume(facts: DataFrame) -> DataFrame:
    """Sum patients on stretchers across all facilities for each date, ordered by date."""
    return (
        filter_by_metric(facts, PATIENTS)
        .groupBy("date")
        .agg(F.sum("value").alias("total_patients_sur_civiere"))
        .select(
            "date", weekday_name("date").alias("week_day"), "total_patients_sur_civiere"
        )
        .orderBy("date")
    )


def installations_per_region(installations: DataFrame, regions: DataFrame) -> DataFrame:
    """Count each region's installation dimension rows, with and without region totals."""
    counts = (
        with_region_name(installations, regions)
        .groupBy("region_name")
        .agg(
            count("*").alias("installations_per_region"),
            count_if(~is_total_name("installation_name")).alias(
                "facilities_per_region"
            ),
        )
    )
    return rank_small_table(counts, [desc("installations_per_region"), "region_name"])


def largest_facilities(installations: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` facilities with the most stretchers, breaking ties by name."""
    facilities = installations.where(~is_total_name("installation_name"))
    order = [desc("stretchers"), "installation_name"]
    return top_k(facilities.select("installation_name", "stretchers"), order, k)


def zero_capacity_counts(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Count the facts that report patients on stretchers at each facility with zero stretchers."""
    return (
        filter_by_metric(facts, PATIENTS)
        .where(col("value") > 0)
        .groupBy("installation_id")
        .agg(count("*").alias("n_facts"))
        .join(installations.where(col("stretchers") == 0), "installation_id")
        .select("installation_name", "stretchers", "n_facts")
    )


def zero_capacity_facts(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Expand ``zero_capacity_counts`` to one row per matching fact."""
    repeated = repeat_rows(zero_capacity_counts(facts, installations), "n_facts")
    return repeated.select("installation_name", "stretchers")


def answer_all_questions(star: StarSchema) -> DataFrame:
    """Union all query results into one ``(question, position, label, figure)`` table."""

    def format_answer(
        question: str, df: DataFrame, label_col: str, value_col: str
    ) -> DataFrame:
        return df.select(
            lit(question).alias("question"),
            col("position").cast("bigint"),
            col(label_col).cast("string").alias("label"),
            col(value_col).cast("double").alias("figure"),
        )

    long_stay = top_long_stay(star.facts, star.installations)
    volume = rank_small_table(daily_volume(star.facts), ["date"])
    region_sizes = installations_per_region(star.installations, star.regions)
    largest = largest_facilities(star.installations)
    counts = zero_capacity_counts(star.facts, star.installations)
    counts = with_running_totals(
        counts, ["installation_name"], {"last": col("n_facts")}
    )
    position = col("last") - col("n_facts") + col("copy")
    zero_capacity = repeat_rows(counts, "n_facts").withColumn("position", position)
    return (
        format_answer(
            "long_stay", long_stay, "installation_name", "avg_patients_24h_plus"
        )
        .union(
            format_answer(
                "occupancy", region_occupancy(star), "region_name", "avg_occupation_pct"
            )
        )
        .union(format_answer("volume", volume, "date", "total_patients_sur_civiere"))
        .union(
            format_answer(
                "installations", region_sizes, "region_name", "installations_per_region"
            )
        )
        .union(format_answer("largest", largest, "installation_name", "stretchers"))
        .union(
            format_answer(
                "zero_capacity", zero_capacity, "installation_name", "stretchers"
            )
        )
    )
