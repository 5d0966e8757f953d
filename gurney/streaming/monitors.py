"""Streaming jobs that update volumes, averages, alerts and a watch list as facts arrive.

Facts are reduced per installation before being joined to a dimension, to avoid skewed join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from gurney.functions.dates import week_start
from gurney.functions.statistics import pooled_mean, sum_and_count
from gurney.functions.text import is_total_name
from gurney.operators.figures import deduplicate_facts, filter_by_metric
from gurney.operators.joins import with_region_code, with_region_name
from gurney.schemas import (
    FACILITY,
    FACT_ED_DAILY,
    FULL_OCCUPANCY,
    OCCUPANCY,
    PATIENTS,
    REGION_TOTAL,
)
from gurney.session import materialize
from gurney.sources.store import Store
from gurney.streaming.runner import run_stream, upsert_by_week

# Number of days per state row. Overloaded days are stored as a bitmap.
_BLOCK_DAYS = 32


def track_region_volume(
    facts: DataFrame, installations: DataFrame, store: Store, every: str | None = None
) -> None:
    """Maintain ``region_daily_volume``, with revised values replacing the originals.

    Handling revisions requires the current values, which are stored in ``current_patients``. Only
    the weeks affected by a batch are re-aggregated.
    """

    def get_latest_facts(df: DataFrame) -> DataFrame:
        return deduplicate_facts(df).select(*FACT_ED_DAILY.names)

    def process_batch(batch_df: DataFrame) -> None:
        updated_weeks = upsert_by_week(
            store, "current_patients", batch_df, get_latest_facts
        )
        facility_df = filter_by_metric(
            store.read("current_patients", updated_weeks), PATIENTS, FACILITY
        )
        volumes_df = (
            with_region_code(facility_df, installations)
            .groupBy("region_code", "date")
            .agg(
                count("*").alias("n_facilities"),
                count("value").alias("n_reporting"),
                F.sum("value").alias("total_patients"),
            )
        )
        if store.has("region_daily_volume"):
            is_unchanged = ~week_start("date").cast("string").isin(updated_weeks)
            volumes_df = volumes_df.unionByName(
                store.read("region_daily_volume").where(is_unchanged)
            )
        store.replace("region_daily_volume", volumes_df)

    patients_df = filter_by_metric(facts, PATIENTS, level=None)
    run_stream("region_daily_volume", patients_df, store, process_batch, every=every)


def track_weekly_occupancy(
    facts: DataFrame,
    installations: DataFrame,
    regions: DataFrame,
    store: Store,
    every: str | None = None,
) -> None:
    """Maintain ``weekly_region_occupancy`` by adding each batch to the stored sums and counts."""
    key_cols = ["week_start", "region_name"]
    agg_cols = ["total", "n_values", "max_pct"]

    def process_batch(batch_df: DataFrame) -> None:
        batch_aggs_df = batch_df.groupBy(
            "installation_id", week_start("date").alias("week_start")
        ).agg(*sum_and_count(), F.max("value").alias("max_pct"))
        enriched_df = with_region_name(
            batch_aggs_df.join(installations, "installation_id"), regions
        )
        partial_aggs_df = enriched_df.select(*key_cols, *agg_cols)
        if store.has("weekly_region_occupancy"):
            partial_aggs_df = partial_aggs_df.union(
                store.read("weekly_region_occupancy").select(*key_cols, *agg_cols)
            )
        weekly_df = partial_aggs_df.groupBy(*key_cols).agg(
            F.sum("n_values").alias("n_values"),
            F.round(pooled_mean()).alias("avg_occupation_pct"),
            F.max("max_pct").alias("max_pct"),
            F.sum("total").alias("total"),
        )
        store.replace("weekly_region_occupancy", weekly_df)

    occupancy_df = filter_by_metric(facts, OCCUPANCY, REGION_TOTAL).where(
        col("value").isNotNull()
    )
    run_stream(
        "weekly_region_occupancy", occupancy_df, store, process_batch, every=every
    )


def alert_on_overload(
    facts: DataFrame,
    installations: DataFrame,
    store: Store,
    run_days: int = 3,
    every: str | None = None,
) -> None:
    """Append to ``overload_alerts`` each day that ends ``run_days`` consecutive overloaded days.

    The state is one bitmap per facility and block of days. Each block overlaps the end of the
    previous one, so every run fits within a single bitmap regardless of arrival order.
    """
    if not 1 <= run_days <= _BLOCK_DAYS:
        raise ValueError(f"A run lasts from 1 to {_BLOCK_DAYS} days.")
    overlap_days = run_days - 1
    epoch_day = unix_date("date")
    block_ids = sequence(
        floor(epoch_day / _BLOCK_DAYS), floor((epoch_day + overlap_days) / _BLOCK_DAYS)
    )
    bitmaps_df = (
        filter_by_metric(facts, OCCUPANCY, FACILITY)
        .where(col("value") > FULL_OCCUPANCY)
        .withColumn("block", explode(block_ids))
        .withColumn(
            "bit", (epoch_day + overlap_days - col("block") * _BLOCK_DAYS).cast("int")
        )
        .groupBy("installation_id", "block")
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("days"))
    )
    run_mask = 2**run_days - 1
    alert_day = (col("block") * _BLOCK_DAYS + col("bit")).cast("int")

    def process_batch(batch_df: DataFrame) -> None:
        alerts_df = (
            batch_df.withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
            .where(expr("shiftright(days, bit)").bitwiseAND(run_mask) == run_mask)
            .select(
                "installation_id", date_from_unix_date(alert_day).alias("alert_date")
            )
        )
        if store.has("overload_alerts"):
            alerts_df = materialize(alerts_df)
            min_alert_date = alerts_df.agg(F.min("alert_date")).scalar()
            existing_df = store.read("overload_alerts").where(
                col("alert_date") >= min_alert_date
            )
            alerts_df = alerts_df.join(existing_df, alerts_df.columns, "left_anti")
        lookup_df = installations.select(
            "installation_id", "installation_name", "region_code"
        )
        store.append(
            "overload_alerts", alerts_df.join(lookup_df, "installation_id", "left")
        )

    run_stream("overload_alerts", bitmaps_df, store, process_batch, "update", every)


def watch_silent_facilities(
    facts: DataFrame,
    installations: DataFrame,
    store: Store,
    silent_days: int = 7,
    every: str | None = None,
) -> None:
    """Maintain ``silent_facilities``, the facilities with no value for at least ``silent_days``.

    Uses the latest event time rather than processing time, so a late load raises no false alerts.
    """
    last_seen_df = facts.groupBy("installation_id").agg(
        F.max("date").alias("last_date"),
        F.max(when(col("value").isNotNull(), col("date"))).alias("last_value_date"),
    )
    facilities_df = installations.where(~is_total_name("installation_name"))

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        days_silent = datediff("as_of", "last_value_date")
        silent_df = (
            facilities_df.join(batch_df, "installation_id", "left")
            .withColumn("as_of", batch_df.agg(F.max("last_date")).scalar())
            .where(
                col("as_of").isNotNull()
                & (days_silent.isNull() | (days_silent >= silent_days))
            )
            .select("installation_id", "installation_name", "as_of", "last_value_date")
        )
        store.replace(
            "silent_facilities", silent_df.withColumn("days_silent", days_silent)
        )

    run_stream(
        "silent_facilities", last_seen_df, store, process_batch, "complete", every
    )
