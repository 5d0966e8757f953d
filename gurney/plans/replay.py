"""Replay quarantined staging rows into the star schema after repairing their dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from gurney.functions.text import integer, real_date
from gurney.operators import staging
from gurney.operators.joins import join_lookup
from gurney.plans import quarantine
from gurney.plans.outcomes import FIGURE, stored_figures
from gurney.plans.refresh import refresh_with_changes
from gurney.session import materialize
from gurney.sources.store import Store

_DATE_COLUMNS = ("date", "extraction_date")


def replay_quarantined_rows(corrections: DataFrame, store: Store) -> DataFrame:
    """Repair quarantined rows, upsert those that become valid, and report each row's outcome.

    Applies each row's latest correction, then fixes year rollover by moving back dates that are a
    year late. Valid rows are merged as in a refresh, so an older report never overwrites a newer
    value or capacity. Invalid rows stay in quarantine unchanged. The star schema and quarantine are
    published together, and a second replay releases no further rows.

    Returns every previously quarantined row with its original and repaired dates. Its ``status`` is
    ``held``, ``superseded`` by the ``stored_value``, or else ``replaced`` or ``inserted``,
    depending on whether a fact already existed for that key.
    """
    original_dates = {f"old_{name}": col(name) for name in _DATE_COLUMNS}
    quarantined = quarantine.held_staging(store).withColumns(original_dates)
    corrected = staging.apply_corrections(quarantined, corrections)
    repaired = staging.repair_year_rollover(corrected)
    repaired = materialize(
        repaired.withColumn("is_usable", staging.date_rejection_reason().isNull())
    )
    released = repaired.where("is_usable")

    fact_keys = materialize(staging.get_valid_rows(released).select(*FIGURE).distinct())
    quarantine.release(
        released.withColumns({name: col(f"old_{name}") for name in _DATE_COLUMNS}),
        store,
    )
    changes = refresh_with_changes(released, store)
    before = stored_figures(fact_keys, store, "before", changes.before)
    after = stored_figures(fact_keys, store, "after", changes.after)
    return _build_replay_report(repaired, after.join(before, list(FIGURE), "left"))


def _build_replay_report(repaired: DataFrame, outcomes: DataFrame) -> DataFrame:
    rows = repaired.select(
        "installation",
        "metric",
        *(f"old_{name}" for name in _DATE_COLUMNS),
        *(
            when(col("is_usable"), real_date(name)).alias(name)
            for name in _DATE_COLUMNS
        ),
        integer("value").cast("double").alias("value"),
    )
    join_key = struct(*FIGURE).alias("figure")
    after = col("after")
    outcomes = materialize(outcomes.select(join_key, "before", after))
    replayed = struct(col("extraction_date").alias("report_date"), "value")
    status = (
        when(col("date").isNull(), "held")
        .when(after != replayed, "superseded")
        .when(col("before").isNotNull(), "replaced")
        .otherwise("inserted")
    )
    joined = join_lookup(rows.select("*", join_key), outcomes, "figure", "left")
    stored_value = after["value"].alias("stored_value")
    return joined.select(*rows.columns, status.alias("status"), stored_value)
