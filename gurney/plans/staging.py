"""Jobs that load and repair the staging tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from gurney.operators import deliveries, staging
from gurney.operators.constraints import require_equal
from gurney.operators.joins import join_lookup
from gurney.session import run_concurrently, materialize
from gurney.sources import extracts
from gurney.sources.store import UNPARTITIONED, Store, collect_partition_names

# Target table for each parse outcome of a delivered line.
OUTCOME_TABLES = {
    "installation": "raw_installation",
    "region": "raw_region",
    deliveries.REFUSED: "refused_deliveries",
}
# Broadcast up to this many file IDs (8 bytes each), regardless of the session's threshold.
MAX_BROADCAST_FILES = 8_000_000


def load_deliveries(files: DataFrame, store: Store) -> None:
    """Incrementally load delivered files into staging, quarantining malformed files and lines.

    The ``deliveries`` table tracks the loaded delivery of each path, which makes the load
    idempotent. Each new file is parsed once, on the executor that reads it. Staging is partitioned
    by report date, and ``delivered_parts`` maps each file to the partitions containing its rows,
    so a newer delivery rewrites only the partitions of the delivery it supersedes.
    """
    incoming = files.select(*deliveries.DELIVERY_COLUMNS)
    is_first_load = not store.has("deliveries")
    loaded = incoming.limit(0) if is_first_load else store.read("deliveries")
    latest = store.replace(
        "deliveries", deliveries.get_latest_deliveries(incoming.union(loaded))
    )
    new_file_ids = latest.join(loaded, "file_id", "anti").select("file_id")
    if new_file_ids.count() <= MAX_BROADCAST_FILES:
        new_file_ids = broadcast(new_file_ids)
    validated = deliveries.validate_files(files.join(new_file_ids, "file_id", "semi"))
    parsed = materialize(deliveries.parse_files(validated), by="outcome")
    new_index = parsed.select(
        "file_id", "outcome", extracts.report_date_partition().alias("part")
    ).distinct()
    existing_index = (
        new_index.limit(0) if is_first_load else store.read("delivered_parts")
    )
    retained_index, superseded_index = (
        existing_index.join(latest, "file_id", how) for how in ("semi", "anti")
    )

    def load_table(outcome: str, table: str) -> None:
        partition_col = (
            lit(extracts.UNKNOWN_DATE)
            if outcome == deliveries.REFUSED
            else extracts.report_date_partition()
        )
        if stale_partitions := collect_partition_names(
            superseded_index.where(col("outcome") == outcome), col("part")
        ):
            stored = store.read(table, [*stale_partitions, UNPARTITIONED])
            retained_rows = join_lookup(
                stored, latest.select("file_id"), "file_id"
            ).select(stored.columns)
            store.replace_parts(
                table,
                retained_rows,
                partition_col,
                replaced=[*stale_partitions, UNPARTITIONED],
            )
        store.append_parts(
            table, deliveries.filter_by_outcome(parsed, outcome), partition_col
        )

    run_concurrently(
        store.spark,
        *(
            partial(load_table, outcome, table)
            for outcome, table in OUTCOME_TABLES.items()
        ),
        lambda: store.replace("delivered_parts", new_index.union(retained_index)),
    )
    store.publish()


def repair_year_rollover(store: Store) -> DataFrame:
    """Correct staged dates that are one year too late and return the affected rows."""

    def repair_table(table: str) -> DataFrame:
        staged = store.read(table)
        repaired = staging.repair_year_rollover(staged)
        partition_col = extracts.report_date_partition()
        store.replace_parts(
            table, repaired, partition_col, store.parts(table), store.format(table)
        )
        require_equal(f"repaired {table}", store.read(table).count(), staged.count())
        rollover_rows = staging.find_year_rollover_rows(
            staged, name=table.removeprefix("raw_")
        )
        return rollover_rows.select(lit(table).alias("source"), "*")

    facility_rows, region_rows = run_concurrently(
        store.spark, *(partial(repair_table, table) for table in extracts.TABLES)
    )
    store.publish()
    return facility_rows.union(region_rows)
