"""Idempotent maintenance jobs that migrate or compact stored tables without loading new data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gurney.operators import figures, star
from gurney.plans.months import rewrite_months
from gurney.schemas import REGION_TOTAL
from gurney.sources.store import Store

log = logging.getLogger(__name__)


def migrate_total_flag(store: Store) -> int:
    """Add ``is_region_total`` to the installation dimension and return the number flagged."""
    migrated = star.with_total_flag(store.read_in_full("dim_installation"))
    migrated = store.replace("dim_installation", migrated)
    n_flagged = migrated.where(migrated["is_region_total"] == REGION_TOTAL).count()
    store.publish()
    log.info(
        "%d installations in %s are flagged as region totals.", n_flagged, store.folder
    )
    return n_flagged


def compact_facts(store: Store) -> DataFrame:
    """Keep only the current fact per grain key, and return each with its version statistics."""
    single_version_defaults = {"n_versions": lit(1), "conflicting": lit(False)}
    compacted = rewrite_months(
        store,
        lambda df, partitioner: figures.deduplicate_facts(partitioner(df)),
        single_version_defaults,
    )
    store.publish()
    return compacted.whole


def compact_partitions(store: Store, table: str) -> None:
    """Compact each partition that appends have spread over several folders. Rows are unchanged."""
    for partition in store.parts(table):
        if len(store.locations(table, [partition])) > 1:
            store.rewrite_part(
                table,
                partition,
                store.read_in_full(table, [partition]).hint("rebalance"),
            )
    store.publish()
