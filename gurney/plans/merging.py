"""Merge duplicate installations so that each facility has a single history, and undo such merges.

A *cluster* is a connected component of linked installations, and its lowest id is the survivor. A
cluster of two or more retains only its latest fact per date and metric. Merges are lossless: a
retired installation keeps its full row in ``installation_aliases``, a reassigned fact keeps its
``original_id``, and a superseded fact goes to ``displaced_facts``. Merging and splitting therefore
share one implementation, which reassigns all of these to the clusters formed by a set of links.

Only month partitions in which a fact is moved, displaced or restored are rewritten. Merging a name
first misspelled last week rewrites one month, regardless of the length of the survivor's history.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from gurney.functions.text import is_total_name
from gurney.operators import constraints, names, sizing
from gurney.operators.components import connected_components
from gurney.operators.joins import join_lookup
from gurney.plans import months
from gurney.plans.aliases import own_id, under_own_ids
from gurney.session import run_concurrently, materialize
from gurney.sources.store import Store
from gurney.sources.tables import ALIASES_TABLE, DISPLACED_FACTS_TABLE

_LINK_COLUMNS = ("installation_id", "other_id")


def merge_name_variants(store: Store) -> DataFrame:
    """Merge installations whose names are spelling variants. Returns facts like ``merge_linked``."""
    duplicates = names.find_duplicate_installations(store.read("dim_installation"))
    return merge_linked(materialize(duplicates), store)


def merge_linked(links: DataFrame, store: Store) -> DataFrame:
    """Merge the installations linked by the id pairs in ``links``, preserving all earlier merges.

    Links to unknown ids are ignored. Returns the resulting fact table, with each fact's
    ``original_id``, the ``merged_id`` it was assigned to before this job, and an ``action`` of
    ``kept``, ``moved`` or ``restored``.
    """
    all_installations = _read_all_installations(store)
    valid_links = _with_survivor_ids(
        links.toDF(*_LINK_COLUMNS), all_installations
    ).select(*_LINK_COLUMNS)
    existing_links = all_installations.select("installation_id", "merged_id")
    return _apply_merge_mapping(
        all_installations,
        connected_components(valid_links.union(existing_links)),
        store,
    )


def split(decisions: DataFrame, store: Store) -> DataFrame:
    """Undo revoked ``merge_decisions``, as if only the remaining decisions had been applied.

    Aliases that no chain of decisions explains were created by other means and are preserved.
    Decisions that have not been applied yet are ignored. Returns facts like ``merge_linked``.
    """
    all_installations = _read_all_installations(store)
    resolved_decisions = _with_survivor_ids(decisions, all_installations)
    applied_decisions = materialize(
        resolved_decisions.where("installation_id_survivor = other_id_survivor")
    )
    components = connected_components(applied_decisions.select(*_LINK_COLUMNS))
    aliases = all_installations.where("installation_id <> merged_id").select(
        "installation_id", "merged_id"
    )
    alias_roots = aliases
    for id_column in aliases.columns:
        joined = join_lookup(
            alias_roots, components.toDF(id_column, "root"), id_column, "left"
        )
        alias_roots = joined.withColumn(
            f"{id_column}_root", coalesce("root", id_column)
        ).drop("root")
    independent_aliases = alias_roots.where(
        "installation_id_root <> merged_id_root"
    ).select(aliases.columns)
    active_links = applied_decisions.where(col("revoked_on").isNull()).select(
        *_LINK_COLUMNS
    )
    return _apply_merge_mapping(
        all_installations,
        connected_components(active_links.union(independent_aliases)),
        store,
    )


def unmerge_installations(installation_ids: Collection[int], store: Store) -> DataFrame:
    """Unmerge the given retired ids, however they were merged. Returns facts like ``split``."""
    all_installations = _read_all_installations(store)
    remaining = all_installations.where(~col("installation_id").isin(*installation_ids))
    return _apply_merge_mapping(
        all_installations, remaining.select("installation_id", "merged_id"), store
    )


def _read_all_installations(store: Store) -> DataFrame:
    """Read active and retired installations, each with its survivor id as ``merged_id``."""
    dimension = store.read_in_full("dim_installation")
    active = dimension.withColumn("merged_id", col("installation_id"))
    if not store.has(ALIASES_TABLE):
        return active
    # The total flag may have been added to the dimension after a row was retired.
    total_flag = coalesce(
        "is_region_total", is_total_name("installation_name").cast("int")
    )
    retired = store.read_in_full(ALIASES_TABLE).withColumn(
        "is_region_total", total_flag
    )
    return active.union(retired.select(*dimension.columns, "survivor_id"))


def _with_survivor_ids(links: DataFrame, all_installations: DataFrame) -> DataFrame:
    """Add the current survivor id of each endpoint, dropping links to unknown installations."""
    for id_column in _LINK_COLUMNS:
        survivors = all_installations.select("installation_id", "merged_id").toDF(
            id_column, f"{id_column}_survivor"
        )
        links = join_lookup(links, survivors, id_column)
    return links


def _apply_merge_mapping(
    all_installations: DataFrame, root_mapping: DataFrame, store: Store
) -> DataFrame:
    """Publish the star schema with only the ids in ``root_mapping`` merged, each into its root."""
    joined = all_installations.join(
        root_mapping.toDF("installation_id", "root"), "installation_id", "left"
    )
    assignments = materialize(
        joined.withColumn("survivor_id", coalesce("root", "installation_id"))
    )
    is_survivor = col("installation_id") == col("survivor_id")
    active = assignments.where(is_survivor).select(
        all_installations.drop("merged_id").columns
    )
    key_columns = active.columns[:2]
    attribute_columns = active.columns[2:]
    survivors = active.select(key_columns).toDF("survivor_id", "survivor_name")
    retired = join_lookup(assignments.where(~is_survivor), survivors, "survivor_id")
    aliases = retired.select(*key_columns, *survivors.columns, *attribute_columns)

    members = _affected_installations(assignments)
    with sizing.tasks_sized_for(store.read(months.FACTS)):
        facts, aliases, _ = run_concurrently(
            store.spark,
            partial(_reassign_facts, members, store),
            partial(store.replace, ALIASES_TABLE, aliases),
            partial(store.replace, "dim_installation", active),
        )
    referenced_ids = facts.select("installation_id").distinct()
    n_retired_in_use = referenced_ids.join(aliases, "installation_id").count()
    constraints.require_equal("retired ids in use", n_retired_in_use, 0)
    store.publish()
    return facts.withColumn("original_id", own_id())


def _affected_installations(assignments: DataFrame) -> DataFrame:
    """Return installations in a multi-member cluster (``is_pooled``) or just split from one."""
    is_pooled = col("is_pooled")
    was_retired = col("installation_id") != col("merged_id")
    clusters = assignments.groupBy("survivor_id").agg(
        (count("*") > 1).alias("is_pooled")
    )
    members = join_lookup(assignments, clusters, "survivor_id").where(
        is_pooled | was_retired
    )
    return materialize(
        members.select("installation_id", "survivor_id", "merged_id", is_pooled)
    )


def _reassign_facts(members: DataFrame, store: Store) -> DataFrame:
    """Reassign the members' facts to their survivors and return the full updated fact table."""
    retained, displaced = _split_retained_and_displaced(_read_all_facts(store), members)
    reassigned_dates = retained.where("NOT (installation_id <=> held_under)").select(
        "date"
    )
    newly_displaced_dates = displaced.where("held_under IS NOT NULL").select("date")
    affected_months, months_with_duplicates = run_concurrently(
        store.spark,
        partial(
            months.months_touched, store, reassigned_dates.union(newly_displaced_dates)
        ),
        partial(
            months.months_of, retained.where("held_under IS NULL AND NOT is_pooled")
        ),
    )
    partitions = months.parts_for(affected_months)
    audit_defaults = {"merged_id": col("installation_id"), "action": lit("kept")}
    existing = store.read_in_full(months.FACTS, partitions).withColumns(audit_defaults)
    unaffected = store.read_in_full(
        months.FACTS, set(store.parts(months.FACTS)) - partitions
    )

    member_lookup = members.select(col("installation_id").alias("owner"), "is_pooled")
    joined = join_lookup(
        existing.withColumn("owner", own_id()), member_lookup, "owner", "left"
    )
    non_member_facts = joined.where(col("is_pooled").isNull()).select(existing.columns)
    member_facts = retained.where(
        months.month().cast("string").isin(affected_months)
    ).select(existing.columns)
    facts_before = _read_all_facts(store, partitions).drop("held_under")
    written, n_displaced, n_before = run_concurrently(
        store.spark,
        partial(
            months.write_months,
            store,
            affected_months,
            non_member_facts.union(member_facts),
            months_with_duplicates,
            audit_defaults,
        ),
        lambda: store.replace(
            DISPLACED_FACTS_TABLE, displaced.select(facts_before.columns)
        ).count(),
        facts_before.count,
    )
    constraints.require_equal(
        "held and displaced facts", written.count() + n_displaced, n_before
    )
    return written.unionByName(unaffected.withColumns(audit_defaults))


def _read_all_facts(
    store: Store, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read the fact table and all displaced facts, keyed by their original installation ids.

    ``partitions`` restricts only the fact table read. ``held_under`` is a fact's current
    installation id in the fact table, or null if the fact is displaced.
    """
    stored = store.read_in_full(months.FACTS, partitions)
    active_facts = under_own_ids(
        stored.withColumn("held_under", col("installation_id"))
    )
    if not store.has(DISPLACED_FACTS_TABLE):
        return active_facts
    return active_facts.unionByName(
        store.read_in_full(DISPLACED_FACTS_TABLE), allowMissingColumns=True
    )


def _split_retained_and_displaced(
    facts: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split facts into those to retain, rekeyed to their survivor ids, and those to displace.

    Only the members' facts and previously displaced facts are evaluated. No others are shuffled.
    """
    original_id, survivor_id, previous_id = map(
        col, ("installation_id", "survivor_id", "merged_id")
    )
    joined = join_lookup(facts, members, "installation_id", "left")
    non_member_defaults = {
        "survivor_id": original_id,
        "merged_id": original_id,
        "is_pooled": lit(False),
    }
    candidates = materialize(
        joined.where("is_pooled IS NOT NULL OR held_under IS NULL").withColumns(
            {name: coalesce(name, value) for name, value in non_member_defaults.items()}
        )
    )
    by_grain = candidates.where("is_pooled").groupBy(survivor_id, "date", "metric")
    latest = by_grain.agg(F.max("fact_id").alias("fact_id"))
    latest_flags = latest.select("fact_id", lit(True).alias("is_latest"))
    flagged = materialize(candidates.join(latest_flags, "fact_id", "left"))
    is_retained = ~col("is_pooled") | col("is_latest").isNotNull()
    action = when(col("held_under").isNull(), "restored").when(
        survivor_id != previous_id, "moved"
    )
    rekeyed_columns = {
        "original_id": nullif(original_id, survivor_id),
        "installation_id": survivor_id,
        "action": action.otherwise("kept"),
    }
    return flagged.where(is_retained).withColumns(rekeyed_columns), flagged.where(
        ~is_retained
    )
