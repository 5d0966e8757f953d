"""Build the star schema tables from staging and denormalize them for querying."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
    when,
)

from gurney.functions.text import integer, is_total_name
from gurney.operators import staging
from gurney.operators.figures import filter_by_metric
from gurney.operators.joins import join_lookup, with_region_name
from gurney.operators.ordering import number_rows, top_k_per_group
from gurney.operators.sizing import Deal
from gurney.schemas import DIM_INSTALLATION, FACILITY, FACT_ED_DAILY, GRAIN
from gurney.session import materialize
from gurney.sources.tables import StarSchema

# Audit columns that merge_installations adds to the dimension.
MERGE_COLUMNS = ("old_installation_id", "action")
_READABLE = ("fact_id", "installation_name", "region_name", "date", "metric", "value")


def mentions(raw_installation: DataFrame) -> DataFrame:
    """Return typed installation attributes per report, deduplicating each line's 35 rows first."""
    attributes = (
        "installation",
        "region_code",
        "region_name",
        "civ",
        "extraction_date",
    )
    return staging.typed(raw_installation.select(*attributes).distinct())


def get_latest_regions(report_attributes: DataFrame) -> DataFrame:
    """Return each region code with its latest reported name. Null names become empty strings."""
    filled = report_attributes.fillna({"region_name": ""})
    order = [desc("extraction_date"), "region_name"]
    return top_k_per_group(filled, ["region_code"], order, 1).select(
        "region_code", "region_name", col("extraction_date").alias("report_date")
    )


def get_latest_installations(report_attributes: DataFrame) -> DataFrame:
    """Return one row per exact name, with the region and capacity from the latest report."""
    order = [desc("extraction_date"), "region_code", desc("civ")]
    return top_k_per_group(report_attributes, ["installation"], order, 1).select(
        col("installation").alias("installation_name"),
        "region_code",
        col("civ").alias("stretchers"),
        col("extraction_date").alias("report_date"),
    )


def distinct_regions(raw_installation: DataFrame) -> DataFrame:
    """Count staging rows as ``n_rows`` for each distinct raw region code and name."""
    return raw_installation.groupBy("region_code", "region_name").agg(
        count("*").alias("n_rows")
    )


def distinct_installations(raw_installation: DataFrame) -> DataFrame:
    """Count staging rows as ``n_rows`` for each distinct name, region code and capacity."""
    raw_counts = raw_installation.groupBy("installation", "region_code", "civ").count()
    return raw_counts.groupBy(
        col("installation").alias("installation_name"),
        "region_code",
        integer("civ").alias("stretchers"),
    ).agg(F.sum("count").alias("n_rows"))


def dimension_candidates(raw_installation: DataFrame) -> DataFrame:
    """Return distinct rows for both dimensions. ``n_variants`` above 1 marks a duplicate key."""
    regions = distinct_regions(raw_installation).select(
        lit("region").alias("dimension"),
        col("region_name").alias("name"),
        "region_code",
        lit(None).cast("int").alias("stretchers"),
        "n_rows",
    )
    installations = distinct_installations(raw_installation).select(
        lit("installation"), "*"
    )
    natural_key = when(col("dimension") == "region", col("region_code")).otherwise(
        col("name")
    )
    key = struct("dimension", natural_key.alias("unique"))
    candidates = materialize(regions.union(installations).withColumn("key", key))
    variant_counts = candidates.groupBy("key").agg(count("*").alias("n_variants"))
    return join_lookup(candidates, variant_counts, "key").drop("key")


def get_max_id(table: DataFrame, column: str) -> int:
    """Return the maximum id in ``column``, or 0 if there is none."""
    return table.agg(F.max(column)).first()[0] or 0


def assign_installation_ids(new_installations: DataFrame, after: int) -> DataFrame:
    """Assign surrogate keys in region and name order, so they are deterministic across reruns."""
    numbered = number_rows(
        new_installations,
        ["region_code", "installation_name"],
        "installation_id",
        after,
    )
    return numbered.select(*DIM_INSTALLATION.names, "report_date")


def find_new_installations(
    existing: DataFrame, staged: DataFrame, after: int
) -> DataFrame:
    """Return staged installations with names not in ``existing``, assigning ids above ``after``."""
    return assign_installation_ids(
        staged.join(existing, "installation_name", "left_anti"), after
    )


def _ordering_key(*columns: str) -> Column:
    """Build a struct that compares lexicographically by ``columns``, with nulls first."""
    return struct(*(col(name).alias(f"_{i}") for i, name in enumerate(columns)))


def merge_regions(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert regions. An older or empty name never overwrites an existing non-empty name."""
    updates = staged.select(
        "region_code", struct("region_name", "report_date").alias("staged")
    )
    is_newer = _ordering_key("staged.report_date", "region_name") > _ordering_key(
        "report_date", "staged.region_name"
    )
    has_name = col("region_name") != ""
    has_staged_name = col("staged.region_name") != ""
    use_staged = col("region_name").isNull() | (
        has_staged_name & (is_newer | ~has_name)
    )
    current = when(use_staged, col("staged")).otherwise(
        struct("region_name", "report_date")
    )
    merged = existing.join(updates, "region_code", "full").withColumn(
        "current", current
    )
    return merged.select("region_code", "current.*")


def merge_installations(
    existing: DataFrame, staged: DataFrame, after: int
) -> DataFrame:
    """Upsert installations by name, keeping the latest attributes. New ids start above ``after``.

    Adds ``old_installation_id`` and ``action`` to each row. If the existing dimension has
    ``is_region_total``, the flag is preserved for existing rows and derived for new ones.
    """
    new_installations = find_new_installations(existing, staged, after)
    if "is_region_total" in existing.columns:
        new_installations = with_total_flag(new_installations)
    attributes = ("region_code", "stretchers", "report_date")
    updates = staged.select("installation_name", struct(*attributes).alias("staged"))
    # Ties on report date go to the smaller region code, so the codes are swapped between the keys.
    staged_key = _ordering_key("staged.report_date", "region_code", "staged.stretchers")
    existing_key = _ordering_key("report_date", "staged.region_code", "stretchers")
    use_staged = col("staged").isNotNull() & (staged_key > existing_key)
    has_changed = _ordering_key("region_code", "stretchers") != _ordering_key(
        "staged.region_code", "staged.stretchers"
    )
    updated = existing.join(updates, "installation_name", "left").withColumns(
        {
            **{
                name: when(use_staged, col("staged")[name]).otherwise(col(name))
                for name in attributes
            },
            "old_installation_id": col("installation_id"),
            "action": when(use_staged & has_changed, "updated").otherwise("unchanged"),
        }
    )
    inserted = new_installations.withColumn("action", lit("inserted"))
    merged = updated.unionByName(inserted, allowMissingColumns=True)
    return merged.select(*existing.columns, *MERGE_COLUMNS)


def installation_id_lookup(installations: DataFrame) -> DataFrame:
    """Return an ``(installation, installation_id)`` lookup table for joining to staging rows."""
    return installations.select(
        col("installation_name").alias("installation"), "installation_id"
    )


def build_facts(rows: DataFrame, installations: DataFrame, after: int = 0) -> DataFrame:
    """Build one fact per typed staging row with a known installation, including duplicates.

    Ids are unique and above ``after`` but not consecutive, which avoids a sort. They depend on the
    partitioning, so write the result before reusing it.
    """
    report_date = col("extraction_date").alias("report_date")
    measurements = rows.select(
        "installation", "date", "metric", "value", "is_region_total", report_date
    )
    return (
        join_lookup(measurements, installation_id_lookup(installations), "installation")
        .withColumns(
            {
                "fact_id": monotonically_increasing_id() + (after + 1),
                "value": col("value").cast("double"),
            }
        )
        .select(*FACT_ED_DAILY.names, "report_date")
    )


def merge_facts(
    existing: DataFrame,
    staged: DataFrame,
    count_late: bool = False,
    partitioner: Deal | None = None,
) -> DataFrame:
    """Upsert staged facts, returning one fact per grain key with its ``action``.

    The staged fact is compared with the latest existing one by ``report_date``, then value and
    flag, and the greater is kept. An existing fact keeps its id if the value and flag are
    unchanged. A single aggregation over both tables replaces a deduplication and an outer join.
    ``partitioner`` optionally repartitions the rows for that aggregation.
    """
    value_columns = ("report_date", "value", "is_region_total")

    def latest_by(id_column: str) -> Column:
        return struct(*(max_by(name, id_column).alias(name) for name in value_columns))

    combined = existing.withColumnRenamed("fact_id", "old_id").unionByName(
        staged.withColumnRenamed("fact_id", "new_id"), allowMissingColumns=True
    )
    aggregated = (
        (partitioner(combined) if partitioner else combined)
        .groupBy(*GRAIN)
        .agg(
            *(F.max(name).alias(name) for name in ("old_id", "new_id", "n_late")),
            latest_by("old_id").alias("old"),
            latest_by("new_id").alias("new"),
            *(
                max_by("original_id", f"{side}_id").alias(f"{side}_origin")
                for side in ("old", "new")
            ),
        )
    )
    old, new = col("old"), col("new")
    is_existing = col("old_id").isNotNull()
    is_staged = col("new_id").isNotNull()
    use_staged = is_staged & (new >= old)
    is_unchanged = is_existing & (
        old.dropFields("report_date") == new.dropFields("report_date")
    )
    is_late = lit(count_late) & (new["report_date"] < old["report_date"])
    use_new_id = use_staged & ~is_unchanged
    return aggregated.select(
        when(use_new_id, col("new_id")).otherwise(col("old_id")).alias("fact_id"),
        when(use_new_id, col("new_origin"))
        .otherwise(col("old_origin"))
        .alias("original_id"),
        *GRAIN,
        *(
            when(use_staged, new[name]).otherwise(old[name]).alias(name)
            for name in value_columns
        ),
        (coalesce("n_late", lit(0)) + when(is_late, 1).otherwise(0)).alias("n_late"),
        when(~use_staged, "kept")
        .when(is_existing, "replaced")
        .otherwise("inserted")
        .alias("action"),
    )


def fact_sort_order() -> list[Column]:
    """Return the in-file sort order that enables Parquet data skipping by metric and installation."""
    # Spark sorts fastest on a single numeric key. Metric names share a prefix, so use their hashes.
    metric_hash = shiftleft(F.hash("metric").cast("bigint"), 48)
    return [metric_hash.bitwiseXOR(col("installation_id")), col("date")]


def add_default_column(table: DataFrame, name: str, default: Column) -> DataFrame:
    """Add a column set to ``default`` if the table does not already have it."""
    return table if name in table.columns else table.withColumn(name, default)


def backfill_total_flag(installations: DataFrame) -> DataFrame:
    """Set ``is_region_total`` on rows whose name denotes a total. Other rows are unchanged."""
    flag = when(is_total_name("installation_name"), 1).otherwise(col("is_region_total"))
    return installations.withColumn("is_region_total", flag)


def with_total_flag(installations: DataFrame) -> DataFrame:
    """Return the dimension with ``is_region_total`` set, whether or not it has been migrated."""
    return backfill_total_flag(
        add_default_column(installations, "is_region_total", lit(0))
    )


def lookup_installation(installations: DataFrame, installation_id: int) -> DataFrame:
    """Return the installation's row with its total flag, or an empty DataFrame if not found."""
    return with_total_flag(
        installations.where(col("installation_id") == installation_id)
    )


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join installation and region names onto the facts, dropping unmatched facts."""
    facts = star.facts.drop("is_region_total")
    installation_names = star.installations.select(
        "installation_id", "installation_name", "region_code"
    )
    joined = join_lookup(facts, installation_names, "installation_id")
    return with_region_name(joined, star.regions).select(*_READABLE)


def preview_facts(star: StarSchema, n: int = 20) -> DataFrame:
    """Return the first ``n`` denormalized facts by ``fact_id``.

    They all belong to the ``n`` installations with the lowest minimum ``fact_id``, so only those
    are joined and the fact table is never shuffled.
    """
    min_fact_ids = star.facts.groupBy("installation_id").agg(
        F.min("fact_id").alias("first_fact")
    )
    valid_installations = with_region_name(
        star.installations, star.regions, "left_semi"
    )
    candidates = (
        valid_installations.join(min_fact_ids, "installation_id")
        .orderBy("first_fact")
        .limit(n)
    )
    preview = (
        star.facts.join(broadcast(candidates), "installation_id")
        .orderBy("fact_id")
        .limit(n)
    )
    return with_region_name(preview, star.regions).select(*_READABLE)


def enrich_facts(
    star: StarSchema, metric: str, level: int | None = FACILITY
) -> DataFrame:
    """Left join dimension attributes onto one metric's facts. Unmatched facts get nulls."""
    installations = with_total_flag(star.installations).withColumnRenamed(
        "is_region_total", "installation_is_total"
    )
    facts = filter_by_metric(star.facts, metric, level)
    enriched = join_lookup(facts, installations, "installation_id", "left")
    return with_region_name(enriched, star.regions, "left").select(
        *FACT_ED_DAILY.names,
        "installation_name",
        "region_code",
        "stretchers",
        "installation_is_total",
        "region_name",
    )
