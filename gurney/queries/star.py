"""Queries that load, refresh, maintain, export and look up data in the star schema."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gurney.operators import figures, staging, star
from gurney.operators.joins import join_lookup, with_hash_join_hint, with_region_name
from gurney.plans import (
    handover,
    history,
    loading,
    maintenance,
    merging,
    replay,
    rollback,
    weeks,
)
from gurney.plans.ids import ids_in_use
from gurney.plans.refresh import refresh, refresh_in_batches
from gurney.queries import sql
from gurney.queries.sql import CURRENT_FACTS_CTE, STAGED_CTE
from gurney.schemas import FACILITY, OCCUPANCY, PATIENTS, SCHEMAS, STAYS_24H
from gurney.session import new_scratch_folder
from gurney.sources.star_csv import export_star, import_star
from gurney.sources.store import Store
from gurney.sources.tables import (
    STAR_TABLES,
    StarSchema,
    read_star,
    read_table,
    create_temp_store,
    read_star_from_store,
    create_working_copy,
)

_TOTAL_FLAG = f"{sql.is_total('installation_name')}::INTEGER"


def _read_raw_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_installation")


def _union_star_tables(tables: StarSchema) -> DataFrame:
    """Union the three tables with a ``table_name`` column, filling missing columns with null."""
    labelled_dfs = [
        table.select(lit(name).alias("table_name"), "*")
        for name, table in zip(STAR_TABLES, tables)
    ]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs
    )
    return union_df.select(*union_df.drop("is_region_total").columns, "is_region_total")


def star_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from facility staging and return facts joined to both dimensions."""
    store = create_temp_store(spark)
    loading.load_star(_read_raw_installation(spark, data_dir), store)
    tables = read_star_from_store(store)
    facts = join_lookup(tables.facts, tables.installations, "installation_id")
    return with_region_name(facts, tables.regions).select(
        "fact_id",
        "installation_id",
        "installation_name",
        "region_code",
        "region_name",
        "stretchers",
        "date",
        "metric",
        "value",
        "is_region_total",
    )


LOADED_FACTS_WITHOUT_IDS_SQL = f"""
WITH {STAGED_CTE}, dated AS (SELECT * FROM staged WHERE date IS NOT NULL), regions AS (
    SELECT DISTINCT ON (region_code) region_code, coalesce(region_name, '') AS name
    FROM dated ORDER BY extraction_date DESC, name
), installations AS (
    SELECT DISTINCT ON (installation) installation, region_code, civ
    FROM dated ORDER BY extraction_date DESC, region_code, civ DESC
)
SELECT installation AS installation_name, i.region_code, r.name AS region_name, i.civ AS stretchers,
       date, metric, value::DOUBLE AS value, is_region_total
FROM dated JOIN installations i USING (installation) JOIN regions r ON r.region_code = i.region_code
"""


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into a copy of the star schema and return each fact with its merge action."""
    store = create_working_copy(spark, data_dir, *STAR_TABLES)
    facts = refresh(_read_raw_installation(spark, data_dir), store)
    installations = store.read("dim_installation").select(
        "installation_id", "installation_name"
    )
    return facts.join(with_hash_join_hint(installations), "installation_id").select(
        "installation_name",
        "date",
        "metric",
        "installation_id",
        "value",
        "is_region_total",
        "action",
    )


_LAST_INSTALLATION_ID = """coalesce(greatest((SELECT max(installation_id) FROM dim_installation),
                      (SELECT max(installation_id) FROM fact_ed_daily)), 0)"""
_REFRESH_INPUTS = f"""
{STAGED_CTE}, {CURRENT_FACTS_CTE}, usable AS (SELECT * FROM staged WHERE date <= extraction_date),
new_names AS (
    SELECT DISTINCT ON (installation) installation, region_code FROM usable
    WHERE installation NOT IN (SELECT installation_name FROM dim_installation)
    ORDER BY extraction_date DESC, region_code
), ids AS (
    SELECT installation_name, installation_id FROM dim_installation
    UNION ALL
    SELECT installation,
           row_number() OVER (ORDER BY region_code, installation) + {_LAST_INSTALLATION_ID}
    FROM new_names
), winners AS (
    SELECT DISTINCT ON (installation, date, metric)
           installation AS installation_name, date, metric, value, is_region_total
    FROM usable ORDER BY extraction_date DESC, value DESC, is_region_total DESC
), stored AS (
    SELECT * FROM current_facts JOIN dim_installation USING (installation_id)
)"""
WEEKLY_REFRESH_SQL = f"""
WITH {_REFRESH_INPUTS}
SELECT installation_name, date, metric, ids.installation_id,
       if(w.date IS NULL, s.value, w.value) AS value,
       if(w.date IS NULL, s.is_region_total, w.is_region_total) AS is_region_total,
       CASE WHEN w.date IS NULL THEN 'kept' WHEN s.date IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM stored s FULL JOIN winners w USING (installation_name, date, metric)
JOIN ids USING (installation_name)
"""


def incremental_refresh_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly batches sequentially into a copy of the star schema and return its facts.

    Each fact includes its source report date and the number of late-arriving batches that were
    ignored for that fact because they contained an older report.
    """
    store = create_working_copy(spark, data_dir, *STAR_TABLES)
    refresh_in_batches(read_table(spark, data_dir, "staging_batches"), store)
    installations = store.read("dim_installation").drop("is_region_total")
    facts = store.read_in_full("fact_ed_daily").join(
        with_hash_join_hint(installations), "installation_id"
    )
    return facts.select(
        "installation_name",
        "date",
        "metric",
        "installation_id",
        "region_code",
        "stretchers",
        "value",
        "is_region_total",
        col("report_date").alias("extraction_date"),
        coalesce("n_late", lit(0)).alias("n_late"),
    )


INCREMENTAL_REFRESH_SEQUENCE_SQL = f"""
WITH {CURRENT_FACTS_CTE}, usable AS (
    SELECT * RENAME (installation AS installation_name)
    FROM (SELECT loaded_on, {sql.TYPED_STAGING_COLUMNS} FROM staging_batches r)
    WHERE date <= extraction_date
), arrivals AS (
    SELECT DISTINCT ON (installation_name) installation_name, loaded_on, region_code
    FROM usable ANTI JOIN dim_installation USING (installation_name)
    ORDER BY loaded_on, extraction_date DESC, region_code
), ids AS (
    SELECT installation_name, installation_id FROM dim_installation
    UNION ALL
    SELECT installation_name, {_LAST_INSTALLATION_ID}
           + row_number() OVER (ORDER BY loaded_on, region_code, installation_name)
    FROM arrivals
), attributes AS (
    SELECT DISTINCT ON (installation_name) installation_name, region_code, stretchers
    FROM (SELECT installation_name, region_code, civ AS stretchers, extraction_date FROM usable
          UNION ALL SELECT installation_name, region_code, stretchers, NULL FROM dim_installation)
    ORDER BY extraction_date DESC, region_code, stretchers DESC
), figures AS (
    SELECT DISTINCT ON (installation_name, date, metric) *
    FROM (SELECT installation_name, date, metric, value, is_region_total, extraction_date
          FROM usable
          UNION ALL SELECT installation_name, date, metric, value, is_region_total, NULL
          FROM current_facts JOIN dim_installation USING (installation_id))
    ORDER BY extraction_date DESC, value DESC, is_region_total DESC
), late AS (
    SELECT installation_name, date, metric, count(*) AS n FROM (
        SELECT installation_name, date, metric FROM usable
        GROUP BY installation_name, date, metric, loaded_on
        QUALIFY max(extraction_date) < max(max(extraction_date)) OVER (
            PARTITION BY installation_name, date, metric ORDER BY loaded_on))
    GROUP BY ALL
)
SELECT installation_name, date, metric, installation_id, region_code, stretchers, value,
       is_region_total, extraction_date, coalesce(n, 0)::INTEGER AS n_late
FROM figures JOIN ids USING (installation_name) JOIN attributes USING (installation_name)
LEFT JOIN late USING (installation_name, date, metric)
"""


def batch_rollback(
    spark: SparkSession, data_dir: str, loaded_on: date = date(2025, 12, 12)
) -> DataFrame:
    """Merge all batches into a working copy, roll one back, and return the affected facts."""
    store = create_working_copy(spark, data_dir, *STAR_TABLES)
    refresh_in_batches(read_table(spark, data_dir, "staging_batches"), store)
    return rollback.run(spark, store.folder, data_dir, loaded_on)


BATCH_ROLLBACK_SQL = f"""
WITH {CURRENT_FACTS_CTE}, offers AS (
    SELECT installation AS installation_name, date, metric, value, extraction_date,
           loaded_on = '2025-12-12' AS is_withdrawn
    FROM (SELECT loaded_on, {sql.TYPED_STAGING_COLUMNS} FROM staging_batches r)
    WHERE date <= extraction_date
    UNION ALL SELECT installation_name, date, metric, value, NULL, false
    FROM current_facts JOIN dim_installation USING (installation_id)
), earlier AS (
    SELECT DISTINCT ON (installation_name, date, metric) * FROM offers
    ORDER BY extraction_date DESC, value DESC
), later AS (
    SELECT DISTINCT ON (installation_name, date, metric) * FROM offers WHERE NOT is_withdrawn
    ORDER BY extraction_date DESC, value DESC
)
SELECT installation_name, date, metric, e.value AS old_value,
       e.extraction_date AS old_extraction_date, l.value, l.extraction_date,
       CASE WHEN l.is_withdrawn IS NULL THEN 'removed'
            WHEN l.value IS NOT DISTINCT FROM e.value AND l.extraction_date = e.extraction_date
                THEN 'unchanged'
            ELSE 'reverted' END AS action
FROM earlier e SEMI JOIN (FROM offers WHERE is_withdrawn) USING (installation_name, date, metric)
LEFT JOIN later l USING (installation_name, date, metric)
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the star schema, then replay quarantined rows with corrected dates."""
    store = create_working_copy(spark, data_dir, *STAR_TABLES)
    refresh(_read_raw_installation(spark, data_dir), store)
    return replay.replay_quarantined_rows(
        read_table(spark, data_dir, "date_corrections"), store
    )


QUARANTINE_REPLAY_SQL = f"""
WITH {STAGED_CTE}, usable AS (SELECT * FROM staged WHERE date <= extraction_date), latest AS (
    SELECT DISTINCT ON (installation, extraction_date, date) * FROM date_corrections
    ORDER BY correction_id DESC
), corrected AS (
    SELECT installation, metric, r.date AS old_date, r.extraction_date AS old_extraction_date,
           {sql.parse_date("coalesce(new_date, r.date)")} AS seen,
           {sql.parse_date("coalesce(new_extraction_date, r.extraction_date)")} AS reported,
           {sql.parse_integer("r.value")}::DOUBLE AS value
    FROM raw_installation r LEFT JOIN latest USING (installation, extraction_date, date)
    WHERE ({sql.parse_date("r.date")} <= {sql.parse_date("r.extraction_date")}) IS NOT TRUE
), moved AS (
    SELECT * REPLACE (if(year(seen) = year(reported) AND month(seen) > month(reported)
                         AND strftime(seen, '%m-%d') <> '02-29',
                         (seen - INTERVAL 1 YEAR)::DATE, seen) AS seen)
    FROM corrected
), repaired AS (
    SELECT * EXCLUDE (seen, reported, value), if(seen <= reported, seen, NULL) AS date,
           if(seen <= reported, reported, NULL) AS extraction_date, value
    FROM moved
), winners AS (
    SELECT DISTINCT ON (installation, date, metric) *
    FROM (FROM usable UNION ALL BY NAME FROM repaired) ORDER BY extraction_date DESC, value DESC
), had AS (
    SELECT installation, date, metric FROM usable
    UNION SELECT installation_name, date, metric
    FROM fact_ed_daily JOIN dim_installation USING (installation_id)
)
SELECT r.*, CASE
    WHEN r.date IS NULL THEN 'held'
    WHEN r.extraction_date <> w.extraction_date OR r.value IS DISTINCT FROM w.value
        THEN 'superseded'
    WHEN had.date IS NULL THEN 'inserted' ELSE 'replaced' END AS status, w.value AS stored_value
FROM repaired r LEFT JOIN winners w USING (installation, date, metric)
LEFT JOIN had USING (installation, date, metric)
"""


def installation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into a copy of the installation dimension and return each row's action."""
    store = create_working_copy(spark, data_dir, "dim_installation")
    return loading.upsert_installations(
        _read_raw_installation(spark, data_dir), store
    ).select(
        "installation_name",
        "installation_id",
        "old_installation_id",
        "region_code",
        "stretchers",
        "action",
    )


INSTALLATION_UPSERT_SQL = f"""
WITH {STAGED_CTE}, newest AS (
    SELECT DISTINCT ON (installation) installation AS installation_name, region_code, civ
    FROM staged WHERE extraction_date IS NOT NULL
    ORDER BY extraction_date DESC, region_code, civ DESC
)
SELECT installation_name,
       coalesce(d.installation_id,
                (SELECT coalesce(max(installation_id), 0) FROM dim_installation)
                + row_number() OVER (
                    PARTITION BY d.installation_id ORDER BY n.region_code, installation_name)
       ) AS installation_id,
       d.installation_id AS old_installation_id,
       coalesce(n.region_code, d.region_code) AS region_code,
       if(n.region_code IS NULL, d.stretchers, civ) AS stretchers,
       CASE WHEN d.installation_id IS NULL THEN 'inserted'
            WHEN n.region_code IS NULL THEN 'unchanged'
            WHEN n.region_code = d.region_code AND civ IS NOT DISTINCT FROM d.stretchers
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM dim_installation d FULL JOIN newest n USING (installation_name)
"""


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staging to a copy of the fact table and return the appended facts."""
    store = create_working_copy(spark, data_dir, "dim_installation", "fact_ed_daily")
    return loading.append_facts(_read_raw_installation(spark, data_dir), store)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact rows that appending staging would add, without their surrogate keys."""
    valid_rows = staging.filter_valid_dates(_read_raw_installation(spark, data_dir))
    installations = read_table(spark, data_dir, "dim_installation")
    return star.build_facts(valid_rows, installations).drop("fact_id", "report_date")


BUILD_FACT_SQL = f"""
WITH {STAGED_CTE}
SELECT installation_id, date, metric, value::DOUBLE AS value, is_region_total
FROM staged JOIN dim_installation ON installation = installation_name WHERE date IS NOT NULL
"""


def build_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from staging, using the latest name for each region code."""
    return star.get_latest_regions(
        star.mentions(_read_raw_installation(spark, data_dir))
    ).drop("report_date")


BUILD_DIM_REGION_SQL = f"""
WITH {STAGED_CTE}
SELECT DISTINCT ON (region_code) region_code, coalesce(s.region_name, '') AS region_name
FROM staged s ORDER BY extraction_date DESC, coalesce(s.region_name, '')
"""


def build_dim_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the installation dimension from each staged name's latest region and capacity."""
    return star.get_latest_installations(
        star.mentions(_read_raw_installation(spark, data_dir))
    ).drop("report_date")


BUILD_DIM_INSTALLATION_SQL = f"""
WITH {STAGED_CTE}
SELECT DISTINCT ON (installation) installation AS installation_name, region_code, civ AS stretchers
FROM staged ORDER BY extraction_date DESC, region_code, civ DESC
"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a working copy and return the surrogate keys of new installations and facts."""
    store = create_working_copy(spark, data_dir, *STAR_TABLES)
    max_ids = ids_in_use(store)
    facts = refresh(_read_raw_installation(spark, data_dir), store).where(
        col("fact_id") > max_ids.last_fact
    )
    installations = store.read("dim_installation").select(
        "installation_id", "installation_name"
    )
    new_installations = installations.where(
        col("installation_id") > max_ids.last_installation
    )
    new_facts = (
        with_hash_join_hint(installations)
        .join(facts, "installation_id")
        .select(
            lit("fact_ed_daily").alias("table_name"),
            *installations.columns,
            "fact_id",
            "date",
            "metric",
        )
    )
    return new_facts.unionByName(
        new_installations.withColumn("table_name", lit("dim_installation")),
        allowMissingColumns=True,
    )


SURROGATE_KEYS_SQL = f"""
WITH {_REFRESH_INPUTS}, numbered AS (
    SELECT *, (SELECT coalesce(max(fact_id), 0) FROM fact_ed_daily)
              + row_number() OVER (ORDER BY date, installation_name, metric) AS fact_id
    FROM winners
)
SELECT 'fact_ed_daily' AS table_name, ids.installation_id, installation_name, w.fact_id,
       date, metric
FROM numbered w JOIN ids USING (installation_name)
LEFT JOIN stored s USING (installation_name, date, metric)
WHERE s.value IS DISTINCT FROM w.value OR s.is_region_total IS DISTINCT FROM w.is_region_total
UNION ALL BY NAME
SELECT 'dim_installation' AS table_name, * FROM ids
ANTI JOIN dim_installation USING (installation_name)
"""


def dimension_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dimension rows in staging with the variant count per natural key."""
    return star.dimension_candidates(_read_raw_installation(spark, data_dir))


DIMENSION_CANDIDATES_SQL = f"""
SELECT 'region' AS dimension, region_name AS name, region_code, NULL::INTEGER AS stretchers,
       count(*) AS n_rows, count(*) OVER (PARTITION BY region_code) AS n_variants
FROM raw_installation GROUP BY region_name, region_code
UNION ALL
SELECT 'installation', installation, region_code, {sql.parse_integer("civ")} AS stretchers,
       count(*), count(*) OVER (PARTITION BY installation)
FROM raw_installation GROUP BY installation, region_code, stretchers
"""


def total_flag_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``is_region_total`` to a copy of the installation dimension and read it back."""
    store = create_working_copy(spark, data_dir, "dim_installation")
    maintenance.migrate_total_flag(store)
    return store.read("dim_installation")


TOTAL_FLAG_MIGRATION_SQL = (
    f"SELECT *, {_TOTAL_FLAG} AS is_region_total FROM dim_installation"
)


def add_default_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``is_region_total`` with a default of 0 (step 1 of the total flag migration)."""
    installations = read_table(spark, data_dir, "dim_installation")
    return star.add_default_column(installations, "is_region_total", lit(FACILITY))


ADD_DEFAULT_COLUMN_SQL = "SELECT *, 0 AS is_region_total FROM dim_installation"


def backfill_total_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``is_region_total`` from installation names as a dry run (migration step 2)."""
    return star.backfill_total_flag(add_default_column(spark, data_dir))


BACKFILL_TOTAL_FLAG_SQL = TOTAL_FLAG_MIGRATION_SQL


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the fact table to one row per installation, date and metric."""
    compacted = maintenance.compact_facts(
        create_working_copy(spark, data_dir, "fact_ed_daily")
    )
    return compacted.select(
        "installation_id",
        "date",
        "metric",
        "fact_id",
        "value",
        "is_region_total",
        "n_versions",
        "conflicting",
    )


FACT_COMPACTION_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT installation_id, date, metric, c.fact_id, c.value, c.is_region_total,
       count(*) AS n_versions, bool_or(f.value IS DISTINCT FROM c.value) AS conflicting
FROM current_facts c JOIN fact_ed_daily f USING (installation_id, date, metric) GROUP BY ALL
"""


def name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge installation name variants under one ID in a working copy and return its facts."""
    store = create_working_copy(spark, data_dir, "dim_installation", "fact_ed_daily")
    facts = _with_installation_names(merging.merge_name_variants(store), store).drop(
        "original_id", "action"
    )
    return facts.withColumnRenamed("merged_id", "old_installation_id")


def name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all merge decisions to a working copy, undo the revoked ones, and return its facts."""
    store = create_working_copy(spark, data_dir, "dim_installation", "fact_ed_daily")
    decisions = read_table(spark, data_dir, "merge_decisions")
    merging.merge_linked(decisions.select("installation_id", "other_id"), store)
    return _with_installation_names(merging.split(decisions, store), store)


NAME_SPLIT_SQL = """
WITH RECURSIVE decisions AS (
    SELECT installation_id AS a, other_id AS b, revoked_on IS NULL AS stands FROM merge_decisions
    WHERE a IN (SELECT installation_id FROM dim_installation)
      AND b IN (SELECT installation_id FROM dim_installation)
), links AS (FROM decisions UNION SELECT b, a, stands FROM decisions), reach(id, other, stands) AS (
    FROM links UNION SELECT id, b, r.stands AND l.stands FROM reach r JOIN links l ON other = a
), survivors AS (
    SELECT id, least(id, min(other)) AS merged, least(id, min(other) FILTER (stands)) AS present,
           bool_or(other <> id) AS was_pooled, bool_or(other <> id AND stands) AS is_pooled
    FROM reach GROUP BY id
), filed AS (
    SELECT fact_id, coalesce(present, f.installation_id) AS installation_id,
           coalesce(merged, f.installation_id) AS merged_id, f.installation_id AS original_id,
           date, metric, value, is_region_total,
           was_pooled AND fact_id < max(fact_id) OVER (PARTITION BY merged, date, metric)
               AS was_out,
           is_pooled AND fact_id < max(fact_id) OVER (PARTITION BY present, date, metric) AS is_out
    FROM fact_ed_daily f LEFT JOIN survivors ON id = f.installation_id
)
SELECT fact_id, installation_id, installation_name, merged_id, original_id, date, metric, value,
       is_region_total,
       CASE WHEN was_out THEN 'restored' WHEN installation_id <> merged_id THEN 'moved'
            ELSE 'kept' END AS action
FROM filed LEFT JOIN dim_installation USING (installation_id) WHERE is_out IS NOT TRUE
"""


def _with_installation_names(facts: DataFrame, store: Store) -> DataFrame:
    installations = store.read("dim_installation").select(
        "installation_id", "installation_name"
    )
    fact_cols = ("date", "metric", "value", "is_region_total")
    joined = join_lookup(facts, installations, "installation_id", "left", by_hash=True)
    return joined.select(
        "fact_id",
        *installations.columns,
        "merged_id",
        "original_id",
        *fact_cols,
        "action",
    )


def star_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the star schema, quarantining orphan facts, and read it back."""
    store = create_temp_store(spark)
    loading.write_star(read_star(spark, data_dir), store)
    return _union_star_tables(read_star_from_store(store))


_STACKED_STAR = """
SELECT 'dim_region' AS table_name, * FROM dim_region
UNION ALL BY NAME SELECT 'dim_installation' AS table_name, * FROM dim_installation
UNION ALL BY NAME SELECT 'fact_ed_daily' AS table_name, * FROM fact_ed_daily
"""
STAR_TABLE_SINK_SQL = (
    f"{_STACKED_STAR} SEMI JOIN dim_installation USING (installation_id)"
)


def star_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV and return the union of the three re-imported tables."""
    store = create_temp_store(spark)
    export_star(read_star(spark, data_dir), store)
    return _union_star_tables(import_star(store))


STAR_CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE (
    nullif({sql.pad_code("region_code")}, '') AS region_code,
    nullif(region_name, '') AS region_name,
    nullif(installation_name, '') AS installation_name,
    nullif(metric, '') AS metric,
    coalesce({_TOTAL_FLAG}, is_region_total) AS is_region_total)
FROM ({_STACKED_STAR})
"""


def csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracts and star schema as CSV with fixed file names and return the manifest."""
    return handover.run(spark, data_dir, data_dir, new_scratch_folder(spark))


def _manifest_sql(table: str) -> str:
    columns = SCHEMAS[table].names
    source = table
    file_name = f"'{table}.csv'"
    string_cols = [
        field.name for field in SCHEMAS[table] if field.dataType.typeName() == "string"
    ]
    if table not in STAR_TABLES:
        date_label = (
            f"coalesce(({sql.parse_date('extraction_date')})::VARCHAR, 'unknown-date')"
        )
        file_name = f"'{table.replace('raw', 'by')}_' || {date_label} || '.csv'"
    elif "region_code" in columns:
        unpadded_code = (
            r"regexp_replace(region_code, '^0([0-9])$', '\1') AS region_code"
        )
        source = f"(SELECT * REPLACE ({unpadded_code}) FROM {table})"
    header = ",".join(columns) + (
        ",is_region_total" if table == "dim_installation" else ""
    )
    n_empty = " + ".join(
        f"(coalesce({name}::VARCHAR, '') = '')::INTEGER" for name in columns
    )
    return f"""
    SELECT {file_name} AS file_name, '{table}' AS table_name, '{header}' AS header,
           count(*) AS n_rows, coalesce(sum({n_empty}), 0)::BIGINT AS n_empty,
           coalesce(sum(length(concat({", ".join(string_cols)}))), 0)::BIGINT AS n_chars
    FROM {source} {"" if table in STAR_TABLES else "GROUP BY file_name"}
    """


CSV_HANDOVER_SQL = "UNION ALL".join(
    map(_manifest_sql, ("raw_installation", "raw_region", *STAR_TABLES))
)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join facts to both dimensions to add installation and region names."""
    return star.denormalize_facts(read_star(spark, data_dir))


STAR_VIEW_SQL = """
SELECT fact_id, installation_name, region_name, date, metric, value
FROM fact_ed_daily JOIN dim_installation USING (installation_id) JOIN dim_region USING (region_code)
"""


def star_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 denormalized facts to spot-check a load."""
    return star.preview_facts(read_star(spark, data_dir))


STAR_PREVIEW_SQL = f"{STAR_VIEW_SQL} ORDER BY fact_id LIMIT 20"


def installation_lookup(
    spark: SparkSession, data_dir: str, installation_id: int = 55
) -> DataFrame:
    """Return the dimension row for one installation."""
    installations = read_table(spark, data_dir, "dim_installation")
    return star.lookup_installation(installations, installation_id)


INSTALLATION_LOOKUP_SQL = f"{TOTAL_FLAG_MIGRATION_SQL} WHERE installation_id = 55"


def installation_history(
    spark: SparkSession, data_dir: str, installation_id: int = 55
) -> DataFrame:
    """Index all facts and return one installation's history, flagged as current or superseded."""
    store = create_temp_store(spark)
    history.index_facts(read_star(spark, data_dir), store)
    return history.lookup_installation_history(store, installation_id)


INSTALLATION_HISTORY_SQL = """
SELECT fact_id, installation_id, installation_name, region_name, date, metric, value,
       is_region_total, row_number() OVER (PARTITION BY date, metric ORDER BY fact_id) AS version,
       fact_id = max(fact_id) OVER (PARTITION BY date, metric) AS is_current
FROM fact_ed_daily
LEFT JOIN dim_installation USING (installation_id) LEFT JOIN dim_region USING (region_code)
WHERE installation_id = 55
"""


def reporting_week_lookup(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 9, 29)
) -> DataFrame:
    """Publish the star schema for date lookups and return one week pivoted to a column per day."""
    store = create_temp_store(spark)
    weeks.publish_star_by_date(read_star(spark, data_dir), store)
    return weeks.lookup_week(store, first_day)


_DAYS_ACROSS = ", ".join(
    f"last(value ORDER BY fact_id) FILTER (date = DATE '2025-09-29' + {offset}) AS day_{offset + 1}"
    for offset in range(7)
)
REPORTING_WEEK_LOOKUP_SQL = f"""
SELECT installation_id, metric, installation_name, region_name,
       last(is_region_total ORDER BY fact_id) AS is_region_total, {_DAYS_ACROSS},
       count(DISTINCT date)::INTEGER AS n_days, count(*) AS n_facts
FROM fact_ed_daily
LEFT JOIN dim_installation USING (installation_id) LEFT JOIN dim_region USING (region_code)
WHERE date BETWEEN '2025-09-29' AND '2025-10-05'
GROUP BY installation_id, metric, installation_name, region_name
"""


def metric_slice(
    spark: SparkSession, data_dir: str, metric: str = STAYS_24H
) -> DataFrame:
    """Return all facility-level facts for one metric."""
    return figures.filter_by_metric(
        read_table(spark, data_dir, "fact_ed_daily"), metric
    )


METRIC_SLICE_SQL = """
SELECT * FROM fact_ed_daily WHERE metric = 'patients_24h_plus' AND is_region_total = 0
"""


def enrich_facility_facts(
    spark: SparkSession, data_dir: str, metric: str = PATIENTS, level: int = FACILITY
) -> DataFrame:
    """Left join installation and region attributes onto the facts for one metric and level."""
    return star.enrich_facts(read_star(spark, data_dir), metric, level).drop(
        "metric", "is_region_total"
    )


_ENRICHED = f"""
SELECT f.*, installation_name, region_code, stretchers, {_TOTAL_FLAG} AS installation_is_total,
       region_name
FROM fact_ed_daily f
LEFT JOIN dim_installation USING (installation_id) LEFT JOIN dim_region USING (region_code)
"""
ENRICH_FACILITY_FACTS_SQL = f"""
SELECT * EXCLUDE (metric, is_region_total) FROM ({_ENRICHED})
WHERE metric = 'patients_sur_civiere' AND is_region_total = 0
"""


def enrich_left(
    spark: SparkSession, data_dir: str, metric: str = OCCUPANCY
) -> DataFrame:
    """Enrich one metric's facts at both levels, keeping the fact and installation total flags."""
    return star.enrich_facts(read_star(spark, data_dir), metric, level=None)


ENRICH_LEFT_SQL = f"{_ENRICHED} WHERE metric = 'taux_occupation'"
