"""Queries that run a streaming job over all of its source files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from gurney.queries import sql
from gurney.queries.sql import CURRENT_FACTS_CTE, REPORT_LAYOUT_CTES
from gurney.sources.tables import (
    read_table,
    read_tables,
    create_temp_store,
    stream_table,
)
from gurney.streaming import ingest, monitors


def _read_facts_and_installations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    facts = stream_table(spark, data_dir, "fact_ed_daily")
    return facts, read_table(spark, data_dir, "dim_installation")


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest report pages, which may arrive out of order, as long-format facility rows."""
    store = create_temp_store(spark)
    ingest.ingest_reports(stream_table(spark, data_dir, "report_pages"), store)
    return store.read("facility_rows")


STREAM_REPORT_INGEST_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, row_no, metric, date, region_code, name AS installation, civ, value,
       is_region_total, extraction_date
FROM long_rows WHERE page_no > 1 AND extraction_date IS NOT NULL AND date IS NOT NULL
"""


def stream_staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facility staging rows, including across repeated deliveries."""
    store = create_temp_store(spark)
    ingest.deduplicate_staging(stream_table(spark, data_dir, "raw_installation"), store)
    return store.read("raw_installation")


STREAM_STAGING_DEDUP_SQL = f"""
SELECT DISTINCT * REPLACE (
    {sql.pad_code("region_code")} AS region_code, nullif(civ, '') AS civ, nullif(value, '') AS value)
FROM raw_installation
"""


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published value for each region, date and metric."""
    store = create_temp_store(spark)
    ingest.track_latest_values(stream_table(spark, data_dir, "raw_region"), store)
    return store.read("latest_region_values")


STREAM_LATEST_VALUES_SQL = f"""
WITH typed AS (
    SELECT region, {sql.parse_date("r.date")} AS date, metric,
           {sql.parse_date("r.extraction_date")} AS extraction_date,
           {sql.parse_integer("r.value")} AS value, {sql.parse_integer("r.civ")} AS civ
    FROM raw_region r
)
SELECT DISTINCT ON (region, date, metric) * FROM typed
WHERE date <= extraction_date ORDER BY extraction_date DESC, value DESC, civ DESC
"""


def stream_region_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily stretcher volume by region, using the latest revision of each fact."""
    store = create_temp_store(spark)
    monitors.track_region_volume(*_read_facts_and_installations(spark, data_dir), store)
    return store.read("region_daily_volume")


STREAM_REGION_DAILY_VOLUME_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT region_code, date, count(*) AS n_facilities, count(value) AS n_reporting,
       sum(value) AS total_patients
FROM facility_facts LEFT JOIN dim_installation USING (installation_id)
WHERE metric = 'patients_sur_civiere' GROUP BY ALL
"""


def stream_weekly_region_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum published occupancy for each region and week."""
    store = create_temp_store(spark)
    facts = stream_table(spark, data_dir, "fact_ed_daily")
    installations, regions = read_tables(
        spark, data_dir, "dim_installation", "dim_region"
    )
    monitors.track_weekly_occupancy(facts, installations, regions, store)
    return store.read("weekly_region_occupancy").drop("total")


STREAM_WEEKLY_REGION_OCCUPANCY_SQL = """
SELECT date_trunc('week', date)::DATE AS week_start, region_name, count(*) AS n_values,
       round(avg(value)) AS avg_occupation_pct, max(value) AS max_pct
FROM fact_ed_daily JOIN dim_installation USING (installation_id) JOIN dim_region USING (region_code)
WHERE metric = 'taux_occupation' AND is_region_total = 1 AND value IS NOT NULL GROUP BY ALL
"""


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each day a facility completes three consecutive days over capacity."""
    store = create_temp_store(spark)
    monitors.alert_on_overload(*_read_facts_and_installations(spark, data_dir), store)
    return store.read("overload_alerts")


STREAM_OVERLOAD_ALERTS_SQL = """
WITH overloaded AS (
    SELECT DISTINCT installation_id, date FROM fact_ed_daily
    WHERE metric = 'taux_occupation' AND is_region_total = 0 AND value > 100
)
SELECT installation_id, date AS alert_date, installation_name, region_code
FROM overloaded LEFT JOIN dim_installation USING (installation_id)
QUALIFY lag(date, 2) OVER (PARTITION BY installation_id ORDER BY date) = date - 2
"""


def stream_silent_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities that have not reported a value for at least seven days."""
    store = create_temp_store(spark)
    monitors.watch_silent_facilities(
        *_read_facts_and_installations(spark, data_dir), store
    )
    return store.read("silent_facilities")


STREAM_SILENT_FACILITIES_SQL = f"""
WITH heard AS (
    SELECT installation_id, installation_name, (SELECT max(date) FROM fact_ed_daily) AS as_of,
           max(date) FILTER (value IS NOT NULL) AS last_value_date
    FROM dim_installation LEFT JOIN fact_ed_daily USING (installation_id)
    WHERE NOT {sql.is_total("installation_name")} GROUP BY installation_id, installation_name
)
SELECT *, (as_of - last_value_date)::INTEGER AS days_silent FROM heard
WHERE as_of IS NOT NULL AND (last_value_date IS NULL OR days_silent >= 7)
"""
