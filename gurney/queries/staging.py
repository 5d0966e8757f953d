"""Queries that load, cast and repair the staging tables and analyze their change history."""

from pyspark.sql import DataFrame, SparkSession

from gurney.operators import deliveries, staging
from gurney.plans import reporting
from gurney.plans.extraction import archive_staging
from gurney.plans.staging import load_deliveries, repair_year_rollover
from gurney.queries import sql
from gurney.queries.sql import STAGED_CTE
from gurney.sources import extracts
from gurney.sources.tables import (
    read_table,
    read_tables,
    create_temp_store,
    create_working_copy,
)


def staging_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files and return the union of both staging tables."""
    store = create_temp_store(spark)
    load_deliveries(read_table(spark, data_dir, "extract_files"), store)
    staged_rows = extracts.union_staging_tables(*map(store.read, extracts.TABLES))
    return staged_rows.select("file_id", *staged_rows.drop("file_id").columns)


STAGING_CSV_LOAD_SQL = r"""
WITH kinds(kind, header) AS (VALUES
    ('region', 'region,civ,date,metric,value,extraction_date'),
    ('installation',
     'region_code,region_name,installation,civ,date,metric,value,is_region_total,extraction_date')
), latest AS (
    SELECT file_id, split_part(file_path, '/', -1) AS file_name,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM extract_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
), body AS (
    SELECT file_id, kind, header, unnest(lines) AS line
    FROM latest JOIN kinds ON lines[1] = header AND starts_with(file_name, 'by_' || kind || '_')
), parsed AS (
    SELECT file_id, kind, header,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM body
    WHERE line NOT IN ('', header) AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), aligned AS (
    SELECT file_id, kind,
           if(kind = 'region', [NULL, NULL] || fields[:5] || [NULL, fields[6]], fields) AS f
    FROM parsed WHERE len(fields) = len(string_split(header, ','))
)
SELECT file_id, kind, f[1] AS region_code, f[2] AS region_name, f[3] AS name, f[4] AS civ,
       f[5] AS date, f[6] AS metric, f[7] AS value, f[8] AS is_region_total, f[9] AS extraction_date
FROM aligned
"""


def weekly_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's weekly delivery status (complete, incomplete or missing) and delay."""
    return deliveries.audit_weekly_deliveries(
        read_table(spark, data_dir, "extract_files")
    )


WEEKLY_DELIVERY_AUDIT_SQL = rf"""
WITH named AS (
    SELECT *, regexp_extract(file_path, '^([^/]+)/by_(?:installation|region)_([^/]+)\.csv$',
                             ['network', 'day']) AS p
    FROM extract_files
), paths AS (
    SELECT p.network AS network, {sql.parse_date("p.day")} AS date, count(*) AS n,
           min(DATE '1970-01-01' + floor(epoch(landed_at) / 86400)::INTEGER) AS first_day,
           last(len([x FOR x IN regexp_split_to_array(content, '\r?\n') IF x <> '']) >= 2
                ORDER BY landed_at, file_id) AS filled
    FROM named WHERE p.network <> '' GROUP BY file_path, p
), dates AS (
    SELECT network, date_trunc('week', date)::DATE AS week_start, sum(n) AS n,
           count(*) FILTER (filled) = 2 AS is_pair, max(first_day - date) AS delay
    FROM paths GROUP BY network, date
), expected AS (
    SELECT DISTINCT network, unnest(generate_series(
        min(week_start) OVER (), max(week_start) OVER (), INTERVAL 7 DAY))::DATE AS week_start
    FROM dates
)
SELECT network, week_start,
       CASE WHEN bool_or(is_pair) THEN 'complete' WHEN count(n) = 0 THEN 'missing'
            ELSE 'incomplete' END AS status,
       coalesce(sum(n), 0)::BIGINT AS n_deliveries, max(delay)::INTEGER AS delay_days
FROM expected LEFT JOIN dates USING (network, week_start) GROUP BY ALL
"""


def snapshot_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both staging tables as CSV extracts per report date, then read them back."""
    store = create_temp_store(spark)
    staging_tables = read_tables(spark, data_dir, *extracts.TABLES)
    archive_staging(dict(zip(extracts.TABLES, staging_tables)), store)
    return extracts.union_staging_tables(*map(store.read, extracts.TABLES))


SNAPSHOT_CSV_SINK_SQL = r"""
SELECT nullif(COLUMNS('(.*)'), '') AS '\1' FROM (
    SELECT 'installation' AS kind, * RENAME (installation AS name) FROM raw_installation
    UNION ALL BY NAME SELECT 'region' AS kind, * RENAME (region AS name) FROM raw_region)
"""


def coerce_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad region codes and cast the numbers, dates and total flag in facility staging."""
    return staging.typed(read_table(spark, data_dir, "raw_installation"))


COERCE_STAGING_SQL = f"WITH {STAGED_CTE} SELECT * FROM staged"


def year_rollover_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct year-rollover dates in both staging tables and return the affected rows."""
    store = create_working_copy(spark, data_dir, *extracts.TABLES)
    return repair_year_rollover(store)


YEAR_ROLLOVER_REPAIR_SQL = f"""
WITH both_tables AS (
    SELECT 'raw_installation' AS source, installation AS name, metric, value, extraction_date, date
    FROM raw_installation
    UNION ALL SELECT 'raw_region', region, metric, value, extraction_date, date FROM raw_region
), dated AS (
    SELECT source, name, metric, value, {sql.parse_date("b.extraction_date")} AS extraction_date,
           {sql.parse_date("date")} AS old_date
    FROM both_tables b
)
SELECT *, if(strftime(old_date, '%m-%d') = '02-29', NULL, old_date - INTERVAL 1 YEAR)::DATE
              AS new_date
FROM dated WHERE year(old_date) = year(extraction_date) AND month(old_date) > month(extraction_date)
"""


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that a later report changed, filled in or withdrew."""
    return staging.find_revisions(read_table(spark, data_dir, "raw_installation"))


REPORT_REVISIONS_SQL = f"""
WITH {STAGED_CTE}, figures AS (
    SELECT installation, date, metric, extraction_date, max(value) AS new_value
    FROM staged WHERE date IS NOT NULL AND extraction_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT installation, date, metric, extraction_date,
           lag(extraction_date) OVER w AS previous_extraction_date,
           lag(new_value) OVER w AS old_value, new_value
    FROM figures WINDOW w AS (PARTITION BY installation, date, metric ORDER BY extraction_date)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn'
               ELSE 'changed' END AS kind
FROM compared WHERE previous_extraction_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each installation's stretcher capacity history (SCD Type 2)."""
    raw_installation = read_table(spark, data_dir, "raw_installation")
    return reporting.publish_capacity_history(
        raw_installation, create_temp_store(spark)
    )


CAPACITY_HISTORY_SQL = f"""
WITH {STAGED_CTE}, capacities AS (
    SELECT installation, extraction_date, max(civ) AS stretchers
    FROM staged WHERE extraction_date IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY installation ORDER BY extraction_date)
        - row_number() OVER (PARTITION BY installation, stretchers ORDER BY extraction_date)
        AS island
    FROM capacities
)
SELECT installation, min(extraction_date) AS valid_from,
       lead(min(extraction_date)) OVER (PARTITION BY installation ORDER BY valid_from) AS valid_to,
       stretchers, count(*)::INTEGER AS n_report_dates
FROM islands GROUP BY installation, stretchers, island
"""


def capacity_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a facility's mean occupancy in the 14 days before and after each capacity change."""
    return staging.capacity_change_effect(
        read_table(spark, data_dir, "raw_installation")
    )


CAPACITY_CHANGE_EFFECT_SQL = f"""
WITH {STAGED_CTE}, series AS (
    SELECT installation, date, civ, value FROM staged
    WHERE metric = 'taux_occupation' AND NOT {sql.is_total("installation")}
      AND civ IS NOT NULL AND date <= extraction_date
    QUALIFY row_number() OVER (
        PARTITION BY installation, date ORDER BY extraction_date DESC, civ DESC, value DESC) = 1
), changes AS (
    SELECT installation, date AS change_date,
           lag(civ) OVER (PARTITION BY installation ORDER BY date) AS old_stretchers,
           civ AS new_stretchers
    FROM series QUALIFY old_stretchers <> new_stretchers
)
SELECT installation, change_date, old_stretchers, new_stretchers,
       (count(value) FILTER (date < change_date))::INTEGER AS n_before,
       avg(value) FILTER (date < change_date) AS mean_before,
       (count(value) FILTER (date >= change_date))::INTEGER AS n_after,
       avg(value) FILTER (date >= change_date) AS mean_after
FROM changes JOIN series USING (installation)
WHERE date BETWEEN change_date - 14 AND change_date + 13 GROUP BY ALL
"""
