"""Data quality queries: star schema audits, staging reconciliation and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession

from gurney.operators import constraints, names, quality
from gurney.queries import sql
from gurney.queries.sql import CURRENT_FACTS_CTE, reported_values_sql
from gurney.sources.tables import (
    read_facts,
    read_facts_and_installations,
    read_star,
    read_table,
    read_tables,
)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the primary key, unique, not-null, foreign key and grain constraints."""
    return constraints.audit_constraints(read_star(spark, data_dir))


CONSTRAINT_AUDIT_SQL = """
SELECT 'dim_region' AS table_name, unnest(['primary_key', 'not_null_region_name']) AS rule,
       unnest([count(*) - count(DISTINCT region_code), count(*) - count(region_name)])
           AS n_violations
FROM dim_region
UNION ALL
SELECT 'dim_installation',
       unnest(['primary_key', 'unique_name', 'not_null_installation_name', 'foreign_key']),
       unnest([count(*) - count(DISTINCT installation_id),
               count(installation_name) - count(DISTINCT installation_name),
               count(*) - count(installation_name),
               count(region_code) FILTER (region_code NOT IN (SELECT region_code FROM dim_region))])
FROM dim_installation
UNION ALL
SELECT 'fact_ed_daily',
       unnest(['primary_key', 'not_null_installation_id', 'not_null_date', 'not_null_metric',
               'foreign_key', 'unique_grain']),
       unnest([count(*) - count(DISTINCT fact_id), count(*) - count(installation_id),
               count(*) - count(date), count(*) - count(metric),
               count(installation_id) FILTER (
                   installation_id NOT IN (SELECT installation_id FROM dim_installation)),
               count(*) - count(DISTINCT (installation_id, date, metric))])
FROM fact_ed_daily
"""


def total_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the installation dimension that represent totals."""
    return constraints.count_total_rows(read_table(spark, data_dir, "dim_installation"))


TOTAL_ROW_COUNT_SQL = f"""
SELECT count(*) FILTER ({sql.is_total("installation_name")}) AS n_totales FROM dim_installation
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star schema and staging row counts, used to validate a load."""
    raw_installation = read_table(spark, data_dir, "raw_installation")
    return constraints.load_counts(read_star(spark, data_dir), raw_installation)


LOAD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM dim_region) AS n_regions,
       (SELECT count(*) FROM dim_installation) AS n_installations,
       ({TOTAL_ROW_COUNT_SQL}) AS n_totales,
       (SELECT count(*) FROM fact_ed_daily) AS n_fact_rows,
       (SELECT count(*) FROM raw_installation) AS n_raw_rows
"""


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published region totals in staging against the sums of their facilities."""
    return quality.reconcile_totals(read_table(spark, data_dir, "raw_installation"))


_STAGED_COUNTS = f"""
counts AS (
    SELECT extraction_date, {sql.pad_code("r.region_code")} AS region_code, date, metric,
           {sql.parse_integer("value")} AS number, is_region_total = 'True' AS is_total
    FROM raw_installation r WHERE metric <> 'taux_occupation'
)"""
TOTAL_RECONCILIATION_SQL = f"""
WITH {_STAGED_COUNTS}
SELECT extraction_date, region_code, date, metric,
       (sum(number) FILTER (NOT is_total))::BIGINT AS facility_sum,
       (sum(number) FILTER (is_total))::BIGINT AS total_sum,
       count(*) FILTER (NOT is_total AND number IS NULL) AS n_missing,
       total_sum - facility_sum AS difference
FROM counts GROUP BY extraction_date, region_code, date, metric
"""


def region_page_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each report's first page and the total rows on its facility pages."""
    staging_tables = read_tables(spark, data_dir, "raw_region", "raw_installation")
    return quality.reconcile_region_pages(*staging_tables)


REGION_PAGE_RECONCILIATION_SQL = rf"""
WITH {_STAGED_COUNTS}, totals AS (
    SELECT extraction_date, region_code, date, metric, sum(number)::BIGINT AS total_sum
    FROM counts WHERE is_total GROUP BY ALL
), first_pages AS (
    SELECT extraction_date, regexp_extract(region, '\(([0-9]{{2}})\)', 1) AS region_code, date,
           metric, sum({sql.parse_integer("value")})::BIGINT AS page_sum
    FROM raw_region
    WHERE metric <> 'taux_occupation' AND NOT {sql.is_total("region")} AND region_code <> ''
    GROUP BY ALL
)
SELECT extraction_date, region_code, date, metric, page_sum, total_sum,
       CASE WHEN t.date IS NULL THEN 'page_only' WHEN p.date IS NULL THEN 'total_only'
            WHEN page_sum IS DISTINCT FROM total_sum THEN 'differs' END AS status
FROM first_pages p FULL JOIN totals t USING (extraction_date, region_code, date, metric)
WHERE status IS NOT NULL
"""


def occupancy_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility days whose published occupancy doesn't match the patient-to-stretcher ratio."""
    return quality.find_occupancy_mismatches(
        *read_facts_and_installations(spark, data_dir)
    )


OCCUPANCY_RATE_CHECK_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT installation_id, date, stretchers, p.value AS patients, o.value AS published_pct,
       100 * p.value / stretchers AS computed_pct
FROM {reported_values_sql("patients_sur_civiere")} p
JOIN {reported_values_sql("taux_occupation")} o USING (installation_id, date)
JOIN dim_installation USING (installation_id)
WHERE stretchers > 0
  AND 100 * p.value NOT BETWEEN (o.value - 1) * stretchers AND (o.value + 1) * stretchers
"""


def stay_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative patient counts and long-stay counts that exceed the count they are a subset of."""
    return quality.find_inconsistent_stay_counts(read_facts(spark, data_dir))


STAY_ORDER_CHECK_SQL = f"""
WITH {CURRENT_FACTS_CTE}, days AS (
    SELECT installation_id, date,
           max(value) FILTER (metric = 'patients_sur_civiere') AS a,
           max(value) FILTER (metric = 'patients_24h_plus') AS b,
           max(value) FILTER (metric = 'patients_48h_plus') AS c
    FROM current_facts GROUP BY ALL
)
SELECT installation_id, date, rule,
       a AS patients_sur_civiere, b AS patients_24h_plus, c AS patients_48h_plus
FROM (SELECT *, 'negative' AS rule FROM days WHERE a < 0 OR b < 0 OR c < 0
      UNION ALL SELECT *, '24h_over_all' FROM days WHERE b > a
      UNION ALL SELECT *, '48h_over_24h' FROM days WHERE c > b)
"""


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to 20 facts per region and metric."""
    return quality.draw_audit_sample(*read_facts_and_installations(spark, data_dir))


SPOT_CHECK_SAMPLE_SQL = """
SELECT fact_id, region_code, metric,
       (row_number() OVER (stratum ORDER BY sha256(fact_id::VARCHAR), fact_id))::INTEGER
           AS position,
       count(*) OVER stratum AS stratum_size, installation_name, date, value
FROM fact_ed_daily LEFT JOIN dim_installation USING (installation_id)
WINDOW stratum AS (PARTITION BY region_code, metric) QUALIFY position <= 20
"""


def name_variant_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown staged name to a known installation within edit distance 2, if any."""
    tables = read_tables(spark, data_dir, "raw_installation", "dim_installation")
    return names.match_unknown_names(*tables)


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each facility's name variants from staging and the dimension under a canonical name."""
    tables = read_tables(spark, data_dir, "raw_installation", "dim_installation")
    return names.cluster_names(*tables)
