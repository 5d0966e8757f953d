"""Capacity comparisons across facilities, regions and weeks, based on the current facts."""

from pyspark.sql import DataFrame, SparkSession

from gurney.operators import capacity
from gurney.plans import reporting
from gurney.queries import sql
from gurney.queries.sql import CURRENT_FACTS_CTE, reported_values_sql
from gurney.sources.tables import (
    read_facts,
    read_facts_and_installations,
    read_star,
    create_temp_store,
)

_FACILITY_DAYS = f"""
{CURRENT_FACTS_CTE}, days AS (
    SELECT * FROM {reported_values_sql("patients_sur_civiere")} JOIN dim_installation USING (installation_id)
    WHERE stretchers > 0 AND region_code IS NOT NULL
)"""


def dashboard_facility_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the denormalized dashboard table, with one row per facility and day."""
    return reporting.publish_dashboard(
        read_star(spark, data_dir), create_temp_store(spark)
    )


DASHBOARD_FACILITY_DAYS_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT installation_id, date, installation_name, region_name, stretchers,
       max(value) FILTER (metric = 'patients_sur_civiere') AS patients_sur_civiere,
       max(value) FILTER (metric = 'patients_24h_plus') AS patients_24h_plus,
       max(value) FILTER (metric = 'patients_48h_plus') AS patients_48h_plus,
       max(value) FILTER (metric = 'visites_totales_veille') AS visites_totales_veille,
       max(value) FILTER (metric = 'taux_occupation') AS taux_occupation,
       max(value) FILTER (metric = 'taux_occupation') > 100 AS overloaded
FROM facility_facts
LEFT JOIN dim_installation USING (installation_id) LEFT JOIN dim_region USING (region_code)
GROUP BY ALL
"""


def monthly_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly capacity-weighted occupancy and overload by facility, region and overall."""
    return capacity.monthly_rollup(*read_facts_and_installations(spark, data_dir))


MONTHLY_CAPACITY_ROLLUP_SQL = f"""
WITH {_FACILITY_DAYS}
SELECT date_trunc('month', date)::DATE AS month,
       CASE grouping(region_code, installation_id)
           WHEN 0 THEN 'facility' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region_code, installation_id, count(*) AS facility_days, sum(value) AS patient_days,
       sum(stretchers)::BIGINT AS stretcher_days,
       100 * sum(value) / sum(stretchers) AS occupancy_pct,
       count(*) FILTER (value > stretchers) AS overloaded_days
FROM days GROUP BY month, ROLLUP (region_code, installation_id)
"""


def region_spare_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many excess patients free stretchers could have absorbed, per region and day."""
    return capacity.spare_capacity(*read_facts_and_installations(spark, data_dir))


REGION_SPARE_CAPACITY_SQL = f"""
WITH {_FACILITY_DAYS}
SELECT region_code, date, count(*) AS n_facilities,
       count(*) FILTER (value > stretchers) AS n_overloaded,
       sum(greatest(value - stretchers, 0)) AS excess_patients,
       sum(greatest(stretchers - value, 0)) AS free_stretchers,
       least(excess_patients, free_stretchers) AS absorbable
FROM days WHERE value >= 0 GROUP BY region_code, date
"""


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total stretcher volume by weekday to show whether the pattern recurs weekly."""
    return capacity.weekday_pattern(read_facts(spark, data_dir))


WEEKDAY_PATTERN_SQL = f"""
WITH {CURRENT_FACTS_CTE}, volumes AS (
    SELECT date, date_trunc('week', date) AS week, sum(value) AS volume
    FROM {reported_values_sql("patients_sur_civiere")} GROUP BY date
), full_weeks AS (
    SELECT week, max(volume) AS peak, min(volume) AS low
    FROM volumes GROUP BY week HAVING count(*) = 7
)
SELECT dayname(date) AS week_day, count(*) AS n_dates, avg(volume) AS mean_volume,
       stddev_samp(volume) AS stddev_volume, count(*) FILTER (volume = peak) AS weeks_as_peak,
       count(*) FILTER (volume = low) AS weeks_as_low
FROM volumes LEFT JOIN full_weeks USING (week) GROUP BY week_day
"""


def weekly_long_stay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten hospitals by 24-hour stays, with previous rank and weeks listed."""
    return capacity.weekly_long_stay_ranking(
        *read_facts_and_installations(spark, data_dir)
    )


WEEKLY_LONG_STAY_RANKING_SQL = f"""
WITH {CURRENT_FACTS_CTE}, means AS (
    SELECT date_trunc('week', date)::DATE AS week_start, installation_name,
           round(avg(value)) AS mean
    FROM {reported_values_sql("patients_24h_plus")} JOIN dim_installation USING (installation_id) GROUP BY ALL
), lists AS (
    SELECT week_start, (row_number() OVER (
               PARTITION BY week_start ORDER BY mean DESC, installation_name))::INTEGER AS position,
           installation_name, mean AS avg_patients_24h_plus
    FROM means QUALIFY position <= 10
)
SELECT l.*, max(e.position) FILTER (e.week_start = l.week_start - 7) AS previous_position,
       count(*)::INTEGER AS weeks_listed
FROM lists l
JOIN lists e ON e.installation_name = l.installation_name AND e.week_start <= l.week_start
GROUP BY ALL
"""


def region_weekly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's weekly mean published occupancy, week-over-week change and rank."""
    return capacity.region_weekly_occupancy(read_star(spark, data_dir))


REGION_WEEKLY_OCCUPANCY_SQL = f"""
WITH {CURRENT_FACTS_CTE}, weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, region_name, count(*) AS n_values,
           round(avg(value)) AS avg_occupation_pct
    FROM current_facts
    JOIN dim_installation USING (installation_id) JOIN dim_region USING (region_code)
    WHERE metric = 'taux_occupation' AND is_region_total = 1 AND value IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.avg_occupation_pct - e.avg_occupation_pct AS change_points,
       (rank() OVER (PARTITION BY w.week_start ORDER BY w.avg_occupation_pct DESC))::INTEGER
           AS week_rank
FROM weeks w LEFT JOIN weeks e ON e.region_name = w.region_name AND e.week_start = w.week_start - 7
"""


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility with its region on occupancy, overload and long stays."""
    return capacity.build_scorecard(*read_facts_and_installations(spark, data_dir))


FACILITY_SCORECARD_SQL = f"""
WITH {CURRENT_FACTS_CTE}, rates AS (
    SELECT installation_id, count(*) AS n_days, sum(value) / count(*) AS mean_occupancy,
           avg((value > 100)::INTEGER) AS overload_share
    FROM {reported_values_sql("taux_occupation")} GROUP BY installation_id
), stays AS (
    SELECT installation_id, sum(s.value) / sum(p.value) AS long_stay_share
    FROM {reported_values_sql("patients_24h_plus")} s
    JOIN {reported_values_sql("patients_sur_civiere")} p USING (installation_id, date)
    GROUP BY installation_id HAVING sum(p.value) > 0
)
SELECT installation_id, installation_name, region_code, n_days, mean_occupancy, overload_share,
       long_stay_share, median(mean_occupancy) OVER (PARTITION BY region_code) AS region_median,
       rank() OVER (PARTITION BY region_code ORDER BY mean_occupancy DESC) AS region_rank
FROM dim_installation JOIN rates USING (installation_id) LEFT JOIN stays USING (installation_id)
"""


def facility_count_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate regional occupancy with the number of facilities and stretchers."""
    return capacity.size_occupancy_correlation(
        *read_facts_and_installations(spark, data_dir)
    )


FACILITY_COUNT_VS_OCCUPANCY_SQL = f"""
WITH {CURRENT_FACTS_CTE}, rates AS (
    SELECT region_code, avg(value) AS occupancy
    FROM current_facts JOIN dim_installation USING (installation_id)
    WHERE metric = 'taux_occupation' AND is_region_total = 1
      AND value IS NOT NULL AND region_code IS NOT NULL
    GROUP BY region_code
), regions AS (
    SELECT r.region_code, occupancy, count(installation_id) AS facilities,
           coalesce(sum(i.stretchers), 0) AS stretchers
    FROM rates r LEFT JOIN dim_installation i
      ON i.region_code = r.region_code AND NOT {sql.is_total("installation_name")}
    GROUP BY ALL
)
SELECT unnest(['facilities', 'stretchers']) AS factor, count(*) AS n_regions,
       nullif(unnest([corr(occupancy, facilities), corr(occupancy, stretchers)]), 'NaN')
           AS pearson_r,
       nullif(unnest([regr_slope(occupancy, facilities), regr_slope(occupancy, stretchers)]), 'NaN')
           AS slope
FROM regions
"""


def long_stay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by their share of 24-hour stays, with the cumulative share (Pareto analysis)."""
    return capacity.long_stay_concentration(read_facts(spark, data_dir))


LONG_STAY_CONCENTRATION_SQL = f"""
WITH {CURRENT_FACTS_CTE}, totals AS (
    SELECT installation_id, sum(value) AS long_stay_days
    FROM {reported_values_sql("patients_24h_plus")} WHERE value > 0 GROUP BY installation_id
)
SELECT *, row_number() OVER w AS position, long_stay_days / sum(long_stay_days) OVER () AS share,
       sum(long_stay_days) OVER w / sum(long_stay_days) OVER () AS cumulative_share
FROM totals WINDOW w AS (ORDER BY long_stay_days DESC, installation_id)
"""
