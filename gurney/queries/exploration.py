"""Exploratory analysis of the facts: summaries, peaks, box plots, a histogram and approximations."""

from pyspark.sql import DataFrame, SparkSession

from gurney.operators import distributions, sketches, trimming
from gurney.plans import reporting
from gurney.queries.sql import CURRENT_FACTS_CTE
from gurney.sources.star_csv import export_star
from gurney.sources.tables import (
    read_facts,
    read_facts_and_installations,
    read_star,
    create_temp_store,
)

# CTE of the facility-level patient counts used in the charts, with the region name where known.
_PATIENTS = """
patients AS (
    SELECT f.*, region_name FROM fact_ed_daily f
    LEFT JOIN dim_installation USING (installation_id) LEFT JOIN dim_region USING (region_code)
    WHERE metric = 'patients_sur_civiere' AND is_region_total = 0
)"""
_QUARTILES = (
    "quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3"
)
_INSIDE = "value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
_BOX = f"""
    count(value) AS n, least(min(q1), min(value) FILTER ({_INSIDE})) AS whisker_low,
    min(q1) AS q1, median(value) AS median, min(q3) AS q3,
    greatest(min(q3), max(value) FILTER ({_INSIDE})) AS whisker_high,
    count(*) FILTER (NOT {_INSIDE}) AS n_outliers"""


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV, run the exploratory analysis on it and return the summary."""
    export_store = create_temp_store(spark)
    export_star(read_star(spark, data_dir), export_store)
    return reporting.run_exploratory_analysis(export_store, create_temp_store(spark))


EXPLORATORY_REPORT_SQL = f"""
WITH {_PATIENTS}, sections(section, subject, value) AS (
    SELECT 'metric', metric, value FROM fact_ed_daily
    UNION ALL SELECT 'all', NULL, value FROM fact_ed_daily
    UNION ALL SELECT 'facility', NULL, value FROM patients
    UNION ALL SELECT 'region', region_name, value FROM patients
)
SELECT section, subject, count(value) AS n, count(*) - count(value) AS n_missing, min(value) AS min,
       min(q1) AS q1, median(value) AS median, avg(value) AS mean, min(q3) AS q3, max(value) AS max,
       count(*) FILTER (NOT {_INSIDE}) AS n_outliers
FROM (SELECT *, {_QUARTILES} FROM sections WINDOW w AS (PARTITION BY section, subject))
GROUP BY section, subject
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table: column names, data types, row count and null counts."""
    return distributions.profile_columns(read_facts(spark, data_dir))


TABLE_PROFILE_SQL = """
SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['fact_id', 'installation_id', 'date', 'metric', 'value', 'is_region_total'])
           AS column_name,
       unnest(['bigint', 'bigint', 'date', 'string', 'double', 'int']) AS data_type,
       count(*) AS n_rows,
       count(*) - unnest([count(fact_id), count(installation_id), count(date), count(metric),
                          count(value), count(is_region_total)]) AS n_null
FROM fact_ed_daily
"""


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum, quartiles, mean and null count across all values."""
    return distributions.value_summary(read_facts(spark, data_dir))


VALUE_SUMMARY_SQL = """
SELECT min(value) AS min, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) - count(value) AS n_missing
FROM fact_ed_daily
"""


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's minimum, mean, median and maximum."""
    return distributions.metric_summary(read_facts(spark, data_dir))


METRIC_SUMMARY_SQL = """
SELECT metric, min(value) AS min, round_even(avg(10 * value), 0) / 10 AS mean,
       median(value) AS median, max(value) AS max
FROM fact_ed_daily GROUP BY metric
"""


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with the highest occupancy, including ties, with installation details."""
    return distributions.metric_peaks(*read_facts_and_installations(spark, data_dir))


PEAK_OCCUPANCY_SQL = """
SELECT * EXCLUDE (metric) FROM fact_ed_daily LEFT JOIN dim_installation USING (installation_id)
WHERE metric = 'taux_occupation' QUALIFY value = max(value) OVER ()
"""


def rows_at_global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with the table's maximum value, flagging those that are occupancy rates."""
    return distributions.rows_at_global_max(read_facts(spark, data_dir))


ROWS_AT_GLOBAL_MAX_SQL = """
SELECT *, metric = 'taux_occupation' AS is_occupancy
FROM fact_ed_daily QUALIFY value = max(value) OVER ()
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for daily facility stretcher patient counts."""
    return distributions.box_stats(read_facts(spark, data_dir))


BOX_STATS_SQL = f"""
WITH {_PATIENTS} SELECT {_BOX} FROM (SELECT value, {_QUARTILES} FROM patients WINDOW w AS ())
"""


def box_stats_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for daily facility stretcher patient counts, by region."""
    return distributions.box_stats_by_region(read_star(spark, data_dir))


BOX_STATS_BY_REGION_SQL = f"""
WITH {_PATIENTS}
SELECT region_name, {_BOX}
FROM (SELECT *, {_QUARTILES} FROM patients WINDOW w AS (PARTITION BY region_name))
WHERE value IS NOT NULL GROUP BY region_name
"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility days outside the whiskers of the overall or regional box plots."""
    return distributions.box_outliers(read_star(spark, data_dir))


BOX_OUTLIERS_SQL = f"""
WITH {_PATIENTS}, judged AS (
    SELECT 'all' AS scope, *, {_QUARTILES} FROM patients WINDOW w AS ()
    UNION ALL SELECT 'region', *, {_QUARTILES} FROM patients WINDOW w AS (PARTITION BY region_name)
)
SELECT scope, fact_id, installation_id, region_name, date, value,
       if(value < q1, 'low', 'high') AS side
FROM judged WHERE NOT {_INSIDE}
"""


def regions_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by their median number of stretcher patients per facility and day."""
    return distributions.regions_by_median(read_star(spark, data_dir))


REGIONS_BY_MEDIAN_SQL = f"""
WITH {_PATIENTS}
SELECT region_name, median(value) AS median,
       (row_number() OVER (ORDER BY median(value), region_name))::INTEGER AS position
FROM patients WHERE region_name IS NOT NULL GROUP BY region_name
"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of daily facility stretcher patient counts with 30 equal-width bins."""
    return distributions.value_histogram(read_facts(spark, data_dir))


VALUE_HISTOGRAM_SQL = f"""
WITH {_PATIENTS}, extent AS (
    SELECT min(value) AS low, max(value) - min(value) AS span FROM patients HAVING count(value) > 0
), bins AS (
    SELECT *, unnest(range(if(span = 0, 1, 30)))::INTEGER AS bin,
           if(span = 0, 0.1, span / 29) AS width
    FROM extent
)
SELECT bin, low + (bin - 0.5) * width AS lower, low + (bin + 0.5) * width AS upper,
       (SELECT count(value) FROM patients
        WHERE span = 0 OR (58 * (value - low) > (2 * bin - 1) * span
                           AND 58 * (value - low) <= (2 * bin + 1) * span)) AS n
FROM bins
"""


def trimmed_region_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline range per region and metric, removing outliers until none remain."""
    return trimming.region_baselines(*read_facts_and_installations(spark, data_dir))


TRIMMED_REGION_BASELINE_SQL = f"""
WITH RECURSIVE {CURRENT_FACTS_CTE}, passes AS (
    SELECT region_code, metric, 0 AS rounds, count(*) AS n, list(value) AS kept
    FROM facility_facts LEFT JOIN dim_installation USING (installation_id)
    WHERE value IS NOT NULL GROUP BY region_code, metric
    UNION ALL
    SELECT region_code, metric, rounds + 1, n, [value FOR value IN kept IF {_INSIDE}] AS inside
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                 list_aggregate(kept, 'quantile_cont', 0.75) AS q3
          FROM passes)
    WHERE len(inside) < len(kept)
)
SELECT DISTINCT ON (region_code, metric) region_code, metric, rounds, n - len(kept) AS n_removed,
       len(kept) AS n_kept, list_min(kept) AS kept_min, list_avg(kept) AS kept_mean,
       list_max(kept) AS kept_max
FROM passes ORDER BY rounds DESC
"""


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each metric, per region and overall."""
    return sketches.region_quantiles(*read_facts_and_installations(spark, data_dir))


def approx_overloaded_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of overloaded facilities from stored weekly sketches."""
    facts, installations = read_facts_and_installations(spark, data_dir)
    stored_sketches = reporting.publish_overload_sketches(
        facts, installations, create_temp_store(spark)
    )
    return sketches.estimate_overloaded_facilities(stored_sketches)
