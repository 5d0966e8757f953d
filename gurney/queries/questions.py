"""Queries that answer the recurring capacity questions."""

from pyspark.sql import DataFrame, SparkSession

from gurney.operators import questions
from gurney.queries import sql
from gurney.sources.tables import (
    read_facts,
    read_facts_and_installations,
    read_star,
    read_table,
)


def top_long_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hospitals by average number of patients on a stretcher for 24+ hours."""
    return questions.top_long_stay(*read_facts_and_installations(spark, data_dir)).drop(
        "n_days"
    )


TOP_LONG_STAY_SQL = """
SELECT (row_number() OVER (ORDER BY round(avg(value)) DESC, installation_name))::INTEGER
           AS position,
       installation_name, round(avg(value)) AS avg_patients_24h_plus
FROM fact_ed_daily JOIN dim_installation USING (installation_id)
WHERE metric = 'patients_24h_plus' AND is_region_total = 0
GROUP BY installation_name QUALIFY position <= 10
"""


def region_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean published occupancy."""
    return questions.region_occupancy(read_star(spark, data_dir))


REGION_OCCUPANCY_SQL = """
SELECT region_name, round(avg(value)) AS avg_occupation_pct,
       (row_number() OVER (ORDER BY avg_occupation_pct DESC, region_name))::INTEGER AS position
FROM fact_ed_daily JOIN dim_installation USING (installation_id) JOIN dim_region USING (region_code)
WHERE metric = 'taux_occupation' AND is_region_total = 1 GROUP BY region_name
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stretcher patients across all facilities for each date, and include the weekday."""
    return questions.daily_volume(read_facts(spark, data_dir))


DAILY_VOLUME_SQL = """
SELECT date, dayname(date) AS week_day, sum(value) AS total_patients_sur_civiere
FROM fact_ed_daily WHERE metric = 'patients_sur_civiere' AND is_region_total = 0 GROUP BY ALL
"""


def installations_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installations per region, both including and excluding total rows."""
    star = read_star(spark, data_dir)
    return questions.installations_per_region(star.installations, star.regions)


INSTALLATIONS_PER_REGION_SQL = f"""
SELECT region_name, count(*) AS installations_per_region,
       count(*) FILTER (NOT {sql.is_total("installation_name")}) AS facilities_per_region,
       (row_number() OVER (ORDER BY count(*) DESC, region_name))::INTEGER AS position
FROM dim_installation JOIN dim_region USING (region_code) GROUP BY region_name
"""


def largest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital with the most stretchers."""
    installations = read_table(spark, data_dir, "dim_installation")
    return questions.largest_facilities(installations).drop("position")


LARGEST_FACILITY_SQL = f"""
SELECT installation_name, stretchers FROM dim_installation
WHERE NOT {sql.is_total("installation_name")} ORDER BY stretchers DESC, installation_name LIMIT 1
"""


def zero_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact that reports stretcher patients at a facility with no stretchers."""
    return questions.zero_capacity_facts(*read_facts_and_installations(spark, data_dir))


ZERO_CAPACITY_CHECK_SQL = """
SELECT installation_name, stretchers
FROM fact_ed_daily JOIN dim_installation USING (installation_id)
WHERE metric = 'patients_sur_civiere' AND is_region_total = 0 AND value > 0 AND stretchers = 0
"""


def capacity_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all capacity questions in one table, from a single snapshot of the star schema."""
    return questions.answer_all_questions(read_star(spark, data_dir))


CAPACITY_QUESTIONS_REPORT_SQL = f"""
WITH answers(question, label, figure) AS (
    SELECT 'long_stay', installation_name, avg_patients_24h_plus FROM ({TOP_LONG_STAY_SQL})
    UNION ALL SELECT 'occupancy', region_name, avg_occupation_pct FROM ({REGION_OCCUPANCY_SQL})
    UNION ALL SELECT 'volume', date::VARCHAR, total_patients_sur_civiere FROM ({DAILY_VOLUME_SQL})
    UNION ALL SELECT 'installations', region_name, installations_per_region
              FROM ({INSTALLATIONS_PER_REGION_SQL})
    UNION ALL SELECT 'largest', * FROM ({LARGEST_FACILITY_SQL})
    UNION ALL SELECT 'zero_capacity', * FROM ({ZERO_CAPACITY_CHECK_SQL})
)
SELECT question, row_number() OVER (
           PARTITION BY question ORDER BY if(question = 'volume', 0, figure) DESC, label
       ) AS position, label, figure
FROM answers
"""
