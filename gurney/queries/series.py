"""Time series queries over each facility's current facts."""

from pyspark.sql import DataFrame, SparkSession

from gurney.operators import series
from gurney.queries.sql import CURRENT_FACTS_CTE, reported_values_sql
from gurney.sources.tables import read_facts


def rolling_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's trailing 7-day and 28-day mean occupancy for every reported day."""
    return series.rolling_means(read_facts(spark, data_dir))


ROLLING_OCCUPANCY_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT installation_id, date, value,
       (count(value) OVER w7)::INTEGER AS n_7, avg(value) OVER w7 AS mean_7,
       (count(value) OVER w28)::INTEGER AS n_28, avg(value) OVER w28 AS mean_28
FROM facility_facts WHERE metric = 'taux_occupation'
WINDOW w7 AS (PARTITION BY installation_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       w28 AS (PARTITION BY installation_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
"""


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's runs of consecutive days above 100% occupancy."""
    return series.find_overload_episodes(read_facts(spark, data_dir))


OVERLOAD_EPISODES_SQL = f"""
WITH {CURRENT_FACTS_CTE}, overloaded AS (
    SELECT *,
           date - (row_number() OVER (PARTITION BY installation_id ORDER BY date))::INTEGER AS run
    FROM {reported_values_sql("taux_occupation")} WHERE value > 100
)
SELECT installation_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_days,
       max(value) AS peak_pct, first(date ORDER BY value DESC, date) AS peak_date
FROM overloaded GROUP BY installation_id, run
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's runs of consecutive days with no stretcher patient count."""
    return series.find_reporting_gaps(read_facts(spark, data_dir))


_CALENDAR = """
calendar AS (
    SELECT installation_id,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counts GROUP BY installation_id
)"""
REPORTING_GAPS_SQL = f"""
WITH {CURRENT_FACTS_CTE},
counts AS (SELECT * FROM facility_facts WHERE metric = 'patients_sur_civiere'), {_CALENDAR},
missing AS (
    SELECT *,
           date - (row_number() OVER (PARTITION BY installation_id ORDER BY date))::INTEGER AS run
    FROM calendar LEFT JOIN counts USING (installation_id, date) WHERE value IS NULL
)
SELECT installation_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS n_days,
       (count(*) - count(fact_id))::INTEGER AS n_absent
FROM missing GROUP BY installation_id, run
"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's daily stretcher patient count, with gaps linearly interpolated."""
    return series.interpolate_gaps(read_facts(spark, data_dir))


FILL_MISSING_DAYS_SQL = f"""
WITH {CURRENT_FACTS_CTE}, counts AS {reported_values_sql("patients_sur_civiere")}, {_CALENDAR}
SELECT c.installation_id, c.date,
       if(a.date = c.date, a.value,
          a.value + (b.value - a.value) * (c.date - a.date) / (b.date - a.date)) AS value,
       a.date <> c.date AS interpolated
FROM calendar c
ASOF JOIN counts a ON a.installation_id = c.installation_id AND c.date >= a.date
ASOF JOIN counts b ON b.installation_id = c.installation_id AND c.date <= b.date
"""


def occupancy_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect occupancy outliers using the 1.5 * IQR rule over each facility's previous 28 days."""
    return series.detect_spikes(read_facts(spark, data_dir))


OCCUPANCY_SPIKES_SQL = f"""
WITH {CURRENT_FACTS_CTE}, judged AS (
    SELECT *, (count(*) OVER w)::INTEGER AS n_history,
           quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
    FROM {reported_values_sql("taux_occupation")}
    WINDOW w AS (PARTITION BY installation_id ORDER BY date
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, if(value > q3, 'high', 'low') AS side FROM judged
WHERE n_history >= 14 AND value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def visits_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each facility's visits with its stretcher patient count 0 to 3 days later."""
    return series.lag_correlation(read_facts(spark, data_dir))


VISITS_LAG_CORRELATION_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT installation_id, (p.date - v.date)::INTEGER AS lag_days, count(*) AS n_pairs,
       nullif(corr(v.value, p.value), 'NaN') AS pearson_r
FROM {reported_values_sql("visites_totales_veille")} v
JOIN {reported_values_sql("patients_sur_civiere")} p USING (installation_id)
WHERE p.date - v.date BETWEEN 0 AND 3 GROUP BY ALL
"""


def occupancy_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each facility's mean occupancy."""
    return series.detect_level_shifts(read_facts(spark, data_dir))


OCCUPANCY_LEVEL_SHIFT_SQL = f"""
WITH {CURRENT_FACTS_CTE}, rates AS {reported_values_sql("taux_occupation")}, splits AS (
    SELECT installation_id, s.date AS shift_date,
           count(*) FILTER (r.date < s.date) AS n1,
           sum(r.value::HUGEINT) FILTER (r.date < s.date) AS s1,
           count(*) FILTER (r.date >= s.date) AS n2,
           sum(r.value::HUGEINT) FILTER (r.date >= s.date) AS s2
    FROM rates s JOIN rates r USING (installation_id) GROUP BY ALL
)
SELECT DISTINCT ON (installation_id) installation_id, shift_date,
       n1::INTEGER AS n_before, s1 / n1 AS mean_before,
       n2::INTEGER AS n_after, s2 / n2 AS mean_after
FROM splits WHERE n1 >= 14 AND n2 >= 14
ORDER BY (s1 * s1 * n2 + s2 * s2 * n1) * 1_000_000_000_000 // (n1 * n2) DESC, shift_date
"""
