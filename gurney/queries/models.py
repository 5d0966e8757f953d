"""Trend, forecast, clustering and peer models. Backtest predictions include the held-out actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub

from gurney.models import effects, overload, patients, peers, profiles, regression
from gurney.operators.figures import latest_date
from gurney.queries.sql import CURRENT_FACTS_CTE, reported_values_sql
from gurney.sources.tables import read_facts, read_facts_and_installations

# Facts whose ID is a multiple of this value are held out to evaluate the imputation model.
HOLD_OUT_EVERY = 11


def facility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each facility's occupancy trend in points per week, with its standard error."""
    return regression.fit_facility_trends(read_facts(spark, data_dir))


FACILITY_TREND_SQL = f"""
WITH {CURRENT_FACTS_CTE}, points AS (
    SELECT *, (date - max(date) OVER (PARTITION BY installation_id)) / 7 AS week
    FROM {reported_values_sql("taux_occupation")}
), fits AS (
    SELECT installation_id, count(*) AS n, regr_slope(value, week) AS slope,
           regr_intercept(value, week) AS height, regr_sxx(value, week) AS spread
    FROM points GROUP BY installation_id HAVING count(*) >= 3
)
SELECT installation_id, n, slope AS points_per_week,
       sqrt(sum((value - height - slope * week) ** 2) / (n - 2) / spread) AS standard_error,
       max(date) AS last_date, height AS fitted_last
FROM points JOIN fits USING (installation_id) GROUP BY installation_id, n, slope, height, spread
"""


def long_stay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress 24-hour stays on stretcher patients and occupancy for each region."""
    return regression.fit_long_stay_regression(
        *read_facts_and_installations(spark, data_dir)
    )


LONG_STAY_REGRESSION_SQL = f"""
WITH {CURRENT_FACTS_CTE}, observations AS (
    SELECT region_code, y.value AS y, p.value AS p, o.value AS o
    FROM {reported_values_sql("patients_24h_plus")} y
    JOIN {reported_values_sql("patients_sur_civiere")} p USING (installation_id, date)
    JOIN {reported_values_sql("taux_occupation")} o USING (installation_id, date)
    JOIN dim_installation USING (installation_id) WHERE region_code IS NOT NULL
), fits AS (
    SELECT region_code, count(*) AS n,
           CASE WHEN covar_pop(p, o) ** 2 < (1 - 1e-13) * var_pop(p) * var_pop(o)
                THEN var_pop(p) * var_pop(o) - covar_pop(p, o) ** 2 END AS determinant,
           (covar_pop(p, y) * var_pop(o) - covar_pop(o, y) * covar_pop(p, o)) / determinant AS b,
           (covar_pop(o, y) * var_pop(p) - covar_pop(p, y) * covar_pop(p, o)) / determinant AS c,
           avg(y) - b * avg(p) - c * avg(o) AS a
    FROM observations GROUP BY region_code
)
SELECT region_code, n, a AS intercept, b AS per_patient, c AS per_occupancy_point,
       1 - avg((y - a - b * p - c * o) ** 2) / nullif(var_pop(y), 0) AS r_squared
FROM observations JOIN fits USING (region_code) GROUP BY ALL
"""


def facility_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's baseline occupancy, controlling for shared day effects."""
    return effects.fit_facility_day_effects(read_facts(spark, data_dir))


def patient_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each facility's stretcher patient forecast on the latest week, using prior weeks."""
    facts = read_facts(spark, data_dir)
    return patients.forecast_week(facts, date_sub(latest_date(facts), 6))


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast facility stretcher patients for the week after the latest date, using all facts."""
    facts = read_facts(spark, data_dir)
    return patients.forecast_week(facts, date_add(latest_date(facts), 1)).drop("actual")


def missing_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unreported stretcher patient counts, and predict a holdout set for evaluation."""
    is_holdout = col("fact_id") % HOLD_OUT_EVERY == 0
    return patients.estimate_unreported(read_facts(spark, data_dir), is_holdout)


def overload_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each facility's day-ahead overload probability over the latest four weeks."""
    return overload.backtest_risk(read_facts(spark, data_dir))


def next_day_overload_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict overload probability for the day after the latest date, training on all facts."""
    return overload.predict_next_day_risk(read_facts(spark, data_dir))


def weekday_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities into four clusters by weekday profile."""
    return profiles.cluster_profiles(
        profiles.build_weekday_profiles(read_facts(spark, data_dir))
    )


def peer_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's five nearest neighbors by metric profile, across all regions."""
    return peers.find_nearest_peers(
        peers.build_metric_profiles(read_facts(spark, data_dir))
    )
