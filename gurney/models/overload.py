"""Predict the probability that a facility exceeds full occupancy on the next day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    floor,
    greatest,
    lag,
    least,
    lit,
    tanh,
)

from gurney.models.regression import fit_linear
from gurney.operators.figures import latest_date, get_reported_values
from gurney.operators.series import calendar_window, with_day_number
from gurney.schemas import FULL_OCCUPANCY, OCCUPANCY
from gurney.session import materialize

# Number of equal-width bins used to calibrate scores in [0, 1].
SCORE_BANDS = 20
# Pseudo-count of zero-error examples that shrinks each bin's correction towards zero.
BAND_PRIOR = 50


def backtest_risk(facts: DataFrame, test_days: int = 28) -> DataFrame:
    """Return one-day-ahead predictions and actual outcomes for the last ``test_days`` days."""
    first_date = date_sub(latest_date(facts), test_days - 1)
    return _predict_overload(get_reported_values(facts, OCCUPANCY), first_date)


def predict_next_day_risk(facts: DataFrame) -> DataFrame:
    """Predict next-day overload risk for facilities that reported occupancy on the latest date."""
    tomorrow = date_add(latest_date(facts), 1)
    rates = get_reported_values(facts, OCCUPANCY)
    next_days = rates.select("installation_id", date_add("date", 1).alias("date"))
    unlabeled = next_days.where(col("date") == tomorrow)
    days = rates.unionByName(unlabeled, allowMissingColumns=True)
    return _predict_overload(days, tomorrow).drop("overloaded")


def _predict_overload(rates: DataFrame, first_date: Column) -> DataFrame:
    """Predict overload ``probability`` for days from ``first_date`` with a previous-day rate.

    A linear model of the facility's recent load is trained on all earlier days. Its scores are
    then binned and calibrated into probabilities by adding each bin's mean training residual.
    """
    features = _build_features()
    days = with_day_number(rates).withColumns(
        {
            "outcome": (col("value") > FULL_OCCUPANCY).cast("double"),
            # Squash to [0, 1] around full occupancy to limit the impact of data entry errors.
            "strain": (1 + tanh((col("value") - FULL_OCCUPANCY) / 50)) / 2,
        }
    )
    examples = materialize(
        days.withColumns(
            {**features, "previous_day": lag("day").over(calendar_window())}
        )
        .where(col("previous_day") == col("day") - 1)
        .select("installation_id", "date", "outcome", *features)
        .withColumn("is_test", col("date") >= first_date)
    )

    is_test = col("is_test")
    outcome = col("outcome")
    score = fit_linear(
        examples.where(~is_test), [lit(1.0), *map(col, features)], outcome
    )
    scored = examples.withColumn("score", _clip_to_unit_interval(score)).withColumn(
        "band", floor(col("score") * SCORE_BANDS)
    )
    bias = F.sum(outcome - col("score")) / (count("*") + BAND_PRIOR)
    corrections = (
        scored.where(~is_test).groupBy("band").agg(F.round(bias, 6).alias("correction"))
    )
    probability = _clip_to_unit_interval(col("score") + coalesce("correction", lit(0)))
    return (
        scored.where(is_test)
        .join(broadcast(corrections), "band", "left")
        .select(
            "installation_id",
            "date",
            (outcome == 1).alias("overloaded"),
            probability.alias("probability"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build mean ``strain`` features over several windows that all end before the row's date."""
    weekday = Window.partitionBy("installation_id", F.weekday("date")).orderBy("day")
    expanding = avg("strain").over(
        calendar_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    same_weekday = avg("strain").over(
        weekday.rowsBetween(Window.unboundedPreceding, -1)
    )
    trailing = {
        f"last_{n_days}": avg("strain").over(
            calendar_window().rangeBetween(-n_days, -1)
        )
        for n_days in (1, 4, 21)
    }
    return {
        **trailing,
        "so_far": expanding,
        "same_weekday": coalesce(same_weekday, expanding),
    }


def _clip_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))
