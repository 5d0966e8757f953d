"""Forecast next week's stretcher patient counts and impute unreported ones.

Both models start from the facility's weekday baseline and adjust it by the facility's deviation
from that baseline: over recent days for forecasts, and over surrounding days for imputation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    rint,
    struct,
    try_divide,
    when,
)

from gurney.models.regression import fit_linear
from gurney.operators.figures import get_current_values, get_reported_values
from gurney.operators.series import calendar_window, with_day_number
from gurney.schemas import PATIENTS
from gurney.session import materialize

# Prior weight, in days, used to shrink each weekday mean towards the facility mean.
WEEKDAY_PRIOR_DAYS = 4
# Counts more than this many IQRs above the upper quartile are treated as data entry errors.
OUTLIER_FENCE = 3
# (min, max) day offsets of the neighbouring windows. Each range gets its own fitted weight.
NEIGHBOURHOODS = ((1, 1), (2, 4), (5, 21))


def _with_weekday_baseline(series: DataFrame, is_training: Column) -> DataFrame:
    """Add ``signal`` (training counts with outliers clipped) and its weekday baseline, ``norm``."""
    facility = calendar_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekday = Window.partitionBy("installation_id", F.weekday("date"))
    train_value = when(is_training, col("value"))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    clipped = greatest(least(train_value, q3 + OUTLIER_FENCE * (q3 - q1 + 1)), lit(0))
    total = F.sum("signal").over(weekday)
    count = F.count("signal").over(weekday)
    prior = WEEKDAY_PRIOR_DAYS * col("usual")
    return (
        with_day_number(series)
        .withColumn("quartiles", percentile(train_value, [0.25, 0.75]).over(facility))
        .withColumn("signal", when(train_value.isNotNull(), clipped))
        .withColumn("usual", avg("signal").over(facility))
        .withColumn(
            "norm", (coalesce(total, lit(0)) + prior) / (count + WEEKDAY_PRIOR_DAYS)
        )
        .drop("quartiles")
    )


def forecast_week(
    facts: DataFrame,
    first_date: Column,
    min_history: int = 28,
    half_life_days: int = 14,
) -> DataFrame:
    """Forecast seven days from ``first_date`` using earlier facts, with ``actual`` where known.

    The weekday baseline is scaled by the exponentially weighted ratio of past counts to their
    baselines, with a half-life of ``half_life_days``. Facilities with fewer than ``min_history``
    past counts are excluded.
    """
    series = get_reported_values(facts, PATIENTS).withColumn("first_date", first_date)
    offset = col("offset")
    baselines = _with_weekday_baseline(
        series.withColumn("offset", datediff("date", "first_date")), offset < 0
    )

    # Integer-valued weights and terms sum exactly, so the result is independent of row order.
    weight = when(offset < 0, ceil(2**20 * F.pow(2, offset / half_life_days)))
    level = try_divide(F.sum(weight * col("signal")), F.sum(rint(weight * col("norm"))))
    forecast_days = [
        struct(
            date_add(F.max("first_date"), day).alias("date"),
            F.max(when(offset == day, col("value"))).alias("actual"),
            F.max(when(pmod(offset, 7) == day, col("norm"))).alias("norm"),
        )
        for day in range(7)
    ]
    facility_weeks = baselines.groupBy("installation_id").agg(
        F.count("signal").alias("n_history"),
        F.max("usual").alias("usual"),
        coalesce(level, lit(1)).alias("level"),
        array(*forecast_days).alias("days"),
    )
    return (
        facility_weeks.where(col("n_history") >= min_history)
        .select("installation_id", "usual", "level", inline("days"))
        .withColumn("predicted", col("level") * coalesce("norm", "usual"))
        .select("installation_id", "date", "actual", "predicted")
    )


def estimate_unreported(facts: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Impute all unreported counts, plus any ``held_out`` from training for validation.

    Neighbourhood weights are fitted by predicting each training count from its own neighbours.
    Facilities with no training counts are excluded.
    """
    is_training = lit(True) if held_out is None else ~held_out
    baselines = _with_weekday_baseline(
        get_current_values(facts, PATIENTS), is_training
    ).withColumn("deviation", (col("signal") - col("norm")) / (col("norm") + 1))
    features = {
        f"within_{end}": _mean_deviation(start, end) for start, end in NEIGHBOURHOODS
    }
    examples = materialize(
        baselines.where(col("usual").isNotNull())
        .withColumns(features)
        .select("installation_id", "date", "value", "norm", "deviation", *features)
    )
    is_labeled = col("deviation").isNotNull()
    deviation = fit_linear(
        examples.where(is_labeled), [*map(col, features)], col("deviation")
    )
    estimate = greatest(col("norm") + deviation * (col("norm") + 1), lit(0))
    return examples.where(~is_labeled).select(
        "installation_id",
        "date",
        col("value").alias("actual"),
        estimate.alias("estimate"),
    )


def _mean_deviation(start: int, end: int) -> Column:
    """Return the mean deviation ``start`` to ``end`` days before and after the row's date.

    The mean is shrunk towards zero, more strongly when days are missing.
    """
    windows = calendar_window().rangeBetween(
        -end, -start
    ), calendar_window().rangeBetween(start, end)
    total = sum(coalesce(F.sum("deviation").over(window), lit(0)) for window in windows)
    return total / (1 + sum(F.count("deviation").over(window) for window in windows))
