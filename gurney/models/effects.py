"""Two-way fixed effects model that decomposes a metric into facility and date effects."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    unix_date,
)

from gurney.functions.columns import array_literal
from gurney.operators.figures import get_reported_values
from gurney.schemas import OCCUPANCY
from gurney.session import materialize


def fit_facility_day_effects(
    facts: DataFrame, metric: str = OCCUPANCY, tolerance: float = 1e-3
) -> DataFrame:
    """Fit value = facility effect + date effect by least squares, with zero-mean date effects.

    A facility's effect is its mean minus the mean effect of its dates. Substituting this leaves
    one equation per date, solved by conjugate gradients until no date's mean residual exceeds
    ``tolerance``. Each iteration scans a table with one row per facility and collects one value
    per date. Low date overlap between facilities increases iterations but not memory use.
    """
    # Repartition first, because collect_list does not benefit from map-side aggregation.
    facilities = materialize(
        get_reported_values(facts, metric)
        .repartition("installation_id")
        .groupBy("installation_id")
        .agg(
            avg("value").alias("mean"),
            collect_list(struct(unix_date("date").alias("day"), "value")).alias("seen"),
        )
    )
    date_stats = (
        facilities.select("mean", inline("seen"))
        .groupBy("day")
        .agg(count("*").alias("n"), F.sum(col("value") - col("mean")).alias("excess"))
    )
    day_rows = date_stats.collect()
    first_day = min((row["day"] for row in day_rows), default=0)
    n_days = max((row["day"] for row in day_rows), default=0) - first_day + 1

    def to_vector(rows: list, column: str) -> np.ndarray:
        vector = np.zeros(n_days)
        vector[[row["day"] - first_day for row in rows]] = [row[column] for row in rows]
        return vector

    def lookup_effect(day: Column, effects: np.ndarray) -> Column:
        return get(array_literal(effects, "double"), day - first_day)

    def mean_date_effect(effects: np.ndarray) -> Column:
        total = aggregate(
            "seen.day", lit(0.0), lambda acc, day: acc + lookup_effect(day, effects)
        )
        return total / size("seen.day")

    def matvec(effects: np.ndarray) -> np.ndarray:
        """Return each date's total deviation from the facility means implied by ``effects``."""
        mean_effects = facilities.select(
            mean_date_effect(effects).alias("share"), "seen.day"
        )
        day_sums = (
            mean_effects.withColumn("day", explode("day")).groupBy("day").sum("share")
        )
        return counts * effects - to_vector(day_sums.collect(), "sum(share)")

    counts = to_vector(day_rows, "n")
    effects = _conjugate_gradients(
        matvec, to_vector(day_rows, "excess"), counts.clip(1), tolerance
    )
    effects -= effects.sum() / max(len(day_rows), 1)

    facility_effects = facilities.select(
        lit("facility").alias("kind"),
        "installation_id",
        lit(None).cast("date").alias("date"),
        size("seen.day").cast("bigint").alias("n"),
        (col("mean") - mean_date_effect(effects)).alias("effect"),
    )
    date_effects = date_stats.select(
        lit("date").alias("kind"),
        date_from_unix_date("day").alias("date"),
        "n",
        lookup_effect(col("day"), effects).alias("effect"),
    )
    return facility_effects.unionByName(date_effects, allowMissingColumns=True)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, iterating until no residual exceeds ``tolerance * scale``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    for _ in range(10 * len(rhs)):
        if np.abs(residual / scale).max() <= tolerance:
            return solution
        product = matvec(direction)
        squared_norm = residual @ (residual / scale)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / scale + residual @ (residual / scale) / squared_norm * direction
        )
    raise ArithmeticError("The date effects did not converge.")
