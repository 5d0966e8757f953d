"""Least-squares fits from aggregated sums, so no single task has to hold a whole group's rows.

Metric values are integers, so their sums and products are exact. This lets the fits distinguish
constant or collinear inputs from inputs that are only nearly so.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from gurney.operators.figures import pivot_daily_metrics, get_reported_values
from gurney.schemas import OCCUPANCY, PATIENTS, STAYS_24H

# A determinant this small relative to its terms is floating-point error and is treated as zero.
_SINGULARITY_TOLERANCE = 1e-15


def _moment_sums(columns: str) -> list[Column]:
    """Return the count ``n`` and sums of one-letter columns and their products (``x``, ``xy``)."""
    pairs = combinations_with_replacement(columns, 2)
    return [
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in columns),
        *(F.sum(col(a) * col(b)).alias(a + b) for a, b in pairs),
    ]


def _comoment(a: str, b: str) -> Column:
    """Return n times the centred cross-product sum of two columns, from their ``_moment_sums``."""
    return (col("n") * col(a + b) - col(a) * col(b)).cast("double")


def fit_facility_trends(facts: DataFrame, metric: str = OCCUPANCY) -> DataFrame:
    """Fit a linear trend per facility: weekly slope, its standard error and last fitted value."""
    sums = (
        get_reported_values(facts, metric)
        .withColumns({"x": unix_date("date").cast("double"), "y": col("value")})
        .groupBy("installation_id")
        .agg(*_moment_sums("xy"), F.max("date").alias("last_date"))
    )
    n = col("n")
    xx = _comoment("x", "x")
    xy = _comoment("x", "y")
    yy = _comoment("y", "y")
    slope = xy / xx
    std_error = sqrt(greatest(xx * yy - xy * xy, lit(0)) / (n - 2)) / xx
    fitted = (col("y") + slope * (n * unix_date("last_date") - col("x"))) / n
    return sums.where(n >= 3).select(
        "installation_id",
        "n",
        (7 * slope).alias("points_per_week"),
        (7 * std_error).alias("standard_error"),
        "last_date",
        fitted.alias("fitted_last"),
    )


def fit_long_stay_regression(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Regress 24-hour stays on stretcher patients and occupancy for each region.

    The coefficients are null when the design matrix is rank deficient.
    """
    facility_sums = (
        pivot_daily_metrics(facts, [PATIENTS, OCCUPANCY, STAYS_24H])
        .withColumnsRenamed({PATIENTS: "p", OCCUPANCY: "o", STAYS_24H: "y"})
        .dropna()
        .groupBy("installation_id")
        .agg(*_moment_sums("poy"))
    )
    decimal_sums = [
        F.sum(col(name).cast("decimal(38,0)")).alias(name)
        for name in facility_sums.columns[1:]
    ]
    with_region = installations.where(col("region_code").isNotNull())
    sums = (
        facility_sums.join(with_region, "installation_id")
        .groupBy("region_code")
        .agg(*decimal_sums)
    )
    moments = sums.select(
        "region_code",
        col("n").cast("bigint"),
        *((col(name).cast("double") / col("n")).alias(name) for name in "poy"),
        *(
            _comoment(a, b).alias(a + b)
            for a, b in combinations_with_replacement("poy", 2)
        ),
    )

    pp, po, py, oo, oy, yy = map(col, ("pp", "po", "py", "oo", "oy", "yy"))
    determinant = when(
        pp * oo - po * po > _SINGULARITY_TOLERANCE * pp * oo, pp * oo - po * po
    )
    patient_coef = (py * oo - oy * po) / determinant
    occupancy_coef = (oy * pp - py * po) / determinant
    return moments.select(
        "region_code",
        "n",
        (col("y") - patient_coef * col("p") - occupancy_coef * col("o")).alias(
            "intercept"
        ),
        patient_coef.alias("per_patient"),
        occupancy_coef.alias("per_occupancy_point"),
        try_divide(patient_coef * py + occupancy_coef * oy, yy).alias("r_squared"),
    )


def fit_linear(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Regress ``target`` on ``features`` in a single pass and return the prediction column.

    Only the Gram matrix is collected to the driver. Weights are rounded to six decimals so that
    predictions do not depend on summation order.
    """
    terms = [*features, target]
    upper = np.triu_indices(len(terms))
    aliased = examples.select(*(term.alias(f"t{i}") for i, term in enumerate(terms)))
    sums = aliased.agg(
        *(F.sum(col(f"t{i}") * col(f"t{j}")) for i, j in zip(*upper))
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    gram[upper] = gram.T[upper] = [value or 0.0 for value in sums]
    weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-10)[0].round(6)
    return sum(float(weight) * feature for weight, feature in zip(weights, features))
