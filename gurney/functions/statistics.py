"""Aggregates that return null where a statistic is undefined, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, sqrt, try_divide, var_pop, when


def sum_and_count() -> list[Column]:
    """Return the partial aggregates ``total`` and ``n_values`` of ``value``, for pooling means."""
    return [F.sum("value").alias("total"), count("value").alias("n_values")]


def pooled_mean() -> Column:
    """Compute the overall mean from the partial aggregates of ``sum_and_count``."""
    return try_divide(F.sum("total"), F.sum("n_values"))


def has_multiple_values(column: str) -> Column:
    """Check whether a column has at least two distinct values.

    Variance is unreliable for this, as rounding error can make it nonzero for a constant column.
    """
    return F.min(column) < F.max(column)


def pearson_correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_multiple_values(x) & has_multiple_values(y), correlation)
