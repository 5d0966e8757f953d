"""Small helpers for writing column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def array_literal(numbers: Iterable[float | list], element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that later filters on its column are not pushed down.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do that with the output of a generator. The value is unchanged.
    """
    return explode(array(expr))
