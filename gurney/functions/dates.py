"""Date arithmetic that is independent of the locale and the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, trunc, weekday

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of the date's weekday."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return trunc(date, "week")
