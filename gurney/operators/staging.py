"""Type casting, validation and change tracking for the raw, string-typed staging tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    month,
    struct,
    unix_date,
    when,
)

from gurney.functions.text import (
    flag_number,
    integer,
    is_total_name,
    padded_code,
    real_date,
)
from gurney.operators.joins import join_lookup
from gurney.operators.sizing import is_crowded, tasks_sized_for
from gurney.schemas import OCCUPANCY
from gurney.session import materialize

_CONVERSIONS = {
    "region_code": padded_code,
    "civ": integer,
    "date": real_date,
    "value": integer,
    "is_region_total": flag_number,
    "extraction_date": real_date,
}
# Staged numbers have at most nine digits, so their absolute value is strictly below this bound.
_NUMBER_BOUND = 10**9
_FLAG_BOUND = 2


def typed(raw: DataFrame, checked: Sequence[str] = ()) -> DataFrame:
    """Cast the columns of either staging table to their types. Unparseable values become null.

    Date columns in ``checked`` are already validated and are cast without revalidation.
    """
    raw_cols = raw.columns
    converted = {
        name: convert(name)
        for name, convert in _CONVERSIONS.items()
        if name in raw_cols
    }
    return raw.withColumns(
        converted | {name: col(name).try_cast("date") for name in checked}
    )


def filter_valid_dates(raw: DataFrame) -> DataFrame:
    """Return the typed rows that have a valid ``date``."""
    return typed(raw.where(real_date("date").isNotNull()), checked=["date"])


def date_rejection_reason() -> Column:
    """Return the reason a raw row fails date validation, or null if it passes."""
    return (
        when(real_date("date").isNull(), "no_real_date")
        .when(real_date("extraction_date").isNull(), "no_real_extraction_date")
        .when(col("date") > col("extraction_date"), "dated_after_report")
    )


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the typed rows where both dates are valid and ``date <= extraction_date``."""
    return typed(
        raw.where(date_rejection_reason().isNull()), checked=["date", "extraction_date"]
    )


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail date validation, with the rejection ``reason``."""
    return raw.withColumn("reason", date_rejection_reason()).where(
        col("reason").isNotNull()
    )


def newest(rows: DataFrame, keys: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Deduplicate typed rows by ``keys``, keeping the latest ``extraction_date`` and its ``numbers``.

    Ties are broken by the ``numbers`` columns in the order given, descending with nulls last. The
    ordering is packed into one numeric key so that Spark can use hash aggregation; a struct would
    force a sort. A date, one number and the total flag fit in 64 bits, so the much slower decimal
    type is only needed for a second number.
    """
    sort_key = unix_date("extraction_date").cast("bigint")
    bounds = [
        _FLAG_BOUND if name == "is_region_total" else _NUMBER_BOUND for name in numbers
    ]
    for i, (name, bound) in enumerate(zip(numbers, bounds)):
        if bound == _NUMBER_BOUND and bound in bounds[:i]:
            sort_key = sort_key.cast("decimal(27,0)")
        sort_key = sort_key * (2 * bound) + coalesce(col(name) + bound, lit(0))
    latest_values = [max_by(name, "_precedence").alias(name) for name in numbers]
    ranked = rows.withColumn("_precedence", sort_key)
    return ranked.groupBy(*keys).agg(
        F.max("extraction_date").alias("extraction_date"), *latest_values
    )


def get_latest_values(rows: DataFrame) -> DataFrame:
    """Return the latest reported value per installation, date and metric from typed rows."""
    return newest(
        rows, ["installation", "date", "metric"], ["value", "is_region_total"]
    )


def find_revisions(raw_installation: DataFrame) -> DataFrame:
    """Find values revised by a later report, labeled ``changed``, ``filled`` or ``withdrawn``.

    The result is small and is materialized eagerly, so that its tasks can be sized for the full
    staging table.
    """
    key_cols = ("installation", "date", "metric")
    with tasks_sized_for(raw_installation) as (n_rows,):
        if not is_crowded(raw_installation, key_cols, n_rows):
            # Repartition up front so the aggregation and the window share a single shuffle.
            raw_installation = raw_installation.repartitionByRange(*key_cols)
        return materialize(_find_revised_rows(raw_installation, key_cols))


def _find_revised_rows(
    raw_installation: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    published = (
        raw_installation.groupBy(*key_cols, "extraction_date")
        .agg(F.max(integer("value")).alias("new_value"))
        .transform(typed)
        .dropna(subset=["date", "extraction_date"])
    )
    report_window = Window.partitionBy(*key_cols).orderBy("extraction_date")
    with_previous = published.select(
        *key_cols,
        "extraction_date",
        lag("extraction_date").over(report_window).alias("previous_extraction_date"),
        lag("new_value").over(report_window).alias("old_value"),
        "new_value",
    )
    old, new = col("old_value"), col("new_value")
    kind = (
        when(old.isNull(), "filled")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
    is_revised = col("previous_extraction_date").isNotNull() & ~old.eqNullSafe(new)
    return with_previous.where(is_revised).withColumn("kind", kind)


def build_capacity_periods(raw_installation: DataFrame) -> DataFrame:
    """Build each installation's periods of constant capacity (SCD Type 2).

    ``valid_to`` is exclusive, and null for the current period.
    """
    capacities = (
        typed(
            raw_installation.select("installation", "extraction_date", "civ").distinct()
        )
        .groupBy("installation", "extraction_date")
        .agg(F.max("civ").alias("stretchers"))
        .where(col("extraction_date").isNotNull())
    )
    report_window = Window.partitionBy("installation").orderBy("extraction_date")
    has_changed = ~col("stretchers").eqNullSafe(lag("stretchers").over(report_window))
    periods = (
        capacities.withColumn("changed", has_changed)
        .withColumn("period", count_if("changed").over(report_window))
        .groupBy("installation", "period", "stretchers")
        .agg(
            F.min("extraction_date").alias("valid_from"),
            count("*").alias("n_report_dates"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("installation").orderBy("valid_from")
    )
    return periods.select(
        "installation",
        "valid_from",
        valid_to.alias("valid_to"),
        "stretchers",
        col("n_report_dates").cast("int"),
    )


def capacity_change_effect(raw_installation: DataFrame, days: int = 14) -> DataFrame:
    """Compare mean occupancy before and after each change in a facility's stretcher count.

    Each window spans ``days`` days, and the after window includes the change date.
    """
    rates = raw_installation.where(
        (col("metric") == OCCUPANCY) & ~is_total_name("installation")
    )
    with_capacity = get_valid_rows(rates).where(col("civ").isNotNull())
    series = newest(with_capacity, ["installation", "date"], ["civ", "value"])
    day_window = Window.partitionBy("installation").orderBy("day")
    before = day_window.rangeBetween(-days, -1)
    after = day_window.rangeBetween(0, days - 1)
    window_stats = series.withColumn("day", unix_date("date")).select(
        "installation",
        col("date").alias("change_date"),
        lag("civ").over(day_window).alias("old_stretchers"),
        col("civ").alias("new_stretchers"),
        count("value").over(before).cast("int").alias("n_before"),
        avg("value").over(before).alias("mean_before"),
        count("value").over(after).cast("int").alias("n_after"),
        avg("value").over(after).alias("mean_after"),
    )
    return window_stats.where(col("old_stretchers") != col("new_stretchers"))


def _is_year_rollover() -> Column:
    """Match dates in a later month of the report's year, which must belong to the previous year."""
    date = col("date")
    extraction_date = col("extraction_date")
    return (
        (date > extraction_date)
        & (date.substr(1, 4) == extraction_date.substr(1, 4))
        & (month(real_date(date)) > month(real_date(extraction_date)))
    )


def _previous_year_date() -> Column:
    return when(~col("date").endswith("-02-29"), add_months(real_date("date"), -12))


def find_year_rollover_rows(raw: DataFrame, name: str) -> DataFrame:
    """Find raw rows dated one year late and add the corrected ``new_date`` (null for Feb 29)."""
    return raw.where(_is_year_rollover()).select(
        col(name).alias("name"),
        "metric",
        "value",
        real_date("extraction_date").alias("extraction_date"),
        real_date("date").alias("old_date"),
        _previous_year_date().alias("new_date"),
    )


def repair_year_rollover(raw: DataFrame) -> DataFrame:
    """Shift rollover dates back one year in a raw table. Feb 29 and other dates are unchanged."""
    repaired_date = when(_is_year_rollover(), _previous_year_date().cast("string"))
    return raw.withColumn("date", coalesce(repaired_date, "date"))


def apply_corrections(raw_installation: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update each raw row's dates with the non-null dates from its latest manual correction."""
    join_key = struct("installation", "extraction_date", "date").alias("_line")
    date_cols = ("date", "extraction_date")
    latest_corrections = corrections.groupBy(join_key).agg(
        *(
            max_by(f"new_{name}", "correction_id").alias(f"new_{name}")
            for name in date_cols
        )
    )
    joined = join_lookup(
        raw_installation.select("*", join_key), latest_corrections, "_line", "left"
    )
    corrected = joined.withColumns(
        {name: coalesce(f"new_{name}", name) for name in date_cols}
    )
    return corrected.select(raw_installation.columns)
