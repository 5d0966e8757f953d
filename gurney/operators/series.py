"""Time series analysis of facility metrics.

Every window partition holds one facility's current values, one row per day. Partition size is
therefore bounded by the date range, regardless of how many facts the facility has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    get,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
)

from gurney.functions.columns import prevent_pushdown
from gurney.functions.statistics import pearson_correlation
from gurney.operators.figures import (
    get_current_values,
    pivot_daily_metrics,
    get_reported_values,
)
from gurney.operators.ordering import top_k_per_group
from gurney.operators.quantiles import outlier_side
from gurney.schemas import FULL_OCCUPANCY, OCCUPANCY, PATIENTS, VISITS


def with_day_number(series: DataFrame) -> DataFrame:
    """Add ``day``, the number of days since the Unix epoch, used to order ``calendar_window``."""
    return series.withColumn("day", unix_date("date"))


def calendar_window() -> WindowSpec:
    """Return a per-facility window ordered by ``day``, so range frames count days, not rows."""
    return Window.partitionBy("installation_id").orderBy("day")


def rolling_means(
    facts: DataFrame, metric: str = OCCUPANCY, spans: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute the trailing count and mean on each reported day, for each window size in days."""
    columns = []
    for span in spans:
        trailing_window = calendar_window().rangeBetween(1 - span, 0)
        columns.append(
            count("value").over(trailing_window).cast("int").alias(f"n_{span}")
        )
        columns.append(avg("value").over(trailing_window).alias(f"mean_{span}"))
    series = with_day_number(get_current_values(facts, metric))
    return series.select("installation_id", "date", "value", *columns)


def find_overload_episodes(facts: DataFrame) -> DataFrame:
    """Find runs of consecutive days above full occupancy, each with its earliest peak."""
    overloaded = get_reported_values(facts, OCCUPANCY).where(
        col("value") > FULL_OCCUPANCY
    )
    peak_sort_key = struct(col("value"), -col("day"))
    return (
        with_day_number(overloaded)
        .withColumn("run", col("day") - row_number().over(calendar_window()))
        .groupBy("installation_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.max("value").alias("peak_pct"),
            max_by("date", peak_sort_key).alias("peak_date"),
        )
        .drop("run")
    )


def find_reporting_gaps(facts: DataFrame, metric: str = PATIENTS) -> DataFrame:
    """Find runs of consecutive days without a value.

    ``n_absent`` counts the days with no fact row at all, which indicates a missing report.

    No date spine is generated. Each row covers the days up to the next row, and a gap spans all
    days between two consecutive non-null values.
    """
    first_missing = col("day") + col("value").isNotNull().cast("int")
    last_missing = coalesce(lead("day").over(calendar_window()) - 1, "day")
    gaps = (
        with_day_number(get_current_values(facts, metric))
        .withColumns(
            {
                "last": last_missing,
                "values_so_far": count("value").over(calendar_window()),
            }
        )
        .where(first_missing <= col("last"))
        .groupBy("installation_id", "values_so_far")
        .agg(
            F.min(first_missing).alias("first"),
            F.max("last").alias("last"),
            count_if(col("value").isNull()).alias("n_null"),
        )
    )
    n_days = col("last") - col("first") + 1
    return gaps.select(
        "installation_id",
        date_from_unix_date("first").alias("gap_start"),
        date_from_unix_date("last").alias("gap_end"),
        n_days.alias("n_days"),
        (n_days - col("n_null")).cast("int").alias("n_absent"),
    )


def interpolate_gaps(facts: DataFrame, metric: str = PATIENTS) -> DataFrame:
    """Return every day from a facility's first value to its last, interpolating gaps linearly."""
    segments = with_day_number(get_reported_values(facts, metric)).withColumns(
        {
            "length": coalesce(
                lead("day").over(calendar_window()) - col("day"), lit(1)
            ),
            "rise": coalesce(
                lead("value").over(calendar_window()) - col("value"), lit(0)
            ),
        }
    )
    step = col("step")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    ).select(
        "installation_id",
        date_add("date", step).alias("date"),
        (col("value") + col("rise") * step / col("length")).alias("value"),
        (step > 0).alias("interpolated"),
    )


def detect_spikes(
    facts: DataFrame, metric: str = OCCUPANCY, days: int = 28, min_history: int = 14
) -> DataFrame:
    """Find values outside the IQR fences computed from the facility's previous ``days`` days."""
    history = collect_list("value").over(calendar_window().rangeBetween(-days, -1))
    return (
        with_day_number(get_reported_values(facts, metric))
        .withColumn("history", history)
        .where(size("history") >= min_history)
        .withColumn("history", prevent_pushdown(sort_array("history")))
        .select(
            "installation_id",
            "date",
            "value",
            size("history").alias("n_history"),
            _sorted_quantile("history", 0.25).alias("q1"),
            _sorted_quantile("history", 0.75).alias("q3"),
        )
        .withColumn("side", outlier_side())
        .where(col("side").isNotNull())
    )


def _sorted_quantile(array_col: str, p: float) -> Column:
    position = (size(array_col) - 1) * p
    lower = get(array_col, floor(position).cast("int"))
    upper = get(array_col, ceil(position).cast("int"))
    return lower + (position - floor(position)) * (upper - lower)


def lag_correlation(
    facts: DataFrame,
    leading_metric: str = VISITS,
    lagging_metric: str = PATIENTS,
    max_lag: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation of two metrics per facility at lags 0 to ``max_lag`` days."""
    lead_values = [
        F.max(lagging_metric).over(calendar_window().rangeBetween(lag, lag))
        for lag in range(max_lag + 1)
    ]
    return (
        with_day_number(pivot_daily_metrics(facts, [leading_metric, lagging_metric]))
        .withColumn("by_lag", array(*lead_values))
        .select(
            "installation_id",
            leading_metric,
            posexplode("by_lag").alias("lag_days", "later"),
        )
        .dropna(subset=[leading_metric, "later"])
        .groupBy("installation_id", "lag_days")
        .agg(
            count("*").alias("n_pairs"),
            pearson_correlation(leading_metric, "later").alias("pearson_r"),
        )
    )


def detect_level_shifts(
    facts: DataFrame, metric: str = OCCUPANCY, min_segment_size: int = 14
) -> DataFrame:
    """Find the change point in each series that minimizes the within-segment squared error.

    Splitting after k of n values reduces the error by
    (n * sum_k - k * sum_n)^2 / (n * k * (n - k)), so one running sum scores every split. Near-ties
    are broken using exact decimal arithmetic, then by date.
    """
    full_window = calendar_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = calendar_window().rowsBetween(Window.unboundedPreceding, -1)
    n, k, sum_n, sum_k = map(col, ("n", "k", "sum_n", "sum_k"))
    contrast = n * sum_k - k * sum_n
    weight = k * (n - k)
    candidates = (
        with_day_number(get_reported_values(facts, metric))
        .withColumns(
            {
                "n": count("*").over(full_window),
                "sum_n": F.sum("value").over(full_window),
                "k": count("*").over(preceding_window),
                "sum_k": F.sum("value").over(preceding_window),
            }
        )
        .where((k >= min_segment_size) & (n - k >= min_segment_size))
        .withColumn("gain", contrast * contrast / weight)
        .withColumn("best", F.max("gain").over(full_window))
        .where(col("gain") >= col("best") * (1 - 1e-12))
    )
    squared_contrast = contrast.try_cast("decimal(15,0)") * contrast.try_cast(
        "decimal(15,0)"
    )
    remainder = squared_contrast % weight
    order = [
        ((squared_contrast - remainder) / weight).desc(),
        (remainder / weight).desc(),
        "date",
    ]
    return top_k_per_group(candidates, ["installation_id"], order, 1).select(
        "installation_id",
        col("date").alias("shift_date"),
        k.cast("int").alias("n_before"),
        (sum_k / k).alias("mean_before"),
        (n - k).cast("int").alias("n_after"),
        ((sum_n - sum_k) / (n - k)).alias("mean_after"),
    )
