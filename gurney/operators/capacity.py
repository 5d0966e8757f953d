"""Load and capacity comparisons across facilities, regions and weeks, based on current facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    rank,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from gurney.functions.dates import week_start, weekday_name
from gurney.functions.statistics import (
    pearson_correlation,
    pooled_mean,
    sum_and_count,
    has_multiple_values,
)
from gurney.functions.text import is_total_name
from gurney.operators.figures import (
    current_fact_agg,
    pivot_daily_metrics,
    metric_pivot_columns,
    get_reported_values,
    get_nonstandard_metric_facts,
)
from gurney.operators.joins import join_lookup, with_region_name
from gurney.operators.ordering import with_running_totals, top_k_per_group
from gurney.operators.quantiles import quantile, value_counts, with_ranks
from gurney.schemas import (
    FACILITY,
    FULL_OCCUPANCY,
    METRICS,
    OCCUPANCY,
    PATIENTS,
    REGION_TOTAL,
    STAYS_24H,
)
from gurney.session import materialize
from gurney.sources.tables import StarSchema


def facility_days(star: StarSchema) -> DataFrame:
    """Build one wide row per facility and day, with names, capacity and all five metrics."""
    is_standard_metric = col("metric").isin(*METRICS)
    is_facility = col("is_region_total") == FACILITY
    has_any_metric = greatest(
        bool_or(~is_standard_metric),
        *(current_fact_agg(name, is_facility) for name in METRICS),
    )
    facility_days = (
        star.facts.where(is_standard_metric)
        .union(get_nonstandard_metric_facts(star.facts))
        .groupBy("installation_id", "date")
        .agg(*metric_pivot_columns(METRICS), has_any_metric.alias("has_any"))
        .where("has_any")
        .join(star.installations, "installation_id", "left")
    )
    return with_region_name(facility_days, star.regions, "left").select(
        "installation_id",
        "date",
        "installation_name",
        "region_name",
        "stretchers",
        *METRICS,
        (col(OCCUPANCY) > FULL_OCCUPANCY).alias("overloaded"),
    )


def _patient_counts_with_capacity(
    facts: DataFrame, installations: DataFrame
) -> DataFrame:
    """Return daily patient counts for facilities that have stretchers and a region."""
    eligible = installations.where(
        (col("stretchers") > 0) & col("region_code").isNotNull()
    )
    return get_reported_values(facts, PATIENTS).join(eligible, "installation_id")


def monthly_rollup(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Roll up capacity-weighted monthly occupancy at the facility, region and ``all`` levels."""
    keys = ["month", "region_code", "installation_id"]
    facility_months = (
        _patient_counts_with_capacity(facts, installations)
        .withColumn("month", trunc("date", "month"))
        .groupBy(*keys)
        .agg(
            count("*").alias("days"),
            F.sum("value").alias("patients"),
            F.sum("stretchers").alias("stretchers"),
            count_if(col("value") > col("stretchers")).alias("overloaded"),
        )
    )
    rollup = facility_months.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("days").alias("facility_days"),
        F.sum("patients").alias("patient_days"),
        F.sum("stretchers").alias("stretcher_days"),
        (100 * F.sum("patients") / F.sum("stretchers")).alias("occupancy_pct"),
        F.sum("overloaded").alias("overloaded_days"),
    )
    level = (
        when(col("installation_id").isNotNull(), "facility")
        .when(col("region_code").isNotNull(), "region")
        .otherwise("all")
    )
    return rollup.select("month", level.alias("level"), *rollup.columns[1:])


def spare_capacity(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Compute each region's daily excess patients and how many its free stretchers could absorb."""
    excess = col("value") - col("stretchers")
    return (
        _patient_counts_with_capacity(facts, installations)
        .where(col("value") >= 0)
        .groupBy("region_code", "date")
        .agg(
            count("*").alias("n_facilities"),
            count_if(excess > 0).alias("n_overloaded"),
            F.sum(when(excess > 0, excess).otherwise(0)).alias("excess_patients"),
            F.sum(when(excess < 0, -excess).otherwise(0)).alias("free_stretchers"),
        )
        .withColumn("absorbable", least("excess_patients", "free_stretchers"))
    )


def weekday_pattern(facts: DataFrame) -> DataFrame:
    """Summarize total volume by weekday, counting the complete weeks each was the peak or low."""
    week_window = Window.partitionBy(week_start("date"))
    is_complete_week = count("*").over(week_window) == 7
    volume = col("volume")
    return (
        get_reported_values(facts, PATIENTS)
        .groupBy("date")
        .agg(F.sum("value").alias("volume"))
        .withColumns(
            {
                "is_peak": is_complete_week
                & (volume == F.max(volume).over(week_window)),
                "is_low": is_complete_week
                & (volume == F.min(volume).over(week_window)),
            }
        )
        .groupBy(weekday_name("date").alias("week_day"))
        .agg(
            count("*").alias("n_dates"),
            avg(volume).alias("mean_volume"),
            stddev_samp(volume).alias("stddev_volume"),
            count_if("is_peak").alias("weeks_as_peak"),
            count_if("is_low").alias("weeks_as_low"),
        )
    )


def _previous_week_value(column: str, of: str) -> Column:
    """Return the previous week's ``column``, partitioned by ``of``, or null if it is missing."""
    window = Window.partitionBy(of).orderBy("week_start")
    is_consecutive = lag("week_start").over(window) == date_sub("week_start", 7)
    return when(is_consecutive, lag(column).over(window))


def weekly_long_stay_ranking(
    facts: DataFrame, installations: DataFrame, k: int = 10
) -> DataFrame:
    """Rank each week's top ``k`` facilities by 24-hour stays, with prior rank and weeks listed."""
    weekly_means = (
        get_reported_values(facts, STAYS_24H)
        .groupBy("installation_id", week_start("date").alias("week_start"))
        .agg(F.round(avg("value")).alias("avg_patients_24h_plus"))
        .join(installations, "installation_id")
    )
    order = [desc("avg_patients_24h_plus"), "installation_name"]
    facility_window = Window.partitionBy("installation_name").orderBy("week_start")
    return top_k_per_group(weekly_means, ["week_start"], order, k).select(
        "week_start",
        "position",
        "installation_name",
        "avg_patients_24h_plus",
        _previous_week_value("position", of="installation_name").alias(
            "previous_position"
        ),
        row_number().over(facility_window).alias("weeks_listed"),
    )


def region_weekly_occupancy(star: StarSchema) -> DataFrame:
    """Average each region's published occupancy by week, with week-over-week change and rank."""
    sums = (
        get_reported_values(star.facts, OCCUPANCY, REGION_TOTAL)
        .join(star.installations, "installation_id")
        .groupBy(week_start("date").alias("week_start"), "region_code")
        .agg(*sum_and_count())
    )
    avg_col = "avg_occupation_pct"
    return (
        with_region_name(sums, star.regions)
        .groupBy("week_start", "region_name")
        .agg(F.sum("n_values").alias("n_values"), F.round(pooled_mean()).alias(avg_col))
        .withColumns(
            {
                "change_points": col(avg_col)
                - _previous_week_value(avg_col, of="region_name"),
                "week_rank": rank().over(
                    Window.partitionBy("week_start").orderBy(desc(avg_col))
                ),
            }
        )
    )


def build_scorecard(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Summarize each facility's occupancy, overload and long stays, with region median and rank.

    Regions are skewed (one may hold a third of all facilities), so ranks are computed from value
    counts of the means rather than a window partitioned by region. The bucket width is one
    percentage point: means of integers over a bounded number of days have a bounded number of
    distinct values per bucket.
    """
    has_both = col(PATIENTS).isNotNull() & col(STAYS_24H).isNotNull()
    patients, stays = (
        F.sum(when(has_both, col(name))) for name in (PATIENTS, STAYS_24H)
    )
    overloaded = (col(OCCUPANCY) > FULL_OCCUPANCY).cast("int")
    measures = (
        pivot_daily_metrics(facts, [PATIENTS, STAYS_24H, OCCUPANCY])
        .groupBy("installation_id")
        .agg(
            count(OCCUPANCY).alias("n_days"),
            avg(OCCUPANCY).alias("mean_occupancy"),
            avg(overloaded).alias("overload_share"),
            when(patients > 0, try_divide(stays, patients)).alias("long_stay_share"),
        )
        .where(col("n_days") > 0)
    )
    facilities = installations.select(
        "installation_id", "installation_name", "region_code"
    )
    scorecard = materialize(facilities.join(measures, "installation_id"))

    # Struct join keys are null-safe, so facilities without a region still match.
    keyed = scorecard.withColumns(
        {"region": struct("region_code"), "value": col("mean_occupancy")}
    )
    ranked = materialize(
        with_ranks(value_counts(keyed, ["region"]), ["region"], band_width=1)
    )
    medians = ranked.groupBy("region").agg(quantile(0.5).alias("region_median"))
    rank_key = struct("region", "value").alias("tie")
    ranks = ranked.select(
        rank_key, (col("size") - col("at_most") + 1).alias("region_rank")
    )
    joined = join_lookup(
        join_lookup(keyed.select("*", rank_key), medians, "region"), ranks, "tie"
    )
    return joined.select(*scorecard.columns, "region_median", "region_rank")


def size_occupancy_correlation(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Correlate regional occupancy with the number of ``facilities`` and ``stretchers``."""
    rates = get_reported_values(facts, OCCUPANCY, REGION_TOTAL)
    sums = rates.groupBy("installation_id").agg(*sum_and_count())
    is_facility = ~is_total_name("installation_name")
    regions = (
        installations.where(col("region_code").isNotNull())
        .join(sums, "installation_id", "left")
        .groupBy("region_code")
        .agg(
            pooled_mean().alias("occupancy"),
            count_if(is_facility).alias("facilities"),
            F.sum(when(is_facility, col("stretchers"))).alias("stretchers"),
        )
        .where(col("occupancy").isNotNull())
        .fillna(0, ["stretchers"])
    )
    fits = [
        struct(
            lit(factor).alias("factor"),
            count("*").alias("n_regions"),
            pearson_correlation(factor, "occupancy").alias("pearson_r"),
            when(has_multiple_values(factor), regr_slope("occupancy", factor)).alias(
                "slope"
            ),
        )
        for factor in ("facilities", "stretchers")
    ]
    return regions.agg(array(*fits).alias("fits")).select(inline("fits"))


def long_stay_concentration(facts: DataFrame) -> DataFrame:
    """Rank facilities by total 24-hour stays, with each one's share and cumulative share."""
    long_stay_days = col("long_stay_days")
    totals = (
        get_reported_values(facts, STAYS_24H)
        .where(col("value") > 0)
        .groupBy("installation_id")
        .agg(F.sum("value").alias("long_stay_days"))
    )
    order = [long_stay_days.desc(), "installation_id"]
    ranked = with_running_totals(
        totals, order, {"position": lit(1), "so_far": long_stay_days}
    )
    grand_total = ranked.agg(F.sum(long_stay_days)).scalar()
    return ranked.select(
        "installation_id",
        long_stay_days,
        "position",
        (long_stay_days / grand_total).alias("share"),
        (col("so_far") / grand_total).alias("cumulative_share"),
    )
