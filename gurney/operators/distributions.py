"""Descriptive statistics for the facts: summaries, peaks, box plots and histograms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    bround,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from gurney.operators.figures import filter_by_metric
from gurney.operators.joins import (
    join_lookup,
    join_null_safe,
    with_region_code,
    with_region_name,
)
from gurney.operators.ordering import rank_small_table
from gurney.operators.quantiles import (
    box_summary,
    outlier_side,
    merge_value_counts,
    summarize,
    value_counts,
)
from gurney.schemas import OCCUPANCY, PATIENTS
from gurney.session import materialize
from gurney.sources.tables import StarSchema

BOX_COLUMNS = ("n", "whisker_low", "q1", "median", "q3", "whisker_high", "n_outliers")
# The width of a histogram's only bin when all values are equal.
SINGLE_VALUE_BIN_WIDTH = 0.1


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, row count and null count in a single pass."""
    profiles = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def value_summary(facts: DataFrame) -> DataFrame:
    """Return one row of summary statistics over all values, regardless of metric or level."""
    return summarize(value_counts(facts)).select(
        "min", "q1", "median", "mean", "q3", "max", "n_missing"
    )


def metric_summary(facts: DataFrame) -> DataFrame:
    """Return each metric's min, max, median, and mean rounded half-even to one decimal."""
    return summarize(value_counts(facts, ["metric"]), ["metric"]).select(
        "metric", "min", bround("mean", 1).alias("mean"), "median", "max"
    )


def top_facts_by_value(facts: DataFrame, n: int = 1) -> DataFrame:
    """Return the top ``n`` facts by value, including ties."""
    threshold = (
        facts.select("value").orderBy(desc("value")).limit(n).agg(F.min("value"))
    )
    return facts.where(col("value") >= threshold.scalar())


def rows_at_global_max(facts: DataFrame) -> DataFrame:
    """Return the facts with the maximum value across all metrics, flagging occupancy rates."""
    return top_facts_by_value(facts).withColumn(
        "is_occupancy", col("metric") == OCCUPANCY
    )


def metric_peaks(
    facts: DataFrame, installations: DataFrame, metric: str = OCCUPANCY, n: int = 1
) -> DataFrame:
    """Return a metric's top facts, including region totals, with installation attributes."""
    top_facts = top_facts_by_value(filter_by_metric(facts, metric, level=None), n)
    return with_installation(materialize(top_facts.drop("metric")), installations)


def with_installation(facts: DataFrame, installations: DataFrame) -> DataFrame:
    """Add the name, region and stretcher count of each fact's installation, null if unmatched."""
    attributes = ("installation_name", "region_code", "stretchers")
    lookup = installations.select("installation_id", *attributes)
    return join_lookup(facts, lookup, "installation_id", "left").select(
        *facts.columns, *attributes
    )


def region_value_counts(star: StarSchema, metric: str) -> DataFrame:
    """Count a metric's facility values per ``region_name``, grouping unknown regions under null."""
    counts = value_counts(filter_by_metric(star.facts, metric), ["installation_id"])
    enriched = with_region_name(
        with_region_code(counts, star.installations), star.regions, "left"
    )
    return merge_value_counts(enriched, ["region_name"])


def box_stats(facts: DataFrame, metric: str = PATIENTS) -> DataFrame:
    """Return box plot statistics for a metric's facility values, as one row even with no values."""
    stats = box_summary(
        value_counts(filter_by_metric(facts, metric), ["metric"]), ["metric"]
    )
    single_row = stats.agg(*(F.max(name).alias(name) for name in BOX_COLUMNS))
    return single_row.fillna(0, ["n", "n_outliers"])


def box_stats_by_region(star: StarSchema, metric: str = PATIENTS) -> DataFrame:
    """Return box plot statistics for each region name that has values."""
    stats = box_summary(materialize(region_value_counts(star, metric)), ["region_name"])
    return stats.where(col("n") > 0).select("region_name", *BOX_COLUMNS)


def regions_by_median(
    star: StarSchema, metric: str = PATIENTS, skip_nulls: bool = True
) -> DataFrame:
    """Rank known regions by ascending median, for ordering the boxes in a chart.

    If ``skip_nulls`` is false, a region with any null value gets a null median and sorts last.
    """
    counts = region_value_counts(star, metric).where(col("region_name").isNotNull())
    median = when(lit(skip_nulls) | (col("n_missing") == 0), col("median"))
    medians = summarize(counts, ["region_name"]).select(
        "region_name", median.alias("median")
    )
    return rank_small_table(medians, [asc_nulls_last("median"), "region_name"])


def box_outliers(star: StarSchema, metric: str = PATIENTS) -> DataFrame:
    """Return facility facts outside the overall (scope ``all``) or per-``region`` IQR fences."""
    counts = materialize(region_value_counts(star, metric))
    overall_quartiles = summarize(merge_value_counts(counts)).select(struct("q1", "q3"))
    quartiles = summarize(counts, ["region_name"]).select(
        "region_name",
        struct("q1", "q3").alias("region"),
        overall_quartiles.scalar().alias("all"),
    )
    facts = filter_by_metric(star.facts, metric).where(col("value").isNotNull())
    region_lookup = star.installations.select("installation_id", "region_code")
    enriched = join_lookup(
        facts.drop("metric", "is_region_total"),
        region_lookup,
        "installation_id",
        "left",
    )
    # The quartiles have one row per region name, so they are safe to broadcast.
    with_quartiles = join_null_safe(
        with_region_name(enriched, star.regions, "left"),
        broadcast(quartiles),
        ["region_name"],
    )
    outlier_sides = {
        scope: outlier_side(f"{scope}.q1", f"{scope}.q3") for scope in ("all", "region")
    }
    id_cols = ["fact_id", "installation_id", "region_name", "date", "value"]
    return (
        with_quartiles.withColumns(outlier_sides)
        .unpivot(id_cols, list(outlier_sides), "scope", "side")
        .where(col("side").isNotNull())
        .select("scope", *id_cols, "side")
    )


def histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Return ``(bin, lower, upper, n)`` for equal-width bins of value counts, including empty bins.

    The first bin is centred on the minimum and the last on the maximum. Bins include their upper
    edge. The bin index comes from a single division of integers, so rounding error cannot put an
    edge value in the wrong bin.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins.")
    non_null = counts.where(col("value").isNotNull())
    extent = non_null.agg(
        struct(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
    ).toDF("extent")
    low = col("extent.low")
    span = col("extent.span")

    offset = 2 * (bins - 1) * (col("value") - low) - span
    bin_index = when(span > 0, ceil(offset / (2 * span))).otherwise(0).cast("int")
    bin_counts = (
        non_null.withColumn("extent", extent.scalar())
        .groupBy(bin_index.alias("bin"))
        .agg(F.sum("n").alias("n"))
    )

    bin_indices = when(span > 0, lit(list(range(bins)))).when(span == 0, lit([0]))
    width = when(span > 0, span / (bins - 1)).otherwise(SINGLE_VALUE_BIN_WIDTH)
    edges = extent.withColumn("bin", explode(bin_indices)).select(
        "bin",
        (low + (col("bin") - 0.5) * width).alias("lower"),
        (low + (col("bin") + 0.5) * width).alias("upper"),
    )
    return edges.join(bin_counts, "bin", "left").fillna(0, ["n"])


def value_histogram(
    facts: DataFrame, metric: str = PATIENTS, bins: int = 30
) -> DataFrame:
    """Return the histogram of a metric's facility values."""
    return histogram(materialize(value_counts(filter_by_metric(facts, metric))), bins)
