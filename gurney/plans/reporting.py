"""Jobs that publish reporting tables: exploratory analysis, the dashboard and summaries."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct, when

from gurney.operators import capacity, distributions, reports, sketches, staging
from gurney.operators.figures import filter_by_metric
from gurney.operators.joins import with_region_code, with_region_name
from gurney.operators.ordering import rank_small_table
from gurney.operators.quantiles import box_summary, merge_value_counts, value_counts
from gurney.schemas import FACILITY, OCCUPANCY, PATIENTS
from gurney.session import run_concurrently, materialize
from gurney.sources.star_csv import import_star
from gurney.sources.store import Store
from gurney.sources.tables import StarSchema

_SECTION_KEY = ["section", "subject"]


def run_exploratory_analysis(export_store: Store, store: Store) -> DataFrame:
    """Run the exploratory analysis on a CSV export of the star schema and return its summary.

    Also publishes the occupancy peaks and the box plot and histogram tables. All statistics are
    computed in a single pass over the facts.
    """
    # CSV doesn't distinguish null from "". These columns are non-nullable, so restore nulls to "".
    required_cols = ("region_name", "installation_name", "metric")
    star = StarSchema(
        *(
            table.fillna("", name)
            for table, name in zip(import_star(export_store), required_cols)
        )
    )
    counts = materialize(_section_counts(star))
    section = col("section")
    subject = col("subject")
    occupancy_counts = counts.where((section == "metric") & (subject == OCCUPANCY))
    peak_facts = filter_by_metric(star.facts, OCCUPANCY, level=None).where(
        col("value") == occupancy_counts.agg(F.max("value")).scalar()
    )
    tables = {
        "summary": box_summary(counts, _SECTION_KEY),
        "histogram": distributions.histogram(counts.where(section == "facility")),
        "peak_occupancy": distributions.with_installation(
            peak_facts, star.installations
        ),
    }
    summary, *_ = run_concurrently(
        store.spark, *(partial(store.replace, *t) for t in tables.items())
    )

    box_cols = distributions.BOX_COLUMNS
    overall = summary.where(section == "facility").select(*box_cols)
    by_region = summary.where(section == "region").select(
        subject.alias("region_name"), *box_cols
    )
    by_region = rank_small_table(
        by_region, [asc_nulls_last("median"), asc_nulls_last("region_name")]
    )
    run_concurrently(
        store.spark,
        partial(store.replace, "box_plot", overall),
        partial(store.replace, "box_plot_by_region", by_region),
    )
    store.publish()
    return summary.drop("whisker_low", "whisker_high")


def _section_counts(star: StarSchema) -> DataFrame:
    """Return value counts grouped by summary section and subject."""
    is_facility_patient_count = (col("metric") == PATIENTS) & (
        col("is_region_total") == FACILITY
    )
    facts = star.facts.withColumn(
        "installation_id", when(is_facility_patient_count, col("installation_id"))
    )
    counts = value_counts(facts, ["metric", "installation_id"])
    counts_with_region = with_region_code(counts, star.installations)

    def build_section_key(name: str, subject: Column, condition: Column) -> Column:
        return struct(when(condition, name).alias("section"), subject.alias("subject"))

    null_subject = lit(None).cast("string")
    has_installation_id = col("installation_id").isNotNull()
    sections = array(
        build_section_key("all", null_subject, lit(True)),
        build_section_key("metric", col("metric"), lit(True)),
        build_section_key("facility", null_subject, has_installation_id),
        build_section_key("region", col("region_name"), has_installation_id),
    )
    exploded = with_region_name(counts_with_region, star.regions, "left").select(
        inline(sections), "value", "n"
    )
    return merge_value_counts(exploded.where(col("section").isNotNull()), _SECTION_KEY)


def publish_dashboard(star: StarSchema, store: Store) -> DataFrame:
    """Publish the denormalized dashboard table ``facility_days`` and return the stored table."""
    return publish(store, "facility_days", capacity.facility_days(star))


def publish_capacity_history(raw_installation: DataFrame, store: Store) -> DataFrame:
    """Publish ``capacity_history``, each installation's periods of constant capacity."""
    return publish(
        store, "capacity_history", staging.build_capacity_periods(raw_installation)
    )


def publish_overload_sketches(
    facts: DataFrame, installations: DataFrame, store: Store
) -> DataFrame:
    """Publish ``overload_sketches``, used to estimate distinct counts without scanning the facts."""
    return publish(
        store,
        "overload_sketches",
        sketches.build_overload_sketches(facts, installations),
    )


def publish_invalid_cells(pages: DataFrame, store: Store) -> DataFrame:
    """Publish ``quarantined_cells``, the invalid cells that cause a report to be rejected."""
    return publish(store, "quarantined_cells", reports.find_invalid_cells(pages))


def publish(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite and publish a table, then return it as read back from the store."""
    written = store.replace(table_name, df)
    store.publish()
    return written
