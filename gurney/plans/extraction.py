"""Weekly extraction job that converts decoded reports to CSV extracts partitioned by date."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gurney.operators import reports, sizing
from gurney.session import run_concurrently, materialize, get_shuffle_partitions
from gurney.sources import extracts
from gurney.sources.store import Store, collect_partition_names
from gurney.sources.tables import read_table_or_parquet

DEFAULT_FOLDER = "weekly_extracts"
ACCEPTED_STATUSES = ("ok", "undated")
EXTRACT_BUILDERS = {
    "raw_region": reports.region_rows,
    "raw_installation": reports.facility_rows,
}
# Audit table partition for reports with no first page, which belong to no date partition,
# not even the one for unknown dates.
_NO_FIRST_PAGE_PARTITION = "no-first-page"


class ExtractionResult(NamedTuple):
    """Per-report validation results, parsed and dated pages of accepted reports, and all dates."""

    account: DataFrame
    pages: DataFrame
    dates: list[str]

    def text_rows(self, table: str, rollover: bool) -> DataFrame:
        """Build the text rows of one extract table, range partitioned by report date."""
        # Range partitioning keeps each date in few files but still splits skewed dates on which
        # most networks report.
        by_date = self.pages.repartitionByRange(
            get_shuffle_partitions(self.pages.sparkSession),
            "extraction_date",
            *reports.PAGE_KEY
        )
        return extracts.to_text_staging(
            EXTRACT_BUILDERS[table](by_date, rollover), table
        )


def parse_and_validate(
    pages: DataFrame, accept: Sequence[str] = ACCEPTED_STATUSES
) -> ExtractionResult:
    """Parse and validate all reports, keeping the pages of those whose status is in ``accept``."""
    parsed = materialize(reports.parse_pages(reports.deduplicate_pages(pages)))
    report_statuses = materialize(reports.validate_reports(parsed))
    accepted_pages = reports.with_report_dates(
        parsed, report_statuses.where(col("status").isin(*accept))
    )
    dates = collect_partition_names(
        report_statuses.where(col("status") != "no_first_page"),
        _partition_label("status"),
    )
    return ExtractionResult(report_statuses, accepted_pages, dates)


def record(
    extraction: ExtractionResult,
    store: Store,
    accept: Sequence[str] = ACCEPTED_STATUSES,
) -> None:
    """Write every report's status to ``reports``, and rejected ones to ``rejected_reports`` too.

    Overwrites the partitions for the reports' dates. A report without a first page has no date
    partition, so its row is retained until the report is reprocessed.
    """
    report_statuses = extraction.account
    if store.has("reports"):
        report_statuses = report_statuses.union(
            store.read("reports", [_NO_FIRST_PAGE_PARTITION]).join(
                report_statuses, "report_id", "anti"
            )
        )
    rejected = report_statuses.where(~col("status").isin(*accept)).select(
        "report_id", col("status").alias("reason"), "extraction_date"
    )
    overwrite_partitions = partial(
        store.replace_parts, replaced=[*extraction.dates, _NO_FIRST_PAGE_PARTITION]
    )
    run_concurrently(
        store.spark,
        partial(
            overwrite_partitions, "reports", report_statuses, _partition_label("status")
        ),
        partial(
            overwrite_partitions,
            "rejected_reports",
            rejected,
            _partition_label("reason"),
            format="csv",
        ),
    )


def publish_extracts(
    pages: DataFrame,
    store: Store,
    tables: Sequence[str] = tuple(EXTRACT_BUILDERS),
    accept: Sequence[str] = ACCEPTED_STATUSES,
    rollover: bool = False,
) -> ExtractionResult:
    """Publish the extracts of the reports whose status is in ``accept``.

    A run overwrites the date partitions of all its reports, including rejected ones, in both the
    extracts and the audit tables written by ``record``, so they stay consistent. Other partitions
    are unchanged.
    """
    extraction = parse_and_validate(pages, accept)

    def write_table(table: str) -> None:
        rows = extraction.text_rows(table, rollover)
        extracts.write_extracts(store, table, rows, extraction.dates)

    write_steps = [partial(write_table, table) for table in tables]
    run_concurrently(
        store.spark, *write_steps, partial(record, extraction, store, accept)
    )
    store.publish()
    return extraction._replace(account=extraction.account.drop("year"))


def archive_staging(staging_tables: Mapping[str, DataFrame], store: Store) -> None:
    """Publish staging tables, already in long format, as extracts partitioned by report date."""

    def write_table(table: str) -> None:
        extracts.write_extracts(
            store, table, extracts.repartition_by_report_date(staging_tables[table])
        )

    with sizing.tasks_sized_for(*staging_tables.values()):
        run_concurrently(
            store.spark, *(partial(write_table, table) for table in staging_tables)
        )
    store.publish()


def run(
    spark: SparkSession,
    pages_path: str,
    folder: str = DEFAULT_FOLDER,
    rollover: bool = False,
) -> DataFrame:
    """Extract the decoded pages at ``pages_path`` into ``folder`` and return the report statuses."""
    pages = read_table_or_parquet(spark, pages_path, "report_pages")
    return publish_extracts(pages, Store(spark, folder), rollover=rollover).account


def _partition_label(status_column: str) -> Column:
    label = extracts.format_report_date(col("extraction_date"))
    return when(
        col(status_column) == "no_first_page", _NO_FIRST_PAGE_PARTITION
    ).otherwise(label)
