"""Read and write the CSV extracts, partitioned by report date, that feed the staging tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from gurney.functions.text import format_flag, real_date
from gurney.schemas import SCHEMAS
from gurney.session import get_shuffle_partitions
from gurney.sources import csv_files, files
from gurney.sources.store import UNPARTITIONED, Store

TABLES = ("raw_installation", "raw_region")
UNKNOWN_DATE = "unknown-date"
# Glob patterns for extracts that were saved as standalone files.
FILE_PATTERNS = {
    "raw_region": "*by_region_*.csv",
    "raw_installation": "*by_installation_*.csv",
}


def format_report_date(report_date: Column) -> Column:
    """Format a report date as a string, using ``UNKNOWN_DATE`` for nulls."""
    return coalesce(report_date.cast("string"), lit(UNKNOWN_DATE))


def report_date_partition() -> Column:
    """Return the expression for a staging row's report date partition."""
    return format_report_date(real_date("extraction_date"))


def repartition_by_report_date(staging_df: DataFrame) -> DataFrame:
    """Range-partition by report date, salted to split skewed dates on which most networks report.

    Each date spans few tasks. Rows of the same report line stay together, since they compress to
    little more than the size of one row.
    """
    line_cols = staging_df.drop("date", "metric", "value").columns
    salt = xxhash64(*line_cols, spark_partition_id())
    return staging_df.repartitionByRange(
        get_shuffle_partitions(staging_df.sparkSession), "extraction_date", salt
    )


def union_staging_tables(
    raw_installation: DataFrame, raw_region: DataFrame
) -> DataFrame:
    """Union both staging tables, with each row's ``kind`` and the ``name`` of its report line."""

    def with_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(kind, "name").select(lit(kind).alias("kind"), "*")

    facilities = with_kind(raw_installation, "installation")
    regions = with_kind(raw_region, "region")
    return facilities.unionByName(regions, allowMissingColumns=True)


def to_text_staging(df: DataFrame, table: str) -> DataFrame:
    """Cast typed long-format rows to the string columns of a staging table."""
    formatted_cols = {
        "is_region_total": format_flag("is_region_total"),
        "extraction_date": format_report_date(col("extraction_date")),
    }
    column_names = SCHEMAS[table].names
    return df.select(
        *(
            formatted_cols.get(name, col(name).cast("string")).alias(name)
            for name in column_names
        )
    )


def write_extracts(
    store: Store, table: str, df: DataFrame, dates: Collection[str] = ()
) -> None:
    """Write string-typed rows as CSV, overwriting the report date partitions they belong to.

    Any other partitions in ``dates`` are cleared. Reading the table back returns staging rows.
    """
    store.replace_parts(table, df, report_date_partition(), dates, "csv")


def read_staging_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read extract files as a string-typed staging table."""
    return csv_files.read_external(spark, path, SCHEMAS[table])


def read_staging(
    spark: SparkSession, folder: str, table: str, since: date | None = None
) -> DataFrame:
    """Read a staging table from a store, falling back to the extract files in the folder.

    ``since`` keeps reports dated on or after that day. A store's older partitions are pruned.
    """
    store = Store(spark, folder)
    if store.has(table):
        min_date = since.isoformat() if since else ""
        partitions = [
            p for p in store.parts(table) if p == UNPARTITIONED or p >= min_date
        ]
        raw_df = store.read(table, partitions)
    elif files.exists(spark, folder):
        raw_df = read_staging_csv(spark, f"{folder}/{FILE_PATTERNS[table]}", table)
    else:
        raise FileNotFoundError(f"There is no folder {store.folder}.")
    return raw_df.where(real_date("extraction_date") >= since) if since else raw_df


def read_facility_staging(
    spark: SparkSession,
    folder: str,
    since: date | None = None,
    ignore_flag_case: bool = False,
) -> DataFrame:
    """Read the facility staging table, optionally normalizing the ``is_region_total`` flag.

    Loads treat only the exact string ``True`` as a region total. Spreadsheets re-save it as
    ``TRUE``; ``ignore_flag_case`` restores the expected casing.
    """
    raw_df = read_staging(spark, folder, "raw_installation", since)
    is_total = col("is_region_total").rlike(r"(?i)\Atrue\z")
    return (
        raw_df.withColumn("is_region_total", format_flag(is_total))
        if ignore_flag_case
        else raw_df
    )
