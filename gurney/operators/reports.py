"""Parse decoded report pages into long-format daily rows.

Each page is parsed within its partition using array expressions. Only the report's date and
validation status are shared across pages, as one small row per report. Each line is exploded into
its 35 long-format rows last, after all shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    explode_outer,
    first,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
    zip_with,
)

from gurney.functions import layout
from gurney.functions.columns import prevent_pushdown
from gurney.functions.text import integer, is_total_name
from gurney.operators.joins import join_lookup
from gurney.schemas import METRICS, RAW_INSTALLATION, RAW_REGION

PAGE_KEY = ("report_id", "page_no")
ROW_KINDS = ("blank", "footer", "short", "data")


def is_first_page() -> Column:
    return col("page_no") == 1


def scan_pages(pages: DataFrame) -> DataFrame:
    """Return deduplicated pages that have a table, with their ``page_kind``, text and ``grid``."""
    page_kind = when(is_first_page(), "region").otherwise("facility")
    scanned = pages.select(
        *PAGE_KEY,
        page_kind.alias("page_kind"),
        "page_text",
        get("tables", 0).alias("grid"),
    )
    return scanned.where(array_size("grid") > 0).dropDuplicates(list(PAGE_KEY))


def get_report_dates(pages: DataFrame) -> DataFrame:
    """Return ``(report_id, extraction_date, year)`` for each report that has a first page."""
    first_pages = deduplicate_pages(pages.where(is_first_page()))
    return classify_pages(first_pages).select("report_id", "extraction_date", "year")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping their ``grid``, copy count and, on page 1, update ``stamp``."""
    content = pages.select(
        *PAGE_KEY,
        when(is_first_page(), layout.extract_update_stamp("page_text")).alias("stamp"),
        get("tables", 0).alias("grid"),
    )
    return content.groupBy(*PAGE_KEY).agg(
        count("*").alias("copies"),
        first("stamp").alias("stamp"),
        first("grid").alias("grid"),
    )


def classify_pages(deduplicated_pages: DataFrame) -> DataFrame:
    """Parse the update stamp and table header, and add each page's class as ``verdict``."""
    with_metadata = deduplicated_pages.withColumns(
        {
            "extraction_date": layout.parse_stamp_date("stamp"),
            "year": when(is_first_page(), layout.parse_stamp_year("stamp")),
            "region_code": when(~is_first_page(), layout.extract_region_code("grid")),
            "region_name": when(~is_first_page(), layout.extract_region_name("grid")),
            "day_labels": layout.extract_day_labels("grid"),
        }
    )
    page_class = (
        when(coalesce(array_size("grid"), lit(0)) == 0, "no_table")
        .when(is_first_page(), "region_page")
        .when(col("region_code").isNull(), "no_heading")
        .when(size("day_labels") < layout.DAYS_PER_REPORT, "few_days")
        .otherwise("facility_page")
    )
    return with_metadata.withColumn("verdict", page_class)


def explode_day_labels(classified_pages: DataFrame) -> DataFrame:
    """Return one row per page and day label."""
    days = classified_pages.select(
        *PAGE_KEY, posexplode_outer("day_labels").alias("day_no", "label")
    )
    return days.where(col("day_no").isNotNull())


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's classification, header fields and body row counts by kind."""
    row_kinds = transform(layout.extract_body_rows("grid"), layout.row_kind)

    def count_rows(kind: str) -> Column:
        n_matching = array_size(F.filter("kinds", lambda row_kind: row_kind == kind))
        return coalesce(n_matching, lit(0)).alias(f"n_{kind}")

    return (
        classify_pages(deduplicate_pages(pages))
        .withColumn("kinds", row_kinds)
        .select(
            *PAGE_KEY,
            "copies",
            "verdict",
            "region_code",
            "region_name",
            array_join("day_labels", ",").alias("day_labels"),
            *map(count_rows, ROW_KINDS),
        )
    )


def with_data_lines(classified_pages: DataFrame) -> DataFrame:
    """Add the data ``lines`` (null for unusable pages) and the indexes of the cells to parse."""
    lines = F.filter(
        layout.extract_body_rows("grid"), lambda row: layout.row_kind(row) == "data"
    )
    return classified_pages.withColumns(
        {
            "lines": when(col("verdict").isin("region_page", "facility_page"), lines),
            "cell_numbers": layout.data_cell_indexes("day_labels"),
        }
    )


def explode_data_lines(pages: DataFrame) -> DataFrame:
    """Return one row per data line of a usable page, with ``row_no``, ``name`` and raw ``cells``."""
    pages_with_lines = with_data_lines(classify_pages(deduplicate_pages(pages)))
    lines = pages_with_lines.withColumn("lines", prevent_pushdown(col("lines")))
    return lines.select(*PAGE_KEY, "cell_numbers", inline("lines"))


def explode_cells(pages: DataFrame) -> DataFrame:
    """Return one row per extracted cell, with its position, field name and text."""
    cells = explode_data_lines(pages).withColumn(
        "cell_no", explode_outer("cell_numbers")
    )
    return cells.select(
        *PAGE_KEY,
        "row_no",
        "cell_no",
        "name",
        layout.cell_field_name(col("cell_no")).alias("field"),
        get("cells", "cell_no").alias("cell_text"),
    )


def find_invalid_cells(pages: DataFrame) -> DataFrame:
    """Return the cells that would cause their report to be rejected."""
    return explode_cells(pages).where(layout.is_bad_cell(col("cell_text")))


def parse_pages(deduplicated_pages: DataFrame) -> DataFrame:
    """Parse the cells of deduplicated pages as integers, keeping one row per page.

    Each element of ``lines`` is ``(row_no, name, numbers)``, where ``numbers`` holds the stretcher
    count followed by each metric's daily values. Unparseable cells become null and set
    ``has_bad_cell``.
    """

    def parse_cells(line: Column) -> Column:
        return transform(
            "cell_numbers", lambda index: integer(get(line["cells"], index))
        )

    def has_invalid_cell(line: Column) -> Column:
        def is_unparseable(index: Column, number: Column) -> Column:
            return number.isNull() & ~layout.is_missing_cell(get(line["cells"], index))

        return array_contains(
            zip_with("cell_numbers", line["numbers"], is_unparseable), True
        )

    parsed_lines = transform(
        "lines", lambda line: line.withField("numbers", parse_cells(line))
    )
    return (
        with_data_lines(classify_pages(deduplicated_pages))
        .withColumn("lines", prevent_pushdown(parsed_lines))
        .select(
            *PAGE_KEY,
            "extraction_date",
            "year",
            "region_code",
            "region_name",
            "day_labels",
            exists("lines", has_invalid_cell).alias("has_bad_cell"),
            transform("lines", lambda line: line.dropFields("cells")).alias("lines"),
        )
    )


def validate_reports(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per report with its date, year, validation ``status`` and output counts.

    A report with no first page or with any invalid cell is rejected entirely, because one parse
    error makes its other values unreliable.
    """
    n_lines = coalesce(array_size("lines"), lit(0))
    reports = parsed_pages.groupBy("report_id").agg(
        F.max("extraction_date").alias("extraction_date"),
        F.max("year").alias("year"),
        bool_or("has_bad_cell").alias("has_bad_cell"),
        F.sum(when(is_first_page(), n_lines).otherwise(0)).alias("region_lines"),
        F.sum(when(~is_first_page(), n_lines).otherwise(0)).alias("facility_lines"),
    )
    status = (
        when(col("year").isNull(), "no_first_page")
        .when(col("has_bad_cell"), "bad_cell")
        .when(col("extraction_date").isNull(), "undated")
        .otherwise("ok")
    )
    is_accepted = status.isin("ok", "undated").cast("int")
    return reports.select(
        "report_id",
        "extraction_date",
        "year",
        status.alias("status"),
        (is_accepted * col("region_lines")).alias("region_lines"),
        (
            is_accepted * col("facility_lines") * len(METRICS) * layout.DAYS_PER_REPORT
        ).alias("installation_rows"),
    )


def ingest_counts_by_date(validated_reports: DataFrame) -> DataFrame:
    """Count reports, region lines and installation rows per extraction date."""
    return validated_reports.groupBy("extraction_date").agg(
        count("*").alias("n_reports"),
        F.sum("region_lines").alias("region_lines"),
        F.sum("installation_rows").alias("installation_rows"),
    )


def with_report_dates(pages: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join pages to ``reports`` to add each report's ``extraction_date`` and ``year``."""
    date_cols = ("extraction_date", "year")
    return join_lookup(
        pages.drop(*date_cols), reports.select("report_id", *date_cols), "report_id"
    )


def observation_date(label: Column, rollover: bool = False) -> Column:
    """Parse a day label as a date, using the columns added by ``with_report_dates``.

    By default every day gets the report's year, matching all previously staged extracts. This
    dates the December days of a January report one year late; ``rollover`` assigns them to the
    previous year instead.
    """
    year = col("year")
    if rollover:
        year = layout.infer_observation_year(label, year, col("extraction_date"))
    return layout.parse_label_date(label, year)


def unpivot(dated: DataFrame, rollover: bool = False) -> DataFrame:
    """Unpivot parsed pages with report dates to one row per line, metric and day."""
    dates = transform("day_labels", lambda label: observation_date(label, rollover))
    page_cols = (*PAGE_KEY, "region_code", "region_name", "extraction_date")
    value_index = 1 + col("metric_no") * size("dates") + col("day_no")
    return (
        dated.select(*page_cols, dates.alias("dates"), "lines")
        .select(*page_cols, "dates", inline("lines"))
        .withColumn("is_region_total", is_total_name("name"))
        .select("*", posexplode(lit(list(METRICS))).alias("metric_no", "metric"))
        .select("*", posexplode_outer("dates").alias("day_no", "date"))
        .where(col("day_no").isNotNull())
        .select(
            *page_cols,
            "row_no",
            "name",
            "is_region_total",
            get("numbers", 0).alias("civ"),
            "date",
            "metric",
            get("numbers", value_index).alias("value"),
        )
    )


def region_rows(dated: DataFrame, rollover: bool = False) -> DataFrame:
    """Build the long-format region extract from first pages, keeping ``report_id``."""
    rows = unpivot(dated.where(is_first_page()), rollover)
    return rows.withColumnRenamed("name", "region").select(
        "report_id", *RAW_REGION.names
    )


def facility_rows(dated: DataFrame, rollover: bool = False) -> DataFrame:
    """Build the long-format facility extract from pages after the first, keeping ``report_id``."""
    rows = unpivot(dated.where(~is_first_page()), rollover)
    renamed = rows.withColumnRenamed("name", "installation")
    return renamed.select("report_id", *RAW_INSTALLATION.names)
