"""Extraction queries over decoded reports: end-to-end jobs, plus individual steps for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from gurney.functions.layout import is_bad_cell
from gurney.functions.text import integer, is_total_name
from gurney.operators import reports
from gurney.operators.reports import PAGE_KEY
from gurney.plans import end_to_end, handover, reporting
from gurney.plans.extraction import publish_extracts
from gurney.queries import sql
from gurney.queries.sql import REPORT_LAYOUT_CTES
from gurney.schemas import RAW_INSTALLATION, RAW_REGION
from gurney.session import new_scratch_folder
from gurney.sources.tables import read_table, create_temp_store


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_pages")


def _read_classified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classify_pages(
        reports.deduplicate_pages(_read_pages(spark, data_dir))
    )


def weekly_extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both CSV extracts and return the status and row counts of each report."""
    return publish_extracts(
        _read_pages(spark, data_dir), create_temp_store(spark)
    ).account


WEEKLY_EXTRACT_RUN_SQL = f"""
WITH {REPORT_LAYOUT_CTES}, judged AS (
    SELECT r.report_id, extraction_date, CASE
        WHEN report_year IS NULL THEN 'no_first_page'
        WHEN r.report_id IN (SELECT report_id FROM bad_cells) THEN 'bad_cell'
        WHEN extraction_date IS NULL THEN 'undated'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT report_id FROM report_pages) r LEFT JOIN stamps USING (report_id)
)
SELECT j.report_id, extraction_date, status,
       count(*) FILTER (page_no = 1) AS region_lines,
       35 * count(*) FILTER (page_no > 1) AS installation_rows
FROM judged j LEFT JOIN lines l ON j.report_id = l.report_id AND status IN ('ok', 'undated')
GROUP BY ALL
"""


def facility_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facility extracts and return their rows, including the report ID."""
    extraction = publish_extracts(
        _read_pages(spark, data_dir), create_temp_store(spark), ["raw_installation"]
    )
    return reports.facility_rows(extraction.pages)


FACILITY_EXTRACT_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, region_code, region_name, name AS installation, civ, date, metric, value,
       is_region_total, extraction_date
FROM long_rows WHERE page_no > 1 AND report_id NOT IN (SELECT report_id FROM bad_cells)
"""


def region_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region extracts and return their rows. Only first pages are read and validated."""
    first_pages = _read_pages(spark, data_dir).where(reports.is_first_page())
    return reports.region_rows(
        publish_extracts(first_pages, create_temp_store(spark), ["raw_region"]).pages
    )


REGION_EXTRACT_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, name AS region, civ, date, metric, value, extraction_date
FROM long_rows
WHERE page_no = 1 AND report_id NOT IN (SELECT report_id FROM bad_cells WHERE page_no = 1)
"""


def reports_to_named_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both extracts per report date under fixed file names and return the manifest."""
    return handover.hand_over_reports(spark, data_dir, new_scratch_folder(spark))


REPORTS_TO_NAMED_EXTRACTS_SQL = f"""
WITH {REPORT_LAYOUT_CTES}, kinds(kind, is_first, header) AS (
    VALUES ('region', true, '{",".join(RAW_REGION.names)}'),
           ('installation', false, '{",".join(RAW_INSTALLATION.names)}')
)
SELECT printf('by_%s_%s.csv', kind, coalesce(s.extraction_date::VARCHAR, 'unknown-date'))
           AS file_name,
       header, count(name) AS n_rows, count(DISTINCT name) AS n_names,
       count(name) - count(value) AS n_missing, sum(value)::BIGINT AS value_sum
FROM stamps s CROSS JOIN kinds
LEFT JOIN long_rows l ON l.report_id = s.report_id AND (page_no = 1) = is_first
WHERE s.report_id NOT IN (SELECT report_id FROM bad_cells) GROUP BY file_name, header
"""


def reports_to_long_stay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extracts and star schema, then return the top ten facilities by 24h+ stays."""
    return end_to_end.rank_long_stays(
        _read_pages(spark, data_dir), create_temp_store(spark)
    )


REPORTS_TO_LONG_STAY_RANKING_SQL = f"""
WITH {REPORT_LAYOUT_CTES}, figures AS (
    SELECT name, value FROM long_rows
    WHERE page_no > 1 AND metric = 'patients_24h_plus' AND NOT is_region_total
      AND date IS NOT NULL AND extraction_date IS NOT NULL
      AND report_id NOT IN (SELECT report_id FROM bad_cells)
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY extraction_date DESC, value DESC) = 1
)
SELECT (row_number() OVER (ORDER BY round(avg(value)) DESC, name))::INTEGER AS position,
       name AS installation_name, round(avg(value)) AS avg_patients_24h_plus, count(value) AS n_days
FROM figures GROUP BY name ORDER BY position LIMIT 10
"""


def report_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's parsed metadata and the reasons the page or its rows are skipped."""
    return reports.audit_pages(_read_pages(spark, data_dir))


REPORT_PAGE_AUDIT_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, copies, s.verdict, s.region_code, s.region_name,
       coalesce(array_to_string(s.labels, ','), '') AS day_labels,
       (count(*) FILTER (row_kind = 'blank'))::INTEGER AS n_blank,
       (count(*) FILTER (row_kind = 'footer'))::INTEGER AS n_footer,
       (count(*) FILTER (row_kind = 'short'))::INTEGER AS n_short,
       (count(*) FILTER (row_kind = 'data'))::INTEGER AS n_data
FROM sheets s LEFT JOIN grid_rows USING (report_id, page_no) GROUP BY ALL
"""


def bad_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every cell that fails validation, so publishers can correct them all at once."""
    return reporting.publish_invalid_cells(
        _read_pages(spark, data_dir), create_temp_store(spark)
    )


BAD_CELL_QUARANTINE_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, row_no, cell_no, name, field, cell_text FROM bad_cells
"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, region lines and facility rows per report date."""
    parsed_pages = reports.parse_pages(
        reports.deduplicate_pages(_read_pages(spark, data_dir))
    )
    return reports.ingest_counts_by_date(reports.validate_reports(parsed_pages))


INGEST_COUNTS_SQL = f"""
SELECT extraction_date, count(*) AS n_reports, sum(region_lines)::BIGINT AS region_lines,
       sum(installation_rows)::BIGINT AS installation_rows
FROM ({WEEKLY_EXTRACT_RUN_SQL}) GROUP BY extraction_date
"""


def report_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pages that have a grid, with the grid serialized as JSON."""
    return reports.scan_pages(_read_pages(spark, data_dir)).withColumn(
        "grid", to_json("grid")
    )


REPORT_PAGES_SCAN_SQL = """
SELECT DISTINCT report_id, page_no, if(page_no = 1, 'region', 'facility') AS page_kind, page_text,
       to_json(tables[1])::VARCHAR AS grid
FROM report_pages WHERE len(tables[1]) > 0
"""


def report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's last-updated date and the year used to parse its day labels."""
    report_dates = reports.get_report_dates(_read_pages(spark, data_dir))
    return report_dates.withColumn("report_year", col("year").cast("int")).drop("year")


REPORT_DATE_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, extraction_date, report_year::INTEGER AS report_year FROM stamps
"""


def header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page and day label, with a zero-based day index."""
    return reports.explode_day_labels(_read_classified_pages(spark, data_dir))


HEADER_DATES_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, (generate_subscripts(labels, 1) - 1)::INTEGER AS day_no,
       unnest(labels) AS label
FROM sheets
"""


def observation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each day label using the report year, with and without year-rollover correction."""
    report_dates = reports.get_report_dates(_read_pages(spark, data_dir))
    return reports.with_report_dates(
        header_dates(spark, data_dir), report_dates
    ).select(
        *PAGE_KEY,
        "label",
        reports.observation_date(col("label")).alias("date"),
        reports.observation_date(col("label"), rollover=True).alias("rollover_date"),
    )


OBSERVATION_DATE_SQL = f"""
WITH {REPORT_LAYOUT_CTES}, days AS (
    SELECT *, '-' || label[4:] || '-' || label[:2] AS month_and_day,
           report_year::INTEGER - if(label[4:5]::INTEGER > month(extraction_date), 1, 0)
               AS true_year
    FROM (SELECT report_id, page_no, unnest(labels) AS label FROM sheets)
    JOIN stamps USING (report_id)
)
SELECT report_id, page_no, label, {sql.parse_date("(report_year || month_and_day)")} AS date,
       {sql.parse_date("(printf('%04d', true_year) || month_and_day)")} AS rollover_date
FROM days
"""


def region_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region code and name of every facility page that has a heading."""
    pages_with_heading = _read_classified_pages(spark, data_dir).where(
        col("region_code").isNotNull()
    )
    return pages_with_heading.select(*PAGE_KEY, "region_code", "region_name")


REGION_HEADING_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, region_code, region_name FROM sheets WHERE region_code IS NOT NULL
"""


def data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of all usable pages, with cleaned names and cells as JSON."""
    lines = reports.explode_data_lines(_read_pages(spark, data_dir))
    return lines.select(*PAGE_KEY, "row_no", "name", to_json("cells").alias("cells"))


DATA_ROWS_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, row_no, name, to_json(row_cells)::VARCHAR AS cells FROM lines
"""


def total_row_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the data lines that are region totals."""
    lines = reports.explode_data_lines(_read_pages(spark, data_dir))
    return lines.select(
        *PAGE_KEY, "row_no", "name", is_total_name("name").alias("is_region_total")
    )


TOTAL_ROW_FLAG_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, row_no, name, {sql.is_total("name")} AS is_region_total FROM lines
"""


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted cell with its parsed integer value and a flag for invalid text."""
    cell_text = col("cell_text")
    cells = reports.explode_cells(_read_pages(spark, data_dir)).drop("name")
    return cells.withColumns(
        {"value": integer(cell_text), "is_bad": is_bad_cell(cell_text)}
    )


CLEAN_CELLS_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, row_no, cell_no, c.field, c.cell_text,
       {sql.parse_integer("c.cell_text")} AS value, b.cell_text IS NOT NULL AS is_bad
FROM cells c LEFT JOIN bad_cells b USING (report_id, page_no, row_no, cell_no)
"""


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every report that has a first page to long format.

    Invalid cells become null instead of causing the report to be rejected.
    """
    pages = _read_pages(spark, data_dir)
    parsed_pages = reports.parse_pages(reports.deduplicate_pages(pages))
    long_rows = reports.unpivot(
        reports.with_report_dates(parsed_pages, reports.get_report_dates(pages))
    )
    return long_rows.select(
        *PAGE_KEY, "row_no", "name", "civ", "date", "metric", "value"
    )


UNPIVOT_METRICS_SQL = f"""
WITH {REPORT_LAYOUT_CTES}
SELECT report_id, page_no, row_no, name, civ, date, metric, value FROM long_rows
"""
