"""Column expressions for parsing the layout of a report page.

Page 1 contains the report's update stamp and lists regions; each later page lists the facilities
of one region. A page's first table is its *grid*. Using zero-based indexes, cell [0][0] is the
region heading, row 3 has the day labels, and data starts at row 4. A data row contains a name, a
stretcher count, and one block of nine cells per metric, the first seven of which are daily values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_format,
    floor,
    format_string,
    get,
    lit,
    lpad,
    regexp_extract,
    replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from gurney.functions.columns import as_column
from gurney.functions.text import SPACE, integer, real_date, trimmed
from gurney.schemas import METRICS

LABEL_ROW = 3
FIRST_DATA_ROW = 4
STRETCHERS_CELL = 1
FIRST_VALUE_CELL = 2
BLOCK_WIDTH = 9
DAYS_PER_REPORT = 7
ROW_WIDTH = FIRST_VALUE_CELL + BLOCK_WIDTH * (len(METRICS) - 1) + DAYS_PER_REPORT

# Year assumed for a report without an update stamp.
FALLBACK_YEAR = 2026
# Marker that reports use for a missing value.
NOT_AVAILABLE = "N/D"
# French month names used in update stamps.
MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)
# Prefixes that identify the footer rows of a grid.
FOOTER_PREFIXES = ("notes", "source", "mise à jour", "en collaboration", "msss,")

# Capture groups: (day, month, year) for the stamp and (region code, region name) for the heading.
_UPDATE_STAMP_PATTERN = rf"Mise à jour{SPACE}*:{SPACE}*([0-9]{{1,2}}){SPACE}+([\p{{L}}\p{{N}}_]+){SPACE}+([0-9]{{4}})"
_HEADING_PATTERN = rf"\(([0-9]{{2}})\){SPACE}*([^\n]+)"


def _lowercase_for_matching(text: Column, words: tuple[str, ...]) -> Column:
    """Lowercase only the letters that occur in ``words``, which is enough to match those words."""
    letters = "".join(sorted({letter for letter in "".join(words) if letter.isalpha()}))
    return translate(text, letters.upper(), letters)


def _regexp_extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return when(as_column(text).rlike(pattern), regexp_extract(text, pattern, group))


def extract_update_stamp(page_text: Column | str) -> Column:
    """Extract the first stamp like ``Mise à jour : 4 février 2026``, or an empty string."""
    return regexp_extract(page_text, _UPDATE_STAMP_PATTERN, 0)


def parse_stamp_year(stamp_text: Column | str) -> Column:
    """Return the four-digit year for a report's day labels, defaulting to ``FALLBACK_YEAR``."""
    return coalesce(
        _regexp_extract_or_null(stamp_text, _UPDATE_STAMP_PATTERN, 3),
        lit(str(FALLBACK_YEAR)),
    )


def parse_stamp_date(stamp_text: Column | str) -> Column:
    """Parse the stamp's date, returning null for an unknown month or an invalid day."""
    day, month_name, year = (
        regexp_extract(stamp_text, _UPDATE_STAMP_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(
        lit(list(MONTHS)), _lowercase_for_matching(month_name, MONTHS)
    ).cast("string")
    return real_date(concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0")))


def extract_region_code(grid: Column | str) -> Column:
    """Extract the two digits in parentheses in the top-left cell, or null without a heading."""
    return _regexp_extract_or_null(get(get(grid, 0), 0), _HEADING_PATTERN, 1)


def extract_region_name(grid: Column | str) -> Column:
    """Extract the region name that follows the code, or null without a heading."""
    return trimmed(_regexp_extract_or_null(get(get(grid, 0), 0), _HEADING_PATTERN, 2))


def extract_day_labels(grid: Column | str) -> Column:
    """Extract the first seven distinct ``DD/MM`` labels, which repeat in every metric block."""
    date_cells = F.filter(
        get(grid, LABEL_ROW), lambda cell: cell.rlike(r"\A[0-9]{2}/[0-9]{2}")
    )
    labels = array_distinct(
        transform(date_cells, lambda cell: substring_index(cell, "\n", 1))
    )
    return coalesce(F.slice(labels, 1, DAYS_PER_REPORT), array().cast("array<string>"))


def parse_label_date(label: Column, year: Column) -> Column:
    """Parse a day label in the given year, returning null unless the whole label is a valid day."""
    day = substring(label, 1, 2)
    month = substr(label, lit(4))
    return real_date(concat(year, lit("-"), month, lit("-"), day))


def infer_observation_year(label: Column, year: Column, report_date: Column) -> Column:
    """Return the previous year if the label's month is after the report's, otherwise ``year``."""
    is_future_month = substring(label, 4, 2) > date_format(report_date, "MM")
    return when(is_future_month, format_string("%04d", year.cast("int") - 1)).otherwise(
        year
    )


def extract_body_rows(grid: Column | str) -> Column:
    """Extract the rows below the header as ``(row_no, name, cells)`` structs."""
    rows = transform(
        grid,
        lambda cells, row_no: struct(
            row_no.alias("row_no"),
            trimmed(replace(get(cells, 0), lit("\n"), lit(" "))).alias("name"),
            cells.alias("cells"),
        ),
    )
    return F.filter(rows, lambda row: row["row_no"] >= FIRST_DATA_ROW)


def row_kind(row: Column) -> Column:
    """Classify a body row as ``blank``, ``footer``, ``short`` or ``data``."""
    name = row["name"]
    is_footer = _lowercase_for_matching(name, FOOTER_PREFIXES).rlike(
        rf"\A(?:{'|'.join(FOOTER_PREFIXES)})"
    )
    return (
        when(name.isNull() | (name == ""), "blank")
        .when(is_footer, "footer")
        .when(size(row["cells"]) < ROW_WIDTH, "short")
        .otherwise("data")
    )


def data_cell_indexes(labels: Column | str) -> Column:
    """Return the cell indexes to parse: the stretcher count, then each metric's labelled days."""

    def metric_cell_indexes(metric_index: int) -> Column:
        block_start = FIRST_VALUE_CELL + BLOCK_WIDTH * metric_index
        return transform(labels, lambda _, day_index: block_start + day_index)

    return concat(
        array(lit(STRETCHERS_CELL)), *map(metric_cell_indexes, range(len(METRICS)))
    )


def cell_field_name(cell_index: Column) -> Column:
    """Map a data cell index to its field name: ``civ`` or a metric name."""
    metric_index = floor((cell_index - FIRST_VALUE_CELL) / BLOCK_WIDTH).cast("int")
    metric = get(lit(list(METRICS)), metric_index)
    return when(cell_index == STRETCHERS_CELL, "civ").otherwise(metric)


def is_missing_cell(cell: Column) -> Column:
    """Check whether a cell is null, blank or marked as not available."""
    return cell.isNull() | trimmed(cell).isin("", NOT_AVAILABLE)


def is_bad_cell(cell: Column) -> Column:
    """Check whether a cell is neither an integer nor missing."""
    return integer(cell).isNull() & ~is_missing_cell(cell)
