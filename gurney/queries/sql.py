"""DuckDB SQL expressions and CTEs shared by the query modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
METRIC_LIST = """['patients_sur_civiere', 'patients_24h_plus', 'patients_48h_plus',
                  'visites_totales_veille', 'taux_occupation']"""


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_integer(text: str) -> str:
    digits = f"regexp_extract({text}, '^{WHITESPACE_PATTERN}*([+-]?[0-9]{{1,9}}){WHITESPACE_PATTERN}*$', 1)"
    return f"try_cast({digits} AS INTEGER)"


def parse_date(text: str) -> str:
    is_iso_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {is_iso_format} AND {text} >= '0001' THEN try_cast({text} AS DATE) END"


def pad_code(code: str) -> str:
    return rf"regexp_replace({code}, '^([0-9])$', '0\1')"


def is_total(name: str) -> str:
    return f"regexp_matches({name}, '^[Tt][Oo][Tt][Aa][Ll]')"


# current_facts: latest fact per (installation_id, date, metric).
# facility_facts: current_facts excluding region totals.
CURRENT_FACTS_CTE = """
current_facts AS (
    SELECT * FROM fact_ed_daily
    QUALIFY row_number() OVER (PARTITION BY installation_id, date, metric ORDER BY fact_id DESC) = 1
), facility_facts AS (
    SELECT * FROM current_facts WHERE is_region_total = 0
)"""


def reported_values_sql(metric: str) -> str:
    """Build a subquery for a metric's non-null facility values. Requires ``CURRENT_FACTS_CTE``."""
    return f"""(SELECT installation_id, date, value FROM facility_facts
                WHERE metric = '{metric}' AND value IS NOT NULL)"""


# Select list that casts the facility staging columns. The source table must be aliased as r.
TYPED_STAGING_COLUMNS = f"""
    {pad_code("r.region_code")} AS region_code, region_name, installation,
    {parse_integer("r.civ")} AS civ, {parse_date("r.date")} AS date, metric,
    {parse_integer("r.value")} AS value, (r.is_region_total = 'True')::INTEGER AS is_region_total,
    {parse_date("r.extraction_date")} AS extraction_date
"""
STAGED_CTE = f"staged AS (SELECT {TYPED_STAGING_COLUMNS} FROM raw_installation r)"

# CTEs that parse the report layout in stages: sheets (pages), stamps (report dates), grid_rows,
# lines (data rows), cells and long_rows (unpivoted, only for reports that have a first page).
REPORT_LAYOUT_CTES = rf"""
grids AS (
    SELECT report_id, page_no, count(*) AS copies,
           any_value(page_text) AS page_text, any_value(tables[1]) AS grid
    FROM report_pages GROUP BY report_id, page_no
), headed AS (
    SELECT *,
           regexp_extract(grid[1][1], '\(([0-9]{{2}})\){WHITESPACE_PATTERN}*([^\n]+)', ['code', 'name']) AS h,
           [split_part(c, chr(10), 1) FOR c IN grid[4]
            IF regexp_matches(c, '^[0-9]{{2}}/[0-9]{{2}}')] AS found
    FROM grids
), sheets AS (
    SELECT report_id, page_no, copies, page_text, grid,
           CASE WHEN page_no > 1 AND h.code <> '' THEN h.code END AS region_code,
           CASE WHEN region_code IS NOT NULL THEN {trim_whitespace("h.name")} END AS region_name,
           coalesce(list_filter(found, lambda x, i: list_position(found, x) = i)[:7], []) AS labels,
           CASE WHEN coalesce(len(grid), 0) = 0 THEN 'no_table'
                WHEN page_no = 1 THEN 'region_page'
                WHEN region_code IS NULL THEN 'no_heading'
                WHEN len(labels) < 7 THEN 'few_days'
                ELSE 'facility_page' END AS verdict
    FROM headed
), stamp_parts AS (
    SELECT report_id, regexp_extract(
        page_text,
        'Mise à jour{WHITESPACE_PATTERN}*:{WHITESPACE_PATTERN}*([0-9]{{1,2}}){WHITESPACE_PATTERN}+([\pL\pN_]+){WHITESPACE_PATTERN}+([0-9]{{4}})',
        ['d', 'm', 'y']) AS s
    FROM sheets WHERE page_no = 1
), stamp_texts AS (
    SELECT report_id, coalesce(nullif(s.y, ''), '2026') AS report_year,
           printf('%s-%02d-%s', s.y, list_position(
               ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
                'septembre', 'octobre', 'novembre', 'décembre'], lower(s.m)),
               lpad(s.d, 2, '0')) AS stamp
    FROM stamp_parts
), stamps AS (
    SELECT report_id, report_year, {parse_date("stamp")} AS extraction_date FROM stamp_texts
), named_rows AS (
    SELECT *, {trim_whitespace("replace(row_cells[1], chr(10), ' ')")} AS name
    FROM (SELECT report_id, page_no, verdict, region_code, region_name, labels,
                 (generate_subscripts(grid, 1) - 1)::INTEGER AS row_no, unnest(grid) AS row_cells
          FROM sheets)
    WHERE row_no >= 4
), grid_rows AS (
    SELECT *, CASE
        WHEN coalesce(name, '') = '' THEN 'blank'
        WHEN regexp_matches(lower(name), '^(notes|source|mise à jour|en collaboration|msss,)')
            THEN 'footer'
        WHEN len(row_cells) < 45 THEN 'short'
        ELSE 'data' END AS row_kind
    FROM named_rows
), lines AS (
    SELECT * FROM grid_rows WHERE row_kind = 'data' AND verdict IN ('region_page', 'facility_page')
), positions AS (
    SELECT (2 + 9 * m + d)::INTEGER AS cell_no, {METRIC_LIST}[m + 1] AS field, d
    FROM range(5) AS metrics(m), range(7) AS days(d)
    UNION ALL SELECT 1, 'civ', -1
), cells AS (
    SELECT report_id, page_no, row_no, cell_no, name, field, region_code, region_name,
           row_cells[cell_no + 1] AS cell_text, row_cells[2] AS civ_text, labels[d + 1] AS label
    FROM lines JOIN positions ON d < len(labels)
), bad_cells AS (
    SELECT * FROM cells
    WHERE {trim_whitespace("cell_text")} NOT IN ('', 'N/D') AND {parse_integer("cell_text")} IS NULL
), long_rows AS (
    SELECT report_id, page_no, row_no, region_code, region_name, name, field AS metric,
           {parse_integer("civ_text")} AS civ, {parse_integer("cell_text")} AS value,
           {parse_date("(report_year || '-' || label[4:] || '-' || label[:2])")} AS date,
           {is_total("name")} AS is_region_total, extraction_date
    FROM cells JOIN stamps USING (report_id) WHERE field <> 'civ'
)"""
