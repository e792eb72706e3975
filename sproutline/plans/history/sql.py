"""DuckDB reference queries used in tests to validate the Spark enrollment history results."""

from sproutline.plans.history.sheets import AGE_GROUPS, MONTHS
from sproutline.plans.sql_fragments import title_case, trim_whitespace, parse_int

_CELLS = "(SELECT DISTINCT * FROM report_cells)"
_DATE_PATTERN = r"'(\d+)/\d+/(\d+)'"

REPORT_PERIODS = rf"""
SELECT file_name, layout, CASE WHEN is_dated THEN y::INTEGER END AS year,
    CASE WHEN is_dated THEN m END AS month
FROM (
    SELECT f.file_name, string_split(f.file_name, '-') AS pieces,
        CASE WHEN f.file_name LIKE '%2016%' OR f.file_name LIKE '%2017%' THEN 'old'
            ELSE 'new' END AS layout,
        CASE WHEN b.cell_text ILIKE '%period%' THEN b.cell_text ELSE a.cell_text END AS line,
        CASE layout WHEN 'old' THEN left({trim_whitespace('pieces[1]')}, 3)
            ELSE {list(MONTHS)}[try_cast(regexp_extract(line, {_DATE_PATTERN}, 1) AS INTEGER)] END AS m,
        CASE layout WHEN 'old' THEN {trim_whitespace('pieces[2]')}
            ELSE regexp_extract(line, {_DATE_PATTERN}, 2) END AS y,
        m IN {MONTHS} AND regexp_full_match(y, '\d{{4}}') AS is_dated
    FROM (SELECT DISTINCT file_name FROM report_cells) f
    LEFT JOIN {_CELLS} a
        ON a.file_name = f.file_name AND (a.sheet_no, a.row_no, a.col_no) = (0, 0, 0)
    LEFT JOIN {_CELLS} b
        ON b.file_name = f.file_name AND (b.sheet_no, b.row_no, b.col_no) = (0, 1, 0)
)
"""

_HEADERS = """(
    SELECT file_name, sheet_no, min(row_no) + 1 AS settings_row FROM report_cells
    WHERE sheet_no BETWEEN 1 AND 3 AND col_no = 0
        AND (cell_text LIKE '%Service Settings%' OR cell_text LIKE '%Service Type%')
    GROUP BY ALL
)"""

REPORT_COLUMNS = rf"""
SELECT s.file_name, s.sheet_no, s.col_no, settings_row,
    CASE WHEN s.cell_text LIKE '%Total%' THEN 'Total' ELSE r.cell_text END AS regulation,
    CASE WHEN s.cell_text LIKE '%Total%' THEN 'Total'
        ELSE replace(s.cell_text, chr(10), ' ') END AS setting
FROM {_HEADERS} h
JOIN {_CELLS} s ON s.file_name = h.file_name AND s.sheet_no = h.sheet_no AND s.row_no = settings_row
LEFT JOIN {_CELLS} r ON r.file_name = h.file_name AND r.sheet_no = h.sheet_no
    AND r.row_no = settings_row - 1 AND r.col_no BETWEEN 1 AND s.col_no
    AND {trim_whitespace('r.cell_text')} <> ''
WHERE s.col_no > 0 AND {trim_whitespace('s.cell_text')} <> '' AND NOT regexp_matches(s.cell_text, '\.\d')
QUALIFY rank() OVER (PARTITION BY s.file_name, s.sheet_no, s.col_no ORDER BY r.col_no DESC) = 1
"""

_CLEAN_CELL_TEXT = trim_whitespace("replace(coalesce(v.cell_text, ''), '*', '')")

_PARSED_CELLS = f"""(
    SELECT file_name, sheet_no, row_no, col_no, year, month,
        CASE WHEN label LIKE '%Terryville%' THEN 'Plymouth'
            WHEN label LIKE '%Pomfret%' THEN 'Pomfret'
            WHEN label LIKE '%Windham%' THEN 'Windham' ELSE label END AS town,
        {list(AGE_GROUPS)}[sheet_no] AS age, regulation, setting,
        if({_CLEAN_CELL_TEXT} IN ('', '-'), 0, {parse_int(_CLEAN_CELL_TEXT)})::BIGINT AS enrollments,
        v.cell_text
    FROM ({REPORT_COLUMNS}) JOIN ({REPORT_PERIODS}) USING (file_name)
    JOIN (
        SELECT file_name, sheet_no, row_no, {title_case(trim_whitespace('cell_text'))} AS label
        FROM {_CELLS} WHERE col_no = 0
    ) USING (file_name, sheet_no)
    LEFT JOIN {_CELLS} v USING (file_name, sheet_no, row_no, col_no)
    WHERE year IS NOT NULL AND row_no > settings_row
        AND label <> '' AND label NOT LIKE '%Total%' AND label NOT LIKE '%Note:%'
)"""

ENROLLMENT_HISTORY = (
    f"SELECT * EXCLUDE (cell_text) FROM {_PARSED_CELLS} WHERE enrollments IS NOT NULL"
)

REPORT_REJECTS = f"""
SELECT file_name, sheet_no, row_no, col_no, 'bad_number' AS reason, cell_text
FROM {_PARSED_CELLS} WHERE enrollments IS NULL
UNION ALL
SELECT file_name, sheet_no, NULL, NULL, 'no_header', NULL
FROM (SELECT *, unnest([1, 2, 3]) AS sheet_no FROM ({REPORT_PERIODS}) WHERE year IS NOT NULL)
ANTI JOIN {_HEADERS} USING (file_name, sheet_no)
UNION ALL
SELECT file_name, NULL, NULL, NULL, 'no_period', NULL FROM ({REPORT_PERIODS}) WHERE year IS NULL
"""

REPORT_COPIES = f"""
SELECT *, original_file <> file_name AS is_copy
FROM (
    SELECT file_name, cell_count,
        first(file_name) OVER (PARTITION BY content ORDER BY length(file_name), file_name)
            AS original_file
    FROM (
        SELECT file_name, count(cell_text) AS cell_count,
            list((sheet_no, row_no, col_no, cell_text) ORDER BY sheet_no, row_no, col_no)
                FILTER (cell_text IS NOT NULL) AS content
        FROM {_CELLS} GROUP BY ALL
    )
)
"""

TOWN_TRENDS = f"""
WITH monthly AS MATERIALIZED (
    SELECT town, age, make_date(year, list_position({list(MONTHS)}, month), 1) AS report_month,
        (sum(enrollments) FILTER (setting = 'Total'))::BIGINT AS children,
        (sum(enrollments) FILTER (setting <> 'Total'))::BIGINT AS placements
    FROM ({ENROLLMENT_HISTORY}) JOIN ({REPORT_COPIES}) USING (file_name)
    WHERE NOT is_copy GROUP BY ALL
)
SELECT m.*, m.placements - m.children AS double_entries, m.children - e.children AS year_change
FROM monthly m LEFT JOIN monthly e
    ON e.town = m.town AND e.age = m.age AND e.report_month = m.report_month - INTERVAL 12 MONTH
"""
