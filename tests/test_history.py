"""Tests for workbook layout parsing and report link extraction, using synthetic cells and HTML."""

from datetime import date

from sproutline.plans.history import jobs, reports
from tests.support import (
    make_feed_records,
    read_csv_output,
    collect_sorted_rows,
    write_tables,
)


def make_cell_rows(file_name, *sheets):
    return [
        {
            "file_name": file_name,
            "sheet_no": sheet_no,
            "row_no": row_no,
            "col_no": col_no,
            "cell_text": text,
        }
        for sheet_no, sheet in enumerate(sheets)
        for row_no, row in enumerate(sheet)
        for col_no, text in enumerate(row)
        if text is not None
    ]


SAMPLE_SHEET = [
    ["Children served"],
    ["Service Type", None, "Licensed", " ", None, "Exempt"],
    ["Town", "Any", "Group\nHome", "Center", "Center.1", "Total Children"],
    ["terryville quay", "1", "12*", "-", "9", "n/a"],
    ["TOTAL", "1", "12", "0", "9", "13"],
    [" ", "5"],
]


def test_unpivots_sheet_and_quarantines_invalid_data(spark, tmp_path):
    cells = make_cell_rows(
        "Enrollment-2020-02.xlsx",
        [["Run 2/9/2020"], ["PERIOD 12/01/2019-12/31/2019"]],
        SAMPLE_SHEET,
    )
    data_dir = write_tables(
        tmp_path / "in",
        report_cells=2 * cells + make_cell_rows("Sept-x-2017.xlsx", [], SAMPLE_SHEET),
    )
    jobs.report_history(spark, data_dir, str(tmp_path))
    row_prefix = ["2019", "Dec", "Plymouth", "Infant/Toddler"]
    assert read_csv_output(tmp_path / jobs.HISTORY_EXPORT) == [
        ["year", "month", "town", "age", "regulation", "setting", "enrollments"],
        [*row_prefix, "", "Any", "1"],
        [*row_prefix, "Licensed", "Center", "0"],
        [*row_prefix, "Licensed", "Group Home", "12"],
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{jobs.HISTORY_EXPORT}")
    assert collect_sorted_rows(quarantined_df, "sheet_no", "reason", "cell_text") == [
        (None, "no_period", None),
        (1, "bad_number", "n/a"),
        (2, "no_header", None),
        (3, "no_header", None),
    ]


def test_duplicate_files_require_identical_cell_values_and_positions(spark, tmp_path):
    contents = {
        "b": ["1", "2"],
        "a-1": ["1", "2"],
        "swapped": ["2", "1"],
        "padded": ["1", "2 "],
        "longer": ["1", "2", ""],
    }
    cells = [
        cell for name, row in contents.items() for cell in make_cell_rows(name, [row])
    ]
    actual_df = reports.report_copies(
        spark, write_tables(tmp_path, report_cells=cells + cells[:1])
    )
    assert collect_sorted_rows(actual_df.filter("is_copy")) == [("a-1", 2, "b", True)]


def test_link_extraction_follows_browser_parsing_rules(spark, tmp_path):
    page = """
        <A title="a > b" HREF='/files/Q&amp;A&#x20;1.xlsx'>one</A> <a href=/uploads/two.xlsx>two</a>
        <a href="/uploads/two.xlsx">again</a> <a name="top"></a> <link href="/files/style.xlsx">
        <!-- <a href="/files/draft.xlsx"> --> <a data-href="/files/data.xlsx"></a>
        <a href="/files/2015.xlsx"></a> <a href="/files/Counts-by-Town.xlsx"></a>
        <a href="/files/loud.XLSX"></a> <a href="/forms/form.xlsx"></a>
        <![broken <a href="/files/cut
    """
    records = make_feed_records(
        ("report_index", "p", '<a href="/files/old.xlsx">'),
        ("report_index", "p", page),
        ("report_index", "p", None),
    )
    data_dir = write_tables(
        tmp_path / "in",
        feed_records=records,
        report_cells=make_cell_rows("two.xlsx", [["x"]]),
    )
    assert collect_sorted_rows(jobs.report_links(spark, data_dir, str(tmp_path))) == [
        ("p", "/files/Q&A 1.xlsx", "Q&A 1.xlsx", False),
        ("p", "/uploads/two.xlsx", "two.xlsx", True),
    ]
    assert read_csv_output(tmp_path / jobs.DOWNLOAD_WORKLIST)[1:] == [
        ["p", "/files/Q&A 1.xlsx", "Q&A 1.xlsx"]
    ]


def test_link_extraction_continues_after_malformed_declaration(spark, tmp_path):
    page = '<a href="/files/1.xlsx"><![foo]><a href="/files/2.xlsx"><![ ><a href="/files/3.xlsx">'
    page += '<!--><a href="/files/4.xlsx"><!-- a comment -->'
    data_dir = write_tables(
        tmp_path, feed_records=make_feed_records(("report_index", "p", page))
    )
    actual = collect_sorted_rows(jobs.report_links(spark, data_dir), "file_name")
    assert actual == [("1.xlsx",), ("2.xlsx",), ("3.xlsx",), ("4.xlsx",)]


def test_parses_period_from_old_layout_file_name_or_new_layout_summary(spark, tmp_path):
    summaries = {
        "January - 2016 -a": [["1/1/2020"]],
        "may-2017": [["x"]],
        "second line": [["1/1/2019"], ["PERIOD 03/01/2020 to 4/1/2021"]],
        "first line": [["as of 12/5/2019"], ["3/1/2020"]],
        "no such month": [["13/1/2020"]],
    }
    cells = [
        cell
        for name, summary in summaries.items()
        for cell in make_cell_rows(name, summary)
    ]
    data_dir = write_tables(tmp_path, report_cells=cells * 2)
    assert collect_sorted_rows(reports.report_periods(spark, data_dir)) == [
        ("January - 2016 -a", "old", 2016, "Jan"),
        ("first line", "new", 2019, "Dec"),
        ("may-2017", "old", None, None),
        ("no such month", "new", None, None),
        ("second line", "new", 2020, "Mar"),
    ]


def test_forward_fills_regulation_headers_and_reports_rejects(spark, tmp_path):
    sheet = [
        ["Preamble"],
        ["Service Settings", None, "Licensed", " ", None, "Exempt"],
        ["Town", "Home", "Day\nCenter", "Group", "Group.1", "Total children", " "],
        ["Ash", "1", "n/a", "-", "junk", "2*", "junk"],
        ["Total", "junk"],
    ]
    cells = make_cell_rows("May-2016", [], sheet, [["service type"]]) + make_cell_rows(
        "undated", [["x"]]
    )
    data_dir = write_tables(tmp_path, report_cells=cells * 2)
    assert collect_sorted_rows(reports.report_columns(spark, data_dir)) == [
        ("May-2016", 1, 1, 2, None, "Home"),
        ("May-2016", 1, 2, 2, "Licensed", "Day Center"),
        ("May-2016", 1, 3, 2, "Licensed", "Group"),
        ("May-2016", 1, 5, 2, "Total", "Total"),
    ]
    assert collect_sorted_rows(reports.report_rejects(spark, data_dir)) == [
        ("May-2016", 1, 3, 2, "bad_number", "n/a"),
        ("May-2016", 2, None, None, "no_header", None),
        ("May-2016", 3, None, None, "no_header", None),
        ("undated", None, None, None, "no_period", None),
    ]


def test_town_trends_roll_up_villages_skip_duplicates_and_compute_yoy_change(
    spark, tmp_path
):
    header_rows = [["Service Type"], ["Town", "Home", "Total"]]
    prior_year_sheet = [*header_rows, ["Plymouth", "5", "4"], ["Terryville", "2", "1"]]
    workbooks = {
        "May-2016": prior_year_sheet,
        "May-2016-again": prior_year_sheet,
        "May-2017": [*header_rows, ["Plymouth", "7", "8"]],
        "June-2017": [["Service Type"], ["Town", "Home"], ["Plymouth", "3"]],
    }
    cells = [
        cell
        for name, sheet in workbooks.items()
        for cell in make_cell_rows(name, [], sheet)
    ]
    assert collect_sorted_rows(
        reports.town_trends(spark, write_tables(tmp_path, report_cells=cells))
    ) == [
        ("Plymouth", "Infant/Toddler", date(2016, 5, 1), 5, 7, 2, None),
        ("Plymouth", "Infant/Toddler", date(2017, 5, 1), 8, 7, -1, 3),
        ("Plymouth", "Infant/Toddler", date(2017, 6, 1), None, 3, None, None),
    ]
