"""Extract enrollment workbook links from the crawled report pages."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.text import trim
from sproutline.operators.joins import look_up
from sproutline.sources.feeds import feed, get_latest_records

PAGE_FEED = "report_index"

# Enrollment workbooks are stored in these folders. The excluded workbooks use a different layout.
WORKBOOK_FOLDER_PATTERN = "files|uploads"
EXCLUDED_WORKBOOK_PATTERN = "2015|Counts-by-Town"


class _LinkParser(HTMLParser):
    """HTML parser that collects the distinct link targets of a page."""

    def __init__(self, page_html: str):
        super().__init__()
        self.targets: set[str] = set()
        self.feed(page_html)

    def parse_html_declaration(self, start: int) -> int:
        """Treat ``<![`` up to the next ``>`` as a comment, as browsers do; HTMLParser may fail on it."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Treat ``<!-->`` and ``<!--->`` as closed, as browsers do; HTMLParser may read past them."""
        if empty_comment := re.compile("<!---?>").match(self.rawdata, start):
            return empty_comment.end()
        return super().parse_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        href = dict(reversed(attrs)).get("href")
        if tag == "a" and href:
            self.targets.add(href)


def _extract_link_targets(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page_html: sorted(_LinkParser(page_html).targets))


def _is_workbook_link(href: Column) -> Column:
    return (
        href.rlike(WORKBOOK_FOLDER_PATTERN)
        & href.endswith(".xlsx")
        & ~href.rlike(EXCLUDED_WORKBOOK_PATTERN)
    )


def extract_workbook_links(records_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return the workbook links in each page's latest version, flagging those already loaded."""
    pages_df = get_latest_records(
        feed(records_df, PAGE_FEED).where(F.col("payload").isNotNull()), "record_key"
    )
    hrefs = F.pandas_udf(_extract_link_targets, "array<string>")("payload")
    links_df = (
        pages_df.select(
            F.col("record_key").alias("page"), F.explode_outer(hrefs).alias("href")
        )
        .where(_is_workbook_link(F.col("href")))
        .withColumn("file_name", trim(F.substring_index("href", "/", -1)))
    )
    loaded_files_df = cells_df.selectExpr("file_name", "true AS is_loaded").distinct()
    return look_up(links_df, loaded_files_df, "file_name").selectExpr(
        "page", "href", "file_name", "is_loaded IS NOT NULL AS is_downloaded"
    )
