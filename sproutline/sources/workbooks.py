"""Read .xlsx workbooks (ECMA-376) as a table of cells."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from pyspark.sql import DataFrame

from sproutline.sources.binary_files import DecodeResult, decode_files

CELL_SCHEMA = "sheet_no int, row_no int, col_no int, cell_text string"

# Matches the _xHHHH_ escapes used for characters that are invalid in XML.
_ESCAPE_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the ``tag`` elements of an XML part, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(holder: Element) -> str:
    """Return the unescaped text of a plain or rich text string element."""
    runs = holder.findall("{*}t") + holder.findall("{*}r/{*}t")
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def _get_cell_text(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if not value:
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return repr(float(value)).removesuffix(".0") if cell_type == "n" else value


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as ``AB12``."""
    letters = reversed(cell_ref.rstrip("0123456789").upper())
    return (
        sum(
            (ord(letter) - ord("@")) * 26**power for power, letter in enumerate(letters)
        )
        - 1
    )


def _read_cells(content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item) for item in _iter_elements(archive, part, "si")
                ]

        for sheet_no, sheet in enumerate(
            _iter_elements(archive, "xl/workbook.xml", "sheet")
        ):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            row_no = -1
            for row in _iter_elements(archive, parts_by_id[rel_id], "row"):
                row_no, col_no = int(row.get("r", row_no + 2)) - 1, -1
                for cell in row.iterfind("{*}c"):
                    col_no = (
                        _parse_column_index(cell.get("r"))
                        if cell.get("r")
                        else col_no + 1
                    )
                    if text := _get_cell_text(cell, shared_strings):
                        yield dict(
                            sheet_no=sheet_no,
                            row_no=row_no,
                            col_no=col_no,
                            cell_text=text,
                        )


def read_workbooks(files: DataFrame) -> DecodeResult:
    """Read the non-empty cells of all sheets as text, with zero-based positions.

    Integers have no decimal point, and formulas return their cached result. Number formats
    are not applied, so a date stored as a serial number is returned as that number.
    """
    return decode_files(files, _read_cells, CELL_SCHEMA)
