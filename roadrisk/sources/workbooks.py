"""Bulk reader for XLSX workbooks (ECMA-376), parallelised by file. Only cell values are read."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from functools import partial
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when

from roadrisk.sources.files import UnusableFileError, decode_files
from roadrisk.sources.headers import SheetLayout

_ESCAPED_CHARACTER = re.compile("_x([0-9A-Ca-cEFef][0-9A-Fa-f]{3})_")

# Rows are passed to Spark in blocks that share one copy of the header, so header matching runs once per block.
_ROWS_PER_BLOCK = 64


def read_workbooks(
    files: DataFrame, layout: SheetLayout, tab: int | str = "Month"
) -> DataFrame:
    """Read the data rows of one tab per workbook, as described in :mod:`roadrisk.sources.files`, adding ``tab_name``.

    ``tab`` is either a 0-based index in workbook order or a column header, which selects the first tab whose first
    row contains an exact match. Cells are returned as untrimmed strings, with whole numbers formatted without a
    decimal point. Blank cells are null, and empty rows are skipped.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    blocks = decode_files(
        files,
        partial(_blocks, tab=tab),
        "tab_name string, _header array<string>, _rows array<array<string>>",
    )
    positions = col("_positions")
    is_valid = col("problem").isNull()
    rows = when(is_valid, col("_rows")).otherwise(array(lit(None)))
    return (
        blocks.withColumn("_positions", layout.positions(col("_header")))
        .withColumn("problem", coalesce("problem", layout.problem(positions)))
        .select("*", posexplode(rows).alias("_index", "_cells"))
        .withColumn(
            "record_no",
            when(
                is_valid, (col("record_no") - 1) * _ROWS_PER_BLOCK + col("_index") + 1
            ),
        )
        .withColumns(layout.pick(col("_cells"), positions))
        .select(
            *passthrough_columns,
            "record_no",
            "tab_name",
            *layout.columns.values(),
            "problem",
        )
    )


def _blocks(content: bytes, tab: int | str) -> Iterator[tuple[str, list, list]]:
    archive = ZipFile(io.BytesIO(content))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        for rel in rels
    }
    shared_strings = [
        _extract_text(item)
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
        for item in ElementTree.fromstring(archive.read(part_paths[rel.attrib["Id"]]))
    ]
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    for sheet_index, sheet in enumerate(sheets):
        if isinstance(tab, int) and sheet_index != tab:
            continue
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        rows = _parse_rows(archive, part_paths[attributes["id"]], shared_strings)
        header = next(rows, [])
        if sheet_index == tab or tab in header:
            block = []
            for row in rows:
                block.append(row)
                if len(block) == _ROWS_PER_BLOCK:
                    yield attributes["name"], header, block
                    block = []
            yield attributes["name"], header, block
            return
    raise UnusableFileError(
        f"no tab number {tab + 1}"
        if isinstance(tab, int)
        else f"no tab with a {tab} column"
    )


def _parse_rows(
    archive: ZipFile, part_path: str, shared_strings: list[str]
) -> Iterator[list[str | None]]:
    with archive.open(part_path) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag.endswith("}row"):
                cells = []
                for cell in element:
                    cells.extend(
                        [None] * (_column_number(cell.get("r", "")) - 1 - len(cells))
                    )
                    cells.append(_parse_cell_value(cell, shared_strings) or None)
                element.clear()
                if any(cells):
                    yield cells


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 1 for ``A7`` and 27 for ``AA7``.

    A missing reference returns 0, which places the cell directly after the previous one.
    """
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and (value := child.text):
            if cell_type == "s":
                return shared_strings[int(value)]
            if cell_type == "b":
                return "TRUE" if value == "1" else "FALSE"
            if cell_type == "n" and not value.isdigit() and float(value).is_integer():
                return str(int(float(value)))
            return value
    return None


def _extract_text(element: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, ignoring phonetic hints."""
    nodes = (
        node
        for child in element
        for node in (child if child.tag.endswith("}r") else [child])
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
