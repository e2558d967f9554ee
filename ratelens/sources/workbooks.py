"""Read sheets of Excel workbooks (.xlsx) into one row per sheet row.

Spark has no Excel source, so workbooks are read as binary files and each
file is decoded on an executor inside ``mapInPandas``: an .xlsx file is a
zip archive of XML parts, and the standard library's ``zipfile`` and
``xml.etree`` read it.  The decoder emits ``(workbook, sheet, row_no,
cells)`` with the cells as text by column position; everything after that
is DataFrame code.  Rows are passed on in pieces, so a task holds one file and
a piece of its rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Decoded rows that a task holds before it passes them on.
PIECE_ROWS = 5000
SHEET_ROW_SCHEMA = "workbook string, sheet string, row_no int, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(node) -> str:
    """Text of a string item: its plain text or its rich-text runs, not phonetic hints."""
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.iter(f"{_MAIN}t"))
    return "".join(parts)


def _number_text(raw: str) -> str:
    """A stored number as text: whole values without a trailing ``.0``."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and "e" not in raw.lower():
        return str(int(value))
    return raw


def _sheet_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name to the path of its XML part inside the archive."""
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    paths = {}
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        paths[sheet.get("name")] = path
    return paths


def _sheet_rows(archive: zipfile.ZipFile, path: str) -> Iterator[ElementTree.Element]:
    """The rows of a sheet one by one, each freed when the next is asked for."""
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag == f"{_MAIN}row":
                yield element
                element.clear()


def decode_workbook(name: str, content: bytes, sheets: list[str] | None = None) -> Iterator[tuple]:
    """Rows ``(workbook, sheet, row_no, cells)`` of the chosen sheets of one file."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            strings = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in strings.iter(f"{_MAIN}si")]
        for sheet, path in _sheet_paths(archive).items():
            if sheets is not None and sheet not in sheets:
                continue
            for row in _sheet_rows(archive, path):
                values: dict[int, str | None] = {}
                for position, cell in enumerate(row.iter(f"{_MAIN}c")):
                    ref = cell.get("r")
                    index = _column_index(ref) if ref else position
                    kind = cell.get("t", "n")
                    v = cell.find(f"{_MAIN}v")
                    if kind == "s" and v is not None:
                        values[index] = shared[int(v.text)]
                    elif kind == "inlineStr":
                        inline = cell.find(f"{_MAIN}is")
                        values[index] = _text_of(inline) if inline is not None else None
                    elif v is not None and v.text is not None:
                        values[index] = v.text if kind in ("str", "b", "e") else _number_text(v.text)
                width = max(values) + 1 if values else 0
                yield name, sheet, int(row.get("r")), [values.get(i) for i in range(width)]


def read_sheet_rows(spark: SparkSession, paths: list[str] | str, sheets: list[str] | None = None) -> DataFrame:
    """Every row of the chosen sheets of the workbooks at ``paths``.

    Rows missing from the file (entirely empty rows) produce no output row;
    ``row_no`` is the row's number in the sheet.
    """
    files = spark.read.format("binaryFile").load(paths).select(
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("name"), "content"
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows = decode_workbook(name, content, sheets)
                while piece := list(islice(rows, PIECE_ROWS)):
                    yield pd.DataFrame(piece, columns=["workbook", "sheet", "row_no", "cells"])

    return files.mapInPandas(decode, SHEET_ROW_SCHEMA)


def name_cells(rows: DataFrame, names: list[str], keep_sheet: bool = True) -> DataFrame:
    """Name cells by position; a narrower row leaves the trailing names NULL.

    A row wider than ``names`` means the sheet does not have the expected
    layout, and the job fails rather than guess which cells are which.
    """
    keys = ["workbook", "sheet", "row_no"] if keep_sheet else ["workbook", "row_no"]
    width = F.size(F.col("cells"))
    checked = F.when(
        width > F.lit(len(names)),
        F.raise_error(F.format_string("sheet row wider than %d cells: %s row %d", F.lit(len(names)), F.col("workbook"), F.col("row_no"))),
    )
    cells = [F.try_element_at(F.col("cells"), F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    return rows.filter(checked.isNull()).select(*keys, *cells)
