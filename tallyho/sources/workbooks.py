"""Values-only reader for Excel workbooks (``.xlsx``), run on the executors.

No Excel library is needed: an ``.xlsx`` file is a zip archive of XML
parts, and this reader takes from it only what a data job needs - sheet
names, shared strings and cell values - ignoring styles, formulas and
charts.  Files arrive through Spark's ``binaryFile`` source and are decoded
in ``mapInPandas``, so the work spreads over files: thousands of
workbooks decode in parallel, while a single workbook (never splittable)
is one task's work.

Output is the sheet-grid form ``(path, sheet, row_no, cells)`` used by the
export-tidying jobs: ``row_no`` is the sheet's own 1-based row number and
``cells`` holds the cell texts from column A, empty cells NULL.  Rows the
file leaves out (blank rows) are emitted with an empty ``cells`` array so
that "stop at the first blank row" rules see them.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

GRID_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

#: What decoding raises for bytes that are no whole workbook.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, ET.ParseError, LookupError, ValueError)

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(letters: str) -> int:
    """0-based column index of a column name: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of a string item: its plain text or its rich-text runs, in order
    (phonetic hints left out)."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            t = child.find(_q("t"))
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    root = ET.fromstring(zf.read(name))
    return [_text_of(si) for si in root.findall(_q("si"))]


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for s in wb.iter(_q("sheet")):
        target = targets.get(s.get(f"{{{DOC_REL_NS}}}id"), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _cell_value(c, strings: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        return _text_of(node) if node is not None else None
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind == "n" and not v.text.isdigit() and (number := float(v.text)).is_integer():
        return str(int(number))
    return v.text


def sheet_rows(data: bytes, sheets: set[str] | None = None) -> Iterator[tuple[str, int, list]]:
    """``(sheet, row_no, cells)`` of every row of a workbook's bytes."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        strings = _shared_strings(zf)
        for name, part in _sheet_parts(zf):
            if sheets is not None and name not in sheets:
                continue
            last = 0
            for _, row in ET.iterparse(io.BytesIO(zf.read(part))):
                if row.tag != _q("row"):
                    continue
                row_no = int(row.get("r")) if row.get("r") else last + 1
                for gap in range(last + 1, row_no):
                    yield name, gap, []
                cells: list = []
                for c in row.findall(_q("c")):
                    m = _CELL_REF.match(c.get("r", ""))
                    col = column_index(m.group(1)) if m else len(cells)
                    while len(cells) < col:
                        cells.append(None)
                    value = _cell_value(c, strings)
                    cells.append(value if value != "" else None)
                while cells and cells[-1] is None:
                    cells.pop()
                yield name, row_no, cells
                last = row_no
                row.clear()


def value_rows(data: bytes) -> list[tuple[str, int, list, int]]:
    """``(sheet, row_no, cells, sheet_rows)`` of a workbook's bytes, each sheet
    cut after its last row with a value."""
    sheets: dict[str, list] = {}
    for name, row_no, cells in sheet_rows(data):
        sheets.setdefault(name, []).append((row_no, cells))
    out = []
    for name, rows in sheets.items():
        while rows and not rows[-1][1]:
            rows.pop()
        out += [(name, row_no, cells, len(rows)) for row_no, cells in rows]
    return out


def read_sheets(spark: SparkSession, folder: str, glob: str = "*.xlsx", sheets=None,
                skip_unreadable: bool = False) -> DataFrame:
    """Every row of every (or the named) sheet of the workbooks under ``folder``.

    A file that is not a readable workbook fails the job with its path in
    the message, unless ``skip_unreadable`` is set, in which case it gives
    no rows.
    """
    wanted = set(sheets) if sheets is not None else None
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    file_rows = [(path, s, r, c) for s, r, c in sheet_rows(bytes(content), wanted)]
                except UNREADABLE as e:
                    if not skip_unreadable:
                        raise ValueError(f"unreadable workbook {path}: {e}") from e
                    continue
                rows.extend(file_rows)
            yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells"])

    return files.mapInPandas(decode, GRID_SCHEMA)
