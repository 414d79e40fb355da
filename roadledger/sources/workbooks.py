"""Reading worksheets of many landed Excel workbooks (.xlsx), every cell as text.

A workbook is a zip archive of XML parts. Files are read as binary records
and parsed inside tasks with the standard library (``zipfile`` and
``xml.etree``), so many workbooks are read in parallel and none passes
through the driver. Output rows are ``(archivo, table_idx, hoja, row_idx,
cells)``: ``table_idx`` is the sheet's position in the workbook and
``row_idx`` counts the sheet's rows from 0, so the header and typing steps
written for report tables (``sources.html.promote_header``) apply unchanged.

A workbook stores dates as day numbers; only the cell's number format tells
them from other numbers. Cells with a date format come back as ``yyyy-MM-dd
HH:mm:ss`` and times of day as ``HH:mm:ss``. Durations (formats such as
``[h]:mm``) stay numbers of days.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import posixpath
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ROWS_SCHEMA = "archivo string, table_idx int, hoja string, row_idx int, cells array<string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"^([A-Z]+)")
# Number formats for dates and times that every workbook has without listing them.
_BUILT_IN_DATES = frozenset([*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)])
# Quoted text, escaped or padded characters, colours, conditions and languages in a number format.
_FORMAT_TEXT = re.compile(r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.I)
_DURATION = re.compile(r"\[(?:h+|m+|s+)\]", re.I)
_EPOCH, _EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)


def _column_index(ref: str | None, fallback: int) -> int:
    m = _COL.match(ref or "")
    if not m:
        return fallback
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def is_date_format(code: str) -> bool:
    """Whether a number format shows a date or a time of day."""
    shown = _FORMAT_TEXT.sub("", code.split(";")[0])
    return not _DURATION.search(shown) and bool(re.search("[dmyhs]", shown, re.I)) and "general" not in shown.lower()


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The cell styles that show dates or times, as cells name them."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    listed = {f.get("numFmtId"): is_date_format(f.get("formatCode", "")) for f in styles.findall("m:numFmts/m:numFmt", _NS)}
    formats = [x.get("numFmtId", "0") for x in styles.findall("m:cellXfs/m:xf", _NS)]
    return {str(i) for i, f in enumerate(formats) if listed.get(f, int(f) in _BUILT_IN_DATES)}


def date_text(serial: str, epoch: dt.datetime = _EPOCH) -> str:
    """A day number as text; one that is no date stays as it is."""
    try:
        days = float(serial)
        if days < 0:
            return serial
        if epoch == _EPOCH and 1 <= days < 60:  # this calendar has a 29 February 1900, so earlier days lie one later
            days += 1
        moment = epoch + dt.timedelta(seconds=round(days * 86400))
    except (ValueError, OverflowError):
        return serial
    return moment.strftime("%H:%M:%S") if days < 1 else moment.isoformat(" ")


def _sheet_parts(zf: zipfile.ZipFile, book: ET.Element) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in book.findall("m:sheets/m:sheet", _NS):
        target = targets.get(s.get(f"{{{_NS['r']}}}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def parse_workbook(content: bytes, sheets=None) -> list[tuple[int, str, list[tuple[int, list[str | None]]]]]:
    """Sheets of one workbook as (position, name, [(row index, cell texts)]).

    Empty cells are NULL. The row index is the sheet's own row number less
    one, so rows the file leaves out (blank rows) keep later indices intact.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
    dates, book = _date_styles(zf), ET.fromstring(zf.read("xl/workbook.xml"))
    properties = book.find("m:workbookPr", _NS)
    since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    epoch = _EPOCH_1904 if since_1904 else _EPOCH
    out = []
    for pos, (name, part) in enumerate(_sheet_parts(zf, book)):
        if sheets is not None and name not in sheets:
            continue
        root = ET.fromstring(zf.read(part))
        rows = []
        for seq, row in enumerate(root.iter(f"{{{_NS['m']}}}row")):
            number = row.get("r")
            r_idx = int(number) - 1 if number and number.isdigit() else seq
            cells: list[str | None] = []
            for c in row.findall("m:c", _NS):
                col = _column_index(c.get("r"), len(cells))
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    value = _text_of(c)
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif kind in (None, "n") and c.get("s", "0") in dates:
                    value = date_text(v.text, epoch)
                else:
                    value = v.text
                cells.extend([None] * (col - len(cells) + 1))
                cells[col] = value
            rows.append((r_idx, cells))
        out.append((pos, name, rows))
    return out


def _rows_of_workbooks(batches, sheets):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = os.path.basename(path)
            for pos, sheet, rows in parse_workbook(bytes(content), sheets):
                for r_idx, cells in rows:
                    out.append((name, pos, sheet, r_idx, cells))
        yield pd.DataFrame(out, columns=["archivo", "table_idx", "hoja", "row_idx", "cells"])


def read_sheets(spark: SparkSession, path: str, sheet: str | None = None, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the named worksheet (or of every sheet) of each workbook under ``path``.

    Sheet names are matched exactly; a workbook without the sheet gives no
    rows. Parsing runs in tasks via ``mapInPandas``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    wanted = None if sheet is None else {sheet}
    return files.mapInPandas(lambda it: _rows_of_workbooks(it, wanted), ROWS_SCHEMA)
