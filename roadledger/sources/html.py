"""Reading the tables of HTML report exports (the '.xls' exports are HTML too).

Files are read as binary records and parsed inside tasks with the standard
library's HTML parser, one file per task slot, so thousands of report files
are parsed in parallel and no file passes through the driver. Output rows
are ``(archivo, table_idx, row_idx, cells)`` in file order; later steps pick
tables, promote headers and type the cells with DataFrame operations.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text

ROWS_SCHEMA = "archivo string, table_idx int, row_idx int, cells array<string>"
_CHARSET = re.compile(rb"""<meta[^>]+charset\s*=\s*["']?([A-Za-z0-9_-]+)""", re.IGNORECASE)


def detect_encoding(content: bytes, default: str = "latin-1") -> str:
    """The charset a meta tag declares, else ``default`` (the exports are Latin-1)."""
    m = _CHARSET.search(content)
    return m.group(1).decode("ascii").lower() if m else default


class _TableParser(HTMLParser):
    """Collects every table's rows as lists of cell texts, expanding colspan and rowspan.

    A cell or row ends at its end tag, at the next one of its table or at the
    end of the table. Tables are numbered by their start tags; a table inside a
    cell is a table of its own, and the cell goes on after it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._stack: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows: list[list[str]] = []
            self.tables.append(rows)
            self._stack.append({"rows": rows, "row": None, "pending": {}, "cell": None, "span": (1, 1)})
        elif self._stack and tag == "tr":
            self._end_row(self._stack[-1])
            self._stack[-1]["row"] = []
        elif self._stack and tag in ("td", "th"):
            t = self._stack[-1]
            self._end_cell(t)
            a = dict(attrs)
            t["cell"], t["span"] = [], (_int(a.get("colspan")), _int(a.get("rowspan")))

    def handle_endtag(self, tag):
        if not self._stack:
            return
        t = self._stack[-1]
        if tag in ("td", "th"):
            self._end_cell(t)
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            self._end_row(t)
        elif tag == "table":
            self._end_row(t)
            self._stack.pop()

    def handle_data(self, data):
        if self._stack and self._stack[-1]["cell"] is not None:
            self._stack[-1]["cell"].append(data)

    def close(self):
        super().close()
        while self._stack:
            self._end_row(self._stack.pop())

    def _end_cell(self, t):
        if t["cell"] is not None:
            self._add_cell(t, "".join(t["cell"]))
            t["cell"] = None

    def _end_row(self, t):
        self._end_cell(t)
        if t["row"] is not None:
            self._fill_pending(t, len(t["row"]))
            t["rows"].append(t["row"])
            t["row"] = None

    def _fill_pending(self, t, upto):
        row, pending = t["row"], t["pending"]
        while len(row) in pending:
            col = len(row)
            value, left = pending[col]
            row.append(value)
            if left > 1:
                pending[col] = (value, left - 1)
            else:
                del pending[col]
            if col + 1 > upto and col + 1 not in pending:
                break

    def _add_cell(self, t, value):
        if t["row"] is None:
            t["row"] = []
        self._fill_pending(t, len(t["row"]))
        colspan, rowspan = t["span"]
        for _ in range(colspan):
            col = len(t["row"])
            t["row"].append(value)
            if rowspan > 1:
                t["pending"][col] = (value, rowspan - 1)
            self._fill_pending(t, len(t["row"]))


def _int(v) -> int:
    try:
        return max(1, int(v))
    except (TypeError, ValueError):
        return 1


def parse_tables(content: bytes, encoding: str | None = None) -> list[list[list[str]]]:
    """All tables of one HTML document as lists of rows of cell texts (entities decoded, no trimming)."""
    enc = encoding or detect_encoding(content)
    parser = _TableParser()
    parser.feed(content.decode(enc, errors="replace"))
    parser.close()
    return parser.tables


def _rows_of_files(batches, encoding):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = os.path.basename(path)
            rows = [(name, t_idx, r_idx, cells) for t_idx, table in enumerate(parse_tables(bytes(content), encoding))
                    for r_idx, cells in enumerate(table)]
            yield pd.DataFrame(rows, columns=["archivo", "table_idx", "row_idx", "cells"])


def read_html_tables(spark: SparkSession, path: str, encoding: str | None = None,
                     glob: str = "*.htm*") -> DataFrame:
    """Rows of every ``<table>`` in the report files under ``path``.

    ``encoding`` forces a charset; by default a meta charset tag wins and
    Latin-1 is assumed otherwise. Parsing runs in tasks via ``mapInPandas``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(lambda it: _rows_of_files(it, encoding), ROWS_SCHEMA)


def _stripped_cells(col: str = "cells"):
    return F.transform(F.col(col), text.strip_ws)


def select_table_by_header(raw: DataFrame, label: str, header_row: int = 0) -> DataFrame:
    """Rows of the first table in each file whose header row has a cell equal
    to ``label`` (after trimming); files without such a table give no rows.

    Only header rows are grouped (one per table), and the choice is applied
    to the rows with a semi join on (archivo, table_idx).
    """
    headers = raw.filter((F.col("row_idx") == header_row)
                         & F.array_contains(_stripped_cells(), F.lit(label)))
    first = headers.groupBy("archivo").agg(F.min("table_idx").alias("table_idx"))
    return raw.join(first, ["archivo", "table_idx"], "left_semi")


def promote_header(raw: DataFrame, header_row: int, first_data_row: int, columns) -> DataFrame:
    """Name cells by the header row and keep the data rows from ``first_data_row`` on.

    Output: (archivo, table_idx, row_idx, *columns) as text; a column the
    header lacks is NULL, as is a cell beyond the end of a short row.
    """
    header = raw.filter(F.col("row_idx") == header_row).select("archivo", "table_idx",
                                                                _stripped_cells().alias("__h"))
    data = raw.filter(F.col("row_idx") >= first_data_row).join(header, ["archivo", "table_idx"])
    picks = []
    for c in columns:
        pos = F.array_position(F.col("__h"), F.lit(c))
        picks.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(c))
    return data.select("archivo", "table_idx", "row_idx", *picks)


def clean_header(name: str) -> str:
    """A header as exported reports spell it, made comparable: non-breaking
    spaces become spaces and the ends are trimmed."""
    return name.replace("\u00a0", " ").strip()


def normalize_headers(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns to cleaned headers, then through ``mapping``.

    A name repeated after cleaning gets ``.1``, ``.2``... in order, as
    spreadsheet readers do, so no column is lost. Only names change (one
    projection); the data is not touched.
    """
    mapping = mapping or {}
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = clean_header(c)
        n = seen.get(base, 0)
        seen[base] = n + 1
        name = base if n == 0 else f"{base}.{n}"
        names.append(mapping.get(name, name))
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, names)])
