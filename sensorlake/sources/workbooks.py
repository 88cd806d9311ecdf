"""Spreadsheet workbooks (.xlsx) as one typed table, read in parallel by file.

Files are listed and loaded with the ``binaryFile`` source; each task opens
its workbooks with ``zipfile`` and reads plain cell values from the sheet
XML (shared strings, inline strings, numbers, dates, booleans).  Cells leave the
task as text and are cast to the caller's schema in Spark, so typing rules
are Spark's.  One workbook is read by one task; many workbooks spread over
all tasks.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import cache
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.find("m:sheets", _NS):
        target = targets[s.get(_REL)].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles whose number format shows a date or a time of day."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    codes = {f.get("numFmtId"): f.get("formatCode") for f in root.iter(f"{{{_NS['m']}}}numFmt")}

    def shows_date(number: str) -> bool:
        if number not in codes:
            return 14 <= int(number) <= 22  # the built-in date and time formats
        bare = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", codes[number])
        return re.search("[ymdh]", bare, re.IGNORECASE) is not None

    return {i for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if shows_date(xf.get("numFmtId", "0"))}


def _first_day(z: zipfile.ZipFile) -> dt.datetime:
    """The day that date cells count from."""
    settings = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)


def _sheet_rows(
    z: zipfile.ZipFile, member: str, strings: list[str], dates: set[int], first_day: dt.datetime
) -> list[dict[int, str | None]]:
    root = ET.fromstring(z.read(member))
    rows = []
    for row in root.iter(_ROW):
        cells = {}
        for c in row.findall(_CELL):
            col = _column_index(c.get("r").rstrip("0123456789"))
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(_TEXT))
            else:
                v = c.find(_VALUE)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = strings[int(value)]
                elif kind == "b" and value is not None:
                    value = "true" if value == "1" else "false"
                elif kind in (None, "n") and value is not None and int(c.get("s", 0)) in dates:
                    value = str(first_day + dt.timedelta(milliseconds=round(float(value) * 86_400_000)))
            cells[col] = value
        rows.append(cells)
    return rows


def parse_workbook(content: bytes, columns: Sequence[str], sheets: Sequence[str] | None) -> pd.DataFrame:
    """Rows of the chosen sheets (all when ``sheets`` is None); the first row of a sheet is its header."""
    out = [pd.DataFrame(columns=["sheet", *columns], dtype=object)]
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings, dates, first_day = _shared_strings(z), _date_styles(z), _first_day(z)
        for name, member in _sheet_paths(z):
            if sheets is not None and name not in sheets:
                continue
            rows = _sheet_rows(z, member, strings, dates, first_day)
            if not rows:
                continue
            header = {i: (v or "").strip().lower() for i, v in rows[0].items()}
            where = {h: i for i, h in header.items()}
            values = {c: [cells.get(where[c]) for cells in rows[1:]] if c in where else None for c in columns}
            out.append(pd.DataFrame({"sheet": name, **values}, index=range(len(rows) - 1), dtype=object))
    return pd.concat(out, ignore_index=True)


def read_workbooks(spark: SparkSession, path_glob: str, schema: T.StructType, sheets: Sequence[str] | None = None) -> DataFrame:
    """All (or the named) sheets of every workbook matching ``path_glob`` as one table of ``schema``."""
    ship_package(spark)
    columns = schema.fieldNames()
    text_schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("sheet", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    wanted = list(sheets) if sheets is not None else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = parse_workbook(bytes(content), columns, wanted)
                rows.insert(0, "path", path)
                yield rows

    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    text = files.mapInPandas(parse, text_schema)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return text.select("path", "sheet", *typed)
