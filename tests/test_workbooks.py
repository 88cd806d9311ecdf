"""Date cells of spreadsheet workbooks, and reading only the newest export."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from sensorlake.sources.io import read_latest_export, write_parquet
from sensorlake.sources.workbooks import parse_workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def made_up_workbook(date1904: bool) -> bytes:
    """One sheet: a date with a built-in format, one with a custom format, and a plain number."""
    cells = '<c r="A2" s="1"><v>45717.5</v></c><c r="B2" s="2"><v>45717</v></c><c r="C2" s="3"><v>45717.5</v></c>'
    head = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{n}</t></is></c>' for c, n in zip("ABC", ("seen", "day", "value")))
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><workbookPr date1904="{int(date1904)}"/>'
        '<sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/worksheets/a.xml": f'<worksheet {MAIN}><sheetData><row r="1">{head}</row><row r="2">{cells}</row></sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_date_cells_become_timestamps():
    rows = parse_workbook(made_up_workbook(False), ["seen", "day", "value"], None)
    assert rows.values.tolist() == [["s", "2025-03-01 12:00:00", "2025-03-01 00:00:00", "45717.5"]]
    rows = parse_workbook(made_up_workbook(True), ["seen"], None)
    assert rows.values.tolist() == [["s", "2029-03-02 12:00:00"]]


def test_only_the_newest_export_is_read(spark, tmp_path):
    for run, n in (("20250301_000000", 5), ("20250302_000000", 3)):
        write_parquet(spark.range(n), str(tmp_path / "parquet" / f"run_id={run}"))
    newest = read_latest_export(spark, str(tmp_path))
    assert all("run_id=20250302_000000" in f for f in newest.inputFiles())
    assert newest.columns == ["id", "run_id"]
    assert newest.agg(F.count("*"), F.max("run_id")).first()[:] == (3, "20250302_000000")
