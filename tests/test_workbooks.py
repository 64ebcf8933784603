"""Workbook payloads unzipped into cell rows."""

from __future__ import annotations

import io
import zipfile

from pitlake.sources import tables as tab
from tests.builders import FILE_SCHEMA, D, ts

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(sheets: list[str], shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, body in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_sheets_become_cell_rows_with_cached_values(spark):
    sheet1 = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
              '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><f>SUM(X1:X9)</f><v>42.5</v></c></row>')
    sheet2 = '<row r="1"><c r="B1" t="inlineStr"><is><t>Cement</t></is></c></row>'
    data = workbook([sheet1, sheet2], ["Commodity", "Iron and steel"])
    files = spark.createDataFrame(
        [(1, "gst", D("2024-03-01"), "g.xlsx", "u1", ts("2024-04-12"), D("2024-04-12"), data),
         (2, "gst", D("2024-04-01"), "h.xlsx", "u2", ts("2024-05-12"), D("2024-05-12"), b"PK\x03\x04 not a zip"),
         (3, "posoco", D("2024-04-01"), "p.xlsx", "u3", ts("2024-05-12"), D("2024-05-12"), data)],
        FILE_SCHEMA)
    got = sorted((r.uri, r.table_no, r.row_no, list(r.cells)) for r in tab.workbook_cells(files).collect())
    assert got == [("u1", 0, 0, ["Commodity"]), ("u1", 0, 1, ["Iron and steel", "", "42.5"]),
                   ("u1", 1, 0, ["", "Cement"])]
