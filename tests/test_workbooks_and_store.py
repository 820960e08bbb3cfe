"""Workbook scanning on a made-up .xlsx, and the keyed table store's replace and upsert."""

import io
import os
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sweepframe.sources import store
from sweepframe.sources.store import compact, read_table_at, replace_table, upsert
from sweepframe.sources.workbooks import column_number, read_workbook_cells

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _made_up_workbook() -> bytes:
    """A two-sheet workbook made up for this test: shared and inline strings, a formula with a
    cached value, an error, a boolean, a duration-formatted and a date-formatted number."""
    sheet1 = (f'<worksheet xmlns="{_MAIN}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>1.5</v></c></row>'
              '<row r="3"><c r="C3" t="inlineStr"><is><t>inline</t></is></c>'
              '<c r="AA3"><f>B1*2</f><v>3</v></c><c r="AB3" t="e"><v>#DIV/0!</v></c></row>'
              '<row r="4"><c r="A4" t="b"><v>1</v></c><c r="B4" s="1"><v>0.5</v></c>'
              '<c r="C4" s="2"><v>45000</v></c><c r="D4"/></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet xmlns="{_MAIN}"><sheetData><row r="2"><c r="B2" t="s"><v>1</v></c></row></sheetData></worksheet>'
    styles = (f'<styleSheet xmlns="{_MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="[h]:mm"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("_rels/.rels", f'<Relationships xmlns="{_PKG}"><Relationship Id="rId1" '
                    f'Type="{_R}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_R}"><sheets>'
                    '<sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{_PKG}">'
                    f'<Relationship Id="rId1" Type="{_R}/worksheet" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId2" Type="{_R}/worksheet" Target="worksheets/sheet2.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}"><si><t>Voltage</t></si>'
                    '<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        zf.writestr("xl/styles.xml", styles)
        zf.writestr("xl/worksheets/sheet1.xml", sheet1)
        zf.writestr("xl/worksheets/sheet2.xml", sheet2)
    return buf.getvalue()


@pytest.fixture(scope="module")
def workbook_dir():
    d = tempfile.mkdtemp(prefix="sweepframe-xlsx-")
    os.makedirs(os.path.join(d, "nested"))
    with open(os.path.join(d, "nested", "made_up.xlsx"), "wb") as fh:
        fh.write(_made_up_workbook())
    with open(os.path.join(d, "ignored.txt"), "w") as fh:
        fh.write("not a workbook")
    return d


def test_column_numbers():
    assert [column_number(s) for s in ["A", "Z", "AA", "AB", "ZZ", "AAA"]] == [1, 26, 27, 28, 702, 703]


def test_read_workbook_cells(spark, workbook_dir):
    got = read_workbook_cells(spark, workbook_dir).toPandas()
    assert set(got["file"]) == {"made_up.xlsx"}
    cells = {(r.sheet, r.row_no, r.col_no): (r.kind, r.num, r.text) for r in got.itertuples()}
    assert cells[("Data", 1, 1)][0::2] == ("text", "Voltage")
    assert cells[("Data", 1, 2)][:2] == ("number", 1.5)
    assert cells[("Data", 3, 3)][0::2] == ("text", "inline")
    assert cells[("Data", 3, 27)][:2] == ("number", 3.0)
    assert cells[("Data", 3, 28)][0::2] == ("error", "#DIV/0!")
    assert cells[("Data", 4, 1)][0::2] == ("bool", "TRUE")
    assert cells[("Data", 4, 2)][:2] == ("duration", 0.5)
    assert cells[("Data", 4, 3)][:2] == ("date", 45000.0)
    assert cells[("Notes", 2, 2)][2] == "rich text"
    assert ("Data", 4, 4) not in cells
    assert len(got) == 9
    only = read_workbook_cells(spark, workbook_dir, sheets=["Notes"]).toPandas()
    assert list(only["sheet"]) == ["Notes"]


def test_merges_replace_by_key_repeat_and_survive_a_crash(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sweepframe-store-"), "t")

    def rows(*values):
        return spark.createDataFrame(list(values), "ds string, n int, v double")

    def stored():
        return sorted(map(tuple, read_table_at(spark, target, ["ds"]).select("ds", "n", "v").collect()))

    replace_table(rows(("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)), target)
    for _ in range(2):
        upsert(rows(("a", 1, 10.0), ("d", 1, 5.0)), target, label="stream-1")
        assert stored() == [("a", 1, 10.0), ("b", 1, 3.0), ("d", 1, 5.0)]

    fails = F.when(F.col("n") == 2, F.raise_error(F.lit("made-up crash"))).otherwise(F.col("v")).cast("double")
    with pytest.raises(Exception, match="made-up crash"):
        upsert(rows(("b", 1, 7.0), ("b", 2, 8.0)).withColumn("v", fails), target, label="stream-2")
    assert stored() == [("a", 1, 10.0), ("b", 1, 3.0), ("d", 1, 5.0)]
    upsert(rows(("b", 1, 7.0), ("b", 2, 8.0)), target, label="stream-2")
    after = [("a", 1, 10.0), ("b", 1, 7.0), ("b", 2, 8.0), ("d", 1, 5.0)]
    assert stored() == after

    compact(spark, target, ["ds"])
    upsert(rows(("b", 1, 7.0), ("b", 2, 8.0)), target, label="stream-2")
    assert stored() == after

    upsert(rows(("c", 1, 1.0)), target, label="other-1")
    assert stored() == sorted([*after, ("c", 1, 1.0)])
    replace_table(rows(("a", 1, 1.0)), target)
    upsert(rows(("b", 1, 2.0)), target, label="other-2")
    assert stored() == [("a", 1, 1.0), ("b", 1, 2.0)]


def test_many_merges_are_read_as_few_parts(spark, monkeypatch):
    monkeypatch.setattr(store, "FAN_IN", 3)
    target, want = os.path.join(tempfile.mkdtemp(prefix="sweepframe-store-"), "t"), {}
    for i in range(14):
        if i == 1:
            replace_table(spark.createDataFrame([("whole", 0)], "ds string, n int"), target)
            want = {"whole": {0}}
        upsert(spark.createDataFrame([(f"k{i % 4}", i), (f"k{i % 4}", -i), (f"own{i}", i)], "ds string, n int"), target, f"s-{i}", ["ds"])
        want |= {f"k{i % 4}": {i, -i}, f"own{i}": {i}}
        upsert(spark.createDataFrame([("again", i)], "ds string, n int"), target, f"s-{i}", ["ds"])
    found = {}
    for ds, n in read_table_at(spark, target, ["ds"]).collect():
        found.setdefault(ds, set()).add(n)
    assert found == want
    assert [(p.kind, p.level) for p in store.current_parts(spark, target)] == [("whole", 0), ("rolled", 2), ("rolled", 1), ("merge", 0)]
