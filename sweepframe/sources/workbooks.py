"""Scanning a folder of .xlsx workbooks into the long cell table.

``binaryFile`` lists and reads the files in parallel; ``mapInArrow`` decodes
each workbook on an executor with ``zipfile`` and a streaming XML parser and
emits one row per non-empty cell, so the driver never holds file contents.
Formula cells give their cached value. Parallelism is per file; one workbook
must fit in a task, which the spreadsheet size limits bound.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("col_no", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("num", T.DoubleType()),
    T.StructField("text", T.StringType()),
])
_ARROW_SCHEMA = pa.schema([
    ("file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()), ("col_no", pa.int32()),
    ("kind", pa.string()), ("num", pa.float64()), ("text", pa.string()),
])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show a time of day or a duration, and those that show a date.
_TIME_FORMATS = {18, 19, 20, 21, 45, 46, 47}
_DATE_FORMATS = {14, 15, 16, 17, 22}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_number(letters: str) -> int:
    """1-based column number of spreadsheet column letters (A = 1, AA = 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _format_kind(code: str) -> str | None:
    """'date' for date formats, 'duration' for time formats, None for plain numbers."""
    c = code.lower()
    c = re.sub(r'"[^"]*"', "", c)
    c = re.sub(r"\\.", "", c)
    c = re.sub(r"\[(?![hms]+\])[^\]]*\]", "", c)
    if re.search(r"[dy]", c):
        return "date"
    if re.search(r"[hs]", c):
        return "duration"
    return None


def _style_kinds(zf: zipfile.ZipFile) -> list[str | None]:
    """Kind implied by each cell style index: duration, date or plain."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {}
    fmts = root.find(f"{_NS}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{_NS}numFmt"):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    kinds: list[str | None] = []
    xfs = root.find(f"{_NS}cellXfs")
    if xfs is not None:
        for xf in xfs.findall(f"{_NS}xf"):
            fid = int(xf.get("numFmtId", "0"))
            if fid in custom:
                kinds.append(_format_kind(custom[fid]))
            elif fid in _TIME_FORMATS:
                kinds.append("duration")
            elif fid in _DATE_FORMATS:
                kinds.append("date")
            else:
                kinds.append(None)
    return kinds


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for si in ET.fromstring(data).findall(f"{_NS}si"):
        out.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
    return out


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL_NS}Relationship")}
    out = []
    for s in wb.iter(f"{_NS}sheet"):
        target = targets.get(s.get(f"{_REL_NS}id"), "")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        out.append((s.get("name"), path))
    return out


def duration_text(days: float) -> str:
    """A day fraction shown as hours:minutes:seconds, whole seconds cut off, not rounded.

    The seconds are first rounded to microseconds so that a stored 0:30:00 that
    reads back as 1799.9999999 s still shows 0:30:00.
    """
    total = math.floor(round(days * 86400, 6))
    h, rem = divmod(total, 3600)
    m, s = divmod(rem, 60)
    return f"{h}:{m:02d}:{s:02d}"


def number_text(x: float) -> str:
    return repr(float(x))


def workbook_cells(name: str, content: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple]:
    """Every non-empty cell of one workbook as (file, sheet, row, col, kind, num, text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        styles = _style_kinds(zf)
        for sheet, path in _sheet_paths(zf):
            if sheets is not None and sheet not in sheets:
                continue
            with zf.open(path) as fh:
                row = col = 0
                for event, el in ET.iterparse(fh, events=("start", "end")):
                    if event == "start" and el.tag == f"{_NS}row":
                        row, col = int(el.get("r", row + 1)), 0
                    if event == "start" or el.tag != f"{_NS}c":
                        continue
                    # A cell without an address follows the one before it.
                    row, col = _address(el, row, col + 1)
                    cell = _decode_cell(el, row, col, strings, styles)
                    el.clear()
                    if cell is None:
                        continue
                    row, col, kind, num, text = cell
                    yield (name, sheet, row, col, kind, num, text)


def _address(el, row: int, col: int) -> tuple[int, int]:
    """A cell's own row and column, or the given ones if it names none."""
    m = _REF.fullmatch(el.get("r", ""))
    return (int(m.group(2)), column_number(m.group(1))) if m else (row, col)


def _decode_cell(el, row: int, col: int, strings: list[str], styles: list[str | None]):
    t = el.get("t", "n")
    v = el.find(f"{_NS}v")
    if t == "inlineStr":
        is_ = el.find(f"{_NS}is")
        text = "".join(x.text or "" for x in is_.iter(f"{_NS}t")) if is_ is not None else None
        return None if text is None else (row, col, "text", None, text)
    if v is None or v.text is None:
        return None
    raw = v.text
    if t == "s":
        return row, col, "text", None, strings[int(raw)]
    if t == "str":
        return row, col, "text", None, raw
    if t == "e":
        return row, col, "error", None, raw
    if t == "b":
        return row, col, "bool", float(raw), "TRUE" if raw == "1" else "FALSE"
    try:
        x = float(raw)
    except ValueError:
        x = math.nan
    if not math.isfinite(x):
        # A damaged file can hold a value that is no finite number; keep its text.
        return row, col, "text", None, raw
    style = int(el.get("s", "0"))
    kind = styles[style] if style < len(styles) else None
    if kind == "duration":
        return row, col, "duration", x, duration_text(x)
    if kind == "date":
        return row, col, "date", x, number_text(x)
    return row, col, "number", x, number_text(x)


def read_workbook_cells(spark: SparkSession, path: str, sheets: Sequence[str] | None = None) -> DataFrame:
    """One row per non-empty cell of every .xlsx workbook below ``path``.

    ``sheets`` limits decoding to the named sheets, the scan's equivalent of
    column pruning. ``file`` is the workbook's file name.
    """
    wanted = list(sheets) if sheets is not None else None
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def decode(batches):
        for batch in batches:
            rows = []
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rows.extend(workbook_cells(p.rsplit("/", 1)[-1], content, wanted))
                if len(rows) >= 50_000:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(_ARROW_SCHEMA.names, r)) for r in rows], schema=_ARROW_SCHEMA)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_ARROW_SCHEMA.names, r)) for r in rows], schema=_ARROW_SCHEMA)

    return files.mapInArrow(decode, CELL_SCHEMA)
