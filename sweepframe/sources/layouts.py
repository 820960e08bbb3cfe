"""Layout operators over the long cell table.

A workbook is stored as one row per non-empty cell:
``(file, sheet, row_no, col_no, kind, num, text)``. Each operator turns one
sheet layout into records for every workbook at once, as a grouped aggregate
keyed by file, so the work spreads over files and no per-file loop runs on the
driver. Closed ranges keep blank rows: a small spine of (file, row) keys is
unioned in before the aggregate, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["file", "sheet", "row_no", "col_no", "kind", "num", "text"]


def column_letters(col: Column | str) -> Column:
    """Spreadsheet column letters for a 1-based column number (1 = A, 27 = AA, up to XFD)."""
    c = F.col(col) if isinstance(col, str) else col
    abc = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    def letter(i: Column) -> Column:
        return F.substring(abc, (i + 1).cast("int"), 1)

    one = letter(c - 1)
    two = F.concat(letter(F.floor((c - 27) / 26)), letter(F.pmod(c - 27, F.lit(26))))
    x = c - 703
    three = F.concat(letter(F.floor(x / 676)), letter(F.pmod(F.floor(x / 26), F.lit(26))),
                     letter(F.pmod(x, F.lit(26))))
    return F.when(c <= 26, one).when(c <= 702, two).otherwise(three)


def number_value(kind: str = "kind", num: str = "num") -> Column:
    """The cell's number when its kind is number, else NULL."""
    return F.when(F.col(kind) == "number", F.col(num))


def sheet_cells(cells: DataFrame, sheet: str | None = None, file_prefix: str | None = None) -> DataFrame:
    """Cells of one sheet name (any when None) in files whose name starts with ``file_prefix``."""
    out = cells
    if sheet is not None:
        out = out.where(F.col("sheet") == sheet)
    if file_prefix is not None:
        out = out.where(F.col("file").startswith(file_prefix))
    return out


def _row_spine(cells: DataFrame, first: int, last: int, key: Sequence[str]) -> DataFrame:
    """One row per file (or key) and row number first..last, with no cell attached."""
    files = cells.select(*key).distinct()
    return files.select(*key, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("row_no"))


def extract_named_cells(cells: DataFrame, fields: dict[str, tuple[int, int]], value: Column | None = None,
                        key: Sequence[str] = ("file",)) -> DataFrame:
    """One record per file from scattered addresses ``{name: (row, col)}``; a missing cell is NULL."""
    v = value if value is not None else F.col("text")
    key = list(key)
    wanted = F.lit(False)
    for r, c in fields.values():
        wanted = wanted | ((F.col("row_no") == r) & (F.col("col_no") == c))
    files = cells.select(*key).distinct()
    picked = cells.where(wanted).select(*key, "row_no", "col_no", v.alias("_v"))
    aggs = [F.max(F.when((F.col("row_no") == r) & (F.col("col_no") == c), F.col("_v"))).alias(name)
            for name, (r, c) in fields.items()]
    spine = files.select(*key, F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("int").alias("col_no"),
                         F.lit(None).cast(picked.schema["_v"].dataType).alias("_v"))
    return picked.unionByName(spine).groupBy(*key).agg(*aggs)


def extract_range(cells: DataFrame, first_row: int, last_row: int, columns: dict[int, str],
                  value: Column | None = None, key: Sequence[str] = ("file",)) -> DataFrame:
    """Records from a closed row range and a column-to-name map; blank rows give all-NULL records."""
    v = value if value is not None else F.col("text")
    key = list(key)
    inside = F.col("row_no").between(first_row, last_row) & F.col("col_no").isin(list(columns))
    picked = cells.where(inside).select(*key, "row_no", "col_no", v.alias("_v"))
    spine = _row_spine(cells, first_row, last_row, key).select(
        *key, "row_no", F.lit(None).cast("int").alias("col_no"),
        F.lit(None).cast(picked.schema["_v"].dataType).alias("_v"))
    aggs = [F.max(F.when(F.col("col_no") == c, F.col("_v"))).alias(name) for c, name in columns.items()]
    return picked.unionByName(spine).groupBy(*key, "row_no").agg(*aggs)


def extract_offset_blocks(cells: DataFrame, anchors: dict[str, tuple[int, int]], length: int,
                          values: dict[str, Column], key: Sequence[str] = ("file",)) -> DataFrame:
    """Records whose fields each start at their own anchor ``{field: (row, col)}`` and run down.

    Values at the same offset form one record; every file yields ``length``
    records, offset 0..length-1. ``values`` names the cell columns to keep per
    field (``{suffix: expression}``), giving ``<field>_<suffix>`` columns.
    """
    key = list(key)
    hits = F.array(*[
        F.when((F.col("col_no") == c) & F.col("row_no").between(r, r + length - 1),
               F.struct(F.lit(name).alias("field"), (F.col("row_no") - r).alias("offset")))
        for name, (r, c) in anchors.items()])
    tagged = (cells.select(*key, *[e.alias(f"_{s}") for s, e in values.items()], F.explode(hits).alias("_h"))
              .where(F.col("_h").isNotNull())
              .select(*key, F.col("_h.field").alias("field"), F.col("_h.offset").alias("offset"),
                      *[f"_{s}" for s in values]))
    files = cells.select(*key).distinct()
    spine = files.select(*key, F.lit(None).cast("string").alias("field"),
                         F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("offset"),
                         *[F.lit(None).cast(tagged.schema[f"_{s}"].dataType).alias(f"_{s}") for s in values])
    aggs = [F.max(F.when(F.col("field") == name, F.col(f"_{s}"))).alias(f"{name}_{s}")
            for name in anchors for s in values]
    return tagged.unionByName(spine).groupBy(*key, "offset").agg(*aggs)


def extract_header_table(cells: DataFrame, rename: dict[str, str], header_row: int = 1,
                         value: Column | None = None) -> DataFrame:
    """Select and rename columns by their header text; one record per file and body row.

    Header cells are joined to body cells on (file, sheet, col_no); a body row
    counts when it has a cell in a selected column.
    """
    v = value if value is not None else number_value()
    headers = (cells.where((F.col("row_no") == header_row) & F.col("text").isin(list(rename)))
               .select("file", "sheet", "col_no", F.col("text").alias("_header")))
    body = cells.where(F.col("row_no") > header_row).select("file", "sheet", "row_no", "col_no", v.alias("_v"))
    joined = body.join(headers, ["file", "sheet", "col_no"])
    aggs = [F.max(F.when(F.col("_header") == h, F.col("_v"))).alias(name) for h, name in rename.items()]
    return joined.groupBy("file", "sheet", "row_no").agg(*aggs)


def extract_key_values(cells: DataFrame, key_col: int, value_col: int, keys: Sequence[str],
                       key: Sequence[str] = ("file",)) -> DataFrame:
    """Label/value pairs on one row become one wide record per file.

    Only listed labels (exact text) whose value cell is a number count; the
    highest row wins; an absent label gives NULL. Every file of ``cells`` has a
    record, also one without any pair.
    """
    key = list(key)
    label = F.when((F.col("col_no") == key_col) & F.col("text").isin(list(keys)), F.col("text"))
    value = F.when((F.col("col_no") == value_col) & (F.col("kind") == "number"), F.col("num"))
    rows = cells.groupBy(*key, "sheet", "row_no").agg(F.max(label).alias("_label"), F.max(value).alias("_value"))
    aggs = [F.max_by("_value", F.when((F.col("_label") == k) & F.col("_value").isNotNull(), F.col("row_no"))).alias(k) for k in keys]
    return rows.groupBy(*key).agg(*aggs)


def keep_numeric_rows(cells: DataFrame, first_row: int, columns: dict[int, str],
                      key: Sequence[str] = ("file",)) -> DataFrame:
    """Rows from ``first_row`` down whose chosen cells are all numbers by type; duplicates stay."""
    key = list(key)
    picked = cells.where((F.col("row_no") >= first_row) & F.col("col_no").isin(list(columns))
                         & (F.col("kind") == "number"))
    aggs = [F.max(F.when(F.col("col_no") == c, F.col("num"))).alias(name) for c, name in columns.items()]
    counts = [F.count_if(F.col("col_no") == c).alias(f"_n{c}") for c in columns]
    rows = picked.groupBy(*key, "row_no").agg(*aggs, *counts)
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(f"_n{c}") > 0)
    return rows.where(cond).drop(*[f"_n{c}" for c in columns])


def render_sheet_text(cells: DataFrame) -> DataFrame:
    """One plain-text dump per (file, sheet): ``A3=value`` cells joined by `` | `` per row, rows by newlines.

    Two ordered aggregates: cells into row lines, then lines into the sheet
    text. A sheet is bounded by the spreadsheet size limits, so one text per
    sheet stays bounded.
    """
    coord = F.concat(column_letters("col_no"), F.col("row_no").cast("string"), F.lit("="), F.col("text"))
    lines = cells.groupBy("file", "sheet", "row_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col("col_no"), coord.alias("cell")))).alias("_cells"))
    lines = lines.select("file", "sheet", "row_no",
                         F.array_join(F.transform("_cells", lambda x: x["cell"]), " | ").alias("line"))
    sheets = lines.groupBy("file", "sheet").agg(
        F.array_sort(F.collect_list(F.struct(F.col("row_no"), F.col("line")))).alias("_lines"))
    return sheets.select("file", "sheet", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"))


def strip_xlsx(file: Column | str) -> Column:
    """File name without a final '.xlsx'."""
    f = F.col(file) if isinstance(file, str) else file
    return F.regexp_replace(f, r"\.xlsx$", "")
