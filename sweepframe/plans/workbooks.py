"""Jobs over raw workbook cells: lab-sheet layouts, time cells, labels, text dumps, copies.

The cell addresses below are the lab sheets' fixed layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import BATTERY_LABELS, map_label
from ..functions.numbers import day_fraction_to_minutes
from ..sources import layouts
from ..sources.layouts import number_value, sheet_cells, strip_xlsx

BATTERY_SHEET = "Tabelle1"
BATTERY_PREFIX = "battery_"

# Faraday experiment block: electrode masses before (C4, C5) and after (C11, C12), current C6, minutes C7.
FARADAY_CELLS = {
    "electrode1_before": (4, 3), "electrode2_before": (5, 3), "current": (6, 3),
    "minutes": (7, 3), "electrode1_after": (11, 3), "electrode2_after": (12, 3),
}

# Battery state-of-charge block: rows 3..6, columns E, F, G, H, J, L, M, N.
SOC_ROWS = (3, 6)
SOC_COLUMNS = {5: "label", 6: "v_max", 7: "ocv", 8: "mean_v", 10: "weight", 12: "soc", 13: "cap_max", 14: "cap_now"}

# U-I curve block: rows 3..14, load in Q; voltage/current pairs Li-Ion R,S; NiMH T,U; Lead-acid V,W.
UI_ROWS = (3, 14)
UI_LOAD_COL = 17
UI_GROUPS = [("Li-Ion", 18, 19), ("NiMH", 20, 21), ("Lead-acid", 22, 23)]

# Cycle test block: rows 19..29; discharge time/voltage in Q, R; charge time/voltage in U, V; 230 mA throughout.
CYCLE_ROWS = (19, 29)
CYCLE_GROUPS = [("discharge", 17, 18), ("charge", 21, 22)]
CYCLE_CURRENT_MA = 230.0

# Production round sheet: batches from cycle D29, waiting J29, processing D42, eight batches.
ROUND_SHEET = "Round 1"
ROUND_ANCHORS = {"cycle": (29, 4), "waiting": (29, 10), "processing": (42, 4)}
ROUND_BATCHES = 8
ROUND_TIME_COLUMNS = [4, 10, 16]
ROUND_TIME_FIRST_ROW = 29

# Capacitor discharge exports: header text in row 1 and the column each becomes.
DISCHARGE_PREFIX = "discharge_"
DISCHARGE_HEADERS = {"t / s": "time_s", "I_A1 / A": "current_a", "U_B1 / V": "voltage_v"}

# PV tracer export: raw sweep on IV-Raw, voltage in D and current in E from row 5.
PV_RAW_SHEET = "IV-Raw"
PV_RAW_FIRST_ROW = 5
PV_RAW_COLUMNS = {4: "voltage_v", 5: "current_a"}


def battery_cells(cells: DataFrame) -> DataFrame:
    return sheet_cells(cells, BATTERY_SHEET, BATTERY_PREFIX)


def extract_named_cells(cells: DataFrame) -> DataFrame:
    """The Faraday block of every battery workbook, as stored text."""
    out = layouts.extract_named_cells(battery_cells(cells), FARADAY_CELLS)
    return out.select("file", *FARADAY_CELLS)


def extract_range(cells: DataFrame) -> DataFrame:
    """The state-of-charge block of every battery workbook: four records per file, as stored text."""
    out = layouts.extract_range(battery_cells(cells), *SOC_ROWS, SOC_COLUMNS)
    return out.select("file", "row_no", *SOC_COLUMNS.values())


def extract_offset_blocks(cells: DataFrame) -> DataFrame:
    """Batch records of every production round sheet, matched by offset from each field's anchor."""
    rounds = sheet_cells(cells, ROUND_SHEET)
    out = layouts.extract_offset_blocks(rounds, ROUND_ANCHORS, ROUND_BATCHES,
                                        {"kind": F.col("kind"), "num": F.col("num")})
    return out.select("file", (F.col("offset") + 1).cast("bigint").alias("batch"),
                      *[f"{f}_{s}" for f in ROUND_ANCHORS for s in ("kind", "num")])


def extract_header_table(cells: DataFrame, prefix: str | None = DISCHARGE_PREFIX) -> DataFrame:
    """Capacitor discharge exports with columns picked and renamed by header text."""
    files = sheet_cells(cells, None, prefix)
    out = layouts.extract_header_table(files, DISCHARGE_HEADERS)
    run = F.regexp_extract(F.col("file"), r"_run([0-9]+)", 1).try_cast("bigint")
    return out.select("file", run.alias("run"), "row_no", *DISCHARGE_HEADERS.values())


def normalize_durations(cells: DataFrame) -> DataFrame:
    """Production round time cells as minutes; durations and day fractions both count."""
    t = sheet_cells(cells, ROUND_SHEET).where(
        F.col("col_no").isin(ROUND_TIME_COLUMNS) & (F.col("row_no") >= ROUND_TIME_FIRST_ROW))
    return t.select("file", "row_no", "col_no", "kind", day_fraction_to_minutes("kind", "num").alias("minutes"))


def map_labels(cells: DataFrame) -> DataFrame:
    """Battery labels typed in E3..E6 mapped to canonical chemistry names; unknown labels are rejected."""
    lab = battery_cells(cells).where((F.col("col_no") == 5) & F.col("row_no").between(3, 6))
    battery = map_label("text", BATTERY_LABELS)
    return lab.select("file", "row_no", F.col("text").alias("label"), battery.alias("battery"),
                      battery.isNull().alias("rejected"))


def ui_groups(cells: DataFrame) -> DataFrame:
    """The U-I block as one row per file, row and chemistry (36 per file), values by number kind."""
    cols = {UI_LOAD_COL: "load"}
    for name, v, i in UI_GROUPS:
        cols[v] = f"v_{name}"
        cols[i] = f"i_{name}"
    wide = layouts.extract_range(battery_cells(cells), *UI_ROWS, cols, value=number_value())
    rows = F.array(*[F.struct(F.lit(name).alias("battery"), F.col("load").alias("load_resistance_ohm"),
                              F.col(f"v_{name}").alias("voltage_v"), F.col(f"i_{name}").alias("current_ma"))
                     for name, _, _ in UI_GROUPS])
    return wide.select("file", "row_no", F.inline(rows))


def unpivot_ui_groups(cells: DataFrame) -> DataFrame:
    """Side-by-side chemistry columns of the U-I sheet as labelled rows."""
    return ui_groups(cells)


def keep_numeric_rows(cells: DataFrame) -> DataFrame:
    """Raw PV sweep rows whose voltage and current cells are both numbers, rounded half to even."""
    raw = sheet_cells(cells, PV_RAW_SHEET)
    rows = layouts.keep_numeric_rows(raw, PV_RAW_FIRST_ROW, PV_RAW_COLUMNS)
    return rows.select(strip_xlsx("file").alias("dataset"), "row_no",
                       F.bround("voltage_v", 5).alias("voltage_v"), F.bround("current_a", 6).alias("current_a"))


def render_sheet_text(cells: DataFrame) -> DataFrame:
    """Every worksheet as a plain text dump of coordinates and values."""
    return layouts.render_sheet_text(cells)


def content_fingerprints(cells: DataFrame) -> DataFrame:
    """A fingerprint (``n``, ``h1``, ``h2``) of each file: the number of its distinct cells and two
    independent 64-bit hashes of them, combined with XOR, which does not depend on their order.
    """
    distinct_cells = cells.select(*layouts.CELL_COLUMNS).dropDuplicates(
        ["file", "sheet", "row_no", "col_no", "kind", "num", "text"])
    content = [F.col("sheet"), F.col("row_no"), F.col("col_no"), F.col("kind"), F.col("num"),
               F.col("num").isNull(), F.col("text")]
    return distinct_cells.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(F.lit("a"), *content)).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("b"), *content)).alias("h2"))


def find_duplicate_workbooks(cells: DataFrame) -> DataFrame:
    """Workbooks whose cell sets are identical under different file names, grouped by fingerprint.

    No pair of files is ever compared.
    """
    sig = content_fingerprints(cells)
    groups = sig.groupBy("n", "h1", "h2").agg(
        F.min("file").alias("group_file"), F.count(F.lit(1)).cast("bigint").alias("group_size"))
    dup = groups.where(F.col("group_size") > 1)
    return sig.join(dup, ["n", "h1", "h2"]).select("file", "group_file", "group_size")
