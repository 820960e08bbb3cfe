"""Loading lab workbooks (as cell tables) into typed measurement tables.

Loaders read the long cell table, apply each sheet layout to every workbook
at once, and write one typed table per target, keyed by file. Each returns an
audit of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import BATTERY_LABELS, TOPOLOGIES, map_label
from ..functions.numbers import PLAIN_DECIMAL, decimal_comma_text, parse_decimal, parse_embedded_number
from ..sources import layouts
from ..sources.layouts import extract_key_values, sheet_cells, strip_xlsx
from ..sources.store import read_table_at, replace_table, upsert
from ..sources.table_sets import write_tables
from . import workbooks as wb
from .extraction import PV_FIELDS, TRUTH_COLUMNS, SUMMARY_SHEET

# Module-summary table columns, in order.
PV_SUMMARY_COLUMNS = ["dataset", "label", "condition", "irradiance_wm2", "module_temp_c", "area_cm2",
                      "inst_isc_a", "inst_voc_v", "inst_ff_pct", "inst_vmpp_v", "inst_impp_a",
                      "inst_pmpp_w", "inst_eta_pct"]
# Irradiance and temperature in export file names: '_23_99C_179_83Wm2' (temperature, then irradiance)
# and '_Curve_998__29_01C' (irradiance, then temperature).
NAME_STC = r"_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2"
NAME_CURVE = r"_Curve_([0-9]+)__([0-9]+)_([0-9]+)C"


def cell_value():
    """A cell as a number: numbers as stored, text read as a mixed-locale decimal."""
    return F.when(F.col("kind") == "number", F.col("num")).otherwise(parse_decimal("text"))


# PV exports

def pv_name_conditions():
    """(irradiance, temperature) parsed from the dataset name, NULL when no pattern matches."""
    d = F.col("dataset")
    stc = d.rlike(NAME_STC)
    curve = d.rlike(NAME_CURVE)
    irr = (F.when(stc, F.concat(F.regexp_extract(d, NAME_STC, 3), F.lit("."), F.regexp_extract(d, NAME_STC, 4)))
           .when(curve, F.regexp_extract(d, NAME_CURVE, 1)))
    temp = (F.when(stc, F.concat(F.regexp_extract(d, NAME_STC, 1), F.lit("."), F.regexp_extract(d, NAME_STC, 2)))
            .when(curve, F.concat(F.regexp_extract(d, NAME_CURVE, 2), F.lit("."), F.regexp_extract(d, NAME_CURVE, 3))))
    return irr.try_cast("double"), temp.try_cast("double")


def pv_summaries(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """One module-summary row per workbook with an IV-Summary sheet, metadata from the manifest or the name."""
    summary = sheet_cells(cells, SUMMARY_SHEET)
    kv = extract_key_values(summary, 8, 9, PV_FIELDS)
    kv = kv.select(strip_xlsx("file").alias("dataset"), *[F.bround(f, 4).alias(f) for f in PV_FIELDS])
    meta = manifest.select("dataset", "label", "condition", "irradiance_wm2", "module_temp_c",
                           F.lit(True).alias("_listed"))
    joined = kv.join(meta, "dataset", "left")
    irr, temp = pv_name_conditions()
    listed = F.col("_listed").isNotNull()
    out = joined.select(
        "dataset", "label", "condition",
        F.when(listed, F.col("irradiance_wm2")).otherwise(irr).alias("irradiance_wm2"),
        F.when(listed, F.col("module_temp_c")).otherwise(temp).alias("module_temp_c"),
        *[F.col(f).alias(TRUTH_COLUMNS[f]) for f in PV_FIELDS])
    return out.select(*PV_SUMMARY_COLUMNS)


def pv_raw_points(cells: DataFrame) -> DataFrame:
    """Raw sweep points of every export: IV-Raw rows with numeric voltage and current."""
    rows = wb.keep_numeric_rows(cells)
    return rows.select("dataset", F.col("row_no").cast("bigint").alias("sample_no"), "voltage_v", "current_a")


def load_pv_exports(cells: DataFrame, manifest: DataFrame, target: str) -> DataFrame:
    """Write the module-summary and raw-point tables below ``target``; returns the summary rows."""
    replace_table(pv_summaries(cells, manifest), f"{target}/pv_measurement")
    replace_table(pv_raw_points(cells), f"{target}/pv_points")
    return read_table_at(cells.sparkSession, f"{target}/pv_measurement", ["dataset"]).select(*PV_SUMMARY_COLUMNS)


def upsert_pv_measurements(batch: DataFrame, target: str) -> DataFrame:
    """Merge new module-summary rows into the stored table by dataset; returns the stored table."""
    upsert(batch.select(*PV_SUMMARY_COLUMNS), target, key=["dataset"])
    return read_table_at(batch.sparkSession, target, ["dataset"]).select(*PV_SUMMARY_COLUMNS)


# Battery workbooks

def _battery_read_cells(sheets: DataFrame) -> DataFrame:
    """The cells the battery loader reads, tagged with whether each is a label cell."""
    r, c = F.col("row_no"), F.col("col_no")
    faraday = F.lit(False)
    for rr, cc in wb.FARADAY_CELLS.values():
        faraday = faraday | ((r == rr) & (c == cc))
    soc = r.between(*wb.SOC_ROWS) & c.between(5, 14)
    ui = r.between(*wb.UI_ROWS) & c.between(17, 23)
    cycle = r.between(*wb.CYCLE_ROWS) & c.isin([col for _, t, v in wb.CYCLE_GROUPS for col in (t, v)])
    b = sheets.where(faraday | soc | ui | cycle)
    return b.withColumn("_label", (c == 5) & r.between(*wb.SOC_ROWS))


def battery_rejections(sheets: DataFrame) -> DataFrame:
    """Per battery lab sheet: whether it holds an unreadable value or an unknown label."""
    read = _battery_read_cells(sheets)
    bad_value = ~F.col("_label") & (F.col("kind") != "number") & ~decimal_comma_text("text").rlike(PLAIN_DECIMAL)
    bad_label = F.col("_label") & map_label("text", BATTERY_LABELS).isNull()
    files = sheets.select("file").distinct()
    flags = read.groupBy("file").agg(F.max(bad_value | bad_label).alias("rejected"))
    return files.join(flags, "file", "left").select("file", F.coalesce("rejected", F.lit(False)).alias("rejected"))


def battery_tables(sheets: DataFrame) -> dict[str, DataFrame]:
    """The four typed battery tables of every accepted lab sheet, keyed by file."""
    accepted = battery_rejections(sheets).where(~F.col("rejected")).select("file")
    b = sheets.join(accepted, "file", "left_semi")
    v = cell_value()
    far = layouts.extract_named_cells(b, wb.FARADAY_CELLS, value=v)
    faraday = far.select("file", F.col("electrode1_before").alias("electrode1_before_g"),
                         F.col("electrode2_before").alias("electrode2_before_g"),
                         F.col("electrode1_after").alias("electrode1_after_g"),
                         F.col("electrode2_after").alias("electrode2_after_g"),
                         F.col("current").alias("current_a"), F.col("minutes").alias("time_min"))
    soc_cols = {k: n for k, n in wb.SOC_COLUMNS.items() if n != "label"}
    soc = layouts.extract_range(b, *wb.SOC_ROWS, soc_cols, value=v)
    labels = layouts.extract_range(b, *wb.SOC_ROWS, {5: "label"})
    soc = soc.join(labels, ["file", "row_no"]).select(
        "file", map_label("label", BATTERY_LABELS).alias("battery"), F.col("v_max"),
        F.col("ocv").alias("ocv_measured_v"), F.col("mean_v").alias("mean_working_voltage_v"),
        F.col("weight").alias("weight_g"), "soc", F.col("cap_max").alias("capacity_max_mah"),
        F.col("cap_now").alias("capacity_current_mah"))
    ui_cols = {wb.UI_LOAD_COL: "load"}
    for name, vc, ic in wb.UI_GROUPS:
        ui_cols[vc], ui_cols[ic] = f"v_{name}", f"i_{name}"
    wide = layouts.extract_range(b, *wb.UI_ROWS, ui_cols, value=v)
    ui = wide.select("file", F.inline(F.array(*[
        F.struct(F.lit(name).alias("battery"), F.col("load").alias("load_resistance_ohm"),
                 F.col(f"v_{name}").alias("voltage_v"), F.col(f"i_{name}").alias("current_ma"))
        for name, _, _ in wb.UI_GROUPS])))
    cyc_cols = {}
    for phase, tc, vc in wb.CYCLE_GROUPS:
        cyc_cols[tc], cyc_cols[vc] = f"t_{phase}", f"v_{phase}"
    cwide = layouts.extract_range(b, *wb.CYCLE_ROWS, cyc_cols, value=v)
    cycle = cwide.select("file", F.inline(F.array(*[
        F.struct(F.lit(phase).alias("phase"), F.col(f"t_{phase}").alias("time_s"),
                 F.col(f"v_{phase}").alias("voltage_v"), F.lit(wb.CYCLE_CURRENT_MA).alias("current_ma"))
        for phase, _, _ in wb.CYCLE_GROUPS])))
    return {"faraday_experiment": faraday, "battery_soc": soc, "ui_curve": ui, "cycle_test": cycle}


def load_battery_workbooks(cells: DataFrame, target: str) -> DataFrame:
    """Write the four battery tables below ``target`` and return the per-file audit.

    Audit rows: ``(file, table_name, rows)`` for each accepted file and table,
    and ``(file, 'rejected', 0)`` for each rejected file.
    """
    audits = []
    sheets = wb.battery_cells(cells)
    for name, written in write_tables(battery_tables(sheets), target).items():
        audits.append(written.groupBy("file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .select("file", F.lit(name).alias("table_name"), "rows"))
    rejected = battery_rejections(sheets).where(F.col("rejected")).select(
        "file", F.lit("rejected").alias("table_name"), F.lit(0).cast("bigint").alias("rows"))
    out = rejected
    for a in audits:
        out = out.unionByName(a)
    return out


# Hydrogen, fuel-cell and transient workbooks

HYDROGEN_SHEET = "Tabelle1"
REGULATOR_MARKER = "t / s"
REGULATOR_HEADER_ROW = 2
REGULATOR_FIELDS = ["time_s", "i_in_a", "u_in_v", "i_cap_a", "u_cap_v"]

# Hydrogen lab sheet ranges: (first row, last row, {column: name}, column that must be present or None).
HYDROGEN_RANGES = {
    "electrolyzer_iu": (17, 29, {1: "current_ma", 2: "voltage_v", 3: "resistance_ohm"}, None),
    "pem_cell_iu": (17, 27, {6: "current_ma", 7: "voltage_mv", 8: "resistance_ohm"}, "current_ma"),
    "pem_stack_run": (36, 46, {2: "time_s", 1: "current_a", 3: "power_w"}, None),
    "sofc_iu": (43, 52, {7: "voltage_mv", 8: "current_ma", 9: "resistance_ohm"}, None),
    "sofc_run": (57, 63, {1: "time_s", 2: "voltage_mv", 3: "current_ma", 4: "resistance_ohm"}, None),
}
# Electrolyzer runs: rows 3..12; current, time, voltage, volume per load (ohm) in their columns.
ELECTROLYZER_ROWS = (3, 12)
ELECTROLYZER_LOADS = {5.0: (1, 2, 4, 5), 3.0: (7, 8, 10, 11)}
# Burner and PEM block weighings as free text: before and after cells (row, col).
BURNER_CELLS = {"pem_block_weighing": ((34, 8), (35, 8)), "sofc_burner": ((59, 8), (60, 8))}


def regulator_blocks(cells: DataFrame) -> DataFrame:
    """Side-by-side regulator recordings found by their 't / s' header.

    Blocks are five columns wide and labelled left to right; further ones have no
    topology. Every row with a time is kept; ``after_gap`` marks those below the
    first empty time cell of their block.
    """
    markers = cells.where((F.col("row_no") == REGULATOR_HEADER_ROW) & (F.col("text") == REGULATOR_MARKER))
    w = Window.partitionBy("file", "sheet").orderBy("col_no")
    markers = markers.select("file", "sheet", F.col("col_no").alias("block_col"),
                             F.row_number().over(w).alias("block_no"))
    labels = F.get(F.array(*[F.lit(x) for x in TOPOLOGIES]), F.col("block_no") - 1)
    fields = markers.select("file", "sheet", "block_no", labels.alias("topology"),
                            F.posexplode(F.array(*[F.lit(f) for f in REGULATOR_FIELDS])).alias("k", "field"),
                            "block_col").withColumn("col_no", F.col("block_col") + F.col("k"))
    body = cells.where(F.col("row_no") > REGULATOR_HEADER_ROW).select(
        "file", "sheet", "col_no", "row_no", F.when(F.col("kind") == "number", F.col("num")).alias("v"))
    tagged = body.join(fields, ["file", "sheet", "col_no"])
    rows = tagged.groupBy("file", "sheet", "block_no", "topology", "row_no").agg(
        F.count_if(F.col("field") == "time_s").alias("_has_time"),
        *[F.max(F.when(F.col("field") == f, F.col("v"))).alias(f) for f in REGULATOR_FIELDS])
    timed = rows.where(F.col("_has_time") > 0)
    wb_ = Window.partitionBy("file", "sheet", "block_no").orderBy("row_no")
    timed = timed.withColumn("_rn", F.row_number().over(wb_))
    after_gap = F.col("row_no") - REGULATOR_HEADER_ROW != F.col("_rn")
    return timed.select("file", "sheet", "block_no", "row_no", "topology", *REGULATOR_FIELDS, after_gap.alias("after_gap"))


def hydrogen_cells(cells: DataFrame) -> DataFrame:
    """Lab sheets of hydrogen workbooks, known by the burner weighing typed beside the fuel-cell run."""
    sheet = sheet_cells(cells, HYDROGEN_SHEET)
    row, col = BURNER_CELLS["sofc_burner"][0]
    known = sheet.where((F.col("row_no") == row) & (F.col("col_no") == col) & (F.col("kind") == "text")).select("file").distinct()
    return sheet.join(known, "file", "left_semi")


def hydrogen_tables(cells: DataFrame) -> dict[str, DataFrame]:
    """The nine hydrogen, fuel-cell and transient tables, keyed by file."""
    h = hydrogen_cells(cells)
    num = F.when(F.col("kind") == "number", F.col("num"))
    out: dict[str, DataFrame] = {}
    el = []
    for load, (ic, tc, uc, vc) in ELECTROLYZER_LOADS.items():
        r = layouts.extract_range(h, *ELECTROLYZER_ROWS, {ic: "current_ma", tc: "time_s", uc: "voltage_v",
                                                          vc: "h2_volume_ml"}, value=num)
        el.append(r.where(F.col("time_s").isNotNull()).select(
            "file", F.lit(load).alias("load_ohm"), "time_s", "current_ma", "voltage_v", "h2_volume_ml"))
    out["electrolyzer_run"] = el[0].unionByName(el[1])
    for name, (first, last, cols, required) in HYDROGEN_RANGES.items():
        r = layouts.extract_range(h, first, last, cols, value=num)
        if required:
            r = r.where(F.col(required).isNotNull())
        if name == "pem_cell_iu":
            r = r.withColumn("setup", F.when(F.col("row_no") >= 21, F.lit(2)).otherwise(F.lit(1)).cast("bigint"))
        out[name] = r.drop("row_no")
    burner = []
    for label, ((rb, cb), (ra, ca)) in BURNER_CELLS.items():
        r = layouts.extract_named_cells(h, {"before": (rb, cb), "after": (ra, ca)})
        burner.append(r.select("file", F.lit(label).alias("label"), parse_embedded_number("before").alias("before_g"),
                               parse_embedded_number("after").alias("after_g")))
    out["burner_mass"] = burner[0].unionByName(burner[1])
    out["cap_discharge"] = wb.extract_header_table(cells).select(
        "file", "run", "time_s", "current_a", "voltage_v")
    out["regulator_run"] = regulator_blocks(cells)
    return out


def load_hydrogen_workbooks(cells: DataFrame, target: str) -> DataFrame:
    """Write the nine hydrogen tables below ``target``; returns ``(table_name, rows)`` per table."""
    audits = []
    for name, written in write_tables(hydrogen_tables(cells), target).items():
        audits.append(written.groupBy().agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


# Production rounds

# First cells, as (row, column), from which each field runs down; round 3 sheets have another layout than round 1.
BATCH_CELLS = {1: {"cycle_min": (29, 4), "waiting_min": (29, 10), "processing_min": (42, 4)},
               3: {"cycle_min": (26, 3), "waiting_min": (26, 11), "processing_min": (45, 3)}}
STATION_CELLS = {1: {"operation_min": (29, 16), "available_min": (42, 10), "idle_min": (42, 16)},
                 3: {"operation_min": (45, 19), "available_min": (45, 11), "idle_min": (26, 19)}}
STATIONS = ["Storage", "A1", "A2", "A3", "Refining", "Quality Check", "Rework"]
BATCHES = 8


def production_sheets(cells: DataFrame) -> dict[int, DataFrame]:
    """Cells of the round 1 and round 3 sheets; a plain 'Sheet1' counts if the stations' first time is a duration."""
    sheet = sheet_cells(cells, "Sheet1")
    row, col = STATION_CELLS[3]["available_min"]
    timed = sheet.where((F.col("row_no") == row) & (F.col("col_no") == col) & F.col("kind").isin("number", "duration"))
    return {1: sheet_cells(cells, "Round 1"), 3: sheet.join(timed.select("file").distinct(), "file", "left_semi")}


def production_tables(cells: DataFrame) -> dict[str, DataFrame]:
    """Batch and workstation records of every production workbook, with times in minutes."""
    minutes = F.when(F.col("kind").isin("number", "duration"), F.bround(F.col("num") * 1440, 3))
    tables: dict[str, DataFrame] = {}
    for name, layout, length in (("batch", BATCH_CELLS, BATCHES), ("workstation", STATION_CELLS, len(STATIONS))):
        for round_no, sheet in production_sheets(cells).items():
            blocks = layouts.extract_offset_blocks(sheet, layout[round_no], length, {"min": minutes})
            item = F.col("offset") + 1 if name == "batch" else F.get(F.array(*map(F.lit, STATIONS)), F.col("offset"))
            rows = blocks.select("file", F.lit(round_no).cast("bigint").alias("round"), item.alias(name),
                                 *[F.col(f"{field}_min").alias(field) for field in layout[round_no]])
            tables[name] = tables[name].unionByName(rows) if name in tables else rows
    return tables


def load_production_workbooks(cells: DataFrame, target: str) -> DataFrame:
    """Write the batch and workstation tables below ``target``; returns the records of both in one table."""
    written = []
    for name, rows in production_tables(cells).items():
        replace_table(rows, f"{target}/{name}")
        stored = read_table_at(cells.sparkSession, f"{target}/{name}", ["file", "round", name])
        written.append(stored.withColumnRenamed(name, "item").withColumns(
            {"item": F.col("item").cast("string"), "table_name": F.lit(name)}))
    fields = [*BATCH_CELLS[1], *STATION_CELLS[1]]
    return written[0].unionByName(written[1], allowMissingColumns=True).select("file", "round", "table_name", "item", *fields)
