"""A mixed folder of lab workbooks, sorted by content, loaded once each and analysed.

File names play no part: what a workbook is follows from its sheets and cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.layouts import sheet_cells, strip_xlsx
from ..sources.table_sets import finished_sets, read_tables, write_tables
from . import battery, hydrogen, loaders, production, pv, regulator
from . import workbooks as wb
from .extraction import SUMMARY_SHEET


def workbook_kinds(cells: DataFrame) -> DataFrame:
    """``file`` and ``kind`` of every workbook: the first kind whose mark it has, or ``unknown``."""
    row, col, sheet = F.col("row_no"), F.col("col_no"), F.col("sheet")
    lab_text = (sheet == wb.BATTERY_SHEET) & (F.col("kind") == "text")
    header = F.col("text") == loaders.REGULATOR_MARKER
    burner = loaders.BURNER_CELLS["sofc_burner"][0]
    first_time = loaders.STATION_CELLS[3]["available_min"]
    marks = {
        "pv_export": sheet == SUMMARY_SHEET,
        "production": (sheet == wb.ROUND_SHEET) | ((sheet == "Sheet1") & (row == first_time[0]) & (col == first_time[1]) & F.col("kind").isin("number", "duration")),
        "regulator": header & (row == loaders.REGULATOR_HEADER_ROW),
        "discharge": header & (row == 1),
        "hydrogen": lab_text & (row == burner[0]) & (col == burner[1]),
        "battery": lab_text & (col == 5) & row.between(*wb.SOC_ROWS),
    }
    found = cells.groupBy("file").agg(*[F.max(F.coalesce(mark, F.lit(False))).alias(name) for name, mark in marks.items()])
    return found.select("file", F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in marks], F.lit("unknown")).alias("kind"))


def sort_workbooks(cells: DataFrame) -> DataFrame:
    """One row per file: ``kind``, ``copy_of`` and ``status``.

    Of workbooks with equal cells, the one with the shortest name is the original
    (then the least name). ``status`` is copy, unknown, rejected (a battery
    sheet with unreadable values or labels) or loaded.
    """
    prints = wb.content_fingerprints(cells)
    originals = prints.groupBy("n", "h1", "h2").agg(F.min(F.struct(F.char_length("file"), "file")).alias("first"))
    copies = prints.join(originals, ["n", "h1", "h2"]).where(F.col("file") != F.col("first.file")).select("file", F.col("first.file").alias("copy_of"))
    rejected = loaders.battery_rejections(sheet_cells(cells, wb.BATTERY_SHEET))
    rejects = (F.col("kind") == "battery") & F.col("rejected")
    status = (F.when(F.col("copy_of").isNotNull(), "copy").when(F.col("kind") == "unknown", "unknown").when(rejects, "rejected").otherwise("loaded"))
    return workbook_kinds(cells).join(copies, "file", "left").join(rejected, "file", "left").select("file", "kind", "copy_of", status.alias("status"))


def intake_tables(cells: DataFrame, files: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """The typed tables of all loaded workbooks, keyed by file, and the cells of those set aside as ``quarantine``."""
    def of(kind: str) -> DataFrame:
        return cells.join(files.where((F.col("status") == "loaded") & (F.col("kind") == kind)).select("file"), "file", "left_semi")

    exports = of("pv_export")
    names = exports.select("file", strip_xlsx("file").alias("dataset")).distinct()
    hydrogen_sheets, recordings = loaders.hydrogen_tables(of("hydrogen")), of("regulator")
    return {
        "pv_measurement": loaders.pv_summaries(exports, manifest).join(names, "dataset"),
        "pv_points": loaders.pv_raw_points(exports).join(names, "dataset"),
        **loaders.production_tables(of("production")),
        "regulator_run": loaders.regulator_blocks(recordings),
        "cap_discharge": wb.extract_header_table(of("discharge"), prefix=None),
        **{name: rows for name, rows in hydrogen_sheets.items() if name not in ("cap_discharge", "regulator_run")},
        **loaders.battery_tables(sheet_cells(of("battery"), wb.BATTERY_SHEET)),
        "quarantine": cells.join(files.where(F.col("status").isin("rejected", "unknown")).select("file", "status"), "file"),
        "files": files,
    }


def load_mixed_workbooks(cells: DataFrame, manifest: DataFrame, target: str, made_from: str = "") -> DataFrame:
    """Sort and load all workbooks into one set of tables below ``target``; returns what became of each file."""
    files = write_tables({"files": sort_workbooks(cells)}, f"{target}/sorted")["files"]
    return write_tables(intake_tables(cells, files, manifest), f"{target}/tables", made_from)["files"]


def workbook_results(t: dict[str, DataFrame]) -> dict[str, dict[str, DataFrame]]:
    """The analyses of every kind of workbook over its loaded tables, with the file in place of a test, study or recording."""
    def table(name: str, key: str = "test_id", **added: F.Column) -> DataFrame:
        return t[name].withColumnRenamed("file", key).withColumns(added)

    no, bench = F.lit(1), {"run_no": F.lit(1)}
    missing = F.lit(None).cast("string")
    block = F.concat_ws("/", "file", "sheet", "block_no")
    recordings = t["regulator_run"].select(block.alias("recording_id"), missing.alias("test_id"), missing.alias("rig"), "topology",
                                           *loaders.REGULATOR_FIELDS, missing.alias("logged_at"), "file")
    energy = regulator.recording_energy(recordings).join(recordings.select("recording_id", "file").distinct(), "recording_id")
    sweeps = t["pv_measurement"]
    return {
        "battery": {
            "battery_kpis": battery.battery_kpis(table("battery_soc")),
            "internal_resistance": battery.internal_resistance(table("ui_curve", sweep_kind=F.lit("ui_curve"))),
            "cycle_efficiency": battery.cycle_efficiency(table("cycle_test", run_kind=F.lit("cycle_test"), **bench)),
        },
        "hydrogen": {
            "electrolyzer_overpotential": hydrogen.electrolyzer_overpotential(
                table("electrolyzer_iu", sweep_kind=F.lit("electrolyzer_iu")).withColumnRenamed("resistance_ohm", "load_resistance_ohm")),
            "pem_cell_performance": hydrogen.pem_cell_performance(
                table("pem_cell_iu", sweep_kind=F.lit("pem_cell_iu"), sample_no=no).withColumnRenamed("resistance_ohm", "load_resistance_ohm")),
            "pem_stack_efficiency": hydrogen.pem_stack_efficiency(table("pem_stack_run", run_kind=F.lit("pem_stack_run"), **bench)),
            "discharge_time_constants": hydrogen.discharge_time_constants(
                table("cap_discharge", run_kind=F.lit("cap_discharge"), phase=missing).withColumnRenamed("run", "run_no")),
            "recording_energy": energy,
        },
        "production": {
            "batch_kpis": production.batch_kpis(table("batch", "study_id", source=F.lit("measured"))),
            "workstation_bottlenecks": production.workstation_bottlenecks(table("workstation", "study_id")),
        },
        "pv": {"pv_module_kpis": pv.pv_module_kpis(t["pv_points"], sweeps).join(sweeps.select("dataset", "file"), "dataset")},
    }


def fingerprint(*tables: DataFrame) -> str:
    """A short name for the contents of tables, whatever the order of their rows."""
    found = []
    for rows in tables:
        value = F.xxhash64(*rows.columns)
        found += rows.agg(F.count("*"), F.sum(value.cast("decimal(38,0)"))).first()
    return "-".join(str(x or 0).replace("-", "m") for x in found)


def workbooks_to_results(cells: DataFrame, manifest: DataFrame, target: str) -> DataFrame:
    """Load all workbooks, analyse them, and store every result below ``target``; returns the rows of each result and file.

    Each stage writes its tables as one set, marked with its input. A restart
    after a stop goes on with the first stage that is not finished, and a rerun on
    the same workbooks repeats none.
    """
    spark, made_from = cells.sparkSession, fingerprint(cells, manifest)

    def finish(stage: str, run: Callable[[], object]) -> None:
        sets = finished_sets(spark, f"{target}/{stage}")
        if not sets or sets[max(sets)] != made_from:
            run()

    finish("tables", lambda: load_mixed_workbooks(cells, manifest, target, made_from))
    results = workbook_results(read_tables(spark, f"{target}/tables"))
    counts = []
    for kind, analyses in results.items():
        named = {name: rows.withColumnsRenamed({"test_id": "file", "study_id": "file"}) for name, rows in analyses.items()}
        finish(f"results_{kind}", lambda: write_tables(named, f"{target}/results_{kind}", made_from))
        for name, rows in read_tables(spark, f"{target}/results_{kind}").items():
            counts.append(rows.groupBy("file").agg(F.count("*").alias("rows")).select("file", F.lit(name).alias("result"), "rows"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
