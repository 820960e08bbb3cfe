"""Loaders, report rules and fits against values worked out by hand; all inputs here are made up for the tests."""

import io
import json
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from sweepframe.functions.json_text import parse_object
from sweepframe.plans import hydrogen, loaders, pv, reports
from sweepframe.plans.extraction import accuracy
from sweepframe.sources.layouts import extract_key_values
from sweepframe.sources.workbooks import workbook_cells

CELLS = "file string, sheet string, row_no int, col_no int, kind string, num double, text string"


def cell(file, sheet, row, col, value):
    number = isinstance(value, (int, float))
    return (file, sheet, row, col, "number" if number else "text", float(value) if number else None, str(value))


@pytest.mark.parametrize("text,whole", [
    ('{"a":1}', True), (' {"a":{"b":[1]}}\n', True), ('{"a":1}]', False), ('{"a":1}] junk', False), ('{"a":1} junk', False),
    ('{"a":1},{"b":2}', False), ("[1]", False), ("", False), ("null", False), (None, False), ('{"a":1,"a":2}', False)])
def test_only_one_whole_object_parses(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(parse_object("t").isNotNull().alias("ok")).first()
    assert row["ok"] is whole


@pytest.mark.parametrize("values,state", [
    ({"ocv_V": [3.1, None, 0.1]}, "fail"), ({"cells_V": [[0.1], [3.0]]}, "fail"), ({"cells_V": {"min": 0.1}}, "fail"), ({"a": {"b_V": 1001}}, "fail"),
    ({"ocv_V": [3.1, 0.5, 1000], "ocv_v": 0.1, "ok_V": True, "text_V": "0.1"}, "pass"), ({"summary": '_V": 0.1 ' * 12_000}, "pass")])
def test_voltages_at_any_depth(spark, values, state):
    rows = spark.createDataFrame([(1, "report", "r", "p", json.dumps(values))], "response_id long, doc_kind string, doc_ref string, provider string, body string")
    found = {r["rule"]: r["state"] for r in reports.check_report_quality(rows).collect()}
    assert found["voltage"] == state
    assert reports.report_screening(rows).first()["fails"] == 2 + (state == "fail")


def test_files_without_pairs_keep_a_record(spark):
    rows = [cell("a", "s", 1, 8, "Isc"), cell("a", "s", 1, 9, 2.5), cell("a", "s", 4, 8, "Isc"), cell("a", "s", 4, 9, "n/a"),
            cell("b", "s", 1, 8, "Isc"), cell("c", "s", 9, 1, "x")]
    found = extract_key_values(spark.createDataFrame(rows, CELLS), 8, 9, ["Isc", "Voc"]).collect()
    assert {r["file"]: (r["Isc"], r["Voc"]) for r in found} == {"a": (2.5, None), "b": (None, None), "c": (None, None)}


def test_cells_without_an_address_follow_the_one_before():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet {main}><sheetData><row><c><v>1</v></c><c/><c><v>2</v></c></row><row r="5"><c r="C5"><v>3</v></c><c><v>4</v></c></row><row><c><v>5</v></c></row></sheetData></worksheet>',
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    assert [(r[2], r[3], r[5]) for r in workbook_cells("f", file.getvalue())] == [(1, 1, 1.0), (1, 3, 2.0), (5, 3, 3.0), (5, 4, 4.0), (6, 1, 5.0)]


def test_regulator_blocks_keep_all_timed_rows(spark):
    rows = []
    for block in range(6):
        rows.append(cell("any name", "x", 2, 1 + 5 * block, "t / s"))
        rows += [cell("any name", "x", r, 1 + 5 * block, r / 10) for r in (3, 4, 7)]
    found = loaders.regulator_blocks(spark.createDataFrame(rows, CELLS)).orderBy("block_no", "row_no").collect()
    assert [(r["block_no"], r["row_no"], r["after_gap"]) for r in found] == [(b, r, r == 7) for b in range(1, 7) for r in (3, 4, 7)]
    assert found[-1]["topology"] is None and found[0]["topology"] == "Series Regulator"


def test_a_lab_sheet_fills_every_hydrogen_table(spark):
    rows = [cell("lab", "Tabelle1", r, c, r * 100 + c) for r in range(3, 64) for c in range(1, 12) if c != 8 or r not in (34, 35, 59, 60)]
    rows += [cell("lab", "Tabelle1", r, 8, f"m = {r},5 g") for r in (34, 35, 59, 60)] + [cell("other", "Tabelle1", 17, 1, 1.0)]
    tables = loaders.hydrogen_tables(spark.createDataFrame(rows, CELLS))
    assert {r["label"]: (r["before_g"], r["after_g"]) for r in tables["burner_mass"].collect()} == {
        "pem_block_weighing": (34.5, 35.5), "sofc_burner": (59.5, 60.5)}
    assert {k: v.where("file = 'lab'").count() for k, v in tables.items() if k not in ("cap_discharge", "regulator_run")} == {
        "electrolyzer_run": 20, "electrolyzer_iu": 13, "pem_cell_iu": 11, "pem_stack_run": 11, "sofc_iu": 10, "sofc_run": 7, "burner_mass": 2}
    assert tables["sofc_run"].where("file = 'other'").count() == 0


def test_production_rounds_in_minutes(spark, tmp_path):
    rows = [("a", "Round 1", 29, 4, "duration", 0.5 / 24, "0:30:00"), ("a", "Round 1", 30, 4, "text", None, "n/a"), ("a", "Round 1", 42, 16, "number", 0.25, "0.25"),
            ("b", "Sheet1", 45, 11, "duration", 1 / 24, "1:00:00"), ("b", "Sheet1", 26, 3, "number", 1.0, "1"), ("c", "Sheet1", 45, 11, "text", None, "no"),
            ("c", "Sheet1", 26, 3, "number", 1.0, "1")]
    cells = spark.createDataFrame(rows, CELLS)
    loaders.load_production_workbooks(cells, str(tmp_path))
    found = {(r["file"], r["round"], r["item"]): r for r in loaders.load_production_workbooks(cells, str(tmp_path)).collect()}
    assert len(found) == 2 * 15 and {k[0] for k in found} == {"a", "b"}
    assert found["a", 1, "1"]["cycle_min"] == 30.0 and found["a", 1, "2"]["cycle_min"] is None and found["a", 1, "Storage"]["idle_min"] == 360.0
    assert found["b", 3, "1"]["cycle_min"] == 1440.0 and found["b", 3, "Storage"]["available_min"] == 60.0


def test_temperature_coefficients_of_an_exact_line(spark):
    rows = [("c", 1, t, [(20 - 0.1 * (t - 25), 0.0), (10.0, -(5 - 0.02 * (t - 25))), (None, -9.0), (1.0, None)]) for t in (25.0, 35.0, 45.0)]
    sweeps = spark.createDataFrame([*rows, ("d", 1, None, []), ("e", 2, 30.0, [(1.0, -1.0)])],
                                   "dataset string, campaign_id long, module_temp_c double, points array<struct<voltage_v: double, current_a: double>>")
    found = {r["campaign_id"]: r for r in pv.pv_temperature_coefficients(sweeps).collect()}
    got = [found[1][c] for c in ("sweeps", "voc_slope_v_per_k", "voc_pct_per_k", "pmax_slope_w_per_k", "pmax_pct_per_k")]
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got, [3, -0.1, -0.5, -0.2, -0.4]))
    assert found[2]["sweeps"] == 1 and found[2]["voc_slope_v_per_k"] is None


def test_efficiency_line_over_loads(spark):
    """Volumes are chosen so that efficiency is 90 % at 100 mA and 80 % at 200 mA."""
    volume = {i: e * 2 * 24.05 * i * 600 / (2 * 96485) for i, e in ((100.0, 0.9), (200.0, 0.8))}
    bench = spark.createDataFrame([(1, "electrolyzer_run", 1, 5.0, 600.0, 100.0, volume[100.0])] * 2,
                                  "test_id long, run_kind string, run_no long, load_ohm double, time_s double, current_ma double, h2_volume_ml double")
    for name, kind in (("rig", "string"), ("phase", "string"), ("voltage_v", "double"), ("voltage_mv", "double"), ("resistance_ohm", "double"), ("power_w", "double"), ("current_a", "double"), ("logged_at", "timestamp")):
        bench = bench.withColumn(name, F.lit(None).cast(kind))
    more = spark.createDataFrame([(1, 10.0, 600.0, 200.0, volume[200.0]), (1, None, 600.0, 1.0, 1.0)], "test_id long, load_ohm double, time_s double, current_ma double, h2_volume_ml double")
    row = hydrogen.electrolyzer_load_curve_fit(bench, more).first()
    assert row["loads"] == 2 and math.isclose(row["slope_pct_per_ma"], -0.1, rel_tol=1e-6) and math.isclose(row["intercept_pct"], 100.0, rel_tol=1e-6)


def test_accuracy_of_a_provider_without_scores_is_one_row(spark):
    scores = spark.createDataFrame([], "provider string, state string")
    assert [tuple(r) for r in accuracy(scores, "baseline").collect()] == [("baseline", 0, 0, 0, 0, None)]


def test_product_history_follows_the_latest_answers(spark):
    # Model answers made up for this test.
    answers = [("d1", 1, '{"product": "P", "capacity_retention_pct": 90, "anomalies": ["a"], "recommended_actions": ["x"]}'),
               ("d1", 2, '```json\n{"product": "P", "capacity_retention_pct": 80, "anomalies": ["a", "b"]}```'), ("d1", 3, "no answer"),
               ("d2", 4, '{"product": "P", "capacity_retention_pct": "70", "recommended_actions": ["y", "y"]}'),
               ("d3", 0, '{"product": "P", "capacity_retention_pct": 99}'), ("d4", 5, '{"product": ""}'), ("d5", 6, '{"product": "p"}')]
    rows = spark.createDataFrame([(i, d, at, b, "report") for i, (d, at, b) in enumerate(answers)], "response_id long, doc_ref string, received_at long, body string, doc_kind string")
    found = {r[0]: tuple(r[1:]) for r in reports.product_report_history(rows).collect()}
    assert found == {"P": (3, 2, 99.0, 80.0, "d2", ["y", "y"]), "p": (1, 0, None, None, "d5", [])}
