"""From raw workbooks to stored results: sets of tables, what intake keeps, and going on after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sweepframe import jobs
from sweepframe.plans import intake
from sweepframe.sources.table_sets import finished_sets, read_tables, write_tables
from tests.helpers import scale_dir


def test_a_crash_between_two_tables_leaves_the_last_set(spark):
    target = tempfile.mkdtemp(prefix="sweepframe-sets-")
    one = spark.range(3)
    write_tables({"a": one, "b": one}, target, schemas={"a": "id string"})
    fails = one.select(F.raise_error(F.lit("made-up crash")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up crash"):
        write_tables({"a": spark.range(9), "b": fails}, target)
    assert {name: rows.count() for name, rows in read_tables(spark, target).items()} == {"a": 3, "b": 3}
    assert read_tables(spark, target)["a"].dtypes == [("id", "string")]
    write_tables({"a": spark.range(9)}, target)
    assert {name: rows.count() for name, rows in read_tables(spark, target).items()} == {"a": 9}


def test_results_resume_where_they_stopped(spark, monkeypatch):
    target, data = tempfile.mkdtemp(prefix="sweepframe-results-"), scale_dir("sf0.001")
    analyses = intake.workbook_results
    stops = {"production": {"batch_kpis": spark.range(1).select(F.raise_error(F.lit("made-up stop")).alias("file"))}}
    monkeypatch.setattr(intake, "workbook_results", lambda tables: analyses(tables) | stops)
    with pytest.raises(Exception, match="made-up stop"):
        jobs.workbooks_to_results(spark, data, target)
    monkeypatch.setattr(intake, "workbook_results", analyses)
    before = os.stat(f"{target}/results_battery/set-0").st_mtime_ns
    found = jobs.workbooks_to_results(spark, data, target).toPandas()
    stages = ["tables", "results_battery", "results_hydrogen", "results_production", "results_pv"]
    assert [list(finished_sets(spark, f"{target}/{stage}")) for stage in stages] == [[0], [0], [0], [1], [0]]
    assert os.stat(f"{target}/results_battery/set-0").st_mtime_ns == before

    tables = read_tables(spark, f"{target}/tables")
    status = {r["file"]: r["status"] for r in tables["files"].collect()}
    assert set(found["file"]) and all(status[f] == "loaded" for f in found["file"])
    assert {status[r["file"]] for r in tables["quarantine"].select("file").distinct().collect()} <= {"rejected", "unknown"}
    for name in set(tables) - {"quarantine", "files"}:
        assert all(status[r["file"]] == "loaded" for r in tables[name].select("file").distinct().collect())
    assert {"battery_kpis", "cycle_efficiency", "pv_module_kpis", "batch_kpis"} <= set(found["result"])
