"""Rules that stop a table from being written, and extraction results in objects of bounded size."""

import json
import os

import pytest

from sweepframe import jobs
from sweepframe.plans.extraction import read_results_nested, write_results_nested

BENCH = "test_id long, run_kind string, run_no long, time_s double, phase string"


@pytest.mark.parametrize("last,rules", [
    ((1, "cycle_test", 1, 2.0, "charge"), {}), ((1, "cycle_test", 1, 1.0, "charge"), {"primary_key": 2}),
    ((1, "cycle_test", 1, 2.0, None), {"not_null_phase": 1}), ((1, "iu", 1, 2.0, "Charge"), {"check_phase": 1}), ((1, "iu", 1, 2.0, None), {})])
def test_violations_stop_the_write(spark, tmp_path, last, rules):
    data, target = str(tmp_path), str(tmp_path / "written")
    spark.createDataFrame([(1, "cycle_test", 1, 1.0, "discharge"), last], BENCH).write.parquet(f"{data}/bench_samples.parquet")
    found = jobs.check_constraints(spark, data, target)
    assert {r["rule"]: r["rows"] for r in found.collect()} == rules
    assert os.path.exists(target) == (not rules)


@pytest.mark.parametrize("max_bytes", [300, 1 << 20])
def test_no_object_exceeds_its_size(spark, tmp_path, max_bytes):
    rows = [(p, f"{p}{i}", f, None if i % 3 else i / 7) for p, n in (("a", 80), ("é", 3)) for i in range(n) for f in ("Isc", "Voc")]
    rows += [("a", "long" * 200, "Isc", 1.0), (None, "x", "Isc", 2.0)]
    results = spark.createDataFrame(rows, "provider string, dataset string, field string, value double")
    write_results_nested(results, str(tmp_path / "nested"), max_bytes)
    back = read_results_nested(spark, str(tmp_path / "nested"))
    assert sorted(map(str, back.collect())) == sorted(map(str, results.collect()))
    objects = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "nested")).collect()]
    sizes = [len(json.dumps(o["files"], separators=(",", ":"), ensure_ascii=False).encode()) for o in objects if len(o["files"]) > 1]
    assert all(size <= max_bytes for size in sizes)
    assert (len(objects) == 3) == (max_bytes > 300)
