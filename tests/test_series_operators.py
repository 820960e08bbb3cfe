"""Series operators against brute-force pandas and numpy on small hand-built frames.

Frames include repeated timestamps, NULL readings, single-sample groups and
samples sitting exactly on chunk boundaries.
"""

import math
import random

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from sweepframe.operators.series import (chunk_summaries, combine_chunk_summaries, downsample, first_point,
                                         integrate_trapezoid, interpolate_at, peak_point, with_previous)


def _series_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for key in ["a", "b", "c"]:
        t = 0.0
        for i in range(60 if key != "c" else 1):
            t += rnd.choice([0.1, 0.25, 0.5, 1.0, 2.0])
            y = None if rnd.random() < 0.08 else rnd.uniform(-5, 5)
            rows.append((key, round(t, 3), y))
            if rnd.random() < 0.1:
                rows.append((key, round(t, 3), y))
    # a sample exactly on a chunk boundary, at a time no other "a" row uses
    rows.append(("a", 1000.0, 1.5))
    return rows


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(_series_rows(), "k string, t double, y double")


def _brute_trapezoid(rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "y"]).drop_duplicates(["k", "t"])
    out = {}
    for k, g in pdf.sort_values("t").groupby("k"):
        total, seen = 0.0, False
        t, y = g["t"].tolist(), g["y"].tolist()
        for i in range(1, len(t)):
            if y[i] is not None and y[i - 1] is not None and not (math.isnan(y[i]) or math.isnan(y[i - 1])):
                total += (y[i] + y[i - 1]) / 2 * (t[i] - t[i - 1])
                seen = True
        out[k] = (len(t), total if seen else None)
    return out


@pytest.mark.parametrize("chunk", [None, 1.0, 3.0])
def test_integrate_trapezoid_matches_brute_force(series, chunk):
    got = integrate_trapezoid(series, "t", {"y": F.col("y")}, by=["k"], chunk=chunk, drop_repeats=True)
    want = _brute_trapezoid(_series_rows())
    rows = {r.k: (r.samples, r.y) for r in got.collect()}
    assert set(rows) == set(want)
    for k, (n, total) in want.items():
        assert rows[k][0] == n
        if total is None:
            assert rows[k][1] is None
        else:
            assert rows[k][1] == pytest.approx(total, rel=1e-9, abs=1e-9)


def test_chunked_previous_equals_plain_window(series):
    plain = with_previous(series, "t", ["y"], by=["k"], drop_repeats=True)
    chunked = with_previous(series, "t", ["y"], by=["k"], chunk=1.5, drop_repeats=True)
    cols = ["k", "t", "y", "prev_y", "prev_t"]
    a = plain.select(*cols).orderBy("k", "t").collect()
    b = chunked.select(*cols).orderBy("k", "t").collect()
    assert a == b


def test_chunk_summaries_combine_to_whole_integral(series):
    s = chunk_summaries(series, "t", {"y": F.col("y")}, ["k"], chunk=2.0, drop_repeats=True)
    total = combine_chunk_summaries(s, ["y"], ["k"])
    want = _brute_trapezoid(_series_rows())
    for r in total.collect():
        n, v = want[r.k]
        assert r.samples == n
        assert (r.y is None and v is None) or r.y == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_downsample_bins(series):
    got = downsample(series, "t", ["y"], 0.5, by=["k"]).toPandas()
    pdf = pd.DataFrame(_series_rows(), columns=["k", "t", "y"])
    pdf["bin"] = np.floor(pdf["t"] / 0.5) * 0.5
    want = pdf.groupby(["k", "bin"]).agg(samples=("t", "size"), y_mean=("y", "mean")).reset_index()
    merged = got.merge(want, left_on=["k", "bin_start_s"], right_on=["k", "bin"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["samples_x"] == merged["samples_y"]).all()
    assert np.allclose(merged["y_mean_x"].astype(float), merged["y_mean_y"].astype(float), equal_nan=True)


def test_downsample_drops_repeats_in_one_shuffle(series):
    frame = downsample(series, "t", ["y"], 0.5, by=["k"], drop_repeats=True)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    got = frame.toPandas()
    pdf = pd.DataFrame(_series_rows(), columns=["k", "t", "y"]).drop_duplicates(["k", "t"])
    pdf["bin"] = np.floor(pdf["t"] / 0.5) * 0.5
    want = pdf.groupby(["k", "bin"]).agg(samples=("t", "size"), y_mean=("y", "mean")).reset_index()
    merged = got.merge(want, left_on=["k", "bin_start_s"], right_on=["k", "bin"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["samples_x"] == merged["samples_y"]).all()
    assert np.allclose(merged["y_mean_x"].astype(float), merged["y_mean_y"].astype(float), equal_nan=True)


def test_interpolate_at_brackets_and_never_extrapolates(spark):
    # made-up points: group p brackets 5.0, group q only has points below it,
    # group r hits 5.0 exactly with a point above, group s has two y at the same x
    rows = [("p", 4.0, 10.0), ("p", 6.0, 20.0), ("p", 1.0, 0.0),
            ("q", 1.0, 1.0), ("q", 2.0, 2.0),
            ("r", 5.0, 7.0), ("r", 7.0, 9.0),
            ("s", 4.0, 1.0), ("s", 4.0, 3.0), ("s", 6.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double").withColumn("tb", F.col("y"))
    got = {r.g: r.y for r in interpolate_at(df, "x", "y", 5.0, by=["g"], tiebreak="tb").collect()}
    assert got["p"] == pytest.approx(15.0)
    assert got["q"] is None
    assert got["r"] == pytest.approx(7.0)
    assert got["s"] == pytest.approx(3.0)


def test_peak_point_ties_go_to_lowest_tiebreak(spark):
    rows = [("a", 1, 5.0), ("a", 2, 9.0), ("a", 3, 9.0), ("b", 1, None), ("b", 2, -1.0), ("c", 1, None)]
    df = spark.createDataFrame(rows, "g string, n int, p double")
    got = {r.g: (r.score, r.n) for r in peak_point(df, F.col("p"), ["n"], by=["g"], tiebreak=F.col("n")).collect()}
    assert got == {"a": (9.0, 2), "b": (-1.0, 2)}


def test_first_point_takes_least_non_negative_x(spark):
    rows = [("s", -0.1, 9.0), ("s", 0.0, 3.0), ("s", 0.0, 2.0), ("s", 0.5, 1.0), ("t", -1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double, i double").withColumn("tb", -F.col("i"))
    got = {r.g: (r.v, r.i) for r in first_point(df, "v", "i", by=["g"], tiebreak="tb").collect()}
    assert got == {"s": (0.0, 3.0)}


def test_phase_energy_does_not_depend_on_bucket_size(spark):
    from sweepframe.plans.battery import phase_energy

    rnd = random.Random(11)
    rows = []
    for test_id, phase in [(1, "charge"), (1, "discharge"), (2, "charge")]:
        for i in range(80):
            t = i * 0.75
            v = None if rnd.random() < 0.15 or t in (3.0, 6.0) else rnd.uniform(1.0, 4.2)
            rows.append((test_id, phase, t, v, rnd.uniform(0, 500)))
    rows.append((3, "charge", 1.0, 3.7, 10.0))
    cycle = spark.createDataFrame(rows, "test_id long, phase string, time_s double, voltage_v double, current_ma double")

    def result(chunk):
        return {(r.test_id, r.phase): (r.integral, r.i_max) for r in phase_energy(cycle, chunk).collect()}

    want = result(1e12)
    pdf = pd.DataFrame(rows, columns=["test_id", "phase", "t", "v", "i"]).sort_values("t")
    for (tid, ph), g in pdf.groupby(["test_id", "phase"]):
        v, t, i = g["v"].tolist(), g["t"].tolist(), g["i"].tolist()
        segs = [(k, (v[k] + v[k - 1]) / 2 * (t[k] - t[k - 1])) for k in range(1, len(v))
                if not (pd.isna(v[k]) or pd.isna(v[k - 1]))]
        integral, i_max = want[(tid, ph)]
        if segs:
            assert integral == pytest.approx(sum(s for _, s in segs), rel=1e-12)
            assert i_max == max(i[k] for k, _ in segs)
        else:
            assert integral is None and i_max is None
    for chunk in [0.75, 3.0, 10.0]:
        got = result(chunk)
        assert set(got) == set(want)
        for k, (integral, i_max) in want.items():
            assert got[k][1] == i_max
            assert (got[k][0] is None and integral is None) or got[k][0] == pytest.approx(integral, rel=1e-12)


def test_chunked_previous_keeps_null_keys_together(spark):
    rows = [(None, 0.5, 1.0), (None, 1.5, 2.0), (None, 2.5, 3.0), ("k", 0.5, 4.0), ("k", 2.5, 5.0)]
    df = spark.createDataFrame(rows, "k string, t double, y double")
    plain = with_previous(df, "t", ["y"], by=["k"]).select("k", "t", "prev_y", "prev_t")
    chunked = with_previous(df, "t", ["y"], by=["k"], chunk=1.0).select("k", "t", "prev_y", "prev_t")
    key = lambda r: (r.k is None, r.k or "", r.t)
    assert sorted(plain.collect(), key=key) == sorted(chunked.collect(), key=key)
    assert [r.prev_y for r in sorted(chunked.where("k is null").collect(), key=key)] == [None, 1.0, 2.0]
