"""Fits against numpy, and ranking and relative-change operators against hand-computed values."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from sweepframe.operators.compare import (loss_vs_reference, rank_desc, reduction_vs_baseline,
                                          reduction_vs_previous, share_of_total)
from sweepframe.operators.fits import fit_exponential_decay, fit_linear, sample_fitted_curve


def test_fit_linear_matches_polyfit(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, (a, b) in {"x": (2.0, -1.0), "y": (-0.5, 4.0)}.items():
        xs = rng.uniform(0, 10, 40)
        for x in xs:
            rows.append((g, float(x), float(a * x + b + rng.normal(0, 0.1))))
    rows += [("x", None, 3.0), ("x", 1.0, None), ("one", 1.0, 1.0), ("flat", 2.0, 1.0), ("flat", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in fit_linear(df, "x", "y", by=["g"]).collect()}
    for g in ["x", "y"]:
        pts = [(x, y) for gg, x, y in rows if gg == g and x is not None and y is not None]
        slope, icpt = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        assert got[g].points == len(pts)
        assert got[g].slope == pytest.approx(slope, rel=1e-9)
        assert got[g].intercept == pytest.approx(icpt, rel=1e-9)
    assert got["one"].points == 1 and got["one"].slope is None
    assert got["flat"].slope is None


def test_exponential_decay_recovers_tau(spark):
    ts = np.linspace(0, 5, 50)
    rows = [("run", float(t), float(3.0 * math.exp(-t / 1.7))) for t in ts] + [("run", 6.0, 0.0), ("run", 7.0, -1.0)]
    df = spark.createDataFrame(rows, "r string, t double, i double")
    got = fit_exponential_decay(df, "t", "i", lower=0.0, upper=10.0, by=["r"]).first()
    assert got.points == 50
    assert got.tau == pytest.approx(1.7, rel=1e-9)
    assert got.y0 == pytest.approx(3.0, rel=1e-9)


def test_sample_fitted_curve_includes_both_ends(spark):
    fits = spark.createDataFrame([("a", 2.0, 1.0, 10.0)], "k string, slope double, intercept double, hi double")
    out = sample_fitted_curve(fits, "hi", 5, "x", lambda x: (F.col("slope") * x + F.col("intercept")).alias("y"),
                              ["k"]).orderBy("point").collect()
    assert [r.x for r in out] == [0.0, 2.5, 5.0, 7.5, 10.0]
    assert [r.y for r in out] == [1.0, 6.0, 11.0, 16.0, 21.0]
    assert [r.point for r in out] == [0, 1, 2, 3, 4]


def test_rank_share_and_reductions(spark):
    rows = [("s", 1, 100.0), ("s", 2, 80.0), ("s", 3, 80.0), ("s", 4, None), ("t", 1, 0.0), ("t", 2, 5.0)]
    df = spark.createDataFrame(rows, "g string, n int, v double")
    out = df.select("g", "n", rank_desc("v", ["g"]).alias("rk"), share_of_total("v", ["g"]).alias("share"),
                    reduction_vs_previous("v", "n", ["g"]).alias("prev_red"),
                    reduction_vs_baseline("v", "n", ["g"]).alias("base_red"))
    got = {(r.g, r.n): r for r in out.collect()}
    assert [got[("s", n)].rk for n in [1, 2, 3, 4]] == [1, 2, 2, 4]
    assert got[("s", 1)].share == pytest.approx(100 * 100 / 260)
    assert got[("s", 1)].prev_red is None
    assert got[("s", 2)].prev_red == pytest.approx(20.0)
    assert got[("s", 3)].prev_red == pytest.approx(0.0)
    assert got[("s", 2)].base_red == pytest.approx(20.0)
    assert got[("s", 1)].base_red == pytest.approx(0.0)
    assert got[("t", 2)].prev_red is None
    assert got[("t", 2)].base_red is None


def test_loss_vs_reference_keeps_reference_rows(spark):
    df = spark.createDataFrame([("c", "ref", 10.0), ("c", "shade", 6.0), ("d", "shade", 1.0)],
                               "campaign string, ds string, p double")
    refs = df.where("ds = 'ref'")
    got = {r.ds: r.loss_pct for r in loss_vs_reference(df, refs, "p", ["campaign"], "ds").collect()}
    assert got == {"ref": pytest.approx(0.0), "shade": pytest.approx(40.0)}
