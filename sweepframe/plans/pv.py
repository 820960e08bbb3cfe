"""Photovoltaic sweeps: module figures, irradiance response, shading loss, instrument checks.

All per-sweep figures come from one aggregate over the points: the bracket
around 0 V for the short-circuit current, and the maxima for peak power and
open-circuit voltage. The sweep metadata joins once afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import rnd
from ..operators.compare import loss_vs_reference
from ..operators.fits import linear_fit_aggs
from ..operators.series import bracket_aggs, first_point, interpolation

SWEEP_COLUMNS = ["dataset", "label", "condition", "irradiance_wm2", "module_temp_c", "area_cm2",
                 "inst_isc_a", "inst_voc_v", "inst_ff_pct", "inst_vmpp_v", "inst_impp_a",
                 "inst_pmpp_w", "inst_eta_pct"]


def sweep_figures(points: DataFrame) -> DataFrame:
    """Unrounded isc, pmax and voc per dataset (isc interpolated at 0 V, NULL without both sides)."""
    p = points.select("dataset", "voltage_v", "current_a", F.col("sample_no").alias("_tiebreak"))
    agg = p.groupBy("dataset").agg(
        *bracket_aggs("voltage_v", "current_a", 0.0, "b"),
        F.max(-F.col("voltage_v") * F.col("current_a")).alias("pmax"),
        F.max("voltage_v").alias("voc"))
    isc = -interpolation(F.col("b_x0"), F.col("b_y0"), F.col("b_x1"), F.col("b_y1"), F.lit(0.0))
    return agg.select("dataset", isc.alias("isc"), "pmax", "voc")


def points_of(points: DataFrame, sweeps: DataFrame) -> DataFrame:
    """The points of the given sweeps only, so that no others are aggregated."""
    return points.join(sweeps.select("dataset"), "dataset", "left_semi")


def module_figures(points: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Unrounded figures of each dataset present in both tables, beside its metadata."""
    fig = sweep_figures(points)
    joined = fig.join(sweeps, "dataset")
    return joined.withColumns({
        "ff": F.try_divide(100.0 * F.col("pmax"), F.col("isc") * F.col("voc")),
        "eta": F.try_divide(100.0 * F.col("pmax"), F.col("area_cm2") / 10000.0 * F.col("irradiance_wm2")),
    })


def pv_module_kpis(points: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Short-circuit current, open-circuit voltage, peak power, fill factor and efficiency per sweep."""
    m = module_figures(points, sweeps)
    return m.select(
        "dataset", "label", F.col("irradiance_wm2").alias("g_wm2"), F.col("module_temp_c").alias("t_c"),
        rnd("isc", 2).alias("isc_a"), rnd("inst_isc_a", 2).alias("inst_isc_a"),
        rnd("voc", 1).alias("voc_v"), rnd("pmax", 1).alias("pmax_w"),
        rnd("inst_pmpp_w", 1).alias("inst_pmax_w"), rnd("ff", 1).alias("ff_pct"),
        rnd("eta", 2).alias("eta_actual_pct"), rnd("inst_eta_pct", 2).alias("inst_eta_pct"))


def pv_irradiance_response(points: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Per campaign: linear response of isc and pmax to irradiance across its irradiance series."""
    series = sweeps.where(F.col("condition") == "irradiance_series")
    m = module_figures(points_of(points, series), series)
    ok = m.where(F.col("irradiance_wm2").isNotNull() & F.col("isc").isNotNull() & F.col("pmax").isNotNull())
    g = F.col("irradiance_wm2")
    fit = ok.groupBy("campaign_id").agg(
        *linear_fit_aggs(F.col("isc"), g, prefix="isc_"),
        F.regr_slope(F.col("pmax"), g).alias("pmax_slope"))
    return fit.select(
        "campaign_id", F.col("isc_points").alias("points"),
        rnd(1000.0 * F.col("isc_slope"), 3).alias("isc_slope_ma_per_wm2"),
        rnd("isc_intercept", 3).alias("isc_intercept_a"),
        rnd("pmax_slope", 4).alias("pmax_slope_w_per_wm2"))


def pv_shading_loss(points: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Peak-power loss of shaded sweeps against every unshaded reference of the same campaign."""
    s = sweeps.where(F.col("condition").isin("shading_ref", "shading"))
    fig = sweep_figures(points_of(points, s)).select("dataset", "pmax")
    m = fig.join(s.select("dataset", "campaign_id", "label", "condition"), "dataset")
    refs = m.where(F.col("condition") == "shading_ref")
    paired = loss_vs_reference(m, refs, "pmax", ["campaign_id"], "dataset")
    return paired.select("campaign_id", "dataset", F.col("ref_dataset"), "label",
                         rnd("pmax", 1).alias("pmax_w"), rnd("loss_pct", 1).alias("power_loss_pct"))


def pv_first_point_isc(points: DataFrame) -> DataFrame:
    """Short-circuit current read at the least non-negative voltage of each sweep."""
    fp = first_point(points, "voltage_v", "current_a", by=["dataset"], tiebreak="sample_no")
    return fp.select("dataset", F.col("voltage_v").alias("v_first"), (-F.col("current_a")).alias("isc_first_a"))


def validate_against_instrument(points: DataFrame, sweeps: DataFrame, tol_pct: float = 0.2) -> DataFrame:
    """Relative deviation of recomputed isc and pmax from the instrument's values."""
    m = module_figures(points, sweeps)
    pairs = m.select("dataset", F.inline(F.array(
        F.struct(F.lit("isc").alias("metric"), F.col("isc").alias("recomputed"), F.col("inst_isc_a").alias("instrument")),
        F.struct(F.lit("pmax").alias("metric"), F.col("pmax").alias("recomputed"), F.col("inst_pmpp_w").alias("instrument")))))
    dev = F.try_divide(100.0 * (F.col("recomputed") - F.col("instrument")), F.col("instrument"))
    return pairs.withColumn("deviation_pct", dev).withColumn(
        "within", F.when(F.col("deviation_pct").isNotNull(), F.abs(F.col("deviation_pct")) <= tol_pct))


def pv_temperature_coefficients(sweeps: DataFrame) -> DataFrame:
    """Change of open-circuit voltage and peak power per degree, fitted over each campaign's temperature series.

    Percentages relate to the fitted value at 25 degrees.
    """
    measured = F.filter("points", lambda p: p["voltage_v"].isNotNull())
    figures = sweeps.select("campaign_id", "module_temp_c", F.array_max(F.transform(measured, lambda p: p["voltage_v"])).alias("voc"),
                            F.array_max(F.transform(measured, lambda p: -p["voltage_v"] * p["current_a"])).alias("pmax"))
    used = figures.dropna(subset=["module_temp_c", "voc", "pmax"])
    fit = used.groupBy("campaign_id").agg(*linear_fit_aggs(F.col("voc"), F.col("module_temp_c"), "voc_"),
                                          *linear_fit_aggs(F.col("pmax"), F.col("module_temp_c"), "pmax_"))

    def percent(name: str) -> F.Column:
        return F.try_divide(100.0 * F.col(f"{name}_slope"), F.col(f"{name}_intercept") + 25.0 * F.col(f"{name}_slope"))

    return fit.select("campaign_id", F.col("voc_points").alias("sweeps"), F.col("voc_slope").alias("voc_slope_v_per_k"),
                      percent("voc").alias("voc_pct_per_k"), F.col("pmax_slope").alias("pmax_slope_w_per_k"), percent("pmax").alias("pmax_pct_per_k"))


def pv_power_at_stc(points: DataFrame, sweeps: DataFrame, temperature_sweeps: DataFrame) -> DataFrame:
    """Peak power and efficiency of every sweep as they would be at 1000 W/m2 and 25 degrees.

    Power grows with irradiance and falls with temperature at the rate fitted for
    the campaign; without such a fit both figures are NULL.
    """
    peak = points.groupBy("dataset").agg(F.max(-F.col("voltage_v") * F.col("current_a")).alias("pmax_w"))
    rates = pv_temperature_coefficients(temperature_sweeps).select("campaign_id", (F.col("pmax_pct_per_k") / 100).alias("k"))
    at_light = F.col("pmax_w") * F.try_divide(F.lit(1000.0), F.col("irradiance_wm2"))
    stc = F.try_divide(at_light, 1 + F.col("k") * (F.col("module_temp_c") - 25.0))
    found = sweeps.join(peak, "dataset").join(rates, "campaign_id", "left").withColumn("pmax_stc_w", stc)
    return found.select("dataset", "campaign_id", "pmax_w", "pmax_stc_w",
                        F.try_divide(100.0 * F.col("pmax_stc_w"), F.col("area_cm2") / 10000 * 1000).alias("eta_stc_pct"), "inst_eta_pct")
