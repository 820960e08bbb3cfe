"""Battery lab analyses: Faraday constant, state of charge, internal resistance, cycle energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal, rejected, rnd
from ..operators.compare import rank_desc
from ..operators.fits import linear_fit_aggs, sample_fitted_curve

# Molar mass of copper (g/mol), its charge number, and the Faraday constant (C/mol).
COPPER_MOLAR_MASS = 63.55
COPPER_CHARGE = 2
FARADAY = 96485.0
FARADAY_PURPOSES = ["faraday_cathode", "faraday_anode"]

BENCH_KEY = ["test_id", "run_kind", "run_no", "time_s"]

# Seconds per time bucket for windows over a whole bench run, so a very long
# run is spread over many tasks; results equal the unbucketed window.
BENCH_CHUNK_S = 60.0


def clean_decimal_commas(weighings: DataFrame) -> DataFrame:
    """Faraday balance texts in mixed locales to grams, flagging texts that are not plain numbers."""
    w = weighings.where(F.col("purpose").isin(FARADAY_PURPOSES))
    before, after = parse_decimal("before_text"), parse_decimal("after_text")
    return w.select(
        "weighing_id", before.alias("before_g"), after.alias("after_g"),
        (rejected("before_text", before) | rejected("after_text", after)).alias("rejected"))


def faraday_constant(weighings: DataFrame) -> DataFrame:
    """Faraday constant from the cathode gain and anode loss of each test with one row of each."""
    w = weighings.where(F.col("purpose").isin(FARADAY_PURPOSES))
    cath = F.col("purpose") == "faraday_cathode"
    anod = F.col("purpose") == "faraday_anode"
    agg = w.groupBy("test_id").agg(
        F.count_if(cath).alias("n_cathode"), F.count_if(anod).alias("n_anode"),
        F.max(F.when(cath, F.col("current_a") * F.col("time_min") * 60.0)).alias("charge"),
        F.max(F.when(cath, parse_decimal("after_text") - parse_decimal("before_text"))).alias("dm_c"),
        F.max(F.when(anod, parse_decimal("before_text") - parse_decimal("after_text"))).alias("dm_a"))
    one_each = agg.where((F.col("n_cathode") == 1) & (F.col("n_anode") == 1))
    f_c = F.try_divide(F.col("charge") * COPPER_MOLAR_MASS, COPPER_CHARGE * F.col("dm_c"))
    f_a = F.try_divide(F.col("charge") * COPPER_MOLAR_MASS, COPPER_CHARGE * F.col("dm_a"))
    fs = one_each.select("test_id", "charge", "dm_c", "dm_a", f_c.alias("f_c"), f_a.alias("f_a"))
    return fs.select(
        "test_id", rnd("charge", 1).alias("charge_c"),
        rnd("dm_c", 3).alias("dm_cathode_g"), rnd("dm_a", 3).alias("dm_anode_g"),
        rnd("f_c", 0).alias("f_cathode"), rnd("f_a", 0).alias("f_anode"),
        rnd(100.0 * (F.col("f_c") - FARADAY) / FARADAY, 1).alias("err_cathode_pct"),
        rnd(100.0 * (F.col("f_a") - FARADAY) / FARADAY, 1).alias("err_anode_pct"))


def battery_kpis(specs: DataFrame) -> DataFrame:
    """State of charge, capacity and energy density per battery, ranked by density within its test."""
    density = F.try_divide(F.col("capacity_current_mah") * F.col("ocv_measured_v"), F.col("weight_g"))
    d = specs.withColumn("_density", density)
    return d.select(
        "test_id", "battery", rnd(100.0 * F.col("soc"), 1).alias("soc_pct"),
        "capacity_max_mah", rnd("capacity_current_mah", 0).alias("capacity_now_mah"),
        rnd("_density", 1).alias("energy_density_mwh_per_g"),
        rank_desc("_density", ["test_id"]).alias("density_rank"))


def artifact_reason():
    """Why a U-I curve point is excluded from the fit, NULL when it is kept.

    A Lead-acid point without a current cannot be checked against the clipping
    rule, so it is excluded as undecidable.
    """
    b, load, cur = F.col("battery"), F.col("load_resistance_ohm"), F.col("current_ma")
    return (F.when((b == "Li-Ion") & (load == 1), F.lit("li_ion_at_1_ohm"))
            .when((b == "Lead-acid") & (cur >= 200), F.lit("lead_acid_clipped"))
            .when((b == "Lead-acid") & cur.isNull(), F.lit("rule_unknown")))


def flag_artifacts(points: DataFrame) -> DataFrame:
    """Every U-I curve point with its exclusion flag and reason."""
    ui = points.where(F.col("sweep_kind") == "ui_curve").withColumn("reason", artifact_reason())
    return ui.select("point_id", "test_id", "battery", F.col("reason").isNotNull().alias("excluded"), "reason")


def ui_fit_set(points: DataFrame) -> DataFrame:
    """U-I curve points that survive the artifact rules."""
    ui = points.where(F.col("sweep_kind") == "ui_curve")
    return ui.where(artifact_reason().isNull())


def ui_fits(points: DataFrame) -> DataFrame:
    """Unrounded voltage-on-current line per (test_id, battery), with the largest fitted current."""
    kept = ui_fit_set(points)
    both = F.col("voltage_v").isNotNull() & F.col("current_ma").isNotNull()
    return kept.groupBy("test_id", "battery").agg(
        *linear_fit_aggs(F.col("voltage_v"), F.col("current_ma")),
        F.max(F.when(both, F.col("current_ma"))).alias("hi"))


def internal_resistance(points: DataFrame) -> DataFrame:
    """Internal resistance (-1000 x slope) and open-circuit voltage per battery after exclusions."""
    fit = ui_fits(points)
    return fit.select(
        "test_id", "battery", F.col("points").alias("points_used"),
        rnd(-1000.0 * F.col("slope"), 2).alias("internal_resistance_ohm"),
        rnd("intercept", 3).alias("u0_intercept_v"))


def fitted_curve_samples(points: DataFrame, n: int = 20) -> DataFrame:
    """Each battery's fitted U-I line at n evenly spaced currents from 0 to the largest fitted one."""
    fit = ui_fits(points).where(F.col("slope").isNotNull() & F.col("intercept").isNotNull())
    return sample_fitted_curve(
        fit, "hi", n, "current_ma",
        lambda x: (F.col("intercept") + F.col("slope") * x).alias("voltage_v"),
        ["test_id", "battery"])


def dedupe_bench(samples: DataFrame) -> DataFrame:
    """Bench samples with exact repeats collapsed; repeats share the series key and phase."""
    return samples.dropDuplicates([*BENCH_KEY, "phase"])


def phase_energy(cycle: DataFrame, chunk: float = BENCH_CHUNK_S) -> DataFrame:
    """Per (test_id, phase): trapezoid of voltage over time times the peak current of counted segments.

    A segment counts when both of its voltages are present; the peak current is
    taken over the later rows of counted segments. The window runs per time
    bucket and each bucket is summarised once; a small window over bucket rows
    then adds the segments joining neighbouring buckets. One pass over the
    samples, and no task holds a whole run.
    """
    key = ["test_id", "phase"]
    base = cycle.select(*key, "time_s", "voltage_v", "current_ma").withColumn(
        "_chunk", F.floor(F.col("time_s") / F.lit(float(chunk))))
    w = Window.partitionBy(*key, "_chunk").orderBy("time_s")
    rows = base.withColumns({"_pv": F.lag("voltage_v").over(w), "_pt": F.lag("time_s").over(w)})
    counted = F.col("voltage_v").isNotNull() & F.col("_pv").isNotNull()
    per_chunk = rows.groupBy(*key, "_chunk").agg(
        F.sum((F.col("voltage_v") + F.col("_pv")) / 2.0 * (F.col("time_s") - F.col("_pt"))).alias("_inner"),
        F.max(F.when(counted, F.col("current_ma"))).alias("_inner_i"),
        F.min("time_s").alias("_first_t"), F.max("time_s").alias("_last_t"),
        F.min_by("voltage_v", "time_s").alias("_first_v"), F.max_by("voltage_v", "time_s").alias("_last_v"),
        F.min_by("current_ma", "time_s").alias("_first_i"))
    wc = Window.partitionBy(*key).orderBy("_chunk")
    prev_v = F.lag("_last_v").over(wc)
    joined = per_chunk.withColumns({
        "_join": (F.col("_first_v") + prev_v) / 2.0 * (F.col("_first_t") - F.lag("_last_t").over(wc)),
        "_join_i": F.when(F.col("_first_v").isNotNull() & prev_v.isNotNull(), F.col("_first_i"))})
    any_seg = F.max(F.col("_inner").isNotNull() | F.col("_join").isNotNull())
    agg = joined.groupBy(*key).agg(
        F.when(any_seg, F.sum(F.coalesce("_inner", F.lit(0.0)) + F.coalesce("_join", F.lit(0.0)))).alias("integral"),
        F.max(F.greatest("_inner_i", "_join_i")).alias("i_max"))
    return agg.withColumn("energy", F.col("integral") * F.col("i_max") / 1000.0)


def cycle_efficiency(samples: DataFrame) -> DataFrame:
    """Discharge and charge energy per cycle test and the round-trip voltage efficiency."""
    cycle = dedupe_bench(samples.where(F.col("run_kind") == "cycle_test"))
    per_phase = phase_energy(cycle)
    agg = per_phase.groupBy("test_id").agg(
        F.max(F.when(F.col("phase") == "discharge", F.col("energy"))).alias("w_dis"),
        F.max(F.when(F.col("phase") == "charge", F.col("energy"))).alias("w_chg"))
    return agg.select(
        "test_id", rnd("w_dis", 2).alias("w_discharge_j"), rnd("w_chg", 2).alias("w_charge_j"),
        rnd(F.try_divide(100.0 * F.col("w_dis"), F.col("w_chg")), 1).alias("voltage_efficiency_pct"))
