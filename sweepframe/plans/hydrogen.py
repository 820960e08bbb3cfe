"""Hydrogen and fuel-cell analyses: electrolyzers, PEM and SOFC cells, capacitor discharges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_embedded_number, rejected, rnd
from ..operators.fits import fit_exponential_decay, linear_fit_aggs, sample_fitted_curve
from ..operators.series import chunk_summaries, combine_chunk_summaries, integrate_trapezoid
from ..sources.tables import check_constraints
from .battery import BENCH_CHUNK_S, dedupe_bench

# Molar gas volume (l/mol at lab conditions), hydrogen's higher heating value
# per volume (J/l), the thermoneutral decomposition voltage of water (V), and
# the heating value of the burner fuel (J/g).
MOLAR_VOLUME_L = 24.05
H2_HEATING_J_PER_L = 12182.8
DECOMPOSITION_V = 2.46
FUEL_HEATING_J_PER_G = 45700.0
FARADAY = 96485.0


def extract_embedded_numbers(weighings: DataFrame) -> DataFrame:
    """Free-text balance readings of PEM blocks and burners as grams, flagging unreadable texts."""
    w = weighings.where(F.col("purpose").isin("pem_block_weighing", "sofc_burner"))
    before, after = parse_embedded_number("before_text"), parse_embedded_number("after_text")
    return w.select("weighing_id", before.alias("before_g"), after.alias("after_g"),
                    (rejected("before_text", before) | rejected("after_text", after)).alias("rejected"))


def electrolyzer_metrics(samples: DataFrame) -> DataFrame:
    """Unrounded electrolyzer figures per (test_id, load_ohm)."""
    runs = dedupe_bench(samples.where(F.col("run_kind") == "electrolyzer_run"))
    agg = runs.groupBy("test_id", "load_ohm").agg(
        (F.avg("current_ma") / 1000.0).alias("i"),
        F.max("time_s").alias("t"),
        F.max("h2_volume_ml").alias("v"),
        F.max(F.when(F.col("time_s") == 30.0, F.col("voltage_v"))).alias("u"))
    i, t, v, u = F.col("i"), F.col("t"), F.col("v"), F.col("u")
    v_theo = 2.0 * MOLAR_VOLUME_L * 1000.0 * i * t / (2.0 * FARADAY)
    return agg.select(
        "test_id", "load_ohm", "i", "t", "v", v_theo.alias("v_theo"),
        F.try_divide(60.0 * v, t).alias("rate"),
        F.try_divide(100.0 * v, v_theo).alias("faradaic"),
        F.try_divide(100.0 * H2_HEATING_J_PER_L * (v / 1000.0), u * i * t).alias("energy"))


def electrolyzer_efficiency(samples: DataFrame) -> DataFrame:
    """Production rate, Faradaic and energy efficiency per electrolyzer run and load."""
    m = electrolyzer_metrics(samples)
    return m.select(
        "test_id", "load_ohm", rnd(1000.0 * F.col("i"), 1).alias("i_mean_ma"),
        F.col("t").alias("t_s"), F.col("v").alias("v_meas_ml"),
        rnd("v_theo", 1).alias("v_theoretical_ml"), rnd("rate", 2).alias("production_ml_per_min"),
        rnd("faradaic", 1).alias("faradaic_eff_pct"), rnd("energy", 1).alias("energy_eff_pct"))


def electrolyzer_overpotential(points: DataFrame) -> DataFrame:
    """Decomposition voltage, overpotential and electrolyte resistance per electrolyzer sweep."""
    iu = points.where((F.col("sweep_kind") == "electrolyzer_iu") & (F.col("load_resistance_ohm") != 100))
    fit = iu.groupBy("test_id").agg(*linear_fit_aggs(F.col("voltage_v"), F.col("current_ma")))
    a, b = F.col("intercept"), F.col("slope")
    return fit.select(
        "test_id", F.col("points").alias("points_used"), rnd(a, 3).alias("u_decomposition_v"),
        rnd(a / 2.0, 3).alias("u_dec_per_cell_v"), rnd(a - DECOMPOSITION_V, 3).alias("overpotential_total_v"),
        rnd(1000.0 * b, 2).alias("r_electrolyte_ohm"))


def _peak_agg(power: Column) -> Column:
    """The row with the greatest non-NULL power, ties to the lowest sample_no."""
    return F.max_by(
        F.struct(power.alias("p"), F.col("current_ma").alias("i"), F.col("voltage_mv").alias("u"),
                 F.col("load_resistance_ohm").alias("r")),
        F.when(power.isNotNull(), F.struct(power, F.negative(F.col("sample_no")))))


def cell_peak_and_fit(points: DataFrame, kind: str, fit_region: Column) -> DataFrame:
    """Per test: peak power point over all rows and the voltage-current fit inside ``fit_region``."""
    cells = points.where(F.col("sweep_kind") == kind)
    power = F.col("current_ma") * F.col("voltage_mv") / 1000.0
    return cells.groupBy("test_id").agg(
        _peak_agg(power).alias("pk"),
        *linear_fit_aggs(F.when(fit_region, F.col("voltage_mv")), F.when(fit_region, F.col("current_ma"))))


def pem_cell_performance(points: DataFrame) -> DataFrame:
    """Peak power point and internal resistance of each PEM cell sweep."""
    region = (F.col("setup") == 2) & F.col("current_ma").between(69, 114)
    agg = cell_peak_and_fit(points, "pem_cell_iu", region)
    a = F.col("intercept")
    return agg.select(
        "test_id", rnd("pk.p", 1).alias("p_max_mw"), F.col("pk.i").alias("i_at_pmax_ma"),
        F.col("pk.u").alias("u_at_pmax_mv"), F.col("pk.r").alias("r_load_at_pmax_ohm"),
        rnd(a, 0).alias("u0_extrapolated_mv"), rnd(-F.col("slope"), 2).alias("ri_ohm"),
        rnd(F.try_divide(100.0 * F.col("pk.u"), a), 1).alias("voltage_eff_at_pmax_pct"))


def sofc_electrical_energy(samples: DataFrame) -> DataFrame:
    """Electrical energy (J) of each test's SOFC run, bridging dropped voltage readings."""
    run = dedupe_bench(samples.where((F.col("run_kind") == "sofc_run") & F.col("voltage_mv").isNotNull()))
    power = {"p": F.col("voltage_mv") * F.col("current_ma")}
    summaries = chunk_summaries(run, "time_s", power, ["test_id"], BENCH_CHUNK_S)
    total = combine_chunk_summaries(summaries, ["p"], ["test_id"])
    return total.select("test_id", (F.col("p") / 1e6).alias("e_el"))


def sofc_performance(points: DataFrame, samples: DataFrame, weighings: DataFrame) -> DataFrame:
    """SOFC peak power, resistance, run energy, fuel energy from burner mass loss and efficiency."""
    iu = cell_peak_and_fit(points, "sofc_iu", F.col("load_resistance_ohm") > 0)
    has_run = samples.where(F.col("run_kind") == "sofc_run").select("test_id").distinct()
    energy = sofc_electrical_energy(samples)
    burner = weighings.where(F.col("purpose") == "sofc_burner").select(
        "weighing_id", "test_id",
        (parse_embedded_number("before_text") - parse_embedded_number("after_text")).alias("dm"))
    joined = (burner.join(iu, "test_id").join(has_run, "test_id").join(energy, "test_id", "left"))
    e_chem = FUEL_HEATING_J_PER_G * F.col("dm")
    return joined.select(
        "weighing_id", "test_id", rnd("pk.p", 1).alias("p_max_mw"), F.col("pk.r").alias("r_load_at_pmax_ohm"),
        rnd("intercept", 0).alias("u0_extrapolated_mv"), rnd(-F.col("slope"), 2).alias("ri_ohm"),
        rnd("e_el", 2).alias("e_electrical_j"), rnd("dm", 4).alias("burner_dm_g"),
        rnd(e_chem, 0).alias("e_chemical_j"),
        rnd(F.try_divide(100.0 * F.col("e_el"), e_chem), 4).alias("energy_eff_pct"))


def discharge_time_constants(samples: DataFrame) -> DataFrame:
    """Time constant and extrapolated initial current of every capacitor discharge run."""
    runs = dedupe_bench(samples.where(F.col("run_kind") == "cap_discharge"))
    fit = fit_exponential_decay(runs, "time_s", "current_a", 0.05, 1.0, by=["test_id", "run_no"])
    return fit.select("test_id", "run_no", F.col("points").alias("points_used"),
                      rnd("tau", 3).alias("tau_s"), rnd("y0", 3).alias("i0_extrapolated_a"))


def discharge_capacitance(samples: DataFrame) -> DataFrame:
    """Capacitance of every capacitor discharge run: its time constant over its load resistance.

    Over the same current window as the time-constant fit, the load resistance
    is the least-squares slope of voltage on current through the origin,
    sum(V I) / sum(I^2), over samples with both readings; C = tau / R. All
    aggregates merge map-side, so a run of any length is one pass.
    """
    runs = dedupe_bench(samples.where(F.col("run_kind") == "cap_discharge"))
    kept = runs.where((F.col("current_a") > 0.05) & (F.col("current_a") < 1.0))
    has_v = F.col("voltage_v").isNotNull()
    fit = kept.groupBy("test_id", "run_no").agg(
        *linear_fit_aggs(F.ln(F.col("current_a")), F.col("time_s")),
        F.sum(F.col("voltage_v") * F.col("current_a")).alias("_vi"),
        F.sum(F.when(has_v, F.col("current_a") * F.col("current_a"))).alias("_ii"))
    tau = F.try_divide(F.lit(-1.0), F.col("slope"))
    r = F.try_divide(F.col("_vi"), F.col("_ii"))
    return fit.select("test_id", "run_no", F.col("points").alias("points_used"), rnd(tau, 3).alias("tau_s"),
                      rnd(r, 3).alias("r_load_ohm"), rnd(F.try_divide(tau, r), 4).alias("capacitance_f"))


def discharge_fit_curves(samples: DataFrame, n: int = 50) -> DataFrame:
    """Each run's fitted exponential at n evenly spaced times from 0 to its last fitted time."""
    runs = dedupe_bench(samples.where(F.col("run_kind") == "cap_discharge"))
    kept = runs.where((F.col("current_a") > 0.05) & (F.col("current_a") < 1.0))
    fit = kept.groupBy("test_id", "run_no").agg(
        *linear_fit_aggs(F.ln("current_a"), F.col("time_s")), F.max("time_s").alias("hi"))
    fit = fit.select("test_id", "run_no", "hi",
                     F.try_divide(F.lit(-1.0), F.col("slope")).alias("tau"), F.exp("intercept").alias("i0"))
    fit = fit.where(F.col("tau").isNotNull() & F.col("i0").isNotNull())
    return sample_fitted_curve(
        fit, "hi", n, "time_s",
        lambda t: (F.col("i0") * F.exp(-t / F.col("tau"))).alias("current_a"),
        ["test_id", "run_no"])


def iu_sweep_fits(points: DataFrame) -> DataFrame:
    """Least-squares voltage-current line of every I-U sweep of every kind, unrounded."""
    in_volts = F.col("sweep_kind").isin("ui_curve", "electrolyzer_iu")
    y = F.when(in_volts, F.col("voltage_v")).otherwise(F.col("voltage_mv"))
    fit = points.groupBy("test_id", "sweep_kind", "battery").agg(*linear_fit_aggs(y, F.col("current_ma")))
    unit = F.when(F.col("sweep_kind").isin("ui_curve", "electrolyzer_iu"), F.lit("V")).otherwise(F.lit("mV"))
    return fit.select("test_id", "sweep_kind", "battery", unit.alias("unit"), "points", "slope", "intercept")


def flag_out_of_range(specs: DataFrame, samples: DataFrame) -> DataFrame:
    """Charge states under 20 % and electrolyzer efficiencies over 100 %, with the unrounded value."""
    soc = specs.select("test_id", "battery", F.lit(None).cast("double").alias("load_ohm"),
                       F.lit("soc_pct").alias("metric"), (100.0 * F.col("soc")).alias("value")
                       ).where(F.col("value") < 20)
    m = electrolyzer_metrics(samples)
    eff = m.select("test_id", F.lit(None).cast("string").alias("battery"), "load_ohm",
                   F.inline(F.array(F.struct(F.lit("faradaic_eff_pct").alias("metric"), F.col("faradaic").alias("value")),
                                    F.struct(F.lit("energy_eff_pct").alias("metric"), F.col("energy").alias("value"))))
                   ).where(F.col("value") > 100)
    return soc.unionByName(eff)


def check_bench_constraints(samples: DataFrame) -> DataFrame:
    """Primary-key, not-null and allowed-value violations of the bench series table."""
    phase = F.col("phase")
    return check_constraints(
        samples, ["test_id", "run_kind", "run_no", "time_s"],
        not_null={"not_null_phase": (F.col("run_kind") == "cycle_test") & phase.isNull()},
        checks={"check_phase": phase.isNotNull() & ~phase.isin("discharge", "charge")})


def electrolyzer_load_curve_fit(samples: DataFrame, further_loads: DataFrame) -> DataFrame:
    """Faradaic efficiency against mean current over each test's loads, as a least-squares line.

    Every load counts once, however many samples it has. Efficiencies above 100 % stay.
    """
    bench = dedupe_bench(samples.where(F.col("run_kind") == "electrolyzer_run"))
    columns = ["test_id", "load_ohm", "time_s", "current_ma", "h2_volume_ml"]
    runs = bench.select(*columns).unionByName(further_loads.distinct().select(*columns)).where("load_ohm is not null")
    loads = runs.groupBy("test_id", "load_ohm").agg(F.avg("current_ma").alias("i"), F.max("time_s").alias("t"), F.max("h2_volume_ml").alias("v"))
    expected = 2.0 * MOLAR_VOLUME_L * 1000.0 * (F.col("i") / 1000.0) * F.col("t") / (2.0 * FARADAY)
    used = loads.withColumn("efficiency", F.try_divide(100.0 * F.col("v"), expected)).where("efficiency is not null")
    fit = used.groupBy("test_id").agg(*linear_fit_aggs(F.col("efficiency"), F.col("i")))
    return fit.select("test_id", F.col("points").alias("loads"), F.col("slope").alias("slope_pct_per_ma"), F.col("intercept").alias("intercept_pct"))


# PEM stack: cells in series, litres of gas per mole, charge of a mole of electrons, heating value of a litre of hydrogen (J).
STACK_CELLS, MOLAR_VOLUME_L, FARADAY, H2_ENERGY_J_PER_L = 13, 24.05, 96485.0, 12182.8


def pem_stack_efficiency(samples: DataFrame) -> DataFrame:
    """Electrical energy of every fuel-cell stack run against the energy of the hydrogen it used."""
    runs = samples.where((F.col("run_kind") == "pem_stack_run") & F.col("power_w").isNotNull() & F.col("current_a").isNotNull())
    sums = integrate_trapezoid(runs, "time_s", {"e_electrical_j": F.col("power_w"), "charge_c": F.col("current_a")},
                               ["test_id", "run_no"], chunk=BENCH_CHUNK_S, drop_repeats=True)
    h2 = STACK_CELLS * MOLAR_VOLUME_L * F.col("charge_c") / (2 * FARADAY)
    return sums.withColumn("h2_l", h2).select(
        "test_id", "run_no", "samples", "e_electrical_j", "charge_c", "h2_l",
        F.try_divide(100.0 * F.col("e_electrical_j"), H2_ENERGY_J_PER_L * F.col("h2_l")).alias("efficiency_pct"))
