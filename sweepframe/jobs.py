"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, reads what it needs and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the analysis logic
lives in ``sweepframe.plans`` and works on DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (battery, extraction, hydrogen, intake, loaders, model_answers, production, pv, regulator, reports, suites,
                    workbooks)
from .session import new_output_dir
from .sources.tables import MEASUREMENT_TABLES, audit_tables as audit, read_table, write_if_valid, write_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Regulator recordings

def clean_regulator_samples(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Deduplicated, NaN-free regulator samples with canonical topology, stored by recording bucket."""
    out = target or new_output_dir(spark, "clean_regulator_samples")
    return regulator.write_clean_samples(_t(spark, data_dir, "regulator_samples"), out)


def recording_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and capacitor energy over every whole regulator recording."""
    return regulator.recording_energy(_t(spark, data_dir, "regulator_samples"))


def regulator_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy into the capacitor in the first 25 s of each recording, ranked within its test."""
    return regulator.regulator_energy(_t(spark, data_dir, "regulator_samples"))


def peak_input_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample of highest input power in every recording."""
    return regulator.peak_input_power(_t(spark, data_dir, "regulator_samples"))


def capacitor_voltage_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacitor voltage of every recording at 5, 10 and 20 s by linear interpolation."""
    return regulator.capacitor_voltage_at_times(_t(spark, data_dir, "regulator_samples"))


def regulator_time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous capacitor voltage and time step of every clean sample."""
    return regulator.regulator_time_steps(_t(spark, data_dir, "regulator_samples"))


def recording_sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of every recording that are longer than 1.5 times its median step."""
    times = [_t(spark, data_dir, name).select("recording_id", "time_s") for name in ("regulator_samples", "logger_samples")]
    return regulator.recording_sample_gaps(times[0].unionByName(times[1]), _t(spark, data_dir, "recording_rates"))


def capacitor_charge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging cycles of every recording, with peak capacitor voltage and energy."""
    return regulator.capacitor_charge_cycles(_t(spark, data_dir, "regulator_samples"))


def top_recordings_by_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten recordings that delivered the most energy to the capacitor."""
    return regulator.top_recordings_by_energy(recording_energy(spark, data_dir))


def recording_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings, samples, time span, peak voltage and mean input current per rig and topology."""
    return regulator.recording_summary(_t(spark, data_dir, "regulator_samples"))


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recording reduced to one row per half-second bin."""
    return regulator.downsample_series(_t(spark, data_dir, "regulator_samples"))


# Battery tests

def clean_decimal_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faraday balance texts in mixed locales as grams, with a reject flag."""
    return battery.clean_decimal_commas(_t(spark, data_dir, "weighings"))


def faraday_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faraday constant and its error per Faraday test."""
    return battery.faraday_constant(_t(spark, data_dir, "weighings"))


def battery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of charge, capacity and energy density per battery, ranked within each test."""
    return battery.battery_kpis(_t(spark, data_dir, "battery_specs"))


def flag_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """U-I curve points with their exclusion flag and reason."""
    return battery.flag_artifacts(_t(spark, data_dir, "iu_points"))


def internal_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal resistance and open-circuit voltage per battery after artifact exclusion."""
    return battery.internal_resistance(_t(spark, data_dir, "iu_points"))


def fitted_curve_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's fitted U-I line sampled at twenty currents."""
    return battery.fitted_curve_samples(_t(spark, data_dir, "iu_points"))


def cycle_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge and charge energy per cycle test and the voltage efficiency."""
    return battery.cycle_efficiency(_t(spark, data_dir, "bench_samples"))


# Hydrogen, fuel cells and capacitor discharges

def extract_embedded_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text PEM block and burner weighings as grams, with a reject flag."""
    return hydrogen.extract_embedded_numbers(_t(spark, data_dir, "weighings"))


def electrolyzer_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rate, Faradaic and energy efficiency per electrolyzer run and load."""
    return hydrogen.electrolyzer_efficiency(_t(spark, data_dir, "bench_samples"))


def electrolyzer_overpotential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposition voltage, overpotential and electrolyte resistance per electrolyzer sweep."""
    return hydrogen.electrolyzer_overpotential(_t(spark, data_dir, "iu_points"))


def pem_cell_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak power point and internal resistance per PEM cell sweep."""
    return hydrogen.pem_cell_performance(_t(spark, data_dir, "iu_points"))


def sofc_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """SOFC peak power, resistance, electrical and fuel energy and efficiency per burner weighing."""
    return hydrogen.sofc_performance(_t(spark, data_dir, "iu_points"), _t(spark, data_dir, "bench_samples"),
                                     _t(spark, data_dir, "weighings"))


def discharge_time_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time constant and initial current of every capacitor discharge run."""
    return hydrogen.discharge_time_constants(_t(spark, data_dir, "bench_samples"))


def discharge_capacitance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacitance of every capacitor discharge run from its time constant and fitted load resistance."""
    return hydrogen.discharge_capacitance(_t(spark, data_dir, "bench_samples"))


def discharge_fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each discharge run's fitted exponential sampled at fifty times."""
    return hydrogen.discharge_fit_curves(_t(spark, data_dir, "bench_samples"))


def iu_sweep_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voltage-current line of every I-U sweep of every kind."""
    return hydrogen.iu_sweep_fits(_t(spark, data_dir, "iu_points"))


def flag_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge states under 20 % and electrolyzer efficiencies over 100 %."""
    return hydrogen.flag_out_of_range(_t(spark, data_dir, "battery_specs"), _t(spark, data_dir, "bench_samples"))


def check_constraints(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Key, not-null and allowed-value violations of the bench series; writes the table when there are none."""
    samples, report = _t(spark, data_dir, "bench_samples"), new_output_dir(spark, "bench_violations")
    write_table(hydrogen.check_bench_constraints(samples), report)
    violations = spark.read.parquet(report)
    write_if_valid(samples, violations, target or new_output_dir(spark, "bench_samples"))
    return violations


# Production planning

def round_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon reduction per round against the previous and the first round of its study."""
    return production.round_improvement(_t(spark, data_dir, "production_rounds"))


def batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch count, cycle-time statistics and waiting share per study and round."""
    return production.batch_kpis(_t(spark, data_dir, "production_batches"))


def workstation_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workstation share of operation time per round, ranked to find the bottleneck."""
    return production.workstation_bottlenecks(_t(spark, data_dir, "production_stations"))


def reconcile_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each study's reported round 4 restates round 3."""
    return production.reconcile_rounds(_t(spark, data_dir, "production_batches"))


# Photovoltaics

def pv_module_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isc, Voc, peak power, fill factor and efficiency per sweep beside the instrument's values."""
    return pv.pv_module_kpis(_t(spark, data_dir, "pv_points"), _t(spark, data_dir, "pv_sweeps"))


def pv_irradiance_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear response of Isc and peak power to irradiance per campaign."""
    return pv.pv_irradiance_response(_t(spark, data_dir, "pv_points"), _t(spark, data_dir, "pv_sweeps"))


def pv_shading_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-power loss of shaded sweeps against their campaign's reference sweeps."""
    return pv.pv_shading_loss(_t(spark, data_dir, "pv_points"), _t(spark, data_dir, "pv_sweeps"))


def pv_first_point_isc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-circuit current at the least non-negative voltage of each sweep."""
    return pv.pv_first_point_isc(_t(spark, data_dir, "pv_points"))


def validate_against_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of recomputed Isc and peak power from the instrument's values."""
    return pv.validate_against_instrument(_t(spark, data_dir, "pv_points"), _t(spark, data_dir, "pv_sweeps"))


# Workbook cells

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "workbook_cells")


def extract_named_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Faraday block of every battery workbook, from scattered cell addresses."""
    return workbooks.extract_named_cells(_cells(spark, data_dir))


def extract_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-of-charge block of every battery workbook, blank rows kept."""
    return workbooks.extract_range(_cells(spark, data_dir))


def extract_offset_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch records of production round sheets, matched by offset from their anchors."""
    return workbooks.extract_offset_blocks(_cells(spark, data_dir))


def extract_header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacitor discharge exports with columns chosen by header text."""
    return workbooks.extract_header_table(_cells(spark, data_dir))


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production time cells as minutes."""
    return workbooks.normalize_durations(_cells(spark, data_dir))


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery labels mapped to canonical chemistry names."""
    return workbooks.map_labels(_cells(spark, data_dir))


def unpivot_ui_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """U-I sheet chemistry column pairs as one labelled row per chemistry and load."""
    return workbooks.unpivot_ui_groups(_cells(spark, data_dir))


def keep_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw PV sweep rows whose voltage and current are numbers."""
    return workbooks.keep_numeric_rows(_cells(spark, data_dir))


def render_sheet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every worksheet as a plain text dump."""
    return workbooks.render_sheet_text(_cells(spark, data_dir))


def find_duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks with identical content under different names."""
    return workbooks.find_duplicate_workbooks(_cells(spark, data_dir))


# Field extraction and model answers

def extract_fields_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight PV summary fields read from rendered IV-Summary texts by the pattern baseline."""
    return extraction.extract_fields_regex(_cells(spark, data_dir))


def extract_fields_model(spark: SparkSession, data_dir: str, model_factory=None, provider: str | None = None) -> DataFrame:
    """Rendered IV-Summary texts sent to a model; the pattern baseline answers when none is given."""
    texts = extraction.summary_texts(_cells(spark, data_dir))
    return extraction.extract_fields_model(texts, model_factory, provider)


def refresh_model_extraction(spark: SparkSession, data_dir: str, target: str | None = None, provider: str = "provider_a",
                             model_factory=None) -> DataFrame:
    """The eight PV summary fields of every file, asking the model only for texts without a usable stored answer."""
    return model_answers.refresh_model_extraction(
        _cells(spark, data_dir), _t(spark, data_dir, "model_responses"),
        target or new_output_dir(spark, "model_answers"), provider, model_factory)


def parse_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields of raw PV model answers, flagging answers that are not JSON objects."""
    return extraction.parse_model_responses(_t(spark, data_dir, "model_responses"))


def score_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's extracted PV fields scored against the instrument values."""
    return extraction.score_fields(_t(spark, data_dir, "model_responses"), _t(spark, data_dir, "pv_sweeps"))


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, fail and missing counts and accuracy per provider."""
    return extraction.extraction_accuracy(_t(spark, data_dir, "model_responses"), _t(spark, data_dir, "pv_sweeps"))


def structure_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from model answers about battery reports."""
    return reports.structure_reports(_t(spark, data_dir, "model_responses"))


def check_report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausibility rules per structured report."""
    return reports.check_report_quality(_t(spark, data_dir, "model_responses"))


def report_screening(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """A verdict per report answer; stores the structured reports and quarantines unparsable answers."""
    responses = _t(spark, data_dir, "model_responses")
    out = target or new_output_dir(spark, "report_screening")
    reports.structure_reports(responses).write.mode("overwrite").parquet(f"{out}/structured_reports")
    reports.unparsable_reports(responses).write.mode("overwrite").parquet(f"{out}/quarantine")
    return reports.report_screening(responses)


def product_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All structured battery reports of each product together."""
    return reports.product_report_history(_t(spark, data_dir, "model_responses"))


def pem_stack_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electrical energy, hydrogen use and efficiency of every fuel-cell stack run."""
    return hydrogen.pem_stack_efficiency(_t(spark, data_dir, "bench_samples"))


def pv_power_at_stc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak power of every sweep translated to standard test conditions."""
    return pv.pv_power_at_stc(*(_t(spark, data_dir, name) for name in ("pv_points", "pv_sweeps", "pv_temperature_sweeps")))


def trace_reported_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported production round that restates each measured one, batch by batch."""
    return production.trace_reported_rounds(_t(spark, data_dir, "production_batches"))


# Loading, storing and suites

def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input table with its column count and row count."""
    return audit({name: _t(spark, data_dir, name) for name in MEASUREMENT_TABLES})


def load_pv_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """PV export workbooks into the module-summary and raw-point tables, with manifest metadata."""
    out = target or new_output_dir(spark, "pv_exports")
    return loaders.load_pv_exports(_cells(spark, data_dir), _t(spark, data_dir, "pv_sweeps"), out)


def upsert_pv_measurements(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge newly loaded PV exports into the stored module-summary table by dataset."""
    out = target or new_output_dir(spark, "pv_measurement")
    sweeps = _t(spark, data_dir, "pv_sweeps")
    stored = sweeps.select(*loaders.PV_SUMMARY_COLUMNS)
    from .sources.store import replace_table
    replace_table(stored, out)
    batch = loaders.pv_summaries(_cells(spark, data_dir), sweeps)
    return loaders.upsert_pv_measurements(batch, out)


def load_battery_workbooks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Battery lab sheets into the Faraday, state-of-charge, U-I curve and cycle-test tables."""
    out = target or new_output_dir(spark, "battery_workbooks")
    return loaders.load_battery_workbooks(_cells(spark, data_dir), out)


def load_hydrogen_workbooks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hydrogen, fuel-cell and transient sheets into their nine typed tables."""
    out = target or new_output_dir(spark, "hydrogen_workbooks")
    return loaders.load_hydrogen_workbooks(_cells(spark, data_dir), out)


def load_production_workbooks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Production-round sheets into typed batch and workstation tables, times in minutes."""
    out = target or new_output_dir(spark, "production_workbooks")
    return loaders.load_production_workbooks(_cells(spark, data_dir), out)


def workbook_intake(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """A mixed folder of workbooks sorted by content and loaded; what became of each file."""
    out = target or new_output_dir(spark, "workbook_intake")
    return intake.load_mixed_workbooks(_cells(spark, data_dir), _t(spark, data_dir, "pv_sweeps"), out)


def workbooks_to_results(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw workbooks of every kind through loading and all analyses to stored results; pass ``target`` again to resume."""
    out = target or new_output_dir(spark, "workbooks_to_results")
    return intake.workbooks_to_results(_cells(spark, data_dir), _t(spark, data_dir, "pv_sweeps"), out)


def electrolyzer_load_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faradaic efficiency against current across each test's loads, as a fitted line."""
    return hydrogen.electrolyzer_load_curve_fit(_t(spark, data_dir, "bench_samples"), _t(spark, data_dir, "electrolyzer_load_samples"))


def pv_temperature_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of voltage and peak power with module temperature per campaign."""
    return pv.pv_temperature_coefficients(_t(spark, data_dir, "pv_temperature_sweeps"))


def battery_analysis_suite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The four battery analyses over all tests, each stored as its own table."""
    out = target or new_output_dir(spark, "battery_suite")
    return suites.run_analyses({
        "faraday_constant": lambda: faraday_constant(spark, data_dir),
        "battery_kpis": lambda: battery_kpis(spark, data_dir),
        "internal_resistance": lambda: internal_resistance(spark, data_dir),
        "cycle_efficiency": lambda: cycle_efficiency(spark, data_dir),
    }, out)


def hydrogen_analysis_suite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The six hydrogen, fuel-cell and transient analyses, each stored as its own table."""
    out = target or new_output_dir(spark, "hydrogen_suite")
    return suites.run_analyses({
        "electrolyzer_efficiency": lambda: electrolyzer_efficiency(spark, data_dir),
        "electrolyzer_overpotential": lambda: electrolyzer_overpotential(spark, data_dir),
        "pem_cell_performance": lambda: pem_cell_performance(spark, data_dir),
        "sofc_performance": lambda: sofc_performance(spark, data_dir),
        "discharge_time_constants": lambda: discharge_time_constants(spark, data_dir),
        "regulator_energy": lambda: regulator_energy(spark, data_dir),
    }, out)


def production_analysis_suite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The three production-planning analyses, each stored as its own table."""
    out = target or new_output_dir(spark, "production_suite")
    return suites.run_analyses({
        "round_improvement": lambda: round_improvement(spark, data_dir),
        "batch_kpis": lambda: batch_kpis(spark, data_dir),
        "workstation_bottlenecks": lambda: workstation_bottlenecks(spark, data_dir),
    }, out)


def pv_analysis_suite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The three photovoltaic analyses, each stored as its own table."""
    out = target or new_output_dir(spark, "pv_suite")
    return suites.run_analyses({
        "pv_module_kpis": lambda: pv_module_kpis(spark, data_dir),
        "pv_irradiance_response": lambda: pv_irradiance_response(spark, data_dir),
        "pv_shading_loss": lambda: pv_shading_loss(spark, data_dir),
    }, out)


def extraction_json_roundtrip(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Pattern-baseline results written as JSON lines and in the nested shape, read back from the nested one."""
    out = target or new_output_dir(spark, "extraction_json")
    rows = extraction.extract_fields_regex(_cells(spark, data_dir)).select(
        F.lit(extraction.BASELINE_PROVIDER).alias("provider"), "dataset", "field", "value")
    extraction.write_results_lines(rows, f"{out}/lines")
    extraction.write_results_nested(rows, f"{out}/nested")
    return extraction.read_results_nested(spark, f"{out}/nested")


def pv_extraction_evaluation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Render, extract with the pattern baseline, save as JSON lines, read back and score."""
    out = target or new_output_dir(spark, "pv_extraction_evaluation")
    rows = extraction.extract_fields_regex(_cells(spark, data_dir)).select(
        F.lit(extraction.BASELINE_PROVIDER).alias("provider"), "dataset", "field", "value")
    extraction.write_results_lines(rows, f"{out}/extracted")
    back = extraction.read_results_lines(spark, f"{out}/extracted")
    scores = extraction.score_values(back, _t(spark, data_dir, "pv_sweeps"))
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    return extraction.accuracy(stored, extraction.BASELINE_PROVIDER)
