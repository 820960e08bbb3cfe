"""Analyses of lab readings whose results are known from elsewhere: the readings and results below are rounded as published."""

import pytest

from sweepframe.plans import battery, hydrogen, production


def numbers(text):
    return [float(x) for x in text.split()]


BATTERIES = {
    "Lead-acid": ("36.5 44.3 56.4 77.5 95.2 117.6 132.4 151.5 177 193 200 200", "2.06 2.05 2.05 2.05 2.05 2.04 2.04 2.04 2.03 2.03 2.05 2.05", (10, 0.17, 2.062)),
    "NiMH": ("23.1 28 35.7 49.1 60.4 74.7 84.2 96.6 113.2 123.7 135 160.5", "1.31 1.30 1.30 1.30 1.30 1.29 1.29 1.29 1.29 1.29 1.28 1.28", (12, 0.18, 1.308)),
    "Li-Ion": ("70 85 108 147.9 180.8 360 440 560 760 910 1210 2100", "3.95 3.94 3.94 3.93 3.92 3.89 3.87 3.84 3.79 3.75 3.70 3.84", (11, 0.22, 3.963)),
}


def test_internal_resistance(spark):
    rows = []
    for name, (current, voltage, _) in BATTERIES.items():
        loads = range(12, 0, -1)  # Only the last one, 1 ohm, matters.
        rows += [(1, "ui_curve", name, float(r), i, u) for r, i, u in zip(loads, numbers(current), numbers(voltage))]
    points = spark.createDataFrame(rows, "test_id long, sweep_kind string, battery string, load_resistance_ohm double, current_ma double, voltage_v double")
    found = {r["battery"]: tuple(r[2:]) for r in battery.internal_resistance(points).collect()}
    assert found == {name: want for name, (_, _, want) in BATTERIES.items()}


def test_cycle_efficiency(spark):
    phases = {"discharge": "1.27 1.26 1.26 1.26 1.26 1.25 1.25 1.25 1.24 1.24 1.24", "charge": "1.27 1.31 1.31 1.32 1.32 1.32 1.33 1.33 1.33 1.34 1.34"}
    rows = [(1, "cycle_test", 1, phase, 30.0 * i, 230.0, u) for phase, voltages in phases.items() for i, u in enumerate(numbers(voltages))]
    samples = spark.createDataFrame(rows, "test_id long, run_kind string, run_no long, phase string, time_s double, current_ma double, voltage_v double")
    assert tuple(battery.cycle_efficiency(samples).first()) == (1, 86.42, 91.18, 94.8)


def test_electrolyzer_and_fuel_cell_sweeps(spark):
    schema = "test_id long, sweep_kind string, sample_no long, setup long, load_resistance_ohm double, current_ma double, voltage_v double, voltage_mv double"
    current = numbers("15.9 17.4 19.4 21.9 25.2 29.9 36.7 47.9 69.6 121.5 145.1 181.5 234")
    voltage = numbers("3.50 3.06 3.07 3.08 3.09 3.10 3.12 3.14 3.19 3.27 3.31 3.36 3.39")
    rows = [(1, "electrolyzer_iu", n, None, 100.0 - n, i, u, None) for n, (i, u) in enumerate(zip(current, voltage))]
    found = hydrogen.electrolyzer_overpotential(spark.createDataFrame(rows, schema)).first()
    assert tuple(found)[1:4] == (12, 3.054, 1.527) and tuple(found)[4:] == (0.594, 1.61)

    current, voltage = numbers("17.4 20.8 26.1 35.8 69.3 79.5 93.5 113.2 134 148 120"), numbers("829 797 760 693 735 685 612 510 343 140 20")
    rows = [(1, "pem_cell_iu", n, 1 if n < 4 else 2, 11.0 - n, i, None, u) for n, (i, u) in enumerate(zip(current, voltage))]
    assert tuple(hydrogen.pem_cell_performance(spark.createDataFrame(rows, schema)).first()) == (1, 57.7, 113.2, 510.0, 4.0, 1092.0, 5.14, 46.7)


def test_production_rounds(spark):
    rounds = spark.createDataFrame([(1, n + 1, "", float(h), float(u), "") for n, (h, u) in enumerate(zip((125, 75, 68, 58), (24, 28, 30, 36)))],
                                   "study_id long, round long, label string, horizon_min double, utilization_pct double, source string")
    found = production.round_improvement(rounds).orderBy("round").collect()
    assert [tuple(r[-2:]) for r in found] == [(None, 0.0), (40.0, 40.0), (9.3, 45.6), (14.7, 53.6)]


@pytest.mark.parametrize("cycle,waiting,want", [
    ("51.5 48.8 54.8 68.6 90.6 108.5 122.8 140.2", "17.2 26.2 21.0 41.9 52.8 73.5 98.0 114.1", (85.7, 48.8, 140.2, 55.6, 64.8)),
    ("43.9 51.3 39.4 38.3 59.8 63.0 62.9 64.2", "16.8 16.7 18.1 22.1 16.5 34.5 40.1 42.0", (52.8, 38.3, 64.2, 25.8, 48.9)),
    ("40 45 35 34 50 53 52 54", "10 10 11 12 8 15 17 18", (45.4, 34.0, 54.0, 12.6, 27.8))])
def test_batches(spark, cycle, waiting, want):
    rows = [(1, 1, n, c, w, "") for n, (c, w) in enumerate(zip(numbers(cycle), numbers(waiting)))]
    batches = spark.createDataFrame(rows, "study_id long, round long, batch long, cycle_min double, waiting_min double, source string")
    # The readings are rounded, which moves a mean on a tie by one in its last place.
    assert tuple(production.batch_kpis(batches).first())[3:8] == pytest.approx(want, abs=0.1001)


@pytest.mark.parametrize("minutes,shares", [
    ({"Rework": 110.229, "Quality Check": 45.873, "A1": 41.097, "A2": 35.942, "Refining": 8.0, "Storage": None, "A3": None}, [45.7, 19.0, 17.0, 14.9, 3.3]),
    ({"A1": 74.205, "Rework": 65.861, "A2": 23.702, "Quality Check": 22.74, "A3": 21.449, "Refining": 8.0, "Storage": None}, [34.4, 30.5, 11.0, 10.5, 9.9, 3.7])])
def test_bottlenecks(spark, minutes, shares):
    stations = spark.createDataFrame([(1, 1, name, m, None) for name, m in minutes.items()],
                                     "study_id long, round long, workstation string, operation_min double, idle_min double")
    found = production.workstation_bottlenecks(stations).orderBy("bottleneck_rank").collect()
    assert [(r["workstation"], r["load_share_pct"]) for r in found] == list(zip(minutes, shares))
