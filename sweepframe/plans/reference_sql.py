"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<query>.sql`` file runs over the input tables registered as views
under their own names. ``{clean}`` expands to the shared CTE that deduplicates
regulator samples; the other placeholders name further shared CTEs. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Placeholder in a statement -> shared CTE file (``_<name>_cte.sql``).
_FRAGMENTS = {
    "clean": "clean_regulator",
    "bench": "bench_dedup",
    "ui_fit": "ui_fit",
    "electrolyzer": "electrolyzer",
    "discharge_fit": "discharge_fit",
    "pv_figures": "pv_figures",
    "pv_texts": "pv_texts",
    "responses": "responses",
    "scores": "scores",
    "report_rules": "report_rules",
    "pv_load": "pv_load",
}

# Suites store several analyses and report each result's row count.
SUITES = {
    "battery_analysis_suite": ["faraday_constant", "battery_kpis", "internal_resistance", "cycle_efficiency"],
    "hydrogen_analysis_suite": ["electrolyzer_efficiency", "electrolyzer_overpotential", "pem_cell_performance",
                                "sofc_performance", "discharge_time_constants", "regulator_energy"],
    "pv_analysis_suite": ["pv_module_kpis", "pv_irradiance_response", "pv_shading_loss"],
}


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}_cte.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The reference statement for one query, with shared CTEs expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for token, fragment in _FRAGMENTS.items():
        if "{" + token + "}" in text:
            text = text.replace("{" + token + "}", _fragment(fragment))
    return text


def suite_sql(names: list[str]) -> str:
    """Row counts of several analyses, one row per analysis."""
    parts = [f"SELECT '{n}' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM ({reference_sql(n)})" for n in names]
    return "\nUNION ALL\n".join(parts)


def all_reference_sql() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    out = {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
    out.update({name: suite_sql(names) for name, names in SUITES.items()})
    return out
