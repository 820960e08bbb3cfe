"""sweepframe: measurement-data analytics on Spark.

Turns bench measurements (energy-storage tests, hydrogen cells, capacitor and
regulator transients, production-planning studies, photovoltaic sweeps, raw
workbook cells and model answers) into clean tables and engineering metrics.
Every analysis is a function from DataFrames to a DataFrame, keyed so one job
covers many rigs, tests and recordings at once.
"""

__all__ = ["jobs"]
