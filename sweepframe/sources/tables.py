"""Reading and writing the measurement tables.

Every input table lives as Parquet below one data folder, one file or folder
per table, named after the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The measurement tables a data folder holds, in load order.
MEASUREMENT_TABLES = [
    "regulator_samples",
    "bench_samples",
    "iu_points",
    "weighings",
    "battery_specs",
    "production_batches",
    "production_stations",
    "production_rounds",
    "pv_sweeps",
    "pv_points",
    "workbook_cells",
    "model_responses",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One measurement table as a DataFrame; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, target: str, mode: str = "overwrite",
                partition_by: Iterable[str] = (), sort_within: Iterable[str] = ()) -> None:
    """Write a table as Parquet. ``overwrite`` makes a rerun replace earlier contents."""
    out = df
    sort_cols = list(sort_within)
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    writer = out.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(target)


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, number of top-level columns and row count."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(df.columns)).cast("bigint").alias("columns"),
                F.col("rows").cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(df: DataFrame, primary_key: list[str],
                      not_null: dict[str, Column] | None = None,
                      checks: dict[str, Column] | None = None) -> DataFrame:
    """Violations of a table's primary key, NOT NULL and CHECK rules.

    ``not_null`` and ``checks`` map a rule name to a boolean Column that is true
    on an offending row (a NULL result passes, as a SQL CHECK does). Returns one
    row per rule and key value with at least one offending row, with the number
    of offending rows; the primary-key rule counts every row sharing the key.
    """
    offending = {"primary_key": F.when(F.count("*") > 1, F.count("*")).otherwise(0)}
    offending |= {name: F.count_if(offends) for name, offends in {**(not_null or {}), **(checks or {})}.items()}
    counts = F.array(*[F.struct(F.lit(name).alias("rule"), rows.cast("bigint").alias("rows")) for name, rows in offending.items()])
    by_key = df.groupBy(*primary_key).agg(counts.alias("_rules"))
    return by_key.select(*primary_key, F.inline("_rules")).where("rows > 0").select("rule", *primary_key, "rows")


def write_if_valid(df: DataFrame, violations: DataFrame, target: str, **kwargs) -> bool:
    """Write ``df`` only when ``violations`` is empty; returns whether it wrote."""
    if not violations.isEmpty():
        return False
    write_table(df, target, **kwargs)
    return True
