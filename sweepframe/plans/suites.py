"""Run a named set of analyses and store each result as its own table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_analyses(analyses: dict[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """Write each analysis result to ``target/<name>`` (replacing earlier results).

    Returns one row per analysis with the number of rows its stored result
    holds, counted by Spark from the written table; an empty result gives 0.
    """
    counts = []
    spark = None
    for name, build in analyses.items():
        df = build()
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        stored = spark.read.parquet(f"{target}/{name}")
        counts.append(stored.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .select(F.lit(name).alias("analysis"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
