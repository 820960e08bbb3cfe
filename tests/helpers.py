"""Shared test helpers: a local session, DuckDB views and frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def local_spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sweepframe-test-"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(data_dir):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(data_dir, file)}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def frames_differ(got: DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> str | None:
    """None when the Spark result equals the pandas frame (any row order), else a message."""
    g = got.toPandas()
    if list(g.columns) != list(want.columns):
        return f"columns {list(g.columns)} != {list(want.columns)}"
    if len(g) != len(want):
        return f"row count {len(g)} != {len(want)}"
    cols = keys + [c for c in g.columns if c not in keys]
    gr = sorted(_rows(g, cols), key=_sort_key)
    wr = sorted(_rows(want, cols), key=_sort_key)
    for a, b in zip(gr, wr):
        if not all(_close(x, y, rel=rel) for x, y in zip(a, b)):
            return f"row differs: {a} != {b}"
    return None
