"""Several tables that change together: readers see all tables of a load, or those of the load before.

A set of tables is written to a folder of its own. A mark is put there once all
of them are complete; until then, and after a crash, the last marked set counts.
The mark may name the input that the set was made from, so that a restart can
tell which sets it needn't make again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARK = "_COMPLETE"


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, fs = _folder(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def finished_sets(spark: SparkSession, target: str) -> dict[int, str]:
    """The number of every complete set below ``target``, and the input that it was made from."""
    found = {}
    for name in _names(spark, target):
        if name.startswith("set-"):
            marks = [n.removeprefix(MARK).removeprefix("-") for n in _names(spark, f"{target}/{name}") if n.startswith(MARK)]
            if marks:
                found[int(name.removeprefix("set-"))] = marks[0]
    return found


def conform(rows: DataFrame, schema: str) -> DataFrame:
    """The columns of a schema in its order and types; a value that does not fit its type stops the write."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def write_tables(tables: Mapping[str, DataFrame], target: str, made_from: str = "", schemas: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Write all ``tables`` as the current set below ``target``, and return them as stored.

    Tables named in ``schemas`` (DDL) get exactly those columns and types.
    """
    spark = next(iter(tables.values())).sparkSession
    taken = [int(name.removeprefix("set-")) for name in _names(spark, target) if name.startswith("set-")]  # unfinished ones too
    path = f"{target}/set-{max(taken, default=-1) + 1}"
    for name, rows in tables.items():
        rows = conform(rows, schemas[name]) if schemas and name in schemas else rows
        rows.write.parquet(f"{path}/{name}")
    mark, fs = _folder(spark, f"{path}/{MARK}-{made_from}" if made_from else f"{path}/{MARK}")
    fs.create(mark, True).close()
    return read_tables(spark, target)


def read_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the last complete set."""
    path = f"{target}/set-{max(finished_sets(spark, target))}"
    return {name: spark.read.parquet(f"{path}/{name}") for name in sorted(_names(spark, path)) if not name.startswith("_")}
