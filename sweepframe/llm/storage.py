"""Tables written once to the shared folder and read back, so that later steps don't compute them again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sweepframe.session import new_output_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_listening: list[list[str]] = []


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have the shuffle files of each query go when it ends; Spark otherwise keeps them until the driver collects garbage."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder below the shared one and return the written table."""
    path = new_output_dir(rows.sparkSession, name)
    for made in _listening:
        made.append(path)
    with shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def folders_made() -> Iterator[list[str]]:
    """The folders that ``stored`` makes while the context is open."""
    made: list[str] = []
    _listening.append(made)
    try:
        yield made
    finally:
        _listening[:] = [other for other in _listening if other is not made]


def remove_folders(spark: SparkSession, made: list[str]) -> None:
    """Remove folders that ``folders_made`` has listed, once nothing reads them any more."""
    jvm = spark.sparkContext._jvm
    for folder in made:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
