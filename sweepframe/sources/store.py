"""Keyed tables on shared storage: full replace, and merge by key.

A stored table is a folder of versions. A merge writes its own rows as the next
version and neither reads nor changes what is stored; readers take, for each
key, the rows of the latest version that has it. A version counts once it is
marked as finished, so a crash leaves the table as it was. A merge may carry a
label, such as a stream's id and batch number; what is stored under a label is
not stored again, so a replayed micro-batch changes nothing. A table takes one
writer at a time.

Merges that name their key are rolled up: ``FAN_IN`` in a row become one part,
and as many of those one larger part. Readers so open few parts however many
merges there were, and a row is rewritten only about log(merges) times.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "table_version"
FINISHED = "_finished"
FAN_IN = 16


class Part(NamedTuple):
    """A finished part: the ``whole`` table as of a version, the rows of a ``merge``, or merges ``rolled`` into one.

    It stands for the versions from ``first`` to ``version``.
    """

    version: int
    kind: str
    path: str
    label: str
    first: int
    level: int = 0


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_parts(spark: SparkSession, target: str) -> list[Part]:
    """Every finished part of the table at ``target``, oldest first, from one listing of their marks."""
    folder, fs = _folder(spark, f"{target}/{FINISHED}")
    parts = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        kind, version, label = (name + "--").split("-", 2)
        if kind in ("whole", "merge"):
            parts.append(Part(int(version), kind, f"{target}/{name}", label[:-2], int(version)))
        elif kind == "rolled":
            first, level = label[:-2].split("-")
            parts.append(Part(int(version), kind, f"{target}/{name}", "", int(first), int(level)))
    return sorted(parts)


def current_parts(spark: SparkSession, target: str) -> list[Part]:
    """The parts a reader needs: the last whole table and, after it, the largest that hold each merge."""
    parts = finished_parts(spark, target)
    current = [p for p in parts if p.kind == "whole"][-1:]
    last = current[0].version if current else -1
    for part in sorted(parts, key=lambda p: (p.first, -p.version, -p.level)):
        if part.first > last:
            current.append(part)
            last = part.version
    return current


def next_version(spark: SparkSession, target: str) -> int:
    return max((p.version for p in finished_parts(spark, target)), default=-1) + 1


def write_part(rows: DataFrame, target: str, name: str) -> None:
    """Write rows with their versions, then mark them as finished."""
    rows.write.mode("overwrite").parquet(f"{target}/{name}")
    mark, fs = _folder(rows.sparkSession, f"{target}/{FINISHED}/{name}")
    fs.create(mark, True).close()


def of_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn(VERSION, F.lit(version).cast("long"))


def replace_table(rows: DataFrame, target: str) -> None:
    """Make ``rows`` the whole table; readers see the earlier one until the write has finished."""
    version = next_version(rows.sparkSession, target)
    write_part(of_version(rows, version), target, f"whole-{version}")


def is_stored(spark: SparkSession, target: str, label: str) -> bool:
    """Whether a merge of this label has been stored."""
    return any(p.label == label for p in finished_parts(spark, target))


def upsert(batch: DataFrame, target: str, label: str | None = None, key: Sequence[str] = ()) -> None:
    """Merge ``batch`` into the table at ``target``: its rows replace stored ones with the same key.

    The merge comes after all others. With a ``label`` that is stored already, nothing happens.
    With the table's ``key``, earlier merges are rolled up once there are ``FAN_IN`` in a row.
    """
    spark = batch.sparkSession
    if label is None or not is_stored(spark, target, label):
        version = next_version(spark, target)
        write_part(of_version(batch, version), target, f"merge-{version}-{label}" if label else f"merge-{version}")
    if key:
        roll_up(spark, target, key)


def latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each ``key``, the rows of the latest version that has it."""
    newest = F.max(VERSION).over(Window.partitionBy(*key))
    return rows.withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest")).drop("_newest")


def roll_up(spark: SparkSession, target: str, key: Sequence[str]) -> None:
    """Join the last parts of equal level into one, in order of ``key``, while there are ``FAN_IN`` of them."""
    while True:
        parts = [p for p in current_parts(spark, target) if p.kind != "whole"]
        level = parts[-1].level if parts else 0
        above = max((i for i, p in enumerate(parts) if p.level != level), default=-1)
        last = parts[above + 1:]
        if len(last) < FAN_IN:
            return
        rows = latest(spark.read.parquet(*[p.path for p in last]), key)
        write_part(rows.repartitionByRange(*key).sortWithinPartitions(*key), target, f"rolled-{last[-1].version}-{last[0].first}-{level + 1}")


def read_versions(spark: SparkSession, target: str) -> DataFrame:
    """All rows of the parts in use, with the version that brought them."""
    return spark.read.parquet(*[p.path for p in current_parts(spark, target)])


def read_table_at(spark: SparkSession, target: str, key: Sequence[str]) -> DataFrame:
    """The stored table: for each ``key``, the rows of the latest version that has it."""
    rows = read_versions(spark, target)
    return (latest(rows, key) if len(current_parts(spark, target)) > 1 else rows).drop(VERSION)


def compact(spark: SparkSession, target: str, key: Sequence[str]) -> None:
    """Write the table as of its last version in one piece, so that readers no longer need the merges before.

    Run it between merges. Earlier versions stay on storage for whoever still reads them.
    """
    parts = current_parts(spark, target)
    if len(parts) > 1:
        version = parts[-1].version
        write_part(of_version(read_table_at(spark, target, key), version), target, f"whole-{version}")
