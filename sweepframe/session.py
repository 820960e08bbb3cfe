"""Session helpers: where jobs keep the tables they write.

Jobs that store results (suites, loaders, streams) write below the shared
folder the cluster names in ``spark.checkpoint.dir``; the same folder holds
checkpoints that cut long lineages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a machine-local fallback would break on
    a cluster, where executors must see the same files.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sweepframe/{name}-{uuid.uuid4().hex[:12]}"
