"""Streaming ingestion of regulator samples and running recording energies.

Samples may arrive late, however far behind their recording; none is dropped
for lateness, so there is no watermark. Instead of keeping per-recording state
in memory, the stored samples are the state: every micro-batch adds those that
are not stored yet, in order of recordings. The energy of a recording is kept as
per-time-bucket summaries. A late sample only makes its own bucket be
recomputed; whole-recording totals combine the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.regulator import (CLEAN_COLUMNS, RECORDING_CHUNK_S, clean_regulator_samples, energy_from_summaries,
                               recording_chunk_summaries)
from ..sources.store import current_parts, read_table_at, read_versions, upsert
from . import batch_label

SAMPLE_KEY = ["recording_id", "time_s"]
SUMMARY_KEY = ["recording_id", "_chunk"]
PARTITIONS = "spark.sql.shuffle.partitions"
TASK_ROWS = 500_000


@contextmanager
def partitions_for(batch: DataFrame) -> Iterator[None]:
    """Shuffle a large micro-batch into more partitions, as streams run without adaptive ones; no task grows with it."""
    conf = batch.sparkSession.conf
    before = conf.get(PARTITIONS)
    conf.set(PARTITIONS, str(max(int(before), batch.count() // TASK_ROWS)))
    try:
        yield
    finally:
        conf.set(PARTITIONS, before)


def stored_near(batch: DataFrame, table: str) -> DataFrame | None:
    """Stored samples from the batch's first recording to its last; files lie in that order, so readers skip others."""
    spark = batch.sparkSession
    if not current_parts(spark, table):
        return None
    first, last = batch.agg(F.min("recording_id"), F.max("recording_id")).first()
    return read_versions(spark, table).where(F.col("recording_id").between(first, last))


def append_samples(batch: DataFrame, table: str, label: str) -> None:
    """Store the batch's clean samples, without those that are stored already."""
    fresh, stored = clean_regulator_samples(batch), stored_near(batch, table)
    if stored is not None:
        fresh = fresh.join(stored.select(*SAMPLE_KEY), SAMPLE_KEY, "left_anti")
    upsert(fresh.sortWithinPartitions(*SAMPLE_KEY), table, label, SAMPLE_KEY)


def refresh_chunk_summaries(batch: DataFrame, table: str, summaries: str, label: str,
                            chunk: float = RECORDING_CHUNK_S) -> None:
    """Recompute the energy summaries of every time bucket the batch touched, from all its stored samples."""
    bucket = F.floor(F.col("time_s") / F.lit(chunk)).alias("_chunk")
    touched = batch.select("recording_id", bucket).distinct().persist()
    try:
        rows = stored_near(touched, table).withColumn("_chunk", bucket).join(touched, ["recording_id", "_chunk"], "left_semi")
        upsert(recording_chunk_summaries(rows.select(*CLEAN_COLUMNS), chunk), summaries, label, SUMMARY_KEY)
    finally:
        touched.unpersist()


def _source(spark: SparkSession, source: str, schema, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def start_regulator_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, schema,
                           files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream sample files from ``source`` into the clean table at ``table``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        with partitions_for(batch):
            append_samples(batch, table, batch_label(batch, batch_id))

    writer = (_source(spark, source, schema, files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_recording_energy(spark: SparkSession, source: str, table: str, summaries: str, checkpoint: str,
                           schema, files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream sample files into the clean table and keep per-bucket energy summaries current."""
    def each(batch: DataFrame, batch_id: int) -> None:
        with partitions_for(batch):
            append_samples(batch, table, batch_label(batch, batch_id))
            refresh_chunk_summaries(batch, table, summaries, batch_label(batch, batch_id))

    writer = (_source(spark, source, schema, files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The streamed clean sample table."""
    return read_versions(spark, table).select(*CLEAN_COLUMNS)


def recording_energy_table(spark: SparkSession, summaries: str) -> DataFrame:
    """Current whole-recording energies from the stored bucket summaries."""
    return energy_from_summaries(read_table_at(spark, summaries, SUMMARY_KEY))
