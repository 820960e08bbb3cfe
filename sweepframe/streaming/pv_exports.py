"""Streaming ingestion of PV export workbooks (as cell rows, each file arriving whole).

Every micro-batch is loaded like a batch load and merged by dataset: the
module-summary row and the raw sweep points of a re-sent file replace the
earlier ones, other datasets stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.loaders import PV_SUMMARY_COLUMNS, pv_raw_points, pv_summaries
from ..sources.layouts import strip_xlsx
from ..sources.store import read_table_at, upsert
from . import batch_label


def merge_exports(cells: DataFrame, manifest: DataFrame, summary_table: str, points_table: str,
                  label: str | None = None) -> None:
    """Load the batch's workbooks and merge them into the stored tables by dataset.

    Every workbook leaves a row in both tables, also without a summary sheet
    or points, so that one sent again without them replaces those it had.
    """
    sent = cells.select(strip_xlsx("file").alias("dataset")).distinct()
    summaries = pv_summaries(cells, manifest).withColumn("summarised", F.lit(True))
    upsert(sent.join(summaries, "dataset", "left"), summary_table, label, ["dataset"])
    upsert(pv_raw_points(cells).unionByName(sent, allowMissingColumns=True), points_table, label, ["dataset"])


def start_pv_export_ingest(spark: SparkSession, source: str, manifest: DataFrame, summary_table: str,
                           points_table: str, checkpoint: str, schema, files_per_trigger: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Stream cell files from ``source`` and keep the module-summary and raw-point tables current."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_exports(batch, manifest, summary_table, points_table, batch_label(batch, batch_id))
        finally:
            batch.unpersist()

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def summary_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table_at(spark, table, ["dataset"]).where("summarised").select(*PV_SUMMARY_COLUMNS)


def points_table(spark: SparkSession, table: str) -> DataFrame:
    """The raw sweep points of every workbook as last sent."""
    return read_table_at(spark, table, ["dataset"]).where("sample_no is not null")
