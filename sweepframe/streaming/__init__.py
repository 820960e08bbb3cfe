"""Incremental ingestion with Structured Streaming.

Each stream reads files as they land, processes every micro-batch with
``foreachBatch`` and merges it into keyed tables on shared storage. Merges are
labelled with the stream's id and the batch number, so a micro-batch replayed
after a failure is stored once, while another stream, or one with a new
checkpoint, adds to what is stored. The streaming checkpoint records which
files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def batch_label(batch: DataFrame, batch_id: int) -> str:
    """The id that a stream keeps over restarts from its checkpoint, with the batch number."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
