"""Streams over sample files landing in two waves, with a restart between them.

The second wave repeats files of the first and carries samples that belong
before ones already stored (late samples). The streamed tables must equal the
batch jobs over the whole input.
"""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sweepframe import jobs
from sweepframe.plans.regulator import clean_regulator_samples
from sweepframe.sources.store import replace_table
from sweepframe.streaming import regulator
from tests.helpers import frames_differ, scale_dir


def _waves(spark):
    samples = spark.read.parquet(os.path.join(scale_dir("odd"), "regulator_samples.parquet"))
    late = F.pmod(F.xxhash64("recording_id", "time_s"), F.lit(3)) == 0
    return samples, samples.where(~late), samples.where(late).unionByName(samples.where(~late).limit(50))


def _run(spark, start, source, first, second):
    for wave in (first, second):
        wave.repartition(2).write.mode("append").parquet(source)
        start().awaitTermination()


def test_ingest_equals_batch_clean_table(spark):
    samples, first, second = _waves(spark)
    base = tempfile.mkdtemp(prefix="sweepframe-stream-")
    source, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    _run(spark, lambda: regulator.start_regulator_ingest(spark, source, table, ckpt, samples.schema),
         source, first, second)
    want = jobs.clean_regulator_samples(spark, scale_dir("odd")).toPandas()
    msg = frames_differ(regulator.clean_table(spark, table), want, ["recording_id", "time_s"])
    assert msg is None, msg


def test_running_energy_equals_batch_energy(spark):
    samples, first, second = _waves(spark)
    base = tempfile.mkdtemp(prefix="sweepframe-stream-")
    source, table, summ, ckpt = f"{base}/landing", f"{base}/table", f"{base}/summ", f"{base}/ckpt"
    _run(spark, lambda: regulator.start_recording_energy(spark, source, table, summ, ckpt, samples.schema),
         source, first, second)
    want = jobs.recording_energy(spark, scale_dir("odd")).toPandas()
    msg = frames_differ(regulator.recording_energy_table(spark, summ), want, ["recording_id"], rel=1e-9)
    assert msg is None, msg


def _land(spark, rows, folder):
    spark.createDataFrame(rows, "recording_id long, test_id long, rig string, topology string, time_s double, i_in_a double, u_in_v double,"
                          " i_cap_a double, u_cap_v double, logged_at timestamp").coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).schema


def _sample(recording, time_s, day=1):
    return recording, 1, "RG-1", "PWM", time_s, 1.0, 2.0, 1.0, 1.0, datetime(2025, 3, day)


def test_a_new_checkpoint_adds_and_repeats_write_nothing(spark):
    base = tempfile.mkdtemp(prefix="sweepframe-stream-")
    table = f"{base}/table"
    replace_table(clean_regulator_samples(spark.createDataFrame([_sample(9, 0.0)], _land(spark, [_sample(1, 0.0)], f"{base}/a"))), table)
    for name, rows in (("b", [_sample(1, 0.0), _sample(1, 1.0)]), ("c", [_sample(2, 0.0)]), ("d", [_sample(1, 1.0), _sample(1, 0.0)])):
        schema = _land(spark, rows, f"{base}/{name}")
        regulator.start_regulator_ingest(spark, f"{base}/{name}", table, f"{base}/ckpt-{name}", schema).awaitTermination()
    assert sorted((r["recording_id"], r["time_s"]) for r in regulator.clean_table(spark, table).collect()) == [(1, 0.0), (1, 1.0), (2, 0.0), (9, 0.0)]


def test_a_sample_logged_days_late_counts(spark):
    base = tempfile.mkdtemp(prefix="sweepframe-stream-")
    for rows in ([_sample(1, 0.0), _sample(1, 1.0), _sample(1, 3.0)], [_sample(1, 2.0, day=5)]):
        schema = _land(spark, rows, f"{base}/in")
        regulator.start_recording_energy(spark, f"{base}/in", f"{base}/table", f"{base}/sums", f"{base}/ckpt", schema).awaitTermination()
    row = regulator.recording_energy_table(spark, f"{base}/sums").first()
    assert (row["samples"], row["e_cap_j"], row["e_in_j"]) == (4, 3.0, 6.0)


def test_large_batches_shuffle_into_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(regulator, "TASK_ROWS", 10)
    before = spark.conf.get(regulator.PARTITIONS)
    with regulator.partitions_for(spark.range(400)):
        assert spark.conf.get(regulator.PARTITIONS) == "40"
    with regulator.partitions_for(spark.range(1)):
        assert spark.conf.get(regulator.PARTITIONS) == before
    assert spark.conf.get(regulator.PARTITIONS) == before


def test_running_energy_keeps_no_samples_in_memory(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="sweepframe-stream-")
    held, append = [], regulator.append_samples

    def watched(batch, *rest):
        held.append(batch.storageLevel.useMemory)
        append(batch, *rest)

    monkeypatch.setattr(regulator, "append_samples", watched)
    schema = _land(spark, [_sample(1, 0.0), _sample(1, 1.0)], f"{base}/in")
    regulator.start_recording_energy(spark, f"{base}/in", f"{base}/table", f"{base}/sums", f"{base}/ckpt", schema).awaitTermination()
    assert held == [False] and regulator.recording_energy_table(spark, f"{base}/sums").first()["samples"] == 2
