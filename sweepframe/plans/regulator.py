"""Capacitor charging through regulator topologies: cleaning, energies, lookups.

Recordings are keyed by ``recording_id`` and ordered by ``time_s``. Copies of a
sample share ``(recording_id, time_s)``, so deduplicating on that key is exact.
One endurance recording may hold a large share of all rows; whole-recording
windows therefore use time buckets (``chunk``) so no task holds a whole
recording, and aggregates combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import TOPOLOGIES, canonical_name
from ..functions.numbers import nan_to_null, rnd
from ..operators.compare import rank_desc
from ..operators.quantiles import exact_quantiles
from ..operators.series import (bracket_aggs, chunk_summaries, combine_chunk_summaries, downsample,
                                interpolation, peak_point, trapezoid_segment, with_previous)

READINGS = ["i_in_a", "u_in_v", "i_cap_a", "u_cap_v"]
CLEAN_COLUMNS = ["recording_id", "test_id", "rig", "topology", "time_s", *READINGS, "logged_at"]

# Seconds per time bucket for whole-recording windows (about 3000 samples at 20 ms).
RECORDING_CHUNK_S = 60.0


def normalized_samples(samples: DataFrame) -> DataFrame:
    """Samples with NaN readings as NULL and topology in canonical spelling, copies kept."""
    return samples.select(
        "recording_id", "test_id", "rig",
        canonical_name("topology", TOPOLOGIES).alias("topology"),
        "time_s", *[nan_to_null(c).alias(c) for c in READINGS], "logged_at")


def clean_regulator_samples(samples: DataFrame) -> DataFrame:
    """One row per (recording_id, time_s): copies collapse, NaN becomes NULL, topology is canonical."""
    return normalized_samples(samples).dropDuplicates(["recording_id", "time_s"]).select(*CLEAN_COLUMNS)


def recording_bucket(n: int = 64):
    """Hash bucket of a recording, the partition column of the stored clean table."""
    return F.pmod(F.xxhash64("recording_id"), F.lit(n)).cast("int")


ENERGIES = ["e_cap_j", "e_in_j"]


def energy_powers() -> dict:
    """Capacitor and input power, the integrands of the two energies."""
    return {"e_cap_j": F.col("u_cap_v") * F.col("i_cap_a"), "e_in_j": F.col("u_in_v") * F.col("i_in_a")}


def recording_chunk_summaries(samples: DataFrame, chunk: float = RECORDING_CHUNK_S) -> DataFrame:
    """Per recording and time bucket: samples, end points and inner energies (repeats dropped)."""
    base = normalized_samples(samples).select("recording_id", "time_s", "topology", *READINGS)
    return chunk_summaries(base, "time_s", energy_powers(), ["recording_id"], chunk, drop_repeats=True,
                           carry_max=["topology"])


def energy_from_summaries(summaries: DataFrame) -> DataFrame:
    """Whole-recording energies and efficiency from bucket summaries."""
    out = combine_chunk_summaries(summaries, ENERGIES, ["recording_id"], carry_max=["topology"])
    return out.select(
        "recording_id", "topology", F.col("samples").cast("bigint").alias("samples"),
        (F.col("last_t") - F.col("first_t")).alias("duration_s"), "e_in_j", "e_cap_j",
        F.try_divide(100.0 * F.col("e_cap_j"), F.col("e_in_j")).alias("efficiency_pct"))


def recording_energy(samples: DataFrame, chunk: float = RECORDING_CHUNK_S) -> DataFrame:
    """Input and capacitor energy over every whole recording, with efficiency.

    Samples are integrated inside fixed time buckets (repeats dropped in the
    same window), then buckets are joined by one small window per recording:
    no task holds a whole recording, however long.
    """
    return energy_from_summaries(recording_chunk_summaries(samples, chunk))


def regulator_energy(samples: DataFrame, upto: float = 25.0) -> DataFrame:
    """Energy into the capacitor up to ``upto`` seconds per recording, ranked within its test."""
    base = normalized_samples(samples.where(F.col("time_s") <= upto)).withColumn(
        "p", F.col("u_cap_v") * F.col("i_cap_a"))
    stepped = with_previous(base, "time_s", ["p"], by=["recording_id"], drop_repeats=True)
    has_prev = F.col("prev_p").isNotNull()
    agg = stepped.groupBy("recording_id").agg(
        F.max("test_id").alias("test_id"),
        F.max("topology").alias("topology"),
        F.sum((F.col("p") + F.col("prev_p")) / 2.0 * (F.col("time_s") - F.col("prev_time_s"))).alias("e"),
        F.max(F.when(has_prev, F.col("u_cap_v"))).alias("u_reached"),
        F.count_if(has_prev).alias("n_prev"))
    kept = agg.where(F.col("n_prev") > 0)
    return kept.select(
        "test_id", "recording_id", "topology",
        rnd("e", 3).alias("e_to_cap_j"), rnd("u_reached", 2).alias("u_cap_reached_v"),
        rank_desc("e", ["test_id"]).alias("rank"))


def peak_input_power(samples: DataFrame) -> DataFrame:
    """The sample of greatest input power per recording, ties to the lowest time_s.

    Copies are identical, so they cannot change the winner: no dedup shuffle.
    """
    base = normalized_samples(samples)
    peak = peak_point(base, F.col("u_in_v") * F.col("i_in_a"), ["time_s", "u_in_v", "i_in_a"],
                      by=["recording_id"], tiebreak=F.col("time_s"))
    return peak.select("recording_id", "time_s", "u_in_v", "i_in_a", F.col("score").alias("p_in_w"))


def capacitor_voltage_at_times(samples: DataFrame, times=(5.0, 10.0, 20.0)) -> DataFrame:
    """Capacitor voltage of every recording at given times by linear interpolation.

    One aggregate computes every bracket at once; NULL when a side is missing,
    even on an exact hit. Copies share their time and voltage, so no dedup.
    """
    base = normalized_samples(samples).select(
        "recording_id", F.when(F.col("u_cap_v").isNotNull(), F.col("time_s")).alias("t"),
        "u_cap_v", F.lit(0).alias("_tiebreak"))
    aggs = []
    for i, at in enumerate(times):
        aggs.extend(bracket_aggs("t", "u_cap_v", float(at), f"b{i}"))
    agg = base.groupBy("recording_id").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(at)).alias("at_s"),
                 interpolation(F.col(f"b{i}_x0"), F.col(f"b{i}_y0"), F.col(f"b{i}_x1"),
                               F.col(f"b{i}_y1"), F.lit(float(at))).alias("u_cap_v"))
        for i, at in enumerate(times)])
    return agg.select("recording_id", F.inline(rows))


def regulator_time_steps(samples: DataFrame, chunk: float = RECORDING_CHUNK_S) -> DataFrame:
    """Previous capacitor voltage and time step for every clean sample."""
    base = normalized_samples(samples).select("recording_id", "time_s", "u_cap_v")
    stepped = with_previous(base, "time_s", ["u_cap_v"], by=["recording_id"], chunk=chunk, drop_repeats=True)
    return stepped.select("recording_id", "time_s", "u_cap_v", "prev_u_cap_v",
                          (F.col("time_s") - F.col("prev_time_s")).alias("dt_s"))


def top_recordings_by_energy(energy: DataFrame, k: int = 10) -> DataFrame:
    """The k recordings with the most capacitor energy, ties to the lowest recording_id."""
    top = (energy.where(F.col("e_cap_j").isNotNull())
           .orderBy(F.col("e_cap_j").desc(), F.col("recording_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("e_cap_j").desc(), F.col("recording_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "recording_id", "topology", "e_cap_j")


def recording_summary(samples: DataFrame) -> DataFrame:
    """Per rig and topology: recordings, samples, time span, peak voltage and mean input current."""
    clean = clean_regulator_samples(samples)
    return clean.groupBy("rig", "topology").agg(
        F.count_distinct("recording_id").cast("bigint").alias("recordings"),
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.max("u_cap_v").alias("max_u_cap_v"),
        F.avg("i_in_a").alias("mean_i_in_a"))


def downsample_series(samples: DataFrame, width: float = 0.5) -> DataFrame:
    """Every recording reduced to one row per fixed-width time bin with a sample.

    Repeated samples count once. One shuffle on (recording, bin) serves both
    the repeat removal and the per-bin means, instead of deduplicating the
    whole clean table first.
    """
    base = normalized_samples(samples).select("recording_id", "time_s", "u_cap_v", "i_cap_a")
    out = downsample(base, "time_s", ["u_cap_v", "i_cap_a"], width, by=["recording_id"], drop_repeats=True)
    return out.select("recording_id", "bin_start_s", F.col("samples").cast("bigint").alias("samples"),
                      "u_cap_v_mean", "i_cap_a_mean")


def write_clean_samples(samples: DataFrame, target: str, buckets: int = 64) -> DataFrame:
    """Store the clean table partitioned by recording bucket, sorted by recording and time.

    A per-recording read then touches one partition folder, and Parquet
    statistics on ``recording_id`` skip the other row groups. Returns the
    stored table read back.

    One range shuffle on (bucket, recording, time) serves both the
    deduplication and the sorted write: a long recording is cut into time
    ranges over many tasks instead of landing in one, and each task writes
    into few bucket folders.
    """
    key = ["recording_bucket", "recording_id", "time_s"]
    normal = normalized_samples(samples).withColumn("recording_bucket", recording_bucket(buckets))
    clean = normal.repartitionByRange(*key).dropDuplicates(key)
    (clean.sortWithinPartitions(*key).select(*CLEAN_COLUMNS, "recording_bucket")
     .write.mode("overwrite").partitionBy("recording_bucket").parquet(target))
    spark = samples.sparkSession
    return spark.read.parquet(target).select(*CLEAN_COLUMNS)


def recording_sample_gaps(samples: DataFrame, rates: DataFrame, multiple: float = 1.5, chunk: float = RECORDING_CHUNK_S) -> DataFrame:
    """Steps of a recording longer than ``multiple`` times its median step: samples are missing there.

    ``slow_logger`` marks recordings whose median step is itself that much longer
    than the interval set for the logger (NULL if none is known).
    """
    times = samples.select("recording_id", "time_s")
    steps = with_previous(times, "time_s", [], ["recording_id"], chunk=chunk, drop_repeats=True).where("prev_time_s is not null")
    steps = steps.select("recording_id", F.col("prev_time_s").alias("gap_start_s"), F.col("time_s").alias("gap_end_s"),
                         (F.col("time_s") - F.col("prev_time_s")).alias("step_s"))
    medians = exact_quantiles(steps, ["recording_id"], "step_s", {"median_step_s": 0.5}).drop("results")
    limits = medians.join(rates.select("recording_id", "sample_interval_s"), "recording_id", "left")
    median = F.col("median_step_s")
    return steps.join(limits, "recording_id").where(F.col("step_s") > multiple * median).select(
        "recording_id", "gap_start_s", "gap_end_s", "step_s", "median_step_s",
        (F.floor(F.col("step_s") / median + 0.5) - 1).cast("bigint").alias("missing_samples"),
        (median > multiple * F.col("sample_interval_s")).alias("slow_logger"))


def capacitor_charge_cycles(samples: DataFrame, empty: float = 0.5, full: float = 2.0, chunk: float = RECORDING_CHUNK_S) -> DataFrame:
    """Every charging cycle of every recording: its time span, samples, peak capacitor voltage and energy.

    A cycle ends where the capacitor is found empty after having been full in
    it. So a cycle starts at each empty sample whose last empty or full one
    before it was full; noise around one of the limits starts none.
    """
    key = ["recording_id"]
    readings = normalized_samples(samples).select("recording_id", "time_s", "u_cap_v", (F.col("u_cap_v") * F.col("i_cap_a")).alias("p"))
    u = F.col("u_cap_v")
    marks = readings.where((u < empty) | (u > full)).select("recording_id", "time_s", (u > full).alias("full"))
    starts = (with_previous(marks, "time_s", ["full"], key, chunk=chunk, drop_repeats=True)
              .where(~F.col("full") & F.col("prev_full")).select("recording_id", "time_s", F.lit(1).alias("starts")))
    stepped = (with_previous(readings, "time_s", ["p"], key, chunk=chunk, drop_repeats=True)
               .join(starts, ["recording_id", "time_s"], "left").fillna(0, ["starts"])
               .withColumn("_chunk", F.floor(F.col("time_s") / chunk)))
    before = Window.partitionBy("recording_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (stepped.groupBy("recording_id", "_chunk").agg(F.sum("starts").alias("_starts"))
              .select("recording_id", "_chunk", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("recording_id", "_chunk").orderBy("time_s")
    numbered = stepped.join(chunks, ["recording_id", "_chunk"]).withColumn("cycle", 1 + F.col("_before") + F.sum("starts").over(inside))
    return numbered.groupBy("recording_id", "cycle").agg(
        F.min("time_s").alias("start_s"), F.max("time_s").alias("end_s"), F.count("*").alias("samples"), F.max("u_cap_v").alias("u_cap_max_v"),
        F.sum(F.when(F.col("starts") == 0, trapezoid_segment("p", "time_s"))).alias("e_cap_j"))
