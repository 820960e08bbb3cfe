"""Production-planning studies: round horizons, batch cycle times, workstation load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import exact_avg, exact_sum, rnd
from ..operators.compare import rank_desc, reduction_vs_baseline, reduction_vs_previous, share_of_total

BATCH_KEY = ["study_id", "round", "batch"]


def round_improvement(rounds: DataFrame) -> DataFrame:
    """Horizon reduction of each round against the previous and the first round of its study."""
    return rounds.select(
        "study_id", "round", "label", "horizon_min", "utilization_pct", "source",
        rnd(reduction_vs_previous("horizon_min", "round", ["study_id"]), 1).alias("horizon_reduction_pct"),
        rnd(reduction_vs_baseline("horizon_min", "round", ["study_id"]), 1).alias("vs_baseline_pct"))


def batch_kpis(batches: DataFrame) -> DataFrame:
    """Batch count, cycle-time statistics and waiting share per study and round."""
    b = batches.dropDuplicates(BATCH_KEY)
    agg = b.groupBy("study_id", "round").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        exact_avg("cycle_min").alias("avg_c"), F.min("cycle_min").alias("min_c"), F.max("cycle_min").alias("max_c"),
        exact_avg("waiting_min").alias("avg_w"),
        F.try_divide(100.0 * exact_sum("waiting_min"), exact_sum("cycle_min")).alias("share"),
        F.max("source").alias("source"))
    return agg.select(
        "study_id", "round", "batches", rnd("avg_c", 1).alias("avg_cycle_min"),
        rnd("min_c", 1).alias("best_batch_min"), rnd("max_c", 1).alias("worst_batch_min"),
        rnd("avg_w", 1).alias("avg_waiting_min"), rnd("share", 1).alias("waiting_share_pct"), "source")


def workstation_bottlenecks(stations: DataFrame) -> DataFrame:
    """Each workstation's share of operation time in its round, ranked largest first."""
    s = stations.where(F.col("operation_min").isNotNull())
    by = ["study_id", "round"]
    return s.select(
        "study_id", "round", "workstation", "operation_min", "idle_min",
        rnd(share_of_total("operation_min", by), 1).alias("load_share_pct"),
        rank_desc("operation_min", by).alias("bottleneck_rank"))


def reconcile_rounds(batches: DataFrame, tol: float = 0.05) -> DataFrame:
    """Whether a study's round 4 restates its round 3: batches compared, matched and differing."""
    b = batches.where(F.col("round").isin(3, 4)).dropDuplicates(BATCH_KEY)
    per_batch = b.groupBy("study_id", "batch").agg(
        F.max(F.when(F.col("round") == 3, F.col("cycle_min"))).alias("c3"),
        F.max(F.when(F.col("round") == 4, F.col("cycle_min"))).alias("c4"),
        F.max(F.when(F.col("round") == 3, F.lit(1))).alias("in3"),
        F.max(F.when(F.col("round") == 4, F.lit(1))).alias("in4"),
        F.max(F.when(F.col("round") == 4, F.col("source"))).alias("src4"))
    both = F.col("c3").isNotNull() & F.col("c4").isNotNull()
    agg = per_batch.groupBy("study_id").agg(
        F.max("in3").alias("in3"), F.max("in4").alias("in4"),
        F.count_if(both).cast("bigint").alias("compared"),
        F.count_if(both & (F.abs(F.col("c3") - F.col("c4")) <= tol)).cast("bigint").alias("matched"),
        F.max("src4").alias("round4_source"))
    return agg.where((F.col("in3") == 1) & (F.col("in4") == 1)).select(
        "study_id", "compared", "matched", (F.col("compared") - F.col("matched")).alias("differing"),
        "round4_source")


def trace_reported_rounds(batches: DataFrame, tol: float = 0.05, least_agreeing: int = 4) -> DataFrame:
    """For each measured round, the reported round that restates it, batch by batch.

    Two batches agree when their cycle times differ by ``tol`` at most. A
    reported round restates a measured one if at least ``least_agreeing``
    batches agree and more agree than differ; the best match is that with most
    agreeing, then fewest differing batches, then the least study and round.

    Rounds of equal times count once. An index by two batches and their time
    slots finds those that agree in both, so rounds that agree in one batch by
    chance are never compared; all batches of a found pair then are.
    """
    known = F.col("cycle_min").isNotNull() & ~F.isnan("cycle_min")
    rows = batches.where(known).select(*BATCH_KEY, "cycle_min", (F.col("source") == "measured").alias("measured")).distinct()
    series = rows.groupBy("study_id", "round", "measured").agg(F.sort_array(F.collect_list(F.struct("batch", "cycle_min"))).alias("times"))
    one_each = series.groupBy("measured", "times").agg(F.min(F.struct("study_id", "round")).alias("first"))

    def slot(minutes: Column) -> Column:
        return F.floor(minutes / (4 * tol))

    def slots_near(name: str) -> Column:
        return F.explode(F.sequence(slot(F.col(name) - 1.5 * tol), slot(F.col(name) + 1.5 * tol)))

    # One agreeing batch is enough to look at only if a single one may decide.
    second = (lambda t: t["batch"] > F.col("time.batch")) if least_agreeing > 1 else (lambda t: t["batch"] >= F.col("time.batch"))
    points = (one_each.select("measured", "first", "times", F.explode("times").alias("time"))
              .select("measured", "first", "time", F.explode(F.filter("times", second)).alias("next")))
    ours = points.where("measured").select(
        F.col("first").alias("m"), F.col("time.batch").alias("batch"), F.col("next.batch").alias("next_batch"),
        F.col("time.cycle_min").alias("min"), F.col("next.cycle_min").alias("next_min")).withColumns({"slot": slot(F.col("min")), "next_slot": slot(F.col("next_min"))})
    theirs = (points.where("not measured").select(
        F.col("first").alias("r"), F.col("time.batch").alias("batch"), F.col("next.batch").alias("next_batch"),
        F.col("time.cycle_min").alias("other_min"), F.col("next.cycle_min").alias("next_other_min"))
        .withColumn("slot", slots_near("other_min")).withColumn("next_slot", slots_near("next_other_min")))
    candidates = (ours.join(theirs, ["batch", "next_batch", "slot", "next_slot"])
                  .where((F.abs(F.col("min") - F.col("other_min")) <= tol) & (F.abs(F.col("next_min") - F.col("next_other_min")) <= tol))
                  .select("m", "r").distinct())

    measured = one_each.where("measured").select(F.col("first").alias("m"), F.col("times").alias("own"))
    reported = one_each.where("not measured").select(F.col("first").alias("r"), F.map_from_entries("times").alias("other"))
    both = (candidates.join(measured, "m").join(reported, "r")
            .withColumn("both", F.filter("own", lambda t: F.map_contains_key("other", t["batch"])))
            .withColumn("agreeing", F.size(F.filter("both", lambda t: F.abs(t["cycle_min"] - F.element_at("other", t["batch"])) <= tol))))
    differing = F.size("both") - F.col("agreeing")
    best = both.where((F.col("agreeing") >= least_agreeing) & (F.col("agreeing") > differing)).groupBy("own").agg(
        F.min(F.struct((-F.col("agreeing")).alias("a"), differing.alias("d"), "r", "both")).alias("best"), F.min_by("other", F.struct(-F.col("agreeing"), differing, F.col("r"))).alias("other"))
    found = series.where("measured").join(best, F.col("times") == F.col("own")).select(
        "study_id", "round", F.col("best.r.study_id").alias("reported_study_id"), F.col("best.r.round").alias("reported_round"), "other", F.explode("best.both").alias("time"))
    other_min = F.element_at("other", F.col("time.batch"))
    return found.select("study_id", "round", F.col("time.batch").alias("batch"), "reported_study_id", "reported_round",
                        F.col("time.cycle_min").alias("measured_min"), other_min.alias("reported_min"), (F.abs(F.col("time.cycle_min") - other_min) <= tol).alias("agrees"))
