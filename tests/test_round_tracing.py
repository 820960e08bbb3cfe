"""Which reported production round restates a measured one."""

from pyspark.sql import functions as F

from sweepframe.plans.production import trace_reported_rounds

COLUMNS = "study_id long, round long, batch long, cycle_min double, source string"


def test_one_common_time_pairs_no_rounds(spark):
    """All rounds share the time of their first batch; each measured one shares the others with one reported round."""
    n = 20_000
    rounds = spark.range(n).crossJoin(spark.createDataFrame([("measured", 0), ("reported", 1)], "source string, shift int"))
    batches = rounds.select(
        (F.col("id") + n * F.col("shift")).alias("study_id"), F.lit(1).cast("long").alias("round"), "source",
        F.explode(F.array(*[F.lit(i).cast("long") for i in range(1, 5)])).alias("batch"), "id")
    cycle = F.when(F.col("batch") == 1, 50.0).otherwise(F.col("id") + F.col("batch") / 8)
    found = trace_reported_rounds(batches.withColumn("cycle_min", cycle).drop("id"))
    row = found.agg(F.count("*").alias("rows"), F.count_if(F.col("reported_study_id") == F.col("study_id") + n).alias("right"), F.count_if("agrees").alias("agree")).first()
    assert tuple(row) == (4 * n, 4 * n, 4 * n)


def test_a_single_agreeing_batch_may_be_enough(spark):
    rows = [(1, 1, 1, 10.0, "measured"), (2, 1, 1, 10.04, "reported"), (3, 1, 1, 10.2, "reported")]
    found = trace_reported_rounds(spark.createDataFrame(rows, COLUMNS), least_agreeing=1).collect()
    assert [(r["study_id"], r["reported_study_id"], r["agrees"]) for r in found] == [(1, 2, True)]
