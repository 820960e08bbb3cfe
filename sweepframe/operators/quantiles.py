"""Exact quantiles per group that no single task has to sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """One row per group with ``results``, its number of non-NULL values, and each named quantile.

    With n values in order, counted from 0, a quantile q stands at q * (n - 1),
    interpolated between neighbours. Equal values are counted first. The counts
    are then dealt to value ranges; only ranges that hold a wanted place are
    sorted, each on its own, so a large group spreads over many tasks.
    """
    by = list(by)
    x = F.col(value)
    counted = rows.where(x.isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_range", F.floor(F.signum(x) * F.log1p(F.abs(x) * 1e6) * 256))
    group = Window.partitionBy(*by)
    earlier = Window.unboundedPreceding, -1
    ranges = counted.groupBy(*by, "_range").agg(F.sum("_n").alias("_size")).select(
        *by, "_range", "_size", F.sum("_size").over(group).alias("results"),
        F.coalesce(F.sum("_size").over(group.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_before"))

    places = {name: F.lit(float(q)) * (F.col("results") - 1) for name, q in quantiles.items()}
    ends = [end(place) for place in places.values() for end in (F.floor, F.ceil)]
    holds = F.lit(False)
    for end in ends:
        holds = holds | end.between(F.col("_before"), F.col("_before") + F.col("_size") - 1)
    inner = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(*earlier)
    ranked = (counted.join(ranges.where(holds), [*by, "_range"])
              .withColumn("_first", F.col("_before") + F.coalesce(F.sum("_n").over(inner), F.lit(0))))

    def at(place):
        return F.max(F.when(place.between(F.col("_first"), F.col("_first") + F.col("_n") - 1), x))

    found = ranked.groupBy(*by, "results").agg(
        *[at(end(place)).alias(f"_{name}_{end.__name__}") for name, place in places.items() for end in (F.floor, F.ceil)])
    return found.select(*by, "results", *[
        (F.col(f"_{name}_floor") + (F.col(f"_{name}_ceil") - F.col(f"_{name}_floor")) * (place - F.floor(place))).alias(name)
        for name, place in places.items()])
