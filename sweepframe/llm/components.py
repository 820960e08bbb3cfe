"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked ``node`` to the smallest ``root`` it can reach.

    ``links`` has two long columns. Each round points the neighbours of a node
    at the smallest of them (large-star and small-star steps); the written
    result of a round is the input of the next, until nothing changes.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
        edges = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .where("node != root").distinct())
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        low = edges.join(least, "node")
        edges = stored(low.select("node", F.col("least").alias("root"))
                       .unionByName(low.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
