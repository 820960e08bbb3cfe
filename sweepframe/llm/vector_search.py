"""Exact top-k search by inner product over vectors indexed by their nearest pivot and distance to it.

Every vector gets one more component that gives all of them the same length.
The nearest vectors are then those of highest inner product, and the triangle
inequality bounds the score of a whole ring of vectors around a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.storage import stored

RINGS = 8
BLOCK_ROWS = 1024
QUERY_ROWS = 4096
MATCHES = pa.schema([(name, pa.int64()) for name in ("_query", "_own", "_id", "_score")])


class Rings(NamedTuple):
    """Rings around pivots: nearest and farthest member and number of vectors of each."""

    pivots: np.ndarray
    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    rows: np.ndarray
    length: float


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with a last component that brings each to the given length."""
    rest = np.sqrt((length ** 2 - (vectors ** 2).sum(1)).clip(0))
    return np.hstack([vectors, rest[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T).clip(0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of a few k-means rounds over a sample."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(5):
        near = distances(sample, centres).argmin(1)
        centres = np.stack([sample[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def highest_scores(rings: Rings, queries: np.ndarray) -> np.ndarray:
    """The highest inner product that any vector of each ring can have with each query."""
    flat = np.hstack([queries, np.zeros((len(queries), 1))])
    to_pivot = distances(flat, rings.pivots)[:, rings.pivot]
    gap = np.maximum(0, np.maximum(rings.near - to_pivot, to_pivot - rings.far))
    top = ((queries ** 2).sum(1) + rings.length ** 2)[:, None]
    return (top - gap ** 2) / 2 + 0.5 + 1e-9 * top


def best_in_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Up to k candidates of one block of vectors per query, none below the query's ``_floor``."""
    if not len(vectors) or not len(queries):
        return MATCHES.empty_table()
    order = np.argsort(vectors["_id"].to_numpy(), kind="stable")
    ids, asked = vectors["_id"].to_numpy()[order], queries["_query"].to_numpy()
    scores = matrix(queries["_vector"]) @ matrix(vectors["_vector"])[order].T
    own = queries["_own"].to_numpy()
    scores[own[:, None] == ids] = -np.inf
    least = queries["_floor"].to_numpy(zero_copy_only=False).astype(np.float64)
    least = np.where(np.isnan(least), np.finfo(np.float64).min, least)
    if len(ids) > k:
        least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
    row, column = np.nonzero(scores >= np.maximum(least, np.finfo(np.float64).min)[:, None])
    score = scores[row, column]
    by_query = np.lexsort((column, -score, row))
    row, column, score = row[by_query], column[by_query], score[by_query]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return pa.table({"_query": asked[row[kept]], "_own": own[row[kept]], "_id": ids[column[kept]], "_score": score[kept].astype(np.int64)}, MATCHES)


def visited_blocks(blocks: DataFrame, visits: DataFrame, query_rows: int) -> tuple[DataFrame, DataFrame]:
    """Vectors and the queries that visit their ``_ring``, each with the ``_group`` in which they meet.

    A ring's queries are split into groups of about ``query_rows``. A vector is
    copied once for every group of its own ring, and not at all if no query visits.
    """
    groups = visits.groupBy("_ring").agg(F.ceil(F.count("*") / query_rows).alias("_groups"))
    sent = blocks.join(F.broadcast(groups), "_ring").withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1)))
    asking = visits.join(F.broadcast(groups), "_ring").withColumn("_group", F.pmod(F.xxhash64("_query"), "_groups"))
    return sent.drop("_groups"), asking.drop("_groups")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, id: str = "id", vector: str = "vector",
                pivots: int | None = None, sample_rows: int = 4000) -> DataFrame:
    """The k vectors of highest inner product for every query, other than those with the query's own id.

    Both tables have a long ``id`` and an array ``vector`` of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; of equal scores
    the smaller id comes first, and fewer than k rows where there are fewer
    vectors. Rows with a null id or vector, or a null inside it, take no part;
    exact copies of a row count once, and shorter vectors are padded with zeros.
    Only the pivots come from a sample, of about ``sample_rows`` rows: every
    vector is indexed, and a ring is left out only if its bound shows that no
    vector in it can reach a query's first k.

    A first round searches the rings nearest to each query and yields k-th
    scores; the second one visits whichever other rings may beat these.
    """
    usable = F.col(id).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull())
    data, asked = (t.where(usable).select(F.col(id).alias("_id"), F.col(vector).cast("array<long>").alias("_vector")).distinct()
                   for t in (vectors, queries))
    squares = F.aggregate("_vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    stats = data.select("_id", F.size("_vector").alias("n"), squares.alias("square")).agg(
        F.count("*"), F.max("n"), F.max("square")).first()
    widest = asked.agg(F.max(F.size("_vector"))).first()[0]
    spark, (count, width, square) = vectors.sparkSession, stats
    if not count or not widest:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    width = max(width, widest)
    padded = F.slice(F.concat("_vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    data, asked = data.withColumn("_vector", padded), asked.withColumn("_vector", padded)
    length = float(np.sqrt(square))

    share = min(1.0, sample_rows / count)
    drawn = data.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1e6 + 1).select("_vector").toArrow()
    drawn = drawn if len(drawn) else data.select("_vector").limit(1).toArrow()
    centres = choose_pivots(lifted(matrix(drawn["_vector"]), length), pivots or min(1024, max(16, int(count ** 0.5) // 16)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(lifted(matrix(batch["_vector"]), length), centres)
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_vector"], pa.array(away.argmin(1)), pa.array(away.min(1))],
                                             names=["_id", "_vector", "_pivot", "_away"])

    placed = stored(data.mapInArrow(place, "_id long, _vector array<long>, _pivot long, _away double"), "vectors")
    edges = placed.groupBy("_pivot").agg(F.percentile_approx("_away", [i / RINGS for i in range(1, RINGS)], 1000).alias("_edges"))
    ring = F.size(F.filter("_edges", lambda edge: edge < F.col("_away")))
    placed = placed.join(F.broadcast(edges), "_pivot").withColumn("_ring", F.col("_pivot") * RINGS + ring)
    found = placed.groupBy("_ring").agg(F.min("_away"), F.max("_away"), F.count("*")).orderBy("_ring").collect()
    numbers = np.array([r[0] for r in found])
    rings = Rings(centres, numbers // RINGS, *(np.array([r[i] for r in found], np.float64) for i in (1, 2, 3)), length)
    parts = spark.createDataFrame([(r[0], -(-r[3] // BLOCK_ROWS)) for r in found], "_ring long, _parts long")
    blocks = (placed.join(F.broadcast(parts), "_ring")
              .withColumn("_part", F.pmod(F.xxhash64("_id"), "_parts"))
              .select("_id", "_vector", "_ring", "_part"))
    asked = asked.select(F.xxhash64("_id", "_vector").alias("_query"), F.col("_id").alias("_own"), "_vector")

    def search(visits: DataFrame, choose) -> DataFrame:
        """Candidates from the rings that ``choose`` names by bounds and floors."""

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                floor = batch["_floor"].to_numpy(zero_copy_only=False).astype(np.float64)
                chosen = choose(highest_scores(rings, matrix(batch["_vector"])), floor)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([numbers[c].tolist() for c in chosen], pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "_rings"])

        schema = "_query long, _own long, _vector array<long>, _floor long, _rings array<long>"
        chosen = stored(visits.select("_query", "_own", "_vector", "_floor").mapInArrow(visit, schema), "visits")
        sent, asking = visited_blocks(blocks, chosen.withColumn("_ring", F.explode("_rings")).drop("_rings"), QUERY_ROWS)
        visiting = (asking.join(F.broadcast(parts), "_ring")
                    .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts"))
        keys = ["_ring", "_part", "_group"]
        return sent.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInArrow(
            lambda block, asking: best_in_block(block, asking, k), "_query long, _own long, _id long, _score long")

    def nearest(bounds: np.ndarray, _: np.ndarray | None = None) -> list[np.ndarray]:
        order = np.argsort(-bounds, axis=1, kind="stable")
        enough = np.cumsum(rings.rows[order], axis=1) - rings.rows[order] < 4 * k + 1
        return [o[e] for o, e in zip(order, enough)]

    def promising(bounds: np.ndarray, floor: np.ndarray) -> list[np.ndarray]:
        seen = nearest(bounds)
        open_ = ~(bounds < floor[:, None])
        for row, done in zip(open_, seen):
            row[done] = False
        return [np.flatnonzero(row) for row in open_]

    by_score = Window.partitionBy("_query").orderBy(F.desc("_score"), "_id")
    first = stored(search(asked.withColumn("_floor", F.lit(None).cast("long")), nearest), "first-matches")
    floors = first.withColumn("_at", F.row_number().over(by_score)).where(F.col("_at") == k).select("_query", F.col("_score").alias("_floor"))
    second = search(asked.join(floors, "_query", "left"), promising)
    return (first.unionByName(second).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select(F.col("_own").alias("query_id"), "rank", F.col("_id").alias("id"), F.col("_score").alias("score")))
