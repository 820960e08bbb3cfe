"""Spread rows over shards with a consistent-hash ring whose shards have bounded loads."""

from __future__ import annotations

import hashlib
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.storage import stored

CELL_BITS = 14
VIRTUAL_NODES = 64


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES, cell_bits: int = CELL_BITS) -> list[tuple[int, int]]:
    """Every virtual node as (cell, shard), in clockwise order."""
    nodes = []
    for shard in range(shards):
        for replica in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{replica}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8], "big") >> (64 - cell_bits), shard))
    return sorted(nodes)


def ring_plan(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
              cell_bits: int = CELL_BITS) -> list[tuple[int, int, int, int, int]]:
    """Which shard takes which keys of each ring cell: (cell, first rank, end rank, shard, first slot).

    Each cell belongs to the next virtual node clockwise. A shard takes its own
    keys until it is full; the rest move on clockwise to the next shard with
    room. Capacities add up to the number of keys and differ by one at most.
    """
    nodes = ring_nodes(shards, virtual_nodes, cell_bits)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    plan: list[tuple[int, int, int, int, int]] = []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard])
        if taken:
            plan.append((cell, first, first + taken, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return first + taken

    surplus: list[list[tuple[int, int, int]]] = [[] for _ in nodes]
    at = 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        node = at % len(nodes)
        first = place(cell, 0, counts[cell], nodes[node][1])
        if first < counts[cell]:
            surplus[node].append((cell, first, counts[cell]))

    moving: deque[tuple[int, int, int]] = deque()
    for lap in range(2):
        for node, (_, shard) in enumerate(nodes):
            while moving and room[shard]:
                cell, first, end = moving.popleft()
                first = place(cell, first, end, shard)
                if first < end:
                    moving.appendleft((cell, first, end))
            if lap == 0:
                moving.extend(surplus[node])
    return plan


def assign_shards(rows: DataFrame, keys: list[str], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                  cell_bits: int = CELL_BITS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts of any two shards differ by one at most. The first non-null
    column of ``keys`` places a row on the ring; all of them order the rows of
    one cell. The ring has 2 ** cell_bits cells, so the counts that reach the
    driver and the plan sent to the tasks are bounded by that setting, not by
    the data. Rows null in every key share one cell; equal rows stay separate
    rows; an empty table gives an empty result. Existing columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    point = F.xxhash64(F.coalesce(*[F.col(k).cast("string") for k in keys]))
    placed = stored(rows.drop("shard", "slot")
                    .withColumn("_cell", F.shiftrightunsigned(point, 64 - cell_bits)), "ring")
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    plan = spark.createDataFrame(ring_plan(counts, shards, virtual_nodes, cell_bits),
                                 "_cell long, _first long, _end long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy(*keys)) - 1
    return (placed.withColumn("_rank", rank.cast("long"))
            .join(F.broadcast(plan), "_cell")
            .where("_rank >= _first and _rank < _end")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
            .drop("_cell", "_rank", "_first", "_end", "_slot"))
