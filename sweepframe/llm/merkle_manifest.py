"""A Merkle manifest of a table: one digest over all rows, and for every row the path that leads to it.

A parent's digest covers its children's digests in order. While a tree is
built, the parent's hash state is copied before each child slot. A row that is
read again is folded up from there: its new digest resumes the state of its
slot, and only the siblings to its right still have to be hashed.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.storage import stored

FANOUT = 2
# Levels that one task folds: it gets FANOUT ** LEVELS nodes at most.
LEVELS = 12
PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits
STEPS = "array<struct<left:string,right:string>>"


class Level(NamedTuple):
    """Nodes side by side, and their parent's hash state before each of them."""

    nodes: list[str]
    states: list


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row in hex: ``-`` for each null value, else its length in bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height(count: int, fanout: int) -> int:
    """Levels above ``count`` nodes until one is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // fanout), levels + 1
    return levels


def build_levels(nodes: list[str], levels: int, fanout: int) -> tuple[list[Level], str]:
    """Fold consecutive nodes so many levels up; the levels passed, and the node above them."""
    passed = []
    for _ in range(levels):
        parents, states = [], []
        for first in range(0, len(nodes), fanout):
            state = hashlib.sha256()
            for node in nodes[first:first + fanout]:
                states.append(state.copy())
                state.update(node.encode())
            parents.append(state.hexdigest())
        passed.append(Level(nodes, states))
        nodes = parents
    return passed, nodes[0]


def siblings(levels: list[Level], slot: int, fanout: int) -> list[tuple[str, str]]:
    """What stands left and right of a node's own run, level by level."""
    steps = []
    for level in levels:
        first = slot - slot % fanout
        steps.append(("".join(level.nodes[first:slot]), "".join(level.nodes[slot + 1:first + fanout])))
        slot //= fanout
    return steps


def fold(levels: list[Level], above: list[tuple], slot: int, node: str, steps: list[tuple[str, str]], fanout: int) -> str:
    """The root that follows if ``node`` stands in this slot; ``above`` holds (state, right siblings) of higher levels."""
    for level, (_, right) in zip(levels, steps):
        state = level.states[slot].copy()
        state.update(node.encode())
        state.update(right.encode())
        node, slot = state.hexdigest(), slot // fanout
    for before, right in above:
        state = before.copy()
        state.update(node.encode())
        state.update(right)
        node = state.hexdigest()
    return node


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place in its tree from 0, and ``of``, the tree's number of rows.

    Rows are sorted over all tasks by range, so that none gets a whole tree.
    """
    ordered = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("_id", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_id", PART_BITS)
    runs = ordered.groupBy(tree, part.alias("_part")).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(tree)  # a row for each partition that holds some of the tree
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    before = runs.select(tree, "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("of"))
    return (ordered.withColumn("_part", part).join(before, [tree, "_part"])
            .withColumn("at", F.col("_id") - F.col("_first") + F.col("_before")).drop("_id", "_part", "_first", "_before"))


def _levels(chunk: pa.Table, fanout: int, most: int) -> tuple[pa.Table, list[Level], str]:
    chunk = chunk.sort_by("at")
    levels, top = build_levels(chunk["node"].to_pylist(), min(most, height(chunk["of"][0].as_py(), fanout)), fanout)
    return chunk, levels, top


def layers(nodes: DataFrame, fanout: int, most: int) -> list[DataFrame]:
    """The nodes (``tree``, ``at``, ``of``, ``node``) and, for every ``most`` levels, those above them up to each tree's root."""
    width = fanout ** most

    def root(chunk: pa.Table) -> pa.Table:
        chunk, _, top = _levels(chunk, fanout, most)
        at, of = chunk["at"][0].as_py() // width, -(-chunk["of"][0].as_py() // width)
        return pa.table({"tree": chunk["tree"][:1], "at": [at], "of": [of], "node": [top]})

    found = [nodes.select("tree", "at", "of", "node")]
    largest = nodes.agg(F.max("of")).first()[0] or 0
    while True:
        chunks = found[-1].groupBy("tree", F.floor(F.col("at") / width).alias("_chunk"))
        found.append(stored(chunks.applyInArrow(lambda _, chunk: root(chunk), "tree string, at long, of long, node string"), "roots"))
        largest = -(-largest // width)
        if largest <= 1:
            return found


def paths(nodes: DataFrame, above: DataFrame, fanout: int, most: int) -> DataFrame:
    """The siblings of every node up to the last root, given those of the nodes ``most`` levels above."""
    width = fanout ** most

    def each(chunk: pa.Table, higher: pa.Table) -> pa.Table:
        chunk, levels, _ = _levels(chunk, fanout, most)
        rest = [(s["left"], s["right"]) for s in higher["steps"][0].as_py()]
        steps = [[{"left": a, "right": b} for a, b in [*siblings(levels, slot, fanout), *rest]] for slot in range(len(chunk))]
        return pa.table({"tree": chunk["tree"], "at": chunk["at"], "steps": pa.array(steps, pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})))})

    chunks = nodes.withColumn("_chunk", F.floor(F.col("at") / width)).groupBy("tree", "_chunk")
    return chunks.cogroup(above.groupBy("tree", "at")).applyInArrow(each, f"tree string, at long, steps {STEPS}")


def descend(found: list[DataFrame], top: DataFrame, fanout: int, most: int) -> DataFrame:
    """Paths of the nodes of the second layer, from those (``tree``, ``at``, ``steps``) of the last one."""
    for nodes in reversed(found[1:-1]):
        top = paths(nodes, top, fanout, most)
    return top


def prove_rows(rows: DataFrame, tree: str, order: list[str], leaf: str = "leaf", found: str | None = None,
               fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Add every row's Merkle proof, and whether its digest as found now still leads to the root.

    ``leaf`` holds each row's digest when the manifest was made, ``found`` its
    digest today (``leaf``, if None); see ``row_digest``. The rows of each value of
    ``tree`` form a tree, ordered by ``order``, nulls first and ties by digest.
    While a level has several nodes, every ``fanout`` consecutive ones become one;
    a last run may be shorter. The roots of the trees, ordered by their value
    (null first), form the top in the same way.

    New columns: ``subroot`` of the row's tree, ``root`` of all, ``proof_sha256``
    (digest of all siblings from the leaf up, left to right), ``folded_root`` (from
    ``found`` and the siblings) and ``verified`` (whether it equals ``root``).
    Columns of these names are replaced. An empty table gives an empty result.
    """
    width = fanout ** levels
    added = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
    kept = [c for c in rows.columns if c not in added]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    sources = [F.col(c).alias(f"_kept{i}") for i, c in enumerate(kept)]
    keys = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order)]
    own = stored(rows.select(*sources, *keys, name.alias("tree"), F.col(leaf).alias("node"), F.col(found or leaf).alias("found")), "leaves")
    leaves = stored(numbered(own, "tree", [f"_order{i}" for i in range(len(order))] + ["node", "found"]), "numbered-leaves")

    lower = layers(leaves, fanout, levels)
    subroots = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    tops = stored(numbered(subroots, "tree", ["name"]), "subroots")
    upper = layers(tops, fanout, levels)
    start = upper[-1].select("tree", "at", F.array().cast(STEPS).alias("steps"))
    over = paths(tops, descend(upper, start, fanout, levels), fanout, levels)
    named = (tops.join(over, ["tree", "at"]).join(upper[-1].select("tree", F.col("node").alias("root")), "tree")
             .select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "steps"))
    named = stored(named, "subroot-paths")
    over = descend(lower, named.select("tree", F.lit(0).cast("long").alias("at"), "steps"), fanout, levels)
    over = over.join(named.drop("steps"), "tree")
    out = leaves.select(*[f"_kept{i}" for i in range(len(kept))]).schema
    for column in added[:-1]:
        out = out.add(column, "string")

    def prove(chunk: pa.Table, higher: pa.Table) -> pa.Table:
        chunk, tree_levels, _ = _levels(chunk, fanout, levels)
        rest = [(s["left"].encode(), s["right"].encode()) for s in higher["steps"][0].as_py()]
        above, tail = [(hashlib.sha256(left), right) for left, right in rest], b"".join(left + right for left, right in rest)
        proofs, folded = [], []
        for slot, node in enumerate(chunk["found"].to_pylist()):
            steps = siblings(tree_levels, slot, fanout)
            proofs.append(hashlib.sha256("".join(left + right for left, right in steps).encode() + tail).hexdigest())
            folded.append(fold(tree_levels, above, slot, node, steps, fanout))
        same = {c: pa.array([higher[c][0].as_py()] * len(chunk), pa.string()) for c in ("subroot", "root")}
        return pa.table({**{c: chunk[c] for c in out.names[:len(kept)]}, **same, "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    chunks = leaves.withColumn("_chunk", F.floor(F.col("at") / width)).groupBy("tree", "_chunk")
    proved = chunks.cogroup(over.groupBy("tree", "at")).applyInArrow(prove, out)
    return proved.select(*[F.col(f"_kept{i}").alias(c) for i, c in enumerate(kept)], *added[:-1], (F.col("folded_root") == F.col("root")).alias("verified"))
