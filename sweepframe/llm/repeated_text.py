"""Remove passages that occur earlier in the corpus, byte for byte.

A window is ``length`` consecutive bytes. Comparing every window of a corpus
would shuffle many times its size, so windows are named in two steps:

1. Each window belongs to the smallest hash among its stretches of ``ANCHOR``
   bytes. Consecutive windows that share it form a unit, and equal windows
   always share it too. A unit whose whole text has stood earlier is repeated.
2. Only units that share their anchor but not their text with others are left;
   their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.storage import stored
from sweepframe.llm.text_blocks import TextBlock, mix, prefix_sums, span_hashes, text_blocks

ANCHOR = 50
MARKS = "name long, part long, doc long, row long, start long, end long"


def anchored_units(block: TextBlock, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each unit, its anchor's hash and the hash of its text."""
    n = len(block.data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_sums(block.data)
    at = np.arange(n - anchor + 1)
    least = span_hashes(sums, at, at + anchor)
    hashes, width, reach = least, length - anchor + 1, 1
    while reach < width:  # minimum over ``width`` neighbours, the leftmost of equal ones
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    start = np.arange(len(at))
    text = np.searchsorted(block.offsets, start, "right")
    inside = np.flatnonzero(block.offsets[text.clip(max=block.rows)] >= start + length)
    opens = np.ones(len(inside), bool)
    opens[1:] = (at[inside[1:]] != at[inside[:-1]]) | (inside[1:] != inside[:-1] + 1)
    first = inside[opens]
    last = inside[np.append(np.flatnonzero(opens)[1:], len(inside)) - 1] if len(inside) else first
    anchors = at[first]
    return first, last, hashes[anchors], mix(span_hashes(sums, first, last + length) + (anchors - first).astype(np.uint64))


def earliest_only(names: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which places have another one of the same name before them (by document, then start)."""
    order = np.lexsort((start, document, names))
    opens = np.ones(len(order), bool)
    opens[1:] = names[order[1:]] != names[order[:-1]]
    first = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    repeated = np.zeros(len(names), bool)
    repeated[order] = (document[order] != document[first]) | (start[order] != start[first])
    return repeated


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching ranges of each owner."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    shift = owner * (int(end.max(initial=0)) + 2)
    reach = np.maximum.accumulate(end + shift) if len(end) else end
    opens = np.ones(len(owner), bool)
    opens[1:] = start[1:] + shift[1:] > reach[:-1]
    at = np.flatnonzero(opens)
    close = np.append(at[1:], len(owner)) - 1 if len(at) else at
    return owner[at], start[at], reach[close] - shift[close]


def marks(batch: pa.RecordBatch, block: TextBlock, length: int, owner: np.ndarray, names: np.ndarray, parts: np.ndarray,
          start: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Rows for the windows from ``start`` to ``last`` that may be repeated.

    What this block alone shows to be repeated becomes ranges without a part,
    named at random; so a passage of very many documents stays small.
    """
    doc = batch["doc"].to_numpy()[block.first:block.first + block.rows]
    row = batch["row"].to_numpy()[block.first:block.first + block.rows]
    order = np.lexsort((row, doc))
    place = np.zeros(block.rows, np.int64)
    place[order[1:]] = np.cumsum((doc[order[1:]] != doc[order[:-1]]) | (row[order[1:]] != row[order[:-1]]))
    start, last = start - block.offsets[owner], last - block.offsets[owner]
    repeated = earliest_only(parts, place[owner], start)
    by, first, end = merged(owner[repeated], start[repeated], last[repeated] + length)
    left = ~repeated
    spread = mix(mix(doc[by].astype(np.uint64)) + row[by].astype(np.uint64) + first.astype(np.uint64)).astype(np.int64)
    owners = np.concatenate([owner[left], by])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([names[left].astype(np.int64), spread])),
        pa.array(np.concatenate([parts[left].astype(np.int64) if parts is not names else np.zeros(left.sum(), np.int64), np.zeros(len(by), np.int64)]),
                 mask=np.arange(len(owners)) >= left.sum()),
        pa.array(doc[owners]), pa.array(row[owners]),
        pa.array(np.concatenate([start[left], first])), pa.array(np.concatenate([last[left] + length, end]))],
        names=["name", "part", "doc", "row", "start", "end"])


def over_blocks(fill: Callable[[pa.RecordBatch, TextBlock], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                yield fill(batch, block)

    return run


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                             anchor: int = ANCHOR) -> DataFrame:
    """Add each text without the bytes that stand in a window which also starts earlier.

    Earlier means in a row of smaller ``key``, or before it in the same text;
    windows may overlap and never cross texts. New columns: ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the other
    bytes; a cut may fall inside a character). Null texts count as empty and
    null keys come first. Rows of equal key are ordered by a hash of their
    text; rows equal in both are one document, and each gets its result.
    Columns of the same names are replaced.
    """
    anchor = min(anchor, length)
    number = F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63))
    # Only keys that repeat need the hash; it would be a fifth of all that is shuffled.
    repeats = docs.groupBy(number.alias("doc")).count().where("count > 1").limit(1).count()
    identity = {"doc": number, "row": F.xxhash64(text) if repeats else F.lit(0).cast("long")}
    texts = docs.select(*[v.alias(k) for k, v in identity.items()], F.coalesce(text, F.lit("")).alias("text"))

    def units(batch: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        first, last, names, parts = anchored_units(block, length, anchor)
        return marks(batch, block, length, np.searchsorted(block.offsets, first, "right") - 1, names, parts, first, last)

    place = F.struct("doc", "row", "start")
    earliest = F.first(place).over(Window.partitionBy("name", "part").orderBy("doc", "row", "start"))
    all_parts = Window.partitionBy("name").orderBy("part", "doc", "row", "start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = stored(
        texts.mapInArrow(over_blocks(units), MARKS)
        .withColumns({"repeated": F.col("part").isNull() | (place > earliest), "several": F.first("part").over(all_parts) != F.last("part").over(all_parts)})
        .where("repeated or several").select("doc", "row", "start", "end", "repeated"), "repeated-units")

    def windows(batch: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        sums = prefix_sums(block.data)
        open_ = batch["open"].slice(block.first, block.rows)
        pairs = open_.flatten()
        counts = np.diff(open_.offsets.to_numpy())
        start, end = (pairs.field(i).to_numpy() for i in (0, 1))
        owner = np.repeat(np.arange(block.rows), counts)
        each = end - start - length + 1
        owner = np.repeat(owner, each)
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(start, each) + block.offsets[owner]
        names = span_hashes(sums, at, at + length)
        return marks(batch, block, length, owner, names, names, at, at)

    unsettled = judged.where("not repeated").groupBy("doc", "row").agg(F.collect_set(F.struct("start", "end")).alias("open"))
    single = (texts.join(unsettled, ["doc", "row"]).select("doc", "row", "text", "open").mapInArrow(over_blocks(windows), MARKS)
              .withColumn("repeated", F.col("part").isNull() | (place > F.first(place).over(Window.partitionBy("name").orderBy("doc", "row", "start")))))
    single = stored(single.where("repeated").select("doc", "row", "start", "end", "repeated"), "repeated-windows")
    ranges = judged.where("repeated").unionByName(single)
    cuts = ranges.groupBy("doc", "row").agg(F.collect_list(F.struct("start", "end")).alias("_cuts"))

    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    rest = [c for c in docs.columns if c not in added]
    whole = docs.select(*rest, *[v.alias(f"_{k}") for k, v in identity.items()])
    joined = whole.join(cuts.withColumnsRenamed({"doc": "_doc", "row": "_row"}), ["_doc", "_row"], "left").select(*rest, "_cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["_cuts"].fill_null([]) if batch["_cuts"].null_count else batch["_cuts"]
            for block in text_blocks(batch[text]):
                sizes, removed, spans, kept = np.diff(block.offsets), [], [], []
                for i in range(block.rows):
                    pairs = found[block.first + i].values
                    start, end = (pairs.field(j).to_numpy() for j in (0, 1)) if pairs is not None else (sizes[:0], sizes[:0])
                    _, start, end = merged(np.zeros(len(start), np.int64), start, end)
                    body = block.text(i)
                    edges = [0, *np.column_stack([start, end]).ravel().tolist(), len(body)]
                    kept.append(b"".join([body[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                    removed.append(int((end - start).sum()))
                    spans.append(len(start))
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in rest), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=[*rest, *added])

    schema = docs.select(*rest).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return joined.mapInArrow(cut, schema)
