"""Link documents whose sets of word shingles are nearly equal."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepframe.llm.components import connected_components
from sweepframe.llm.storage import shuffles_removed, stored
from sweepframe.llm.text_blocks import LOWER_CODES, TextBlock, map_blocks, mix, prefix_sums, span_hashes, text_blocks, word_spans

SLOTS, PAGE, SLOT_SHIFT = 1 << 20, 1 << 12, np.uint64(44)
SHARED = 3
SHORT_LIST = 40
BLOCK = 1024
SLICE = 4096
STEP = np.uint64(0x9E3779B97F4A7C15)
# Growth of the largest set from one size class to the next, ways to cut a set, and the share of shingles that count as common.
CLASS_GROWTH, CUTS, COMMON = 1.4, 3, 0.05
# Bits of the shortest and the longest sketch of a set, as powers of two.
SHORTEST, LONGEST = 9, 14

# Every byte but white space (space, tab to carriage return) belongs to a word.
WORD = np.ones(256, bool)
WORD[[32, 9, 10, 11, 12, 13]] = False


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles, and where each text's set starts (with an end mark).

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    starts, ends, first = word_spans(block, WORD)
    words = span_hashes(prefix_sums(block.data, LOWER_CODES), starts, ends)
    counts = np.diff(first)
    value = np.zeros(len(words), np.uint64)
    for step in range(size):
        later = np.zeros(len(words), np.uint64)
        later[:max(0, len(words) - step)] = words[step:]
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + later)
    own = np.repeat(np.arange(block.rows), counts)
    full = np.arange(len(words)) + size <= first[own + 1] if len(words) else np.zeros(0, bool)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = counts[i:i + 1].astype(np.uint64)
        for at in range(first[i], first[i + 1]):
            short = mix(short * np.uint64(0x9E3779B97F4A7C15) + words[at:at + 1])
        value[first[i]], full[first[i]] = short[0], True
    value, own = value[full], own[full]
    order = np.lexsort((value, own))
    value, own = value[order], own[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
    return value[new], np.searchsorted(own[new], np.arange(block.rows + 1))


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).astype(np.int64)


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's rarest shingles hold ``SHARED`` in common with those of any set similar enough."""
    return n + (-percent * n // 100) + SHARED


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of a and b shingles with so many in common reach the Jaccard similarity."""
    return 100 * common >= percent * (a + b - common)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Document frequencies summed over ``SLOTS`` hash slots: frequent shingles stand out in theirs."""
    pages = SLOTS // PAGE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                total += np.bincount((shingle_sets(block, size)[0] >> SLOT_SHIFT).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(pages)), pa.array([p.tobytes() for p in total.astype(np.int32).reshape(pages, PAGE)])], names=["page", "counts"])

    def add(page: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in page["counts"]).clip(max=2 ** 31 - 1)
        return pa.table({"page": page["page"][:1], "counts": pa.array([total.astype(np.int32).tobytes()])})

    with shuffles_removed(texts.sparkSession):
        rows = texts.mapInArrow(count, "page long, counts binary").groupBy("page").applyInArrow(add, "page long, counts binary").collect()
    total = np.zeros((pages, PAGE), np.int32)
    for row in rows:
        total[row["page"]] = np.frombuffer(row["counts"], np.int32)
    return total.ravel()


def rarest_shingles(texts: DataFrame, size: int, percent: int, keep: list[str]) -> DataFrame:
    """Beside the columns ``keep`` of every text: its set's size ``n`` and key ``node`` (null if empty), and its rarest shingles as ``prefix``."""
    frequencies = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts.select("text"), size))

    def fill(block: TextBlock) -> dict:
        shingles, first = shingle_sets(block, size)
        counts = np.diff(first)
        own = np.repeat(np.arange(block.rows), counts)
        order = np.lexsort((shingles, frequencies.value[(shingles >> SLOT_SHIFT).astype(np.int64)], own))
        kept = np.arange(len(own)) - first[own] < prefix_length(counts, percent)[own]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(own[kept], minlength=block.rows))])
        return {"n": counts, "node": pa.array(set_keys(shingles, first), mask=counts == 0),
                "prefix": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingles[order][kept].astype(np.int64)))}

    return map_blocks(texts, "text", "n long, node long, prefix array<long>", fill, keep)


class SizeClasses(NamedTuple):
    """Classes of set sizes: where each starts, how many shingles may set two similar sets apart, and into how many parts sets are cut."""

    starts: np.ndarray
    apart: np.ndarray
    parts: np.ndarray

    def of(self, n: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, n, "right") - 1


def size_classes(percent: int) -> SizeClasses:
    """So many parts that even the smallest sets compared in a class nearly always fill more of them than may differ."""
    starts = [0, 1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_GROWTH)))
    starts = np.array(starts)
    apart = 2 * (np.append(starts[1:], starts[-1] * 2) - 1) * (100 - percent) // (100 + percent)
    least = np.maximum(1, starts * percent * (1 - COMMON) / 100)
    parts = apart + 1.0
    for _ in range(20):
        empty = np.exp(-least / parts)
        parts = np.clip((apart + 1 + 2 * np.sqrt(parts * empty)) / (1 - empty), apart + 1, np.maximum(apart + 1, least))
    return SizeClasses(starts, apart, np.ceil(parts).astype(np.int64))


def part_marks(shingles: np.ndarray, first: np.ndarray, common: np.ndarray, classes: SizeClasses, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of each set, and the set of each; any two different sets that are similar enough share one.

    Every shingle falls into one of a set's parts by its hash. Similar sets differ
    in fewer shingles than they have filled parts, so one of these is the same in
    both. ``common`` shingles (by hash slot) are left out, as unrelated texts may
    share them. Sets that fill too few parts are also cut in other ways, with all
    their shingles; if none helps, each shingle is a mark.
    """
    n = np.diff(first)
    own = np.repeat(np.arange(len(n)), n)
    rare = ~common[(shingles >> SLOT_SHIFT).astype(np.int64)]
    lowest, highest = classes.of(n), classes.of(100 * n // percent)
    marks, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for above in range(int((highest - lowest).max(initial=-1)) + 1):
        at = np.minimum(lowest + above, highest)
        apart, name = classes.apart[at], mix((at + 1).astype(np.uint64) * STEP)
        left = (lowest + above <= highest) & (apart > 0) & (n > 0)
        for cut in range(CUTS):
            parts = np.where(left, classes.parts[at], 0)
            ends = np.cumsum(parts)
            taken = left[own] & rare if cut == 0 else left[own]
            of, value = own[taken], mix(shingles[taken] + np.uint64(cut + 1) * name[own[taken]])
            place = (ends - parts)[of] + (value % parts[of].astype(np.uint64)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value[order]))])
            filled, begin = np.unique(place[order], return_index=True)
            of = np.searchsorted(ends, filled, "right")
            marks.append(mix(sums[np.append(begin[1:], len(order))] - sums[begin] + name[of]))
            holders.append(of)
            left &= np.bincount(of, minlength=len(n)) <= apart
            if not left.any():
                break
        marks.append(mix(shingles[left[own]] ^ name[own[left[own]]]))
        holders.append(own[left[own]])
    return np.concatenate(marks), np.concatenate(holders)


def common_slots(frequencies: np.ndarray) -> np.ndarray:
    """The fullest hash slots, which together hold up to ``COMMON`` of all shingles."""
    falling = np.sort(frequencies)[::-1]
    held = np.cumsum(falling, dtype=np.int64)
    return frequencies > max(SHORT_LIST, falling[np.searchsorted(held, COMMON * held[-1])])


def marked_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(``mark``, ``node``) for the marks of every different set; a task leaves out sets that it has met before."""
    common = texts.sparkSession.sparkContext.broadcast(common_slots(shingle_frequencies(texts, size)))
    classes = size_classes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            for block in text_blocks(batch["text"]):
                shingles, first = shingle_sets(block, size)
                nodes, n = set_keys(shingles, first), np.diff(first)
                new = np.zeros(len(n), bool)
                for i, node in enumerate(nodes.tolist()):
                    new[i] = node not in met
                    met.add(node)
                shingles, first = shingles[np.repeat(new, n)], np.concatenate([[0], np.cumsum(n[new])])
                marks, own = part_marks(shingles, first, common.value, classes, percent)
                yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int64)), pa.array(nodes[new][own])], names=["mark", "node"])

    return texts.select("text").mapInArrow(run, "mark long, node long")


def set_sketches(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, bits that tell whether an odd number of its shingles fall into a place.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    n = np.diff(first)
    bits = 1 << np.clip(np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64), SHORTEST, LONGEST)
    ends = np.cumsum(bits)
    place = np.repeat(ends - bits, n) + (shingles & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(place, minlength=bits.sum()) & 1).astype(bool))
    cuts = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(cuts), pa.py_buffer(odd)])


def smallest_reached(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest node that each one reaches by links, given as a matrix."""
    root = nodes
    while True:
        reached = np.where(linked, root, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        reached = np.minimum(reached, root)
        if (reached == root).all():
            return root
        root = reached


def sketch_roots(nodes: np.ndarray, n: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """The smallest node that each set may reach by links, as far as sketches tell; longer ones are folded to the shortest."""
    bits = 8 * min(map(len, sketches))
    odd = np.stack([np.unpackbits(np.frombuffer(sketch, np.uint8)).reshape(-1, bits).sum(0) & 1 for sketch in sketches])
    signs = 1 - 2 * odd.astype(np.float32)
    apart = (bits - (signs @ signs.T).astype(np.int64)) // 2
    return smallest_reached(nodes, similar((n[:, None] + n - apart) // 2, n[:, None], n, percent))


def tied_sets(marked: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that tie sets with a common mark together, unless their sketches differ too much.

    Without the sketches, chance marks would tie most unrelated texts of a large
    table into one group. Marks with the same holders count once. More than
    ``BLOCK`` holders of a mark are all tied to one.
    """
    same = Window.partitionBy("mark")
    shared = marked.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same), "holders": F.count("*").over(same)}).where("low != high")
    many, holders = F.col("holders") > BLOCK, F.xxhash64(F.bit_xor(F.xxhash64("node")).over(same), "low", "high")
    held = stored(shared.select(many.alias("many"), F.when(many, F.col("low")).otherwise(holders).alias("held"), "node").distinct(), "held-marks")

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*rest, *([batch] if batch else [])]).combine_chunks() if rest or batch else None
            if not rows:
                continue
            key, nodes, n = (rows[c].to_numpy() for c in ("held", "node", "n"))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [] if batch else [len(key)]]).astype(np.int64)
            found = [sketch_roots(nodes[a:b], n[a:b], rows["sketch"][a:b].to_pylist(), percent) for a, b in zip(cuts[:-1], cuts[1:])]
            root = np.concatenate([np.zeros(0, np.int64), *found])
            done, rest = nodes[:cuts[-1]], rows.slice(cuts[-1]).to_batches()
            yield pa.RecordBatch.from_arrays([pa.array(done[root != done]), pa.array(root[root != done])], names=["a", "b"])

    few = held.where("not many").join(sketches, "node").select("held", "node", "n", "sketch").repartition("held").sortWithinPartitions("held")
    return few.mapInArrow(tie, "a long, b long").unionByName(held.where("many and node != held").select(F.col("node").alias("a"), F.col("held").alias("b")))


def block_links(block: pa.Table, size: int, percent: int) -> pa.Table:
    """Links within a block of texts, by the product of their incidence matrix with itself.

    The product is summed over slices of shingles. Each text is linked to the
    smallest node it can reach inside the block, so the links are as few as the texts.
    """
    nodes = block["node"].to_numpy()
    found = [shingle_sets(texts, size) for texts in text_blocks(block["text"].combine_chunks())]
    sets = [shingles for shingles, _ in found]
    sizes = np.concatenate([np.diff(first) for _, first in found])
    own = np.repeat(np.arange(len(nodes)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    own, column = own[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    common = np.zeros((len(nodes), len(nodes)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, SLICE):
        a, b = np.searchsorted(column, [first, first + SLICE])
        part = np.zeros((len(nodes), SLICE), np.float32)
        part[own[a:b], column[a:b] - first] = 1
        common += part @ part.T
    linked = similar(common.astype(np.int64), sizes[:, None], sizes, percent)
    root = smallest_reached(nodes, linked)
    return pa.table({"a": nodes[root != nodes], "b": root[root != nodes]})


def compare_groups(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The smallest ``root`` that links within its ``group`` reach from each ``node``, by its ``text``.

    In each round, some ``BLOCK`` texts of every group are compared with all others
    of it, which are dealt out in blocks. They are then done with, and the next are
    taken from outside the group's largest component. A group is settled when
    those left are all in one. So a round copies no more texts than there are.
    """
    components = sets.select("node", F.col("node").alias("root"))
    left, turn = sets.select("group", "node", F.col("node").alias("root")), 0
    while True:
        of_root = left.groupBy("group", "root").agg(F.count("*").alias("members"))
        open_ = (of_root.groupBy("group").agg(F.sum("members").alias("members"), F.max(F.struct("members", "root")).alias("largest"))
                 .where("members > largest.members"))
        hubs = F.ceil((F.col("members") - F.col("largest.members")) / BLOCK)
        is_hub = (F.col("root") != F.col("largest.root")) & (F.pmod(F.xxhash64("node", F.lit(turn)), hubs) == 0)
        dealt = stored(left.join(open_, "group").select("group", "node", is_hub.alias("hub"), F.ceil(F.col("members") / BLOCK).alias("parts")), "dealt-sets")
        if dealt.isEmpty():
            return components
        part = F.when(F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("parts"))))
        blocks = sets.select("node", "text").join(dealt, "node").select("group", "node", "text", F.explode(part).alias("part"))
        links = blocks.groupBy("group", "part").applyInArrow(lambda block: block_links(block, size, percent), "a long, b long")
        components = connected_components(components.toDF("a", "b").unionByName(links))
        left = dealt.where("not hub").select("group", "node").join(components, "node", "left").select("group", "node", F.coalesce("root", "node").alias("root"))
        turn += 1


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: ``key``, ``row`` (a hash of its text), ``n_shingles`` and ``component_id``.

    A document's set holds its distinct shingles of ``size`` words, A-Z in lower
    case. Two documents are linked when their sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest ``key`` that links
    reach. Texts that are null or have no word have no shingle and are linked
    with nothing. A null key names a component only if it has no other.

    Equal sets count once. Each set is cut into so many parts that similar ones
    have a part in common (``part_marks``); those that share one and have like
    sketches form groups (``tied_sets``). The groups are compared whole, in
    blocks of texts (``compare_groups``).
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))

    def measure(block: TextBlock) -> dict:
        shingles, first = shingle_sets(block, size)
        return {"n": np.diff(first), "node": pa.array(set_keys(shingles, first), mask=np.diff(first) == 0), "sketch": set_sketches(shingles, first)}

    judged = stored(map_blocks(texts, "text", "n long, node long, sketch binary", measure, ["doc", "row"]), "set-sizes")
    sketches = judged.where("node is not null").select("node", "n", "sketch").dropDuplicates(["node"])
    groups = connected_components(tied_sets(marked_sets(texts.select("text"), size, percent), sketches, percent))
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root")).distinct().withColumnRenamed("root", "group")
    nodes = judged.where("node is not null").groupBy("node").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "row")).alias("first"))
    wanted = members.join(nodes.select("node", "first.doc", "first.row"), "node")
    sets = stored(texts.join(wanted, texts["doc"].eqNullSafe(wanted["doc"]) & (texts["row"] == wanted["row"]))
                  .select("group", "node", "text").dropDuplicates(["node"]), "candidate-texts")
    linked = compare_groups(sets, size, percent)

    names = nodes.select("node", F.col("first.doc").alias("doc")).join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    component = names.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = names.select("node", "root").join(component, "root").select("node", "component_id")
    return (judged.join(named, "node", "left")
            .select(F.col("doc").alias(key), "row", F.col("n").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id")))
