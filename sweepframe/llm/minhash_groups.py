"""Group near-duplicate documents through sketches of their word shingles.

Fast similarity sketching: every shingle is thrown into one of the sketch's
places, round after round, until no place is empty; a place keeps the least
hash of the first round that reached it. Rounds in the second half aim at one
place each, so even a set of a single shingle fills them all. Two sets agree in
a place about as often as they are similar.

Documents whose sketches agree in a whole band of places share a bucket. Links
are confirmed on the full texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.components import connected_components
from sweepframe.llm.shingle_join import rarest_shingles, set_keys, shingle_sets, similar
from sweepframe.llm.storage import stored
from sweepframe.llm.text_blocks import mix, text_blocks

PLACES = 160
EMPTY = np.uint64(2 ** 64 - 1)
STEP = np.uint64(0x9E3779B97F4A7C15)
# How rarely a linked pair may miss all bands, and how often it should agree in one.
MISSED, AGREEING = 1e-8, 0.44
SMALL_BUCKET = 32
LIST_PART = 4096


def sketch_sets(shingles: np.ndarray, first: np.ndarray, places: int = PLACES) -> np.ndarray:
    """A row of ``places`` 16-bit values for each set; ``first`` tells where each set starts, with an end mark."""
    rows = len(first) - 1
    sketch = np.full(rows * places, EMPTY, np.uint64)
    own, value = np.repeat(np.arange(rows), np.diff(first)), shingles
    for turn in range(2 * places):
        thrown = mix(value + np.uint64((turn + 1) * int(STEP) % 2 ** 64))
        place = own * places + ((thrown >> np.uint64(32)) % np.uint64(places)).astype(np.int64) if turn < places else own * places + turn - places
        open_ = sketch[place] == EMPTY
        np.minimum.at(sketch, place[open_], thrown[open_])
        unfilled = (sketch.reshape(rows, places) == EMPTY).any(1)[own]
        own, value = own[unfilled], value[unfilled]
        if not len(own):
            break
    return (mix(sketch) & np.uint64(0xFFFF)).astype(np.uint16).reshape(rows, places)


def band_plan(percent: int) -> tuple[int, int]:
    """Places in a band and number of bands."""
    likeness = min(percent, 99) / 100
    size = max(1, round(math.log(AGREEING) / math.log(likeness)))
    return size, math.ceil(math.log(MISSED) / math.log1p(-likeness ** size))


def band_keys(sketches: np.ndarray, size: int, bands: int) -> np.ndarray:
    """The bucket of every sketch (rows) in every band (columns). All places are used equally often."""
    shuffled = np.random.default_rng(size)
    places = sketches.shape[1]
    order = np.concatenate([shuffled.permutation(places) for _ in range(-(-size * bands // places))])[:size * bands].reshape(bands, size)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * STEP, (len(sketches), bands))
    for column in order.T:
        keys = mix(keys * STEP + sketches[:, column])
    return keys.astype(np.int64)


def shared_buckets(nodes: DataFrame, size: int, bands: int) -> DataFrame:
    """(``bucket``, ``node``, ``n``, ``members``) for every band of every sketch that it shares with others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint16).reshape(part.num_rows, -1)
                keys = band_keys(sketches, size, bands)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *(pa.array(np.repeat(part[c].to_numpy(), bands)) for c in ("node", "n"))], names=["bucket", "node", "n"])

    dealt = nodes.select("node", "n", "sketch").mapInArrow(run, "bucket long, node long, n long")
    return dealt.join(dealt.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket")


def with_centres(shared: DataFrame) -> DataFrame:
    """Beside every member of a bucket, the one that shares buckets with most others, as ``centre``."""
    neighbours = shared.groupBy("node").agg(F.sum("members").alias("neighbours"))
    centres = shared.join(neighbours, "node").groupBy("bucket").agg(F.max(F.struct("neighbours", "node", "n", "root")).alias("centre"))
    return shared.join(centres, "bucket")


def distinct_pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a bucket but no ``root``, if their sizes allow them to be similar enough."""
    other = members.select("bucket", F.col("node").alias("b"), F.col("n").alias("m"), F.col("root").alias("other_root"))
    return distinct_pairs(members.join(other, "bucket").where((F.col("node") > F.col("b")) & (F.col("root") != F.col("other_root")) & sizes_fit("n", "m", percent)), "node", "b")


def apart_by_rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets without a common ``root`` that may be similar enough, from the rarest shingles of each (``prefix``).

    Similar sets of n and m shingles have a least number in common. The rarest of
    these stands among the first n - least + 1 of the one and m - least + 1 of the
    other. So versions of one text meet only where they share what sets them
    apart from the others. Shingles of many sets are dealt out in parts of about
    ``LIST_PART``.
    """
    rows = sets.select("node", "n", "root", F.posexplode("prefix").alias("at", "shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    rows = rows.join(held, "shingle").withColumn("parts", F.floor(F.col("holders") / LIST_PART))
    a = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "parts"))).alias("a")
    b = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts") + 1)).alias("b")
    least = F.ceil(percent * (F.col("a.n") + F.col("b.n")) / (100 + percent))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.node") > F.col("b.node"))
                 & (F.col("a.root") != F.col("b.root")) & sizes_fit("a.n", "b.n", percent)
                 & (F.col("a.at") <= F.col("a.n") - least) & (F.col("b.at") <= F.col("b.n") - least))
    return distinct_pairs(met, "a.node", "b.node")


def sizes_fit(n: str, m: str, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) of nodes whose sets are similar enough; ``texts`` has each node's text."""
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = []
                for column in ("text_a", "text_b"):
                    found = [shingle_sets(block, size) for block in text_blocks(part[column])]
                    sets.append([own[first[i]:first[i + 1]] for own, first in found for i in range(len(first) - 1)])
                linked = [bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)) for x, y in zip(*sets)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(judge, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document.

    A document's set holds its distinct shingles of ``size`` words, A-Z in lower
    case; a text of fewer words is one shingle. Two documents are linked when
    their sets have a Jaccard similarity of ``percent`` or more, and
    ``component_id`` is the smallest ``key`` that links reach. Texts that are null
    or have no word have no shingle and are linked with nothing. Rows without a
    key name a component only if it has no other. Columns of the new names are
    replaced. An empty table gives an empty result.

    Equal sets count once. In each bucket, all are first compared with the one
    that has most neighbours. Only sets of a bucket that this leaves in different
    components are compared among each other. Those in buckets of more than
    ``SMALL_BUCKET`` are first matched by their rarest shingles, of which similar
    sets always share some; none is dropped.
    """
    added = ["n_shingles", "component_id"]
    kept = [c for c in docs.columns if c not in added]
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                shingles, first = shingle_sets(block, size)
                counts = np.diff(first)
                rows = [s.tobytes() for s in sketch_sets(shingles, first)]
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["row"], pa.array(counts), pa.array(set_keys(shingles, first), mask=counts == 0), pa.array(rows, pa.binary())],
                    names=["doc", "row", "n", "node", "sketch"])

    judged = stored(texts.mapInArrow(sketch, "doc long, row long, n long, node long, sketch binary"), "sketches")
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row")
    nodes = stored(judged.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.min(place).alias("first"), F.first("sketch").alias("sketch"))
                   .select("node", "n", "first.doc", "first.row", "sketch"), "distinct-sets")
    shared = stored(shared_buckets(nodes, *band_plan(percent)), "shared-buckets")
    wanted = shared.select("node").distinct().join(nodes.select("node", "doc", "row"), "node")
    of_node = stored(texts.join(wanted, texts["doc"].eqNullSafe(wanted["doc"]) & (texts["row"] == wanted["row"])).select("node", "text")
                     .dropDuplicates(["node"]), "candidate-texts")

    def near_centre(members: DataFrame) -> DataFrame:
        pairs = members.where(sizes_fit("n", "centre.n", percent) & (F.col("root") != F.col("centre.root")))
        return stored(confirmed(distinct_pairs(pairs, "node", "centre.node"), of_node, size, percent), "links")

    links = near_centre(with_centres(shared.withColumn("root", F.col("node"))))
    components = connected_components(links)
    rooted = shared.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("bucket")
    unsettled = stored(rooted.join(split, "bucket"), "unsettled-buckets")
    links = links.unionByName(stored(confirmed(apart(unsettled.where(F.col("members") <= SMALL_BUCKET), percent), of_node, size, percent), "links"))

    large = unsettled.where(F.col("members") > SMALL_BUCKET).select("node", "root").distinct()
    if not large.isEmpty():
        sets = stored(rarest_shingles(of_node.join(large, "node"), size, percent, ["root"]), "rarest-shingles")
        links = links.unionByName(stored(confirmed(apart_by_rarest(sets, percent), of_node, size, percent), "links"))
    components = connected_components(links)

    names = nodes.select("node", "doc").join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    component = names.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = names.select("node", "root").join(component, "root").select("node", "component_id")
    found = judged.join(named, "node", "left").groupBy("doc", "row").agg(
        F.first("n").alias("n_shingles"), F.first(F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("component_id"))).alias("component_id"))
    out = docs.select(*kept, F.col(key).cast("long").alias("_doc"), F.xxhash64(text).alias("_row"))
    return out.join(found, out["_doc"].eqNullSafe(found["doc"]) & (out["_row"] == found["row"])).select(*kept, *added)
