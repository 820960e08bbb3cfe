"""Group words that differ by one letter, so that misspellings lead to the usual form.

A word is a point: how often each letter stands in it. One inserted, deleted or
replaced letter moves that point by two steps at most, so near words are found
by range searches in k-d trees, one tree for each word length. A coarse tree
deals the points out to tasks, each of which grows a finer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.storage import stored

# Latin letters without and with diacritics, as a pattern and as code points.
LETTERS = "[A-Za-zÀ-ÿ]+"
CODES = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CELL_WORDS = 5_000
SAMPLE_WORDS = 200_000
LEAF_WORDS = 32
ASKING = 16_384
# How far apart two points may lie, by the difference of the words' lengths.
REACH = {0: 2, 1: 1, -1: 1}
NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


class Cut(NamedTuple):
    """Points with up to ``most`` of a letter go to ``low``, others to ``high``; a leaf is its number."""

    letter: int
    most: int
    low: Cut | int
    high: Cut | int


def grow(points: np.ndarray, leaf_words: int) -> tuple[Cut | int, list[np.ndarray]]:
    """A k-d tree over letter counts, and the points of each leaf. Equal points are never cut apart."""
    leaves: list[np.ndarray] = []

    def split(own: np.ndarray) -> Cut | int:
        if len(own) > leaf_words:
            part = points[own]
            letter = int(part.var(0).argmax())
            counts = np.sort(part[:, letter])
            most = int(counts[(len(counts) - 1) // 2])
            most = most if most < counts[-1] else int(counts[np.searchsorted(counts, counts[-1]) - 1]) if counts[0] < counts[-1] else None
            if most is not None:
                low = part[:, letter] <= most
                return Cut(letter, most, split(own[low]), split(own[~low]))
        leaves.append(own)
        return len(leaves) - 1

    return split(np.arange(len(points))), leaves


def leaves_in_reach(tree: Cut | int, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf with the points that may lie within ``reach`` of its box."""
    letters = points.shape[1]
    waiting = [(tree, np.arange(len(points)), np.zeros(len(points), np.int64), np.zeros(letters, np.int64), np.full(letters, 2 ** 31))]
    while waiting:
        node, own, away, least, most = waiting.pop()
        if isinstance(node, int):
            yield node, own
            continue
        count = points[own, node.letter].astype(np.int64)
        before = np.maximum(np.maximum(least[node.letter] - count, count - most[node.letter]), 0)
        for side in (node.low, node.high):
            low, high = least.copy(), most.copy()
            if side is node.low:
                high[node.letter] = node.most
            else:
                low[node.letter] = node.most + 1
            now = away - before + np.maximum(np.maximum(low[node.letter] - count, count - high[node.letter]), 0)
            near = now <= reach
            if near.any():
                waiting.append((side, own[near], now[near], low, high))


def spelled(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each known letter stands in each word; all other characters share a last place."""
    place = np.full(int(codes.max(initial=0x100)) + 1, len(CODES), np.int64)
    place[CODES] = np.arange(len(CODES))
    width = len(CODES) + 1
    at = np.arange(len(codes))[:, None] * width + place[codes]
    return np.bincount(at.ravel(), minlength=len(codes) * width).reshape(-1, width).astype(np.int32)


def letter_bits(counts: np.ndarray, most: np.ndarray) -> np.ndarray:
    """A bit for each letter and number up to ``most``: whether it stands in the word so often. Rows hold 64 bits a place."""
    letter = np.repeat(np.arange(len(most)), most)
    times = np.arange(len(letter)) - np.repeat(np.cumsum(most) - most, most) + 1
    bits = np.zeros((len(counts), -(-max(len(letter), 1) // 64) * 64), bool)
    bits[:, :len(letter)] = counts[:, letter] >= times
    return np.packbits(bits, axis=1).view(np.uint64)


def only_in_first(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits each row of ``a`` has that each row of ``b`` lacks."""
    total = np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, ~b.T):
        total += np.bitwise_count(x[:, None] & y)
    return total


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one inserted, deleted or replaced letter, row by row."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    same = np.cumprod(short == long[:, :-1], 1).sum(1)
    return same + np.cumprod((short == long[:, 1:])[:, ::-1], 1).sum(1) >= short.shape[1]


def search_cell(length: int, cell: pa.Table) -> pa.Table:
    """Near words of all that ask, among the words at home in a cell."""
    cell = cell.to_pandas()
    home = cell[cell["home"]]
    if home.empty:
        return NEAR.empty_table()
    words, counts = home["word"].to_numpy(), home["n"].to_numpy()
    codes = spelled(words.tolist())
    points = letter_counts(codes)
    most = points.max(0)
    letters = letter_bits(points, most)
    leaves = grow(points, LEAF_WORDS)[1]
    low = np.array([np.bitwise_and.reduce(letters[leaf]) for leaf in leaves])
    high = np.array([np.bitwise_or.reduce(letters[leaf]) for leaf in leaves])
    found = []
    for asked, group in cell.groupby(cell["word"].str.len()):
        reach = REACH[asked - length]
        for first in range(0, len(group), ASKING):
            part = group["word"].to_numpy()[first:first + ASKING]
            part_codes = spelled(part.tolist())
            part_points = letter_counts(part_codes)
            part_letters, beyond = letter_bits(part_points, most), (part_points - most).clip(0).sum(1)
            away = beyond[:, None] + only_in_first(part_letters, high) + only_in_first(low, part_letters).T
            for own, inside in zip(leaves, np.ascontiguousarray((away <= reach).T)):
                asking = np.flatnonzero(inside)
                # Of two words, the longer one has as many letters more of its own as it is longer.
                i, j = np.nonzero(2 * (beyond[asking, None] + only_in_first(part_letters[asking], letters[own])) <= reach + asked - length)
                i, j = asking[i], own[j]
                near = one_letter_apart(part_codes[i], codes[j])
                found.append((part[i[near]], words[j[near]], counts[j[near]]))
    return pa.table([np.concatenate(column) for column in zip(*found)], NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``, ``near_n``) of distinct words one letter apart, each way round.

    Lengths of more than ``CELL_WORDS`` words are cut into cells by a coarse
    tree, grown from at most about ``SAMPLE_WORDS`` words; every word is then
    searched for in all cells that may hold a near one.
    """
    length = F.char_length("word")
    lengths = words.groupBy(length.alias("length")).count()
    cells = lengths.agg(F.sum(F.ceil(F.col("count") / CELL_WORDS))).first()[0] or 1
    large = {r["length"]: r["count"] for r in lengths.where(F.col("count") > CELL_WORDS).collect()}
    share = max(1, sum(large.values()) // SAMPLE_WORDS)
    chosen = words.where(length.isin(list(large))).where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0) if large else words.limit(0)
    coarse = {}
    sampled = chosen.select("word").toPandas()["word"]
    for size, group in sampled.groupby(sampled.str.len()):
        coarse[size] = grow(letter_counts(spelled(group.tolist())), max(1, CELL_WORDS // share))[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for size, group in rows.groupby(rows["word"].str.len()):
                points = letter_counts(spelled(group["word"].tolist()))
                for step, reach in REACH.items():
                    tree = coarse.get(size + step, 0)
                    at_home = np.full(len(group), -1)
                    if step == 0:
                        for cell, own in leaves_in_reach(tree, points, 0):
                            at_home[own] = cell
                    for cell, own in leaves_in_reach(tree, points, reach):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(own), size + step)), pa.array(np.full(len(own), cell)), pa.array(group["word"].to_numpy()[own], pa.string()),
                             pa.array(group["n"].to_numpy()[own]), pa.array(at_home[own] == cell)], names=["length", "cell", "word", "n", "home"])

    dealt = words.select("word", "n").mapInArrow(deal, "length long, cell long, word string, n long, home boolean")
    # Cells are few bytes but much work, so their number sets that of the tasks.
    return dealt.repartition(cells, "length", "cell").groupBy("length", "cell").applyInArrow(lambda key, cell: search_cell(key[0].as_py(), cell), "word string, near string, near_n long")


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, UPPER, LOWER)).otherwise(word)


def text_words(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each run of letters of each text, as ``word`` with A-Z in lower case, beside the columns to ``keep``."""
    runs = docs.select(*(keep or []), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", lower_ascii(F.col("word")))


def group_variants(words: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per distinct word of enough letters and occurrences, with the form it is a variant of.

    ``words`` has a row for each occurrence; null words count as none. Two words
    are near if they differ by exactly one inserted, deleted or replaced
    character. A word's ``form`` is its most frequent near word (of equal ones,
    the smallest in code-point order) if that is at least ``ratio`` times as
    frequent, else null. ``root`` follows forms to the last one. ``n`` counts
    occurrences, ``n_near`` near words, and ``form_n`` is the form's count.
    An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counted = words.select(F.col(word).alias("word")).where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= min_count), "word-counts")
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    variants = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "variants")

    # Counts at least double from form to form, so no chain has 64 of them: six times twice as far reaches every end.
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
