"""Find benchmark passages in a training corpus and cut them out."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.fm_index import FmIndex
from sweepframe.llm.text_blocks import LOWER_CODES, TextBlock, map_blocks, prefix_sums, span_hashes, text_blocks, word_spans

# Words are made of digits, letters a-z of either case and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


class Phrases(NamedTuple):
    """Distinct phrases of benchmark items: rows of word numbers by phrase length, with the items that hold each.

    Phrase i of a length is in the items ``items[first[i]:first[i + 1]]``.
    """

    vocabulary: np.ndarray
    rows: dict[int, np.ndarray]
    first: dict[int, np.ndarray]
    items: dict[int, np.ndarray]
    names: list[str | None]


def hashed_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the first word of each text."""
    starts, ends, first = word_spans(block, WORD)
    return span_hashes(prefix_sums(block.data, LOWER_CODES), starts, ends), starts, ends, first


def benchmark_phrases(names: list[str | None], texts: list[str | None], window: int) -> Phrases:
    """Every ``window`` consecutive words of each text; a shorter text is one phrase."""
    import pyarrow as pa

    found: dict[int, dict[bytes, set[int]]] = {}
    for block in text_blocks(pa.array(texts, pa.large_string())):
        words, _, _, first = hashed_words(block)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            length = min(window, b - a)
            for at in range(a, b - length + 1) if length else ():
                found.setdefault(length, {}).setdefault(words[at:at + length].tobytes(), set()).add(block.first + i)
    rows = {n: np.frombuffer(b"".join(p), np.uint64).reshape(-1, n) for n, p in found.items()}
    vocabulary = np.unique(np.concatenate([r.ravel() for r in rows.values()])) if rows else np.zeros(0, np.uint64)
    return Phrases(vocabulary, {n: np.searchsorted(vocabulary, r) + 1 for n, r in rows.items()},
                   {n: np.cumsum([0, *map(len, p.values())]) for n, p in found.items()},
                   {n: np.array([i for held in p.values() for i in held]) for n, p in found.items()}, names)


def bounded_parts(items: Iterable[tuple[str | None, str]], size: int) -> Iterator[tuple[list[str | None], list[str]]]:
    """Ids and texts of consecutive items, up to ``size`` bytes at a time; a longer item is a part of its own."""
    names, texts, used = [], [], 0
    for name, text in items:
        more = len((name or "").encode()) + len(text.encode())
        if texts and used + more > size:
            yield names, texts
            names, texts, used = [], [], 0
        names.append(name)
        texts.append(text)
        used += more
    if texts:
        yield names, texts


def one_by_one(parts: list[Broadcast]) -> Iterator[Phrases]:
    """The phrases of each part; of several parts, none stays in memory after its turn."""
    for part in parts:
        yield part.value
        if len(parts) > 1:
            vars(part).pop("_value", None)


def find_phrases(words: np.ndarray, first: np.ndarray, phrases: Phrases, items: list[set[str | None]]) -> np.ndarray:
    """Which words lie in a phrase; adds the items found in each text to ``items``.

    Only stretches of benchmark words long enough for a phrase enter the index;
    no phrase can occur anywhere else.
    """
    edges = np.zeros(len(words) + 1, np.int64)
    if not len(words) or not phrases.rows:
        return edges[:-1] > 0
    symbols = np.searchsorted(phrases.vocabulary, words).clip(max=len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[symbols] == words
    opens = known.copy()
    opens[1:] &= ~known[:-1]
    opens[first[:-1][first[:-1] < len(words)]] = True
    opens &= known
    stretch = np.cumsum(opens) - 1
    long = known & (np.bincount(stretch[known], minlength=1)[stretch.clip(min=0)] >= min(phrases.rows)) if known.any() else known
    kept = np.flatnonzero(long)
    if len(kept):
        place = np.arange(len(kept)) + np.cumsum(opens[kept])
        text, word_at = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
        text[place], word_at[place] = symbols[kept] + 1, kept
        index = FmIndex(text)
        for length, rows in phrases.rows.items():
            low, high = index.search(rows)
            count = high - low
            phrase = np.repeat(np.arange(len(rows)), count)
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
            at = word_at[index.locate(low[phrase] + within)]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            owner = np.searchsorted(first, at, "right") - 1
            for pair in np.unique(owner * len(rows) + phrase):
                a, b = phrases.first[length][pair % len(rows):][:2]
                items[pair // len(rows)].update(phrases.names[i] for i in phrases.items[length][a:b])
    return np.cumsum(edges)[:-1] > 0


def hit_spans(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Merged stretches of hit words as (text, first byte, end byte), in block positions."""
    opens = hit.copy()
    opens[1:] &= ~hit[:-1]
    begins = first[:-1][first[:-1] < len(hit)]
    opens[begins] |= hit[begins]
    closes = hit.copy()
    closes[:-1] &= ~hit[1:] | opens[1:]
    a, b = np.flatnonzero(opens), np.flatnonzero(closes)
    return list(zip((np.searchsorted(first, a, "right") - 1).tolist(), starts[a].tolist(), ends[b].tolist()))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = 10, keep_text: bool = True,
                            part_bytes: int = 4 << 20) -> DataFrame:
    """Add what each whole text shares with a benchmark.

    New columns: ``n_words``, ``n_hit`` (words inside a shared phrase of
    ``window`` words, or a whole shorter item), ``items`` (ids of the items
    found, as text, sorted), ``spans`` (merged byte ranges) and, with
    ``keep_text``, ``kept_text`` (the text without them). Null and empty texts have no words; null items
    match nothing, items without an id are found but not listed. Every task
    searches the whole benchmark, ``part_bytes`` of it at a time to bound memory;
    each part is searched in the original text. Columns of the same names are
    replaced.
    """
    rows = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).cast("string"), item_text).toLocalIterator()
    parts = [docs.sparkSession.sparkContext.broadcast(benchmark_phrases(names, texts, window))
             for names, texts in bounded_parts(rows, part_bytes)]

    def fill(block: TextBlock) -> dict:
        words, starts, ends, first = hashed_words(block)
        hit, items = np.zeros(len(words), bool), [set() for _ in range(block.rows)]
        for phrases in one_by_one(parts):
            hit |= find_phrases(words, first, phrases, items)
        hits = np.concatenate([[0], np.cumsum(hit)])
        spans: list[list[dict]] = [[] for _ in range(block.rows)]
        for i, a, b in hit_spans(hit, starts, ends, first):
            spans[i].append({"start": a - int(block.offsets[i]), "end": b - int(block.offsets[i])})
        return {"n_words": np.diff(first), "n_hit": np.diff(hits[first]),
                "items": [sorted(i for i in found if i is not None) for found in items],
                "spans": spans,
                **({"kept_text": [without(block.text(i), cuts) for i, cuts in enumerate(spans)]} if keep_text else {})}

    return map_blocks(docs, text, "n_words long, n_hit long, items array<string>, "
                      "spans array<struct<start: long, end: long>>" + ", kept_text string" * keep_text, fill)


def without(text: bytes, cuts: list[dict]) -> str:
    """A text without some of its byte ranges."""
    edges = [0, *(edge for cut in cuts for edge in (cut["start"], cut["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")
