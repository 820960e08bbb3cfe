"""Whole texts as byte arrays, so that tasks can work on many documents with a few array operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


class TextBlock(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``, null as empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``block_bytes``; a longer text is a block of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield TextBlock(first, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first])
        first = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(name: str, factor: np.uint64, n: int) -> np.ndarray:
    """1, factor, factor squared and so on, modulo 2 ** 64."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def prefix_sums(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Sums from which ``span_hashes`` derives the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers("up", BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes that depend only on the bytes of each stretch and its length."""
    value = (sums[ends] - sums[starts]) * powers("down", INVERSE, len(sums))[starts]
    return mix(value + (ends - starts).astype(np.uint64) * BASE)


def word_spans(block: TextBlock, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and the first word of each text (with an end mark).

    ``is_word`` tells for each of the 256 byte values whether it belongs to words.
    """
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = is_word[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, block.offsets)


def lower_codes() -> np.ndarray:
    """Byte codes under which A-Z hash like a-z."""
    codes = BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    return codes


LOWER_CODES = lower_codes()


def map_blocks(rows: DataFrame, text: str, schema: str, fill: Callable[[TextBlock], dict],
               keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from blocks of whole texts.

    ``fill`` takes a TextBlock and returns the new columns as lists, arrays or
    Arrow arrays by name, in the order of ``schema``. ``keep`` names the
    columns to keep (all, if None); those that clash with new ones are dropped.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in (rows.columns if keep is None else keep) if c not in added.names]
    source = rows.select(*dict.fromkeys([*kept, text]))
    out = StructType([source.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        for batch in batches:
            for block in text_blocks(batch.column(batch.schema.get_field_index(text))):
                new = fill(block)
                part = batch.slice(block.first, block.rows)
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                columns += [new[f.name].cast(f.type) if isinstance(new[f.name], pa.Array) else pa.array(new[f.name], f.type)
                            for f in types]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.names])

    return source.mapInArrow(run, out)
