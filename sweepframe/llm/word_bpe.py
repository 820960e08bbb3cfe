"""Encode and decode texts with a word-end BPE vocabulary, merging many words at once on segment trees."""

from __future__ import annotations

import hashlib
import json
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sweepframe.llm.text_blocks import TextBlock, map_blocks

KEPT_WORDS = 500_000
TREE_CELLS = 1 << 16
LONG_WORD = 1 << 10
NONE = np.iinfo(np.int64).max

# Texts of these characters alone are in normal form C, so lower case and this pattern split them as the tokenizer does.
PLAIN_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary: its own if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(value if value in printable else next(others)) for value in range(256)]


class Encoded(NamedTuple):
    """Tokens of a word or text: ids and token strings, each joined by spaces."""

    ids: str
    tokens: str
    n: int


class WordBpe:
    """The merges of a BPE vocabulary whose words end in a suffix such as ``</w>``."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.text_rules = Tokenizer.from_str(tokenizer_json)  # its normalizer and word splitter
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.token_of = {i: t for t, i in (self.vocab | self.added).items()}
        characters = byte_characters()
        self.symbol = np.array([self.vocab[c] for c in characters])
        self.last_symbol = np.array([self.vocab[c + self.suffix] for c in characters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.vocab[a] << 32 | self.vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        made = {a + b: i for i, (a, b) in reversed(list(enumerate(pairs)))}
        # If every merge follows those that make its parts, a merge can't bring about another of its own rank or a lower one.
        self.in_order = all(made.get(part, -1) < i for i, pair in enumerate(pairs) for part in pair)
        self.words: dict[str | int, Encoded] = {}  # added tokens stand under their id

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of symbols; NONE where they don't merge."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges to rows of symbols padded with -1; merged-away places become -1.

        Each row has a segment tree over its adjacent pairs. A leaf holds rank *
        width + place, so the root is the leftmost pair of lowest rank. A merge
        changes three leaves and their ancestors.
        """
        rows, width = symbols.shape
        leaf = np.full((rows, width), NONE)
        place = np.arange(width)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        leaf[:, :-1] = np.where(ranks < NONE, ranks * width + place[:-1], NONE)
        tree = np.full((rows, 2 * width), NONE)
        tree[:, width:] = leaf
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(place + 1, (rows, 1))
        before = np.tile(place - 1, (rows, 1))

        def set_leaf(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        def pair_value(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            right = after[row, at]
            ranks = self.rank(symbols[row, at], np.where(right < width, symbols[row, right.clip(max=width - 1)], -1))
            return np.where(ranks < NONE, ranks * width + at, NONE)

        row = np.arange(rows)
        while len(row := row[tree[row, 1] < NONE]):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            symbols[row, at] = self.merged[rank]
            symbols[row, gone] = -1
            following = after[row, gone]
            after[row, at] = following
            inner = following < width
            before[row[inner], following[inner]] = at[inner]
            set_leaf(row, gone, np.full(len(row), NONE))
            set_leaf(row, at, pair_value(row, at))
            left = before[row, at]
            inner = left >= 0
            set_leaf(row[inner], left[inner], pair_value(row[inner], left[inner]))
        return symbols

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges to one long word, padded with -1 to a power of two.

        As ``merge``, but each step takes all places of the tree whose pair has
        the root's rank, so there are as many steps as different merges.
        """
        width = len(symbols)
        after, before = np.arange(1, width + 1), np.arange(-1, width - 1)

        def pair_value(at: np.ndarray) -> np.ndarray:
            right = after[at]
            ranks = self.rank(symbols[at], np.where(right < width, symbols[right.clip(max=width - 1)], -1))
            return np.where(ranks < NONE, ranks * width + at, NONE)

        tree = np.full(2 * width, NONE)
        tree[width:] = pair_value(np.arange(width))
        level = width
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        while tree[1] < NONE:
            rank = tree[1] // width
            nodes = np.ones(1, np.int64)
            while nodes[0] < width:
                nodes = np.stack([2 * nodes, 2 * nodes + 1], 1).ravel()
                nodes = nodes[tree[nodes] < (rank + 1) * width]
            at = nodes - width
            # In a run such as "aaaa" the pairs overlap: every second one merges, from the left.
            opens = np.ones(len(at), bool)
            opens[1:] = after[at[:-1]] != at[1:]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = following = after[gone]
            inner = following < width
            before[following[inner]] = at[inner]
            left = before[at]
            changed = np.concatenate([at, left[left >= 0]])
            tree[gone + width], tree[changed + width] = NONE, pair_value(changed)
            nodes = np.concatenate([gone, changed]) + width
            while nodes[0] > 1:
                nodes = np.unique(nodes >> 1)
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        return symbols

    def encode_words(self, words: list[str]) -> None:
        """Remember the tokens of words, those of similar length merged together."""
        coded = [word.encode() for word in words]
        lengths = np.array([len(c) for c in coded], np.int64)
        widths = 2 ** np.ceil(np.log2(lengths.clip(min=2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            same = np.flatnonzero(widths == width)
            step = 1 if width >= LONG_WORD else max(1, TREE_CELLS // width)
            for first in range(0, len(same), step):
                part = same[first:first + step]
                size = lengths[part]
                data = np.frombuffer(b"".join([coded[i] for i in part]), np.uint8)
                symbols = np.full((len(part), width), -1, np.int64)
                symbols[np.arange(width) < size[:, None]] = self.symbol[data]
                symbols[np.arange(len(part)), size - 1] = self.last_symbol[data[np.cumsum(size) - 1]]
                merged = self.merge_long(symbols[0])[None] if width >= LONG_WORD and self.in_order else self.merge(symbols)
                left = merged >= 0
                ids = merged[left].tolist()
                at = 0
                for i, n in zip(part.tolist(), left.sum(1).tolist()):
                    self.words[words[i]] = self.named(ids[at:at + n])
                    at += n

    def named(self, ids: list[int]) -> Encoded:
        return Encoded(" ".join(map(str, ids)), " ".join([self.token_of[i] for i in ids]), len(ids))

    def words_of(self, text: str) -> list[str | int]:
        """Words of a whole text after normalisation; an added token inside it is given by its id."""
        if self.added_pattern and self.added_pattern.search(text):
            parts = self.added_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([self.added[part]] if i % 2 else self.words_of(part))]
        if PLAIN_TEXT.fullmatch(text):
            return PLAIN_WORD.findall(text.lower())
        normal = self.text_rules.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.text_rules.pre_tokenizer.pre_tokenize_str(normal)] if normal else []

    def encode(self, texts: list[str]) -> list[Encoded]:
        """Tokens of whole texts; each distinct word is merged only once."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        for i in self.added.values():
            self.words[i] = self.named([i])
        split = [self.words_of(text) for text in texts]
        self.encode_words([w for w in set().union(*split) if w not in self.words])
        out = []
        for words in split:
            ids, tokens, counts = zip(*map(self.words.__getitem__, words)) if words else ((), (), ())
            out.append(Encoded(" ".join(ids), " ".join(tokens), sum(counts)))
        return out


def encode_texts(rows: DataFrame, tokenizer_file: str, text: str = "text", digests: bool = False) -> DataFrame:
    """Add the tokens of every whole text and the text that they decode to.

    New columns: ``n_tokens``, ``ids`` (decimal ids joined by spaces) and
    ``decoded`` (the tokens' strings joined by spaces, as a tokenizer without a
    decoder gives them); with ``digests``, ``ids_sha256`` and
    ``decoded_sha256`` instead of the last two. Null and empty texts have no
    tokens. ``tokenizer_file`` is read on the driver. Columns of the same names
    are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    coders: list[WordBpe] = []

    def sha256(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    def fill(block: TextBlock) -> dict:
        if not coders:
            coders.append(WordBpe(shared.value))
        found = coders[0].encode([block.text(i).decode("utf-8", "replace") for i in range(block.rows)])
        if digests:
            return {"n_tokens": [f.n for f in found], "ids_sha256": [sha256(f.ids) for f in found],
                    "decoded_sha256": [sha256(f.tokens) for f in found]}
        return {"n_tokens": [f.n for f in found], "ids": [f.ids for f in found], "decoded": [f.tokens for f in found]}

    names = "ids_sha256 string, decoded_sha256 string" if digests else "ids string, decoded string"
    return map_blocks(rows, text, f"n_tokens long, {names}", fill)
