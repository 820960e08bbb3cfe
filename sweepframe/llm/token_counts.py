"""Token counts per document: every distinct pre-token is tokenised once, and frequencies do the rest."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from sweepframe.llm.text_blocks import TextBlock, map_blocks

KEPT_PRETOKENS = 500_000
ISOLATED_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PieceCounter:
    """Counts tokens of texts that a byte-level BPE tokenizer would give, one distinct pre-token at a time.

    A pre-token here is a stretch between single spaces, with the space before
    it: such a tokenizer never joins what stands before a space to what follows
    it, so the counts of the stretches add up to that of the text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces: dict[str, int] = {}

    def count_new(self, pretokens: Iterable[str]) -> None:
        new = [p for p in set(pretokens) if p not in self.pieces]
        self.pieces.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))

    def texts(self, texts: list[str]) -> list[int]:
        if len(self.pieces) > KEPT_PRETOKENS:
            self.pieces.clear()
        split = []
        for text in texts:
            first, *rest = text.split(" ")
            split.append((first, rest))
        after_space = set().union(*(rest for _, rest in split))
        # White space beside a space: the tokenizer's rules for runs of it apply, so these texts are split with care.
        runs = {p for p in after_space if not p or p[0].isspace() or p[-1].isspace()}
        spaced = {p: f" {p}" for p in after_space}
        self.count_new(spaced.values())
        count = {p: self.pieces[s] for p, s in spaced.items()}
        out = []
        for text, (first, rest) in zip(texts, split):
            if first and not first[-1].isspace() and (not runs or runs.isdisjoint(rest)):
                self.count_new([first])
                out.append(self.pieces[first] + sum(map(count.__getitem__, rest)))
            else:
                first, *rest = ISOLATED_SPACE.split(text)
                rest = [f" {p}" for p in rest]
                self.count_new([first, *rest])
                out.append(self.pieces[first] + sum(map(self.pieces.__getitem__, rest)))
        return out


def count_tokens(rows: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for whole texts.

    ``tokenizer_file`` describes a byte-level BPE tokenizer and is read on the
    driver. Null and empty texts have no bytes and no tokens. Columns of the
    same names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    counters: list[PieceCounter] = []

    def fill(block: TextBlock) -> dict:
        import os

        if not counters:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            counters.append(PieceCounter(shared.value))
        tokens = counters[0].texts([block.text(i).decode("utf-8", "replace") for i in range(block.rows)])
        sizes = block.offsets[1:] - block.offsets[:-1]
        return {"n_bytes": sizes, "n_tokens": tokens, "over_limit": pa.array([n > limit for n in tokens])}

    return map_blocks(rows, text, "n_bytes long, n_tokens long, over_limit boolean", fill)
