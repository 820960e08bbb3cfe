"""Toxic texts and their offending sentences, learned from labels of whole documents.

Multiple-instance learning: a sentence has a probability of being toxic, and a
document is toxic unless all its sentences are clean (noisy-or). Only documents
have labels; their gradient reaches each sentence in proportion to its share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.text_blocks import LOWER_CODES, TextBlock, map_blocks, prefix_sums, span_hashes, word_spans

FEATURE_BITS = 20


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for a, b in ranges:
        table[a:b + 1] = True
    return table


WORD = _bytes_in((65, 90), (97, 122), (128, 255))
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class ToxicityModel(NamedTuple):
    """Weights of hashed words; ``bias`` is the log-odds of a sentence without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words with the sentence of each, and each sentence's text, start and end.

    Every text has one sentence at least; a sentence runs up to its end mark.
    """
    cut = np.zeros(len(block.data) + 1, bool)
    cut[1:] = SENTENCE_END[block.data]
    cut[block.offsets] = False
    texts = np.arange(block.rows)
    starts = np.concatenate([np.flatnonzero(cut), block.offsets[:-1]])
    owner = np.concatenate([np.searchsorted(block.offsets, np.flatnonzero(cut), "right") - 1, texts])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:], len(block.data))
    first, last, _ = word_spans(block, WORD)
    features = (span_hashes(prefix_sums(block.data, LOWER_CODES), first, last) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    filled = np.flatnonzero(ends > starts)
    return features, filled[np.searchsorted(starts[filled], first, "right") - 1] if len(first) else first, owner, starts, ends


def fit_toxicity(documents: list[np.ndarray], toxic: np.ndarray, words: int = 400, steps: int = 400) -> ToxicityModel:
    """Fit on documents given as arrays of (sentence << FEATURE_BITS | word).

    Uses the ``words`` words whose share of toxic documents stands out most.
    """
    mask = (1 << FEATURE_BITS) - 1
    lengths = [len(d) for d in documents]
    doc = np.repeat(np.arange(len(documents)), lengths)
    tokens = np.concatenate(documents) if documents else np.zeros(0, np.int64)
    pairs = np.unique(doc << FEATURE_BITS | tokens & mask)
    seen = np.bincount(pairs & mask, minlength=mask + 1)
    bad = np.bincount(pairs & mask, weights=toxic[pairs >> FEATURE_BITS], minlength=mask + 1)
    rate = toxic.mean() if len(toxic) else 0.0
    lift = (bad - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    best = np.argsort(-lift, kind="stable")[:words]
    features = np.sort(best[(lift[best] > 3) & (seen[best] > 2)])
    column = np.searchsorted(features, tokens & mask).clip(max=max(0, len(features) - 1))
    hit = features[column] == tokens & mask if len(features) else np.zeros(len(tokens), bool)
    # Sentences without a chosen word all have the same odds: one count per document stands for them.
    sentences, row = np.unique(doc[hit] << 40 | tokens[hit] >> FEATURE_BITS, return_inverse=True)
    column, owner = column[hit], sentences >> 40
    marked = np.unique(row * max(1, len(features)) + column)
    row, column = np.divmod(marked, max(1, len(features)))
    weights, bias = np.full(len(features), 2.0), -4.0
    plain = -4.0  # log-odds of a whole document without any chosen word
    moment, square = np.zeros(len(features) + 2), np.zeros(len(features) + 2)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, weights[column], len(sentences))
        p = 1 / (1 + np.exp(-z.clip(-30, 30)))
        base = 1 / (1 + np.exp(-plain))
        clean = np.bincount(owner, np.log1p(-p.clip(max=1 - 1e-9)), len(documents)) + np.log1p(-base)
        whole = (1 - np.exp(clean)).clip(1e-9, 1 - 1e-9)
        pull = np.where(toxic > 0, -(1 - whole) / whole, 1.0)
        slope = pull[owner] * p
        gradient = np.concatenate([np.bincount(column, slope[row], len(features)) + 0.5 * weights, [slope.sum() + 0.01 * bias], [(pull * base).sum()]])
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias, plain = weights - move[:-2], bias - move[-2], plain - move[-1]
    return ToxicityModel(features, np.append(weights, plain), float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   max_documents: int = 10_000) -> ToxicityModel:
    """Fit on about ``max_documents`` labelled documents, spread evenly by a hash of their key.

    A key labelled twice counts as toxic if any of its labels says so. Without
    usable labels every text scores the same low value.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(toxic).alias("_toxic"))
    share = min(1.0, max_documents / max(1, labels.count()))
    sample = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1e6)

    def fill(block: TextBlock) -> dict:
        features, sentence, owner, _, _ = sentence_words(block)
        packed = np.unique(sentence << FEATURE_BITS | features)
        cuts = np.searchsorted(packed >> FEATURE_BITS, np.searchsorted(owner, np.arange(block.rows + 1)))
        return {"words": [packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]}

    rows = map_blocks(docs.join(F.broadcast(sample), key), text, "words binary", fill, ["_toxic"]).collect()
    return fit_toxicity([np.frombuffer(r["words"], np.int64) for r in rows], np.array([float(r["_toxic"] > 0) for r in rows]))


def score_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``offending`` to every row.

    ``offending`` lists the sentences that are toxic in themselves, in order.
    Null and empty texts score what any text without telling words does.
    Columns of the same names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def fill(block: TextBlock) -> dict:
        model = shared.value
        features, sentence, owner, starts, ends = sentence_words(block)
        at = np.searchsorted(model.features, features).clip(max=max(0, len(model.features) - 1))
        hit = model.features[at] == features if len(model.features) else np.zeros(len(features), bool)
        pairs = np.unique(sentence[hit] * (len(model.features) + 1) + at[hit])
        row, column = np.divmod(pairs, len(model.features) + 1)
        telling, row = np.unique(row, return_inverse=True)
        z = model.bias + np.bincount(row, model.weights[column], len(telling))
        p = 1 / (1 + np.exp(-z.clip(-30, 30)))
        clean = np.bincount(owner[telling], np.log1p(-p.clip(max=1 - 1e-9)), block.rows) - np.log1p(np.exp(model.weights[-1]))
        score = 1 - np.exp(clean)
        offending: list[list[str]] = [[] for _ in range(block.rows)]
        for s in telling[p >= threshold]:
            offending[owner[s]].append(block.data[starts[s]:ends[s]].tobytes().decode("utf-8", "replace").strip())
        return {"score": score, "predicted": pa.array((score >= threshold).astype(np.int32)), "offending": offending}

    return map_blocks(rows, text, "score double, predicted int, offending array<string>", fill)
