"""Language of each text by error-correcting output codes over hashed byte trigrams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.text_blocks import TextBlock, map_blocks

FEATURES = 1 << 12
UNDETERMINED = "und"
# Share of recognised held-out texts that may count as ambiguous: hardly more than texts of one word.
UNCLEAR = 0.002


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # features x bits
    bias: np.ndarray
    bit_weights: np.ndarray
    least_gap: float = 0.0  # a text is ambiguous unless its nearest codeword is nearer than the second by more than this


def _letters() -> np.ndarray:
    """a-z for letters of either case, other ASCII as a space, the rest as it is."""
    table = np.full(256, 32, np.uint32)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letters()


def trigram_profiles(block: TextBlock) -> np.ndarray:
    """Per text, the square roots of its shares of each hashed trigram of lower-case letters and spaces."""
    codes = LETTERS[block.data]
    padded = np.concatenate([codes, np.full(2, 32, np.uint32)])
    hashed = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D))
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    hashed[(codes == 32) & (padded[1:-1] == 32)] = 0
    profiles = np.zeros((block.rows, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
        if b > a:
            counts = np.bincount(hashed[a:b], minlength=FEATURES)
            counts[0] = 0
            profiles[i] = np.sqrt(counts / max(1, counts.sum()))
    return profiles


def has_letters(block: TextBlock) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum((LETTERS[block.data] > 96) & (block.data < 128))])
    found = np.diff(ascii_letters[block.offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(block.offsets) > 0)):
        found[i] = any(c.isalpha() for c in block.text(i).decode("utf-8", "replace"))
    return found


def code_matrix(n: int) -> np.ndarray:
    """A codeword of -1 and 1 per language: all distinct splits up to six languages, else random ones."""
    if n <= 6:
        bits = np.array([[(split >> i) & 1 for split in range(1, 2 ** (n - 1))] for i in range(n)]).reshape(n, -1)
    else:
        bits = np.random.default_rng(7).integers(0, 2, (n, 8 * int(np.ceil(np.log2(n)))))
    return bits * 2 - 1


def fit_language_model(profiles: np.ndarray, languages: np.ndarray, steps: int = 300) -> LanguageModel:
    """Fit one logistic classifier per code bit; bits count by how well they separate the sample."""
    names = sorted(set(languages))
    codes = code_matrix(len(names))
    index = np.searchsorted(names, languages)
    target = codes[index]
    share = 1 / np.bincount(index, minlength=len(names))[index] / len(names)
    weights, bias = np.zeros((profiles.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    velocity, rate = np.zeros_like(weights), np.float32(20)
    for _ in range(steps):
        margin = target * (profiles @ weights + bias)
        pull = (target / (1 + np.exp(np.clip(margin, -30, 30))) * share[:, None]).astype(np.float32)
        velocity = np.float32(0.9) * velocity + profiles.T @ pull
        weights += rate * velocity
        bias += np.float32(0.5) * pull.sum(0)
    right = ((target * (profiles @ weights + bias) > 0) * share[:, None]).sum(0)
    return LanguageModel(names, codes, weights, bias, np.log((right + 1e-3) / (1 - right + 1e-3)).clip(0.01))


def decode(model: LanguageModel, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest codeword's language per row, its share against all others (0 to 1) and how much farther the second is."""
    margins = (profiles @ model.weights + model.bias)[:, None, :] * model.codewords
    loss = (np.log1p(np.exp(-np.clip(margins, -30, 30))) * model.bit_weights).sum(2) / max(1e-9, model.bit_weights.sum())
    near = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
    ordered = np.sort(loss, 1)
    gap = ordered[:, 1] - ordered[:, 0] if len(model.languages) > 1 else np.full(len(loss), np.inf)
    return loss.argmin(1), near.max(1) / near.sum(1), gap


def least_clear_gap(profiles: np.ndarray, languages: np.ndarray) -> float:
    """The gap that even mixes of two languages hardly exceed, or a smaller one that clean texts do.

    Judged on every fourth text of each language, held out from a model of the
    others, and on even mixes of these texts. All but ``UNCLEAR`` of those whose
    language is recognised stay above the gap.
    """
    order = np.argsort(languages, kind="stable")
    _, first, counts = np.unique(languages[order], return_index=True, return_counts=True)
    held = np.zeros(len(order), bool)
    held[order] = (np.arange(len(order)) - np.repeat(first, counts)) % 4 == 3
    if len(first) < 2 or not held.any():
        return 0.0
    model = fit_language_model(profiles[~held], languages[~held])
    at = order[held[order]]
    best, _, gap = decode(model, profiles[at])
    right = np.array(model.languages)[best] == languages[at]
    other = np.roll(at, np.unique(languages[at], return_counts=True)[1].max())
    differ = languages[at] != languages[other]
    if not right.any() or not differ.any():
        return 0.0
    mixed = decode(model, np.sqrt((profiles[at[differ]] ** 2 + profiles[other[differ]] ** 2) / 2))[2]
    return float(min(np.quantile(gap[right], UNCLEAR), np.quantile(mixed, 0.99)))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000) -> LanguageModel | None:
    """Fit on about ``per_language`` distinct texts of each language, spread evenly by a hash; None without labelled text."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[lang]: r["n"] for r in rows.groupBy(lang).agg(F.count_distinct(F.xxhash64(text)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(text), F.lit(1_000_000)) / 1e6
    drawn = rows.where(draw < share[F.col(lang)]).select(lang, text).distinct()
    sample = map_blocks(drawn, text, "profile binary",
                        lambda block: {"profile": [p.astype(np.float16).tobytes() for p in trigram_profiles(block)]}, [lang]).collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (r[lang], r["profile"]))
    profiles = np.stack([np.frombuffer(r["profile"], np.float16) for r in sample]).astype(np.float32)
    languages = np.array([r[lang] for r in sample])
    return fit_language_model(profiles, languages)._replace(least_gap=least_clear_gap(profiles, languages))


def identify_languages(rows: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, judging whole texts.

    Null texts and texts without any letter get ``und`` and score 0, as does
    every row if there was nothing to learn from. ``ambiguous`` marks texts that
    are about as near to a second language as to the first, such as mixed ones,
    and those without any letter. Columns of the same names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def fill(block: TextBlock) -> dict:
        model = shared.value
        known = has_letters(block)
        if model is None:
            return {"lang_pred": [UNDETERMINED] * block.rows, "score": np.zeros(block.rows), "ambiguous": ~known}
        best, score, gap = decode(model, trigram_profiles(block))
        score = np.where(known, score, 0.0)
        return {"lang_pred": [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                "score": score.astype(float), "ambiguous": ~known | (gap <= model.least_gap)}

    return map_blocks(rows, text, "lang_pred string, score double, ambiguous boolean", fill)


def fold(key: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of a key's text, by which rows are held out."""
    return F.crc32(key.cast("string").cast("binary")) % folds
