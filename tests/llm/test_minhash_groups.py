"""Near-duplicate groups from sketches against a comparison of all pairs, on made-up texts."""

import re

import numpy as np
import pytest

from sweepframe.llm import minhash_groups
from sweepframe.llm.minhash_groups import apart_by_rarest, group_near_duplicates, sketch_sets
from sweepframe.llm.shingle_join import rarest_shingles
from tests.llm.test_corpus_operators import DOCS, LOWER, documents, made_up_texts


def all_pairs(texts, size, percent):
    """Set size and smallest reachable document of every text."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and root[a] != root[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


@pytest.mark.parametrize("size,percent,small", [(3, 85, 32), (5, 80, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, small):
    monkeypatch.setattr(minhash_groups, "SMALL_BUCKET", small)
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in range(60)]
    texts = made_up_texts(160)
    # One text in many versions, each with some words of its own: most are only similar enough to a few others.
    for _ in range(80):
        texts.append(" ".join(f"x{rng.integers(9)}" if rng.random() < 0.03 else word for word in base))
    found = group_near_duplicates(documents(spark, texts), size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(texts, size, percent)


def test_versions_of_one_text_are_not_all_paired(spark):
    """Made-up versions share nine tenths of their shingles, yet only two are similar enough."""
    versions = [" ".join(f"x{i}-{at}" if at in (10, 40, 70) else f"w{at}" for at in range(100)) for i in range(60)]
    texts = spark.createDataFrame(list(enumerate([*versions, versions[0] + " end"])), "root long, text string")
    sets = rarest_shingles(texts, 3, 85, ["root"]).cache()
    name = {r["node"]: r["root"] for r in sets.collect()}
    assert [{name[r["a"]], name[r["b"]]} for r in apart_by_rarest(sets, 85).collect()] == [{0, 60}]


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for n, shared in [(1, 1), (3, 3), (40, 30), (900, 450)]:
        both, a, b = (rng.integers(0, 2 ** 63, k).astype(np.uint64) for k in (shared, n - shared, n - shared))
        sets = [np.concatenate([both, own]) for own in (a, b)]
        sketch = sketch_sets(np.concatenate(sets), np.array([0, n, 2 * n]), 2000)
        assert abs((sketch[0] == sketch[1]).mean() - shared / (2 * n - shared)) < 0.06


def test_odd_rows(spark):
    assert group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, None, None, None), (None, "a b", 1.0, None), (1, "a b", None, "x"), (1, "a b", None, "x"), (1, None, None, "x"), (2, "A b", 0.1, "y")]
    found = group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1)]
