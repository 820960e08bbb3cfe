"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

import pytest

from sweepframe.llm import spelling_variants
from sweepframe.llm.spelling_variants import group_variants, text_words


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


def made_up_words():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(150)]
    words += [w[:i] + w[i + 1:] for w in words[:60] for i in (rng.randrange(len(w)),)] + ["a" * 70_000, "a" * 70_001, "ÀÿÀÿÀÿ", "abc"]
    return [w for w in words for _ in range(int(rng.paretovariate(0.4)) % 900 + 1)]


@pytest.mark.parametrize("cell,leaf", [(20_000, 32), (10, 4)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", leaf)
    words = made_up_words()
    counts = {w: n for w, n in Counter(words).items() if n >= 5 and len(w) >= 6}
    want = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0] if others and -others[0][0] >= 5 * n else None
        want[word] = (n, len(others), form and form[1], form and -form[0])
    table = spark.createDataFrame([(w, 1.0) for w in [*words, None]], "word string, n double").repartition(4)
    found = {r["word"]: r for r in group_variants(table).collect()}
    assert {w: (r["n"], r["n_near"], r["form"], r["form_n"]) for w, r in found.items()} == want
    assert sum(1 for w in want.values() if w[2]) > 5
    for word, row in found.items():
        while want[word][2]:
            word = want[word][2]
        assert row["root"] == word


def test_words_of_texts(spark):
    texts = ["Der ÄRGER, l'eau-de-vie 2x", None, "", "ß×÷ÿ_Āa"]
    rows = text_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep=["doc_id"]).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert [tuple(r) for r in rows] == [(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]


def test_no_words_give_no_groups(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
