"""Which texts the near-duplicate join compares with each other."""

import numpy as np
import pytest

from sweepframe.llm import shingle_join
from sweepframe.llm.components import connected_components


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_similar_sets_share_a_mark(percent):
    rng = np.random.default_rng(percent)
    common = rng.random(shingle_join.SLOTS) < 0.08
    sets = []
    for _ in range(300):
        n = int(np.exp(rng.uniform(1, 7)))
        one, new = rng.integers(0, 2 ** 64, (2, n), np.uint64)
        apart = 2 * n * (100 - percent) // (100 + percent)
        added = rng.integers(0, apart + 1)
        sets += [np.sort(one), np.sort(np.concatenate([one[:n - apart + added], new[:added]]))]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    marks, own = shingle_join.part_marks(np.concatenate(sets), first, common, shingle_join.size_classes(percent), percent)
    found, checked = [set(marks[own == i].tolist()) for i in range(len(sets))], 0
    for i in range(0, len(sets), 2):
        both = len(np.intersect1d(*sets[i:i + 2]))
        if both < max(len(s) for s in sets[i:i + 2]) and shingle_join.similar(both, *(len(s) for s in sets[i:i + 2]), percent):
            assert found[i] & found[i + 1]
            checked += 1
    assert checked > 100


def test_texts_of_common_passages_are_not_grouped(spark, monkeypatch):
    rng = np.random.default_rng(5)
    passages = [" ".join(f"p{i}w{j}" for j in range(60)) for i in range(40)]
    texts = [" ".join(passages[i] for i in rng.choice(40, 8, replace=False)) for _ in range(250)]
    grouped = []

    def watched(links):
        grouped.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(shingle_join, "connected_components", watched)
    docs = spark.createDataFrame([*enumerate(texts), (900, texts[7] + " end")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.link_near_duplicates(docs).collect()}
    assert found == {i: i for i in range(250)} | {900: 7}
    assert grouped[0] < len(texts)


def test_large_groups_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    families = [[f"{name}{i}" for i in range(80)] for name in "abc"]
    rows = [(1, i, " ".join([*families[i * i % 3], f"end{i}"])) for i in range(60)] + [(2, 100, "x y z"), (2, 101, "x y w")]
    found = shingle_join.compare_groups(spark.createDataFrame(rows, "group long, node long, text string"), 3, 90)
    roots = {r["node"]: r["root"] for r in found.collect()}
    assert {i: roots.get(i, i) for _, i, _ in rows} == {i: i * i % 3 for i in range(60)} | {100: 100, 101: 101}


def test_chance_marks_do_not_chain_unlike_texts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    phrases = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(400)]
    texts = [" ".join([phrases[i], *(f"t{i}w{j}" for j in rng.permutation(14)), phrases[(i + 1) % 400]]) for i in range(400)]
    groups = []

    def watched(sets, size, percent):
        groups.extend(r["count"] for r in sets.groupBy("group").count().collect())
        return compare(sets, size, percent)

    compare = shingle_join.compare_groups
    monkeypatch.setattr(shingle_join, "compare_groups", watched)
    docs = spark.createDataFrame([*enumerate(texts), (900, texts[7] + " end")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.link_near_duplicates(docs, size=5, percent=80).collect()}
    assert found == {i: i for i in range(400)} | {900: 7}
    assert groups == [2]


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_sketches_tie_all_similar_sets(percent):
    rng = np.random.default_rng(percent)
    for n in [1, 2, 9, 60, 500, 520, 3000, 40000]:
        one, new = rng.integers(0, 2 ** 64, (2, n), np.uint64)
        apart = 2 * n * (100 - percent) // (100 + percent)
        for added in {0, apart // 2, apart}:
            other = np.concatenate([one[:n - apart + added], new[:added]])
            if shingle_join.similar(n - apart + added, n, len(other), percent):
                sketches = shingle_join.set_sketches(np.concatenate([one, other]), np.array([0, n, n + len(other)])).to_pylist()
                assert shingle_join.sketch_roots(np.array([4, 3]), np.array([n, len(other)]), sketches, percent).tolist() == [3, 3]
