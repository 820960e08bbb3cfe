"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language, one_of_each
from sweepframe.llm import shingle_join, vector_search
from sweepframe.llm.benchmark_overlap import find_benchmark_passages
from sweepframe.llm.components import connected_components
from sweepframe.llm.language_id import identify_languages, learn_languages
from sweepframe.llm.repeated_text import remove_repeated_passages
from sweepframe.llm.sharding import assign_shards
from sweepframe.llm.shingle_join import link_near_duplicates
from sweepframe.llm.token_counts import count_tokens
from sweepframe.llm.toxicity import learn_toxicity, score_toxicity
from sweepframe.llm.url_rules import UrlRule, judge_urls
from sweepframe.llm.vector_search import top_matches
from sweepframe.llm.word_bpe import encode_texts

DOCS = "doc_id long, text string, score double, source string"
BYTE_BPE, WORD_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n: int = 120) -> list[str | None]:
    """Invented texts with copies, edits, shared passages and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts: list[str | None] = [None, "", " ", "a", "One", "one two", "ONE two", "\x00\x1c\x85", "x" * 5000, "na na " * 200, "é" * 150, "!?"]
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randint(1, 150))
        kind = rng.random()
        if kind < 0.3 and texts[-1]:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif kind < 0.4:
            texts.append(rng.choice(texts))
            continue
        elif kind < 0.6:
            words[len(words) // 2:len(words) // 2] = [passage]
        texts.append(" ".join(words))
    return texts


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "s") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.mark.parametrize("operator", [
    lambda d: assign_shards(d, ["doc_id", "text"], 5),
    lambda d: count_tokens(d, BYTE_BPE),
    lambda d: encode_texts(d, WORD_BPE),
    lambda d: identify_languages(d, learn_languages(d, lang="source")),
    lambda d: score_toxicity(d, learn_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic")))),
    lambda d: find_benchmark_passages(d, d, item="doc_id"),
    lambda d: judge_urls(d, [UrlRule("block", "a.b", "/")], url="text"),
    lambda d: remove_repeated_passages(d),
    lambda d: link_near_duplicates(d),
])
def test_empty_tables_and_null_or_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, None, None, None), (None, "a b", 1.0, None), (1, "a b", None, "x"), (1, "a b", None, "x"), (1, None, None, "x")]
    result = operator(spark.createDataFrame(rows, DOCS))
    assert result.count() == len(rows) and len(set(result.columns)) == len(result.columns)


def test_shards_have_equal_counts_and_gapless_slots(spark):
    rows = assign_shards(spark.range(1003), ["id"], 7).toPandas()
    shards = rows.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(shards) == 7 and shards["count"].max() - shards["count"].min() <= 1
    assert (shards["min"] == 0).all() and (shards["max"] + 1 == shards["nunique"]).all()
    more = assign_shards(spark.range(1003), ["id"], 8).toPandas().merge(rows, on="id")
    assert (more["shard_x"] != more["shard_y"]).mean() < 0.4


def test_longest_url_rule_decides(spark):
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/*/ads/")]
    cases = {"http://a.example.com/en/1": "example.com/en/", "https://WWW.Example.com/en/?q": "www.example.com/en/", "http://example.com/EN/": "com/",
             "http://notexample.com/en/": "com/", "http://x.com": None, "http://x.net/a/ads/b": "net/*/ads/", "no url": None, None: None, "x://com/#a": "com/"}
    found = judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), rules).collect()
    assert {r["url"]: r["rule"] for r in found} == cases
    assert {r["verdict"] for r in found if r["rule"] is None} == {"allow"}


@pytest.mark.parametrize("query_rows", [4096, 5])
def test_vector_search_equals_brute_force(spark, monkeypatch, query_rows):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-20, 20, (900, 6))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1] * 6), (9000, None), (9001, [1, None, 1, 1, 1, 1]), (9002, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    found = top_matches(table, table.where("id % 20 = 0"), 7).toPandas().sort_values(["query_id", "rank"])
    scores = vectors @ vectors.T
    want = [(q, at + 1, i, scores[q, i]) for q in range(0, 900, 20)
            for at, i in enumerate([i for i in np.lexsort((np.arange(900), -scores[q])) if i != q][:7])]
    assert [tuple(r) for r in found.to_numpy().tolist()] == [tuple(map(int, w)) for w in want]


def test_vectors_are_copied_only_to_queries_that_visit(spark):
    blocks = spark.createDataFrame([(i, i % 3) for i in range(30)], "_id long, _ring long")
    visits = spark.createDataFrame([(q, 0) for q in range(100)] + [(q, 1) for q in range(5)], "_query long, _ring long")
    sent, asking = vector_search.visited_blocks(blocks, visits, 10)
    assert {r["_ring"]: r["count"] for r in sent.groupBy("_ring").count().collect()} == {0: 100, 1: 10}
    met = sent.join(asking, ["_ring", "_group"]).select("_id", "_query")
    assert met.count() == met.distinct().count() == 10 * 100 + 10 * 5


@pytest.mark.parametrize("short_list,block", [(40, 1024), (1, 16)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, short_list, block):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", short_list)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (None, one), (2, one + " end"), (None, other), (None, other), (7, third), (7, third + " end"), (1, "alone"), (3, None), (None, "")]
    kept = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:2]) for r in kept) == [(0, ""), (0, "b0"), (1, "a0"), (1, "al"), (3, ""), (7, "c0")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_repeated_passages_equal_a_scan_of_all_windows(spark):
    texts, seen, want = made_up_texts(), set(), {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            window = body[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\x01" * 100
            seen.add(window)
        want[i] = (sum(gone), len(re.findall(b"\x01+", bytes(gone))), bytes(b for b, g in zip(body, gone) if not g))
    found = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == want


def test_benchmark_passages_equal_a_scan_of_all_windows(spark):
    texts = made_up_texts()
    items = [(1, " ".join(texts[30].split(" ")[:25])), (2, "One!"), (3, None), (4, "na na na"), (10, texts[40]), (10, "..."), (None, "one two")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = split((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[at:at + 10]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        words = split((text or "").translate(LOWER))
        hit, found = [0] * len(words), set()
        for phrase, owners in phrases.items():
            for at in range(len(words) - len(phrase) + 1):
                if tuple(words[at:at + len(phrase)]) == phrase:
                    hit[at:at + len(phrase)] = [1] * len(phrase)
                    found |= owners
        want[i] = (len(words), sum(hit), sorted(str(x) for x in found if x is not None))
    rows = find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == want
    assert all(r["kept_text"] == (r["text"] or "") for r in rows if not r["n_hit"])


def test_benchmark_in_parts_is_searched_in_the_original_text(spark):
    words = [f"w{i}" for i in range(20)]
    items = [(1, " ".join(words[:10])), (2, " ".join(words[4:14])), (3, "w17 w18"), (4, " ".join(words[:10]))]
    docs, benchmark = documents(spark, [" ".join(words), "w1"]), spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1, 70, 1 << 20):
        found = {r["doc_id"]: r for r in find_benchmark_passages(docs, benchmark, part_bytes=part_bytes).collect()}
        assert (found[0]["n_hit"], found[0]["items"], len(found[0]["spans"])) == (16, ["1", "2", "3", "4"], 2)
        assert found[0]["kept_text"].split() == ["w14", "w15", "w16", "w19"] and found[1]["n_hit"] == 0


def test_tokens_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = made_up_texts() + ["".join(rng.choices(" \n\t'aAbsSé1²!<|>\x1c\x85\u0301\u3000Σdl", k=rng.randint(1, 25))) for _ in range(400)]
    texts += ["a <|endoftext|>  b<|startoftext|>c", "don't DON'T", "日本語 テスト 😀"]
    docs = documents(spark, texts)
    whole, words = Tokenizer.from_file(BYTE_BPE), Tokenizer.from_file(WORD_BPE)
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, BYTE_BPE).collect()}
    assert counts == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    encoded = {r["doc_id"]: (r["n_tokens"], r["ids"], r["decoded"]) for r in encode_texts(docs, WORD_BPE).collect()}
    for i, text in enumerate(texts):
        ids = words.encode(text or "", add_special_tokens=False).ids
        assert encoded[i] == (len(ids), " ".join(map(str, ids)), words.decode(ids, skip_special_tokens=False))
    digest = encode_texts(docs, WORD_BPE, digests=True).where("doc_id = 20").first()
    assert digest["ids_sha256"] == hashlib.sha256(encoded[20][1].encode()).hexdigest()


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and with that this", "de": "der die und nicht ein ist", "fr": "les des une est dans pour"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randint(4, 60))), 0.0, lang) for i in range(300) for lang in [rng.choice(list(words))]]
    rows += [(1000, None, None, "en"), (1001, "12 !", None, "en"), (1002, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 200"), lang="source")).where("doc_id >= 200").collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] >= 1000} == {1000: "und", 1001: "und", 1002: "und"}
    assert np.mean([r["lang_pred"] == r["source"] for r in found if r["doc_id"] < 1000]) > 0.97


@pytest.mark.parametrize("count", [2, 4])
def test_texts_between_two_languages_are_ambiguous(spark, count):
    """The languages here are made up: each has words of its own letters."""
    rng = random.Random(6)
    words = {f"l{i}": ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(40)]
             for i, letters in enumerate(["abcde", "fghij", "klmno", "pqrst"][:count])}
    draw = lambda lang, n: rng.choices(words[lang], k=n)
    rows = [(i, " ".join(draw(f"l{i % count}", rng.randint(20, 60))), 0.0, f"l{i % count}") for i in range(800)]
    rows += [(1000 + i, " ".join(w for pair in zip(draw("l0", 200), draw("l1", 200)) for w in pair), 0.0, None) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 600"), lang="source")).where("doc_id >= 600").collect()
    assert np.mean([r["ambiguous"] for r in found if r["doc_id"] >= 1000]) > 0.9
    assert np.mean([r["ambiguous"] for r in found if r["doc_id"] < 1000]) < 0.02


def test_languages_of_many_copies_are_learned(spark):
    rows = [(f"word{i} " * 5, f"l{i}") for i in range(10) for _ in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=2)
    assert model.languages == [f"l{i}" for i in range(10)]


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "日本語", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {(r["doc_id"], r["lang"]) for r in known_language(spark, docs, "").collect()} == {(1, "und"), (2, "und")}


def test_toxic_documents_and_their_sentences(spark):
    """The insults here are made-up words."""
    rng = random.Random(4)
    plain = ["stone", "river", "cloud", "paper", "seven", "green", "table"]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(plain, k=6)) for _ in range(rng.randint(1, 8))]
        if i % 4 == 0:
            sentences.insert(rng.randint(0, len(sentences)), f"you {rng.choice(['grobnik', 'flurk'])} there")
        rows.append((i, ". ".join(sentences) + ".", 0.0, "s"))
    docs = spark.createDataFrame(rows + [(900, None, 0.0, "s")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, learn_toxicity(docs, labels)).where("doc_id >= 400").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0 and r["text"] is not None) for r in found)
    assert all("there" in s for r in found for s in r["offending"]) and any(r["offending"] for r in found)


def test_url_judgements_match_sql(spark, tmp_path):
    import duckdb

    from sweepframe.llm.queries import judge_page_urls
    from sweepframe.llm.reference_sql import PAGE_URLS

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    want = con.execute(PAGE_URLS).fetchall()
    assert sorted(map(tuple, judge_page_urls(spark, folder).collect())) == sorted(want)


def test_word_splitter_is_the_one_the_vocabulary_names():
    """Words of plain Latin letters are split by a fixed pattern, which must stay that of the file."""
    with open(WORD_BPE, encoding="utf-8") as file:
        rule = json.load(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    assert rule == r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
