"""The whole chain of stages on made-up documents, each planted for one stage."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sweepframe.llm.storage import folders_made

ENGLISH = "the river runs past the old mill and the children play near the bridge while their mother reads a book about {0} in the {0} garden of number {1}"
GERMAN = "der Fluss fließt an der alten Mühle vorbei und die Kinder spielen nahe der Brücke, während ihre Mutter ein Buch über {0} im {0} Garten Nummer {1} liest"


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    nouns = ["apple", "stone", "cloud", "tiger", "paper", "engine", "violin", "winter", "copper", "island"]
    docs = [(i, (ENGLISH if i % 2 else GERMAN).format(nouns[i % 10] + str(i), i * 7919), ["de", "en"][i % 2], "web") for i in range(60)]
    passage = " ".join(f"passage{i}" for i in range(30))
    item = " ".join(f"question{i}" for i in range(12))
    docs += [(100, "12345 67890 !!", None, "web"), (101, docs[1][1], "en", "copy"), (102, "First the start " + passage, "en", "web"),
             (103, "Another beginning with quite other words " + passage, "en", "web"), (104, "Some words the child reads " + item + " and the end", "en", "web"), (105, None, "en", "web")]
    rows = spark.createDataFrame([(*d[:2], d[2], d[3], len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long")
    rows.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}


def test_each_stage_takes_effect(found):
    docs, result = found
    text = {i: r["decoded"].replace(" ", "").replace("</w>", " ") for i, r in result.items()}
    assert set(result) >= set(range(60)) | {102, 103, 104}
    assert not {100, 101, 105} & set(result)  # no letters, a copy, no text
    assert "passage 7" in text[102] and "passage 7" not in text[103] and "another beginning" in text[103]
    assert "question 5" not in text[104] and "the child reads" in text[104] and "the end" in text[104]


def test_tokens_equal_the_library(found):
    docs, result = found
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert result[102]["ids"].split() == [str(i) for i in library.encode(docs[62][1], add_special_tokens=False).ids]


def test_only_the_result_stays_on_disk(spark, tmp_path, found):
    docs = spark.createDataFrame(found[0], "doc_id long, text string, lang string, source string").selectExpr("*", "0L as n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", "x")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    with folders_made() as made:
        corpus_pipeline.run(spark, str(tmp_path))
    assert len(made) > 5 and [os.path.exists(m.removeprefix("file:")) for m in made] == [False] * (len(made) - 1) + [True]
