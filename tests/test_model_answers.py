"""Stored model answers: each text is asked once, and a stopped run keeps what its finished tasks were told."""

import json
import os
import tempfile
from collections import Counter

import pytest

from sweepframe.plans.model_answers import refresh_model_extraction

CELLS = "file string, sheet string, row_no int, col_no int, kind string, num double, text string"
RESPONSES = "response_id long, doc_kind string, doc_ref string, provider string, received_at long, body string"


def sheets(spark, texts):
    """Made-up summary sheets of one cell each."""
    return spark.createDataFrame([(f, "IV-Summary", 1, 1, "text", None, t) for f, t in texts.items()], CELLS)


def counting_model(calls, stop_after=None):
    """A stand-in model that notes every text it is sent, and breaks down after a number of them."""

    def build():
        if stop_after is not None and len(os.listdir(calls)) >= stop_after:
            raise RuntimeError("made-up stop")

        def answer(text):
            tempfile.NamedTemporaryFile("w", dir=calls, prefix=text.split("=")[1] + "-", delete=False).close()
            if "broken" in text:
                return "no answer"
            return json.dumps({"Isc": len(text), "Voc": None})

        return answer

    return build


def asked(calls):
    return Counter(name.rsplit("-", 1)[0] for name in os.listdir(calls))


def test_each_open_text_is_asked_once(spark, tmp_path):
    calls, target = tempfile.mkdtemp(dir=tmp_path), str(tmp_path / "answers")
    cells = sheets(spark, {"a.xlsx": "one", "b.xlsx": "one", "c.xlsx": "One", "d": "two", "e.xlsx": "two", "f.xlsx": "broken"})
    # Answers made up for this test.
    responses = spark.createDataFrame([
        (1, "pv_export", "d", "p", 5, '{"Isc": 1}'), (2, "pv_export", "e", "p", 5, '```json\n{"Isc": 2}```'), (3, "pv_export", "e", "p", 9, "none"),
        (4, "pv_export", "a", "q", 9, '{"Isc": 4}'), (5, "report", "a", "p", 9, '{"Isc": 5}'), (6, "pv_export", "gone", "p", 9, '{"Isc": 6}')], RESPONSES)

    def refresh(cells):
        found = refresh_model_extraction(cells, responses, target, "p", counting_model(calls)).collect()
        assert all(r["value"] is None for r in found if r["field"] != "Isc") and len(found) % 8 == 0
        return {r["file"]: (r["value"], r["provider"]) for r in found if r["field"] == "Isc"}

    want = {"a.xlsx": (6.0, "p"), "b.xlsx": (6.0, "p"), "c.xlsx": (6.0, "p"), "d": (2.0, "p"), "e.xlsx": (2.0, "p"), "f.xlsx": (None, None)}
    assert refresh(cells) == want
    assert asked(calls) == {"one": 1, "One": 1, "broken": 1}
    assert refresh(cells.union(sheets(spark, {"g.xlsx": "three", "h.xlsx": "one"}))) == want | {"g.xlsx": (8.0, "p"), "h.xlsx": (6.0, "p")}
    assert asked(calls) == {"one": 1, "One": 1, "broken": 2, "three": 1}


def test_a_stopped_run_keeps_the_answers_of_finished_tasks(spark, tmp_path):
    calls, target = tempfile.mkdtemp(dir=tmp_path), str(tmp_path / "answers")
    cells, none = sheets(spark, {f"{i}.xlsx": f"text {i}" for i in range(60)}), spark.createDataFrame([], RESPONSES)
    with pytest.raises(Exception, match="made-up stop"):
        refresh_model_extraction(cells, none, target, "p", counting_model(calls, 30), texts_per_task=1)
    kept = {r["text_id"] for r in spark.read.parquet(f"{target}/answers").collect()}
    before = asked(calls)
    assert 0 < len(kept) <= len(before) < 60
    found = refresh_model_extraction(cells, none, target, "p", counting_model(calls), texts_per_task=1)
    assert found.where("field = 'Isc' and value is not null").count() == 60
    assert sum(asked(calls).values()) == sum(before.values()) + 60 - len(kept)


def test_a_model_replaces_the_baseline(spark, tmp_path):
    calls, target = tempfile.mkdtemp(dir=tmp_path), str(tmp_path / "answers")
    cells, none = sheets(spark, {"a.xlsx": "x=Isc=y=3"}), spark.createDataFrame([], RESPONSES)
    for model, provider in ((None, "regex_baseline"), (None, "regex_baseline"), (counting_model(calls), "p"), (None, "p")):
        assert {r["provider"] for r in refresh_model_extraction(cells, none, target, "p", model).collect()} == {provider}
    assert asked(calls) == {"x": 1}


def test_no_sheets(spark, tmp_path):
    none = spark.createDataFrame([], RESPONSES)
    assert refresh_model_extraction(sheets(spark, {"a": "x"}).limit(0), none, str(tmp_path / "answers")).count() == 0
