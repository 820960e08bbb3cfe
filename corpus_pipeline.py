"""Turn raw documents into training tokens: language, near copies, repeated passages, benchmark leaks, BPE.

Each stage takes (spark, docs, data folder) and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.llm.benchmark_overlap import find_benchmark_passages
from sweepframe.llm.language_id import identify_languages, learn_languages
from sweepframe.llm.queries import read, tokenizer_file
from sweepframe.llm.repeated_text import remove_repeated_passages
from sweepframe.llm.shingle_join import link_near_duplicates
from sweepframe.llm.storage import folders_made, remove_folders, stored
from sweepframe.llm.word_bpe import encode_texts


def with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """Documents with another text and its length in characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a clear language; fill in missing language labels.

    If no document has a label, all with letters stay, labelled ``und``.
    """
    judged = identify_languages(docs, learn_languages(docs))
    return judged.where("not ambiguous").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8): that of the smallest id.

    Ids may be missing or repeat, so rows are told apart by a number of their
    own, stored so that it stays the same.
    """
    rows = stored(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = link_near_duplicates(rows, key="_number", size=5, percent=80).select("_number", "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_number")
    kept = groups.join(rows.select("_number", "doc_id"), "_number").groupBy("component_id").agg(F.min(place).alias("first"))
    return rows.join(kept.select("first._number"), "_number", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has."""
    left = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    return with_text(left, text, docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut phrases of ten words that a benchmark item has."""
    found = find_benchmark_passages(docs, read(spark, data_dir, "benchmark"))
    return with_text(found, F.when(F.col("n_hit") == 0, F.col("text")).otherwise(F.col("kept_text")), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "lang", "source", "n_tokens", "ids", "decoded")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: list[str] = []


def after_the_last(stage: Stage) -> Stage:
    """The stage, which first removes the tables that the stage before it needed.

    A stage is only called once the result of the one before has been written.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_folders(spark, _left)
        _left.clear()
        with folders_made() as made:
            result = stage(spark, docs, data_dir)
        _left.extend(made)
        return result

    return run_stage


STAGES = [
    ("language", after_the_last(known_language)),
    ("near_copies", after_the_last(one_of_each)),
    ("repeated_passages", after_the_last(without_repeats)),
    ("benchmark_leaks", after_the_last(without_benchmarks)),
    ("tokens", after_the_last(tokens)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it has written, which then goes."""
    docs, before = read(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        with folders_made() as made:
            docs = stored(stage(spark, docs, data_dir), name)
        remove_folders(spark, before + made[:-1])
        before = made[-1:]
    return docs
