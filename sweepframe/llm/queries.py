"""Corpus jobs over the shared tables: one function of (spark, data folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepframe.llm.benchmark_overlap import find_benchmark_passages
from sweepframe.llm.language_id import fold, identify_languages, learn_languages
from sweepframe.llm.minhash_groups import group_near_duplicates
from sweepframe.llm.repeated_text import remove_repeated_passages
from sweepframe.llm.sharding import assign_shards
from sweepframe.llm.shingle_join import link_near_duplicates
from sweepframe.llm.token_counts import count_tokens
from sweepframe.llm.toxicity import learn_toxicity, score_toxicity
from sweepframe.llm.url_rules import UrlRule, judge_urls
from sweepframe.llm.vector_search import top_matches
from sweepframe.llm.word_bpe import encode_texts

SHARDS = 24
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 24 shards of equal row counts, with each row's place in its shard."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and which exceed 1,024 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-end BPE ids and of the text decoded from them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"), digests=True).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in phrases of ten words that a benchmark item also has."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read(spark, data_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read(spark, data_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_matches(rows, rows.where("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of 0.9 over three-word shingles."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return link_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def documents_without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over three-word shingles; the smallest id of each is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs, size=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
