"""Model-read fields of a growing folder of PV exports, with one paid answer per distinct sheet text.

Answers are stored by the text that they are about, so copies of a sheet share
one, and a rerun asks only for texts that have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_text import parse_object, strip_fences
from ..session import new_output_dir
from ..sources.layouts import render_sheet_text, sheet_cells, strip_xlsx
from .extraction import BASELINE_PROVIDER, SUMMARY_SHEET, extract_fields_model, parse_field_answers

STORED_ANSWERS = "text_id string, provider string, body string, error string"
TEXTS_PER_TASK = 100


def usable(answers: DataFrame) -> DataFrame:
    """Answers whose body is one JSON object."""
    return answers.where(parse_object(strip_fences("body")).isNotNull())


def given_answers(responses: DataFrame, texts: DataFrame, provider: str) -> DataFrame:
    """A provider's last usable answer for every text, from raw responses that name a file holding it."""
    named = texts.select(strip_xlsx("file").alias("doc_ref"), "text_id")
    own = usable(responses.where((F.col("doc_kind") == "pv_export") & (F.col("provider") == provider)))
    last = F.max_by("body", F.struct("received_at", "response_id")).alias("body")
    return own.select("doc_ref", "body", "received_at", "response_id").join(named, "doc_ref").groupBy("text_id").agg(last).select(
        "text_id", F.lit(provider).alias("provider"), "body")


def stored_answers(spark: SparkSession, store: str, providers: list[str]) -> DataFrame:
    """One usable stored answer for every text, of the first of ``providers`` that has one."""
    found = usable(spark.read.schema(STORED_ANSWERS).parquet(store).where(F.col("provider").isin(providers)))
    rank = F.array_position(F.lit(providers), F.col("provider"))
    return found.groupBy("text_id").agg(F.min_by(F.struct("provider", "body"), rank).alias("answer")).select("text_id", "answer.*")


def ask(texts: DataFrame, store: str, model_factory: Callable[[], Callable[[str], str]] | None, provider: str,
        texts_per_task: int = TEXTS_PER_TASK) -> None:
    """Send every ``(text_id, text)`` to the model and add the answers to the store.

    Each task's answers reach the store when the task ends, not when the job
    does: a stopped job loses only those of its running tasks. Should a task's
    answers be stored twice, readers take one.
    """
    tasks = -(-texts.count() // texts_per_task)
    if not tasks:
        return
    asked = texts.withColumnRenamed("text_id", "dataset").repartition(tasks)
    answers = extract_fields_model(asked, model_factory, provider).select(F.col("dataset").alias("text_id"), "provider", "body", "error")
    answers.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(store)


def refresh_model_extraction(cells: DataFrame, responses: DataFrame, target: str, provider: str = "provider_a",
                             model_factory: Callable[[], Callable[[str], str]] | None = None,
                             texts_per_task: int = TEXTS_PER_TASK) -> DataFrame:
    """The eight summary fields of every PV export, asking the model only where no usable answer is stored.

    Raw ``responses`` of the provider come first, then answers stored below
    ``target`` by earlier runs. What is left goes to the model, each distinct
    text once; without a model the pattern baseline answers. Its answers count
    as stored only until there is a model. A failed call or an answer that is no
    JSON object gives NULL fields without a provider, and is asked again by the
    next run. One run at a time may use a ``target``.
    """
    spark, store = cells.sparkSession, f"{target}/answers"
    spark.createDataFrame([], STORED_ANSWERS).write.mode("ignore").parquet(store)
    run = new_output_dir(spark, "sheet_texts")
    rendered = render_sheet_text(sheet_cells(cells, SUMMARY_SHEET))
    rendered.select("file", "text", F.sha2("text", 256).alias("text_id")).write.parquet(f"{run}/texts")
    texts = spark.read.parquet(f"{run}/texts")

    providers = [provider] if model_factory else [provider, BASELINE_PROVIDER]
    given_answers(responses, texts, provider).write.parquet(f"{run}/given")
    given = spark.read.parquet(f"{run}/given")
    answered = given.select("text_id").union(stored_answers(spark, store, providers).select("text_id"))
    open_texts = texts.join(answered, "text_id", "left_anti").groupBy("text_id").agg(F.first("text").alias("text"))
    open_texts.write.parquet(f"{run}/open")
    ask(spark.read.parquet(f"{run}/open"), store, model_factory, provider, texts_per_task)

    stored = stored_answers(spark, store, providers).join(given, "text_id", "left_anti")
    answers = texts.select("file", "text_id").join(given.unionByName(stored), "text_id", "left")
    return parse_field_answers(answers, ["file", "provider"]).select("file", "field", "value", "provider")
