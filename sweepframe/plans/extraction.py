"""Field extraction from PV summary sheets and scoring against the instrument table.

Sheets are rendered as text, fields are read by a pattern baseline or by a
caller-supplied model, answers are parsed as JSON, and every value is scored
against the instrument's own figures.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import number_field, parse_object, strip_fences
from ..sources.layouts import render_sheet_text, sheet_cells, strip_xlsx

# The eight summary fields of a PV tracer export, and the instrument column each is checked against.
PV_FIELDS = ["Isc", "Voc", "FF", "Vmpp", "Impp", "Pmpp", "ETA", "Area"]
TRUTH_COLUMNS = {
    "Isc": "inst_isc_a", "Voc": "inst_voc_v", "FF": "inst_ff_pct", "Vmpp": "inst_vmpp_v",
    "Impp": "inst_impp_a", "Pmpp": "inst_pmpp_w", "ETA": "inst_eta_pct", "Area": "area_cm2",
}
SUMMARY_SHEET = "IV-Summary"
BASELINE_PROVIDER = "regex_baseline"
DEFAULT_TOLERANCE = 0.001

RESPONSE_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])


def field_pattern(name: str) -> str:
    """'=' then the field as a whole word, then on the same line '=' and a number.

    The number is an optional '-', a run of digits and dots, and an optional
    exponent without '+'. The first qualifying place wins.
    """
    return "=" + name + r"(?![\p{L}\p{N}_])[^\n]*?=(-?[0-9.]+(?:[eE]-?[0-9]+)?)"


def summary_texts(cells: DataFrame) -> DataFrame:
    """One rendered IV-Summary text per dataset (the file name without '.xlsx')."""
    texts = render_sheet_text(sheet_cells(cells, SUMMARY_SHEET))
    return texts.select(strip_xlsx("file").alias("dataset"), "text")


def regex_field_values(texts: DataFrame) -> DataFrame:
    """Pattern baseline: one row per dataset and field with the number read, or NULL."""
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.regexp_extract(F.col("text"), field_pattern(f), 1).try_cast("double").alias("value"))
        for f in PV_FIELDS])
    return texts.select("dataset", F.inline(rows))


def extract_fields_regex(cells: DataFrame) -> DataFrame:
    """The eight PV summary fields read from each rendered IV-Summary text."""
    return regex_field_values(summary_texts(cells))


def extract_fields_model(texts: DataFrame, model_factory: Callable[[], Callable[[str], str]] | None = None,
                         provider: str | None = None) -> DataFrame:
    """Send each ``(dataset, text)`` to a model and keep its raw answer with the provider name.

    ``model_factory`` builds one model per partition (a callable from text to
    answer text); errors are kept per row instead of failing the job. Answers
    should be stored before parsing, since task retries repeat model calls.
    Without a model, the pattern baseline answers as ``regex_baseline``.
    """
    if model_factory is None:
        values = regex_field_values(texts)
        per_doc = values.groupBy("dataset").agg(
            F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("m"))
        body = F.to_json(F.struct(*[F.col("m")[f].alias(f) for f in PV_FIELDS]), {"ignoreNullFields": "false"})
        return per_doc.select(F.lit(BASELINE_PROVIDER).alias("provider"), "dataset", body.alias("body"),
                              F.lit(None).cast("string").alias("error"))
    name = provider or "model"

    def call(batches):
        model = model_factory()
        for pdf in batches:
            bodies, errors = [], []
            for text in pdf["text"]:
                try:
                    bodies.append(model(text))
                    errors.append(None)
                except Exception as exc:
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"provider": name, "dataset": pdf["dataset"], "body": bodies, "error": errors})

    return texts.select("dataset", "text").mapInPandas(call, RESPONSE_SCHEMA)


def parse_field_answers(answers: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per answer and field: the field's JSON number (NULL otherwise) and whether the body parsed."""
    parsed = answers.withColumn("_v", parse_object(strip_fences("body")))
    rows = F.array(*[F.struct(F.lit(f).alias("field"), number_field(F.col("_v"), f).alias("value"))
                     for f in PV_FIELDS])
    return parsed.select(*id_cols, F.inline(rows), F.col("_v").isNotNull().alias("parsed_ok"))


def parse_model_responses(responses: DataFrame) -> DataFrame:
    """Numeric fields of raw PV answers; unparsable answers are flagged and give NULL values."""
    pv = responses.where(F.col("doc_kind") == "pv_export")
    return parse_field_answers(pv, ["response_id", "doc_ref", "provider"])


def _truth_value(field_col: str = "field"):
    m = F.create_map(*chain.from_iterable((F.lit(f), F.col(c)) for f, c in TRUTH_COLUMNS.items()))
    return F.try_element_at(m, F.col(field_col))


def score_values(values: DataFrame, sweeps: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Score ``(provider, dataset, field, value)`` against the instrument columns of ``sweeps``.

    MISSING when either side is NULL (also without a truth row); otherwise the
    relative error (absolute when the truth is 0) passes at ``tol``.
    """
    truth = sweeps.select("dataset", *TRUTH_COLUMNS.values())
    joined = values.join(truth, "dataset", "left")
    got, want = F.col("value"), _truth_value()
    diff = F.abs(got - want)
    err = F.when(got.isNull() | want.isNull(), F.lit(None).cast("double")) \
        .when(want == 0, diff).otherwise(diff / F.abs(want))
    scored = joined.select("provider", "dataset", "field", got.alias("got"), want.alias("want"), err.alias("error"))
    state = F.when(F.col("error").isNull(), F.lit("MISSING")) \
        .when(F.col("error") <= tol, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return scored.withColumn("state", state)


def latest_answers(responses: DataFrame, doc_kind: str) -> DataFrame:
    """Each provider's last answer (highest response_id) per document."""
    r = responses.where(F.col("doc_kind") == doc_kind)
    last = r.groupBy("provider", "doc_ref").agg(F.max_by(F.col("body"), F.col("response_id")).alias("body"))
    return last.withColumnRenamed("doc_ref", "dataset")


def score_fields(responses: DataFrame, sweeps: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Each provider's extracted PV fields scored against the instrument values."""
    answers = latest_answers(responses, "pv_export")
    values = parse_field_answers(answers, ["provider", "dataset"]).drop("parsed_ok")
    return score_values(values, sweeps, tol)


def accuracy(scores: DataFrame, provider: str | None = None) -> DataFrame:
    """Pass, fail and missing counts and accuracy per provider; missing answers count in the total.

    With ``provider``, all scores are that provider's and give one row, also when there are none.
    """
    grouped = scores.groupBy("provider") if provider is None else scores.groupBy()
    agg = grouped.agg(
        F.count_if(F.col("state") == "PASS").cast("bigint").alias("pass"),
        F.count_if(F.col("state") == "FAIL").cast("bigint").alias("fail"),
        F.count_if(F.col("state") == "MISSING").cast("bigint").alias("missing"),
        F.count(F.lit(1)).cast("bigint").alias("total"))
    named = agg if provider is None else agg.select(F.lit(provider).alias("provider"), "*")
    return named.withColumn("accuracy_pct", F.try_divide(100.0 * F.col("pass"), F.col("total")))


def extraction_accuracy(responses: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Pass, fail and missing counts and accuracy per extraction provider."""
    return accuracy(score_fields(responses, sweeps))


# Extraction results on disk: JSON lines, and the nested shape of one object per
# provider mapping dataset -> field -> value.
RESULT_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("value", T.DoubleType()),
])
NESTED_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("files", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
])


def write_results_lines(results: DataFrame, target: str) -> None:
    """Extraction results as JSON lines, NULL values written as JSON null."""
    results.select(*RESULT_SCHEMA.fieldNames()).write.mode("overwrite").option(
        "ignoreNullFields", "false").json(target)


def read_results_lines(spark, target: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).json(target)


def write_results_nested(results: DataFrame, target: str, max_bytes: int = 32 << 20) -> None:
    """Extraction results in the nested shape: one object per provider, dataset -> field -> value.

    A provider whose datasets take more than ``max_bytes`` gets several objects,
    each within that size unless a single dataset exceeds it. Reading them back
    gives the same rows.
    """
    per_doc = results.groupBy("provider", "dataset").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))
    per_doc = per_doc.withColumn("_bytes", F.octet_length(F.to_json(F.struct("dataset", "fields"), {"ignoreNullFields": "false"})).cast("long"))
    buckets = per_doc.groupBy("provider").agg(F.ceil(F.sum("_bytes") / max_bytes).alias("_buckets"))
    # Running sizes are taken within buckets of about one object each, so no task orders a whole provider.
    running = F.sum("_bytes").over(Window.partitionBy("provider", "_bucket").orderBy("dataset").rowsBetween(Window.unboundedPreceding, 0))
    sized = (per_doc.join(buckets, per_doc["provider"].eqNullSafe(buckets["provider"])).drop(buckets["provider"])
             .withColumn("_bucket", F.pmod(F.xxhash64("dataset"), "_buckets")).withColumn("_end", running))
    first, last = F.floor((F.col("_end") - F.col("_bytes")) / max_bytes), F.floor((F.col("_end") - 1) / max_bytes)
    # A dataset across the edge of two objects gets one of its own.
    nested = sized.groupBy("provider", "_bucket", first.alias("_object"), (first < last).alias("_alone")).agg(
        F.map_from_entries(F.collect_list(F.struct("dataset", "fields"))).alias("files"))
    nested.select("provider", "files").write.mode("overwrite").json(target)


def read_results_nested(spark, target: str) -> DataFrame:
    nested = spark.read.schema(NESTED_SCHEMA).json(target)
    docs = nested.select("provider", F.explode("files").alias("dataset", "fields"))
    return docs.select("provider", "dataset", F.explode("fields").alias("field", "value"))
