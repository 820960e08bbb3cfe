"""Model answers about free-text battery reports: typed records and plausibility rules."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import (array_length, field, is_number, is_string, number_field, parse_object, string_field,
                                   strip_fences)

# Keys of a report answer with a fixed meaning; every other numeric key is a measured value.
FIXED_KEYS = ["report_type", "product", "summary", "anomalies", "recommended_actions"]
NO_SUMMARY = "(no summary field returned)"
RETENTION_KEY = "capacity_retention_pct"
# Plausible ranges: voltages (V) and capacity retention (%).
VOLTAGE_RANGE = (0.5, 1000.0)
RETENTION_RANGE = (0.0, 120.0)

REPORT_RESPONSE_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()), T.StructField("doc_ref", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])


def parsed_reports(responses: DataFrame) -> DataFrame:
    """Report answers with ``_v``: the body as a JSON object, NULL when it does not parse."""
    r = responses.where(F.col("doc_kind") == "report")
    return r.withColumn("_v", parse_object(strip_fences("body")))


def _measures(v: Column) -> Column:
    m = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(m, lambda k, x: ~k.isin(FIXED_KEYS) & is_number(x))
    return F.transform_values(kept, lambda k, x: F.try_variant_get(x, "$", "double"))


def _summary(v: Column) -> Column:
    s = string_field(v, "summary")
    x = field(v, "summary")
    other = F.when(x.isNotNull() & ~is_string(x) & (F.schema_of_variant(x) != "VOID"), F.to_json(x))
    text = F.coalesce(s, other)
    return F.when(text.isNull() | (text == ""), F.lit(NO_SUMMARY)).otherwise(text)


def _actions(v: Column) -> Column:
    a = F.try_variant_get(v, "$['recommended_actions']", "array<string>")
    return F.coalesce(a, F.array().cast("array<string>"))


def structure_reports(responses: DataFrame) -> DataFrame:
    """Typed report records from the answers that parse as one JSON object."""
    p = parsed_reports(responses).where(F.col("_v").isNotNull())
    v = F.col("_v")
    return p.select(
        "response_id", "doc_ref", string_field(v, "report_type").alias("report_type"),
        string_field(v, "product").alias("product"), _summary(v).alias("summary"),
        array_length(v, "anomalies").alias("anomaly_count"), _actions(v).alias("actions"),
        _measures(v).alias("measures"))


@F.pandas_udf(T.BooleanType())
def _implausible_voltage(bodies: pd.Series) -> pd.Series:
    """Whether a number under a key containing '_V', at any depth, is out of range.

    No built-in function walks JSON to any depth.
    """
    lo, hi = VOLTAGE_RANGE

    def implausible(body: str | None) -> bool:
        left = [(json.loads(body), False)] if body else []
        while left:
            value, voltage = left.pop()
            if isinstance(value, dict):
                left += [(x, voltage or "_V" in k) for k, x in value.items()]
            elif isinstance(value, list):
                left += [(x, voltage) for x in value]
            elif voltage and isinstance(value, (int, float)) and not isinstance(value, bool) and not lo <= value <= hi:
                return True
        return False

    return bodies.map(implausible)


def quality_rules(v: Column, bad_voltage: Column) -> Column:
    """Array of (rule, state, count) structs for one parsed report."""
    def rule(name: str, state: Column, count: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("rule"), state.alias("state"),
                        (count if count is not None else F.lit(None)).cast("bigint").alias("count"))

    def non_empty_string(key: str) -> Column:
        s = string_field(v, key)
        return F.when(s.isNotNull() & (s != ""), F.lit("pass")).otherwise(F.lit("fail"))

    ret = field(v, RETENTION_KEY)
    ret_ok = (F.schema_of_variant(ret) == "VOID") | (
        is_number(ret) & F.try_variant_get(ret, "$", "double").between(*RETENTION_RANGE))
    n_anomalies = array_length(v, "anomalies")
    n_actions = array_length(v, "recommended_actions")
    rules = [
        rule("type", non_empty_string("report_type")),
        rule("product", non_empty_string("product")),
        rule("voltage", F.when(bad_voltage, F.lit("fail")).otherwise(F.lit("pass"))),
        F.when(ret.isNotNull(), rule("retention", F.when(ret_ok, F.lit("pass")).otherwise(F.lit("fail")))),
        rule("anomalies", F.when(n_anomalies > 0, F.lit("warn")).otherwise(F.lit("pass")), n_anomalies),
        rule("actions", F.when(n_actions > 0, F.lit("pass")).otherwise(F.lit("warn"))),
    ]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def judged_reports(responses: DataFrame) -> DataFrame:
    """Report answers with ``_v`` and ``_rules``, the states of all rules."""
    p = parsed_reports(responses)
    text = F.to_json("_v")
    p = p.withColumn("_bad_voltage", _implausible_voltage(F.when(text.contains("_V"), text)))
    return p.withColumn("_rules", quality_rules(F.col("_v"), F.col("_bad_voltage")))


def check_report_quality(responses: DataFrame) -> DataFrame:
    """One row per parsed report and rule with a pass, warn or fail state."""
    return judged_reports(responses).where(F.col("_v").isNotNull()).select("response_id", F.inline("_rules"))


def report_screening(responses: DataFrame) -> DataFrame:
    """A verdict per report answer: fail when unparsable or any rule fails, else warn, else pass."""
    p = judged_reports(responses)
    states = F.transform("_rules", lambda r: r["state"])
    parsed = F.col("_v").isNotNull()
    fails = F.when(parsed, F.size(F.filter(states, lambda s: s == "fail"))).otherwise(0).cast("bigint")
    warns = F.when(parsed, F.size(F.filter(states, lambda s: s == "warn"))).otherwise(0).cast("bigint")
    out = p.select("response_id", "doc_ref", parsed.alias("parsed"), fails.alias("fails"), warns.alias("warns"))
    verdict = (F.when(~F.col("parsed") | (F.col("fails") > 0), F.lit("fail"))
               .when(F.col("warns") > 0, F.lit("warn")).otherwise(F.lit("pass")))
    return out.withColumn("verdict", verdict)


def unparsable_reports(responses: DataFrame) -> DataFrame:
    """Report answers that are not one JSON object, with their raw body, for review."""
    p = parsed_reports(responses).where(F.col("_v").isNull())
    return p.select("response_id", "doc_ref", "provider", "body", "received_at")


def extract_report_fields_model(documents: DataFrame, model_factory: Callable[[], Callable[[str], str]],
                                provider: str) -> DataFrame:
    """Send ``(doc_ref, text)`` reports to a caller-supplied model; keep the raw answers.

    The model is built once per partition and maps a report text to its answer
    (JSON with report type, product, unit-suffixed values, anomalies and
    actions). Errors are kept per row. The answers have the columns the report
    rules read (``doc_kind`` is 'report').
    """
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
            yield pd.DataFrame({"provider": provider, "doc_ref": pdf["doc_ref"], "body": bodies, "error": errors})

    return documents.select("doc_ref", "text").mapInPandas(call, REPORT_RESPONSE_SCHEMA)


def product_report_history(responses: DataFrame) -> DataFrame:
    """Each product's reports together: their number, anomalies, first and last capacity retention, and latest actions.

    Of several valid answers about one document the latest counts.
    """
    order = F.struct("received_at", "response_id")
    parsed = parsed_reports(responses).where("_v is not null")
    last = parsed.groupBy("doc_ref").agg(F.max_by("_v", order).alias("_v"), F.max(order).alias("at"))
    product, retention = string_field(F.col("_v"), "product"), number_field(F.col("_v"), "capacity_retention_pct")
    docs = last.select("doc_ref", "at", product.alias("product"), array_length(F.col("_v"), "anomalies").alias("anomalies"),
                       F.when(retention.between(0, 120), retention).alias("retention"), _actions(F.col("_v")).alias("actions"))
    known = F.when(F.col("retention").isNotNull(), F.col("at"))
    return docs.where("product != ''").groupBy("product").agg(
        F.count("*").alias("reports"), F.sum("anomalies").alias("anomalies"), F.min_by("retention", known).alias("retention_first_pct"),
        F.max_by("retention", known).alias("retention_last_pct"), F.max_by("doc_ref", "at").alias("last_doc_ref"), F.max_by("actions", "at").alias("last_actions"))
