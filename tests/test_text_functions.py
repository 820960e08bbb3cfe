"""Number parsing, labels and model-answer reading on made-up texts, including malformed ones."""

import pytest

from pyspark.sql import functions as F

from sweepframe.functions.json_text import array_length, number_field, parse_object, string_field, strip_fences
from sweepframe.functions.labels import BATTERY_LABELS, TOPOLOGIES, canonical_name, map_label
from sweepframe.functions.numbers import (day_fraction_to_minutes, exact_sum, nan_to_null, parse_decimal,
                                          parse_embedded_number, rejected, rnd)


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_decimal_mixed_locales(spark):
    texts = ["12,5", " 3.25 ", "-0,5", "1e3", ".5", "1.2.3", "12 g", "", None, "abc", "+7"]
    got = [r.x for r in _one_col(spark, texts).select(parse_decimal("v").alias("x")).collect()]
    assert got == [12.5, 3.25, -0.5, 1000.0, 0.5, None, None, None, None, None, 7.0]
    flags = [r.x for r in _one_col(spark, texts).select(rejected("v", parse_decimal("v")).alias("x")).collect()]
    assert flags == [False, False, False, False, False, True, True, True, False, True, False]


def test_parse_embedded_number_keeps_digits_and_dots(spark):
    texts = ["approx 12,34 g", "-5.0", "no number", "1.2 and 3", "1.2 and 3.4", None]
    got = [r.x for r in _one_col(spark, texts).select(parse_embedded_number("v").alias("x")).collect()]
    assert got == [12.34, 5.0, None, 1.23, None, None]


def test_nan_and_rounding(spark):
    df = _one_col(spark, [float("nan"), 4.225, -2.5, None], "double")
    got = df.select(nan_to_null("v").alias("a"), rnd("v", 2).alias("b"), rnd("v", 0).alias("c")).collect()
    assert got[0].a is None
    assert got[1].b == 4.22
    assert got[2].c == -3.0
    assert got[3].a is None


def test_day_fractions_to_minutes(spark):
    df = spark.createDataFrame([("duration", 0.5), ("number", 1 / 1440), ("text", 3.0), ("date", 1.0)],
                               "kind string, num double")
    got = [r.m for r in df.select(day_fraction_to_minutes("kind", "num").alias("m")).collect()]
    assert got == [720.0, 1.0, None, None]


def test_exact_sum_is_order_independent(spark):
    vals = [0.1] * 10 + [1e10, -1e10]
    a = _one_col(spark, vals, "double").repartition(5).agg(exact_sum("v").alias("s")).first().s
    b = _one_col(spark, list(reversed(vals)), "double").coalesce(1).agg(exact_sum("v").alias("s")).first().s
    assert a == b == pytest.approx(1.0)
    assert _one_col(spark, [1e30, 2e30], "double").agg(exact_sum("v").alias("s")).first().s == pytest.approx(3e30)


def test_labels(spark):
    df = _one_col(spark, ["  series regulator", "PWM", "mpp + shunt ", "Boost", None])
    got = [r.x for r in df.select(canonical_name("v", TOPOLOGIES).alias("x")).collect()]
    assert got == ["Series Regulator", "PWM", "MPP + Shunt", None, None]
    df = _one_col(spark, ["Li polymer", " NiMH ", "li polymer", "Unknown"])
    got = [r.x for r in df.select(map_label("v", BATTERY_LABELS).alias("x")).collect()]
    assert got == ["LiPo", "NiMH", None, None]


def test_model_answers(spark):
    # made-up model answers: fenced, bare, trailing text, not an object, not JSON
    bodies = ['```json\n{"isc": 1.5, "name": "m1", "tags": [1, 2]}\n```',
              '{"isc": "1.5", "name": null}',
              '{"isc": 2} extra',
              '[1, 2]',
              'not json at all']
    df = _one_col(spark, bodies).select(parse_object(strip_fences("v")).alias("j"))
    got = df.select(F.col("j").isNotNull().alias("ok"), number_field(F.col("j"), "isc").alias("isc"),
                    string_field(F.col("j"), "name").alias("name"),
                    array_length(F.col("j"), "tags").alias("tags")).collect()
    assert [r.ok for r in got] == [True, True, False, False, False]
    assert got[0].isc == 1.5 and got[0].name == "m1" and got[0].tags == 2
    assert got[1].isc is None and got[1].name is None and got[1].tags == 0
