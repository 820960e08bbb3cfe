"""Reading model answers: code fences, strict JSON objects and typed values, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import col_of, strip_ws

# Variant type names that hold a JSON number.
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

END_MARK = "end of the parsed text"


def strip_fences(body: Column | str) -> Column:
    """Remove every ```json and ``` marker and trim the rest."""
    return strip_ws(F.replace(F.replace(col_of(body), F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))


def parse_object(text: Column | str) -> Column:
    """The text as a variant when it is exactly one JSON object, else NULL.

    The text is parsed as the first of two array elements. The second is an end
    mark, which the parser only reaches if nothing else follows the object. An
    object that repeats a key is refused.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(f',"{END_MARK}"]')))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "string")
    ok = F.schema_of_variant(first).startswith("OBJECT") & (second == END_MARK)
    return F.when(F.coalesce(ok, F.lit(False)), first)


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, _path(key), "variant")


def is_number(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).rlike(NUMBER_TYPES), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).startswith("ARRAY"), F.lit(False))


def number_field(v: Column, key: str) -> Column:
    """A top-level JSON number as double; NULL for JSON null, strings, objects or an absent key."""
    x = field(v, key)
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def string_field(v: Column, key: str) -> Column:
    """A top-level JSON string; NULL when absent or not a string."""
    x = field(v, key)
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def array_length(v: Column, key: str) -> Column:
    """Length of a top-level JSON array, 0 when absent or not an array."""
    x = field(v, key)
    n = F.size(F.try_variant_get(x, "$", "array<variant>"))
    return F.when(is_array(x), n).otherwise(F.lit(0)).cast("bigint")
