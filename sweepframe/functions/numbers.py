"""Number handling as JVM-side Column expressions.

Typed-by-hand readings arrive as text in mixed locales; instruments emit NaN.
These helpers turn them into doubles without leaving whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one dot, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What is left of a reading once everything but digits and dots is gone.
DIGITS_AND_DOT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def decimal_comma_text(c: Column | str) -> Column:
    """Trimmed text with every comma turned into a dot."""
    return F.translate(strip_ws(c), ",", ".")


def parse_decimal(c: Column | str) -> Column:
    """Mixed-locale decimal text to double; NULL when it is not a plain decimal number."""
    t = decimal_comma_text(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def embedded_number_text(c: Column | str) -> Column:
    """Digits, commas and dots of a text, commas turned into dots."""
    return F.translate(F.regexp_replace(col_of(c), r"[^0-9,.]", ""), ",", ".")


def parse_embedded_number(c: Column | str) -> Column:
    """The number hidden in free text, keeping only digits, commas and dots.

    A minus sign is lost and separate numbers fuse, as a balance clerk's
    shorthand is read; NULL when nothing valid is left.
    """
    t = embedded_number_text(c)
    return F.when(t.rlike(DIGITS_AND_DOT), t.try_cast("double"))


def rejected(raw: Column | str, parsed: Column) -> Column:
    """True when a non-NULL text did not parse."""
    return col_of(raw).isNotNull() & parsed.isNull()


def day_fraction_to_minutes(kind: Column | str, num: Column | str) -> Column:
    """Minutes, 3 places half to even, for duration or day-fraction cells; NULL otherwise."""
    return F.when(col_of(kind).isin("number", "duration"), F.bround(col_of(num) * 1440.0, 3))


def rnd(c: Column | str, places: int) -> Column:
    """Round half away from zero at ``places`` decimals: the value is scaled by 10^places
    in double precision and the product rounded to a whole number.

    A stored 4.225 is the double 4.22499999..., which scales to 422.4999... and
    rounds to 4.22; rounding the shortest decimal form instead would give 4.23.
    """
    m = 10.0 ** places
    return F.round(col_of(c) * F.lit(m), 0) / F.lit(m)


def _fixed_point(total, c: Column) -> Column:
    """An aggregate in fixed point (12 decimals), or in floating point if a value doesn't fit."""
    exact = c.try_cast("decimal(38,12)")
    return F.when(F.count(exact) == F.count(c), total(exact).cast("double")).otherwise(total(c))


def exact_sum(c: Column | str) -> Column:
    """Sum that doesn't depend on the order of rows, so a total that ends in a half always rounds alike."""
    return _fixed_point(F.sum, col_of(c))


def exact_avg(c: Column | str) -> Column:
    """Mean that doesn't depend on the order of rows."""
    return _fixed_point(F.avg, col_of(c))
