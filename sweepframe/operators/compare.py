"""Ranking and relative-change operators over windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(score: Column | str, by: Sequence[str] = ()) -> Column:
    """Descending rank with gaps; equal scores share the lowest rank, NULL scores rank last."""
    s = F.col(score) if isinstance(score, str) else score
    return F.rank().over(Window.partitionBy(*by).orderBy(s.desc_nulls_last())).cast("bigint")


def reduction_vs_previous(value: str, order: str, by: Sequence[str] = ()) -> Column:
    """100 (previous - value) / previous; NULL on the first row or a zero/NULL previous."""
    prev = F.lag(value).over(Window.partitionBy(*by).orderBy(order))
    return F.try_divide(100.0 * (prev - F.col(value)), prev)


def reduction_vs_baseline(value: str, order: str, by: Sequence[str] = ()) -> Column:
    """100 (1 - value / first); 0 on the first row, NULL for a zero/NULL first value."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(value, ignorenulls=False).over(w)
    return 100.0 * (1.0 - F.try_divide(F.col(value), first))


def share_of_total(value: str, by: Sequence[str] = ()) -> Column:
    """A row's percentage of its partition's sum."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return F.try_divide(100.0 * F.col(value), total)


def loss_vs_reference(df: DataFrame, refs: DataFrame, value: str, by: Sequence[str],
                      ref_key: str) -> DataFrame:
    """Pair each row with every reference row of its group: ``100 (1 - value / reference)``.

    The reference rows stay in the result; a group without a reference gives no rows.
    """
    r = refs.select(*by, F.col(ref_key).alias(f"ref_{ref_key}"), F.col(value).alias("_ref_value"))
    joined = df.join(r, on=list(by), how="inner")
    return joined.withColumn("loss_pct", 100.0 * (1.0 - F.try_divide(F.col(value), F.col("_ref_value"))))
