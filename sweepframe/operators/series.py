"""Time-series operators: previous sample, trapezoidal integral, bins, lookups.

A window over a whole recording puts that recording in one task, which breaks
down when one recording holds a large share of all rows. With ``chunk`` the
series is cut into fixed time buckets: the window runs per (key, bucket), and
only the first row of each bucket looks back into the bucket before it through
a small per-bucket summary. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _cols(by: Sequence[str]) -> list[str]:
    return list(by)


def _drop_repeats(df: DataFrame, t: str, w: Window) -> DataFrame:
    """Drop rows whose ``t`` equals the previous row's in the same window partition."""
    flagged = df.withColumn("_repeat", F.coalesce(F.lag(t).over(w) == F.col(t), F.lit(False)))
    return flagged.where(~F.col("_repeat")).drop("_repeat")


def with_previous(df: DataFrame, t: str, cols: Sequence[str], by: Sequence[str] = (),
                  chunk: float | None = None, drop_repeats: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for each column and ``prev_<t>`` from the previous row by ``t``.

    NULL on the first row of each group. With ``drop_repeats`` rows repeating the
    previous row's ``(by, t)`` are dropped first; this is exact when rows that
    share ``(by, t)`` are copies of each other. ``chunk`` bounds the rows one
    window task holds (see the module notes).
    """
    by = _cols(by)
    prev_t = f"prev_{t}"
    if chunk is None:
        w = Window.partitionBy(*by).orderBy(t)
        out = df
        if drop_repeats:
            out = _drop_repeats(out, t, w)
        return out.withColumns({**{f"prev_{c}": F.lag(c).over(w) for c in cols},
                                prev_t: F.lag(t).over(w)})

    keyed = df.withColumn(_CHUNK, F.floor(F.col(t) / F.lit(float(chunk))))
    # One row per non-empty bucket with its last sample, shifted to the bucket
    # after it. This table has one row per bucket, not per sample.
    ends = keyed.groupBy(*by, _CHUNK).agg(
        F.max(t).alias("_last_t"),
        *[F.max_by(F.col(c), F.col(t)).alias(f"_last_{c}") for c in cols])
    wc = Window.partitionBy(*by).orderBy(_CHUNK)
    # Each bucket gets a marker row holding the previous bucket's last sample.
    # Its time is below every time in the bucket, so it sorts first and one
    # window per (key, bucket) sees the true predecessor of the first sample.
    markers = (ends.select(*by, _CHUNK, F.lag(F.lit(True)).over(wc).alias("_has_prev"),
                           F.lag("_last_t").over(wc).alias(t),
                           *[F.lag(f"_last_{c}").over(wc).alias(c) for c in cols])
               .where(F.col("_has_prev")).drop("_has_prev").withColumn("_mark", F.lit(True)))
    w = Window.partitionBy(*by, _CHUNK).orderBy(t)
    rows = keyed.withColumn("_mark", F.lit(False)).unionByName(markers, allowMissingColumns=True)
    if drop_repeats:
        rows = _drop_repeats(rows, t, w)
    out = rows.withColumns({**{f"prev_{c}": F.lag(c).over(w) for c in cols}, prev_t: F.lag(t).over(w)})
    return out.where(~F.col("_mark")).drop(_CHUNK, "_mark")


def trapezoid_segment(y: str, t: str) -> Column:
    """(y + y_prev) / 2 * (t - t_prev); NULL unless both readings are present."""
    return (F.col(y) + F.col(f"prev_{y}")) / 2.0 * (F.col(t) - F.col(f"prev_{t}"))


def integrate_trapezoid(df: DataFrame, t: str, ys: dict[str, Column], by: Sequence[str] = (),
                        chunk: float | None = None, drop_repeats: bool = False,
                        carry: Sequence[Column] = (), carry_cols: Sequence[str] = ()) -> DataFrame:
    """Trapezoidal integral of each named expression over ``t``, per group.

    A segment counts only when both of its readings are non-NULL, so a NULL
    reading loses both segments beside it. A group without a counted segment
    gets NULL. Also returns ``samples``, the first and last ``t``, and the
    ``carry`` aggregates over ``carry_cols`` in the same pass.
    """
    by = _cols(by)
    extra = list(carry_cols)
    base = df.select(*by, t, *extra, *[e.alias(n) for n, e in ys.items()])
    stepped = with_previous(base, t, list(ys), by, chunk=chunk, drop_repeats=drop_repeats)
    return stepped.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(t).alias(f"first_{t}"),
        F.max(t).alias(f"last_{t}"),
        *[F.sum(trapezoid_segment(n, t)).alias(n) for n in ys],
        *carry)


def downsample(df: DataFrame, t: str, ys: Sequence[str], width: float, by: Sequence[str] = (),
               drop_repeats: bool = False) -> DataFrame:
    """One row per group and fixed-width time bin holding a sample: count and mean of each column.

    With ``drop_repeats`` rows sharing ``(by, t)`` count once (exact when they
    are copies). The rows are then shuffled once on ``(by, bin)``: the bin is a
    function of ``t``, so that partitioning serves both the repeat removal and
    the per-bin aggregate, and a long series still spreads over many tasks.
    """
    by = _cols(by)
    df = df.withColumn("_bin", F.floor(F.col(t) / F.lit(float(width))))
    if drop_repeats:
        df = df.repartition(*by, "_bin").dropDuplicates([*by, "_bin", t])
    return (df.groupBy(*by, "_bin")
            .agg(F.count(F.lit(1)).alias("samples"), *[F.avg(y).alias(f"{y}_mean") for y in ys])
            .withColumn("bin_start_s", F.col("_bin") * F.lit(float(width)))
            .drop("_bin"))


def bracket_aggs(x: str, y: str, at: float | Column, tag: str) -> list[Column]:
    """Aggregates giving the greatest x <= at and least x > at, with y at each (lowest tiebreak wins)."""
    at_c = at if isinstance(at, Column) else F.lit(float(at))
    lo = F.when(F.col(x) <= at_c, F.col(x))
    hi = F.when(F.col(x) > at_c, F.col(x))
    return [
        F.max(lo).alias(f"{tag}_x0"),
        F.min(hi).alias(f"{tag}_x1"),
        F.max_by(F.col(y), F.when(lo.isNotNull(), F.struct(lo, F.negative(F.col("_tiebreak"))))
                 ).alias(f"{tag}_y0"),
        F.min_by(F.col(y), F.when(hi.isNotNull(), F.struct(hi, F.col("_tiebreak")))).alias(f"{tag}_y1"),
    ]


def interpolate_at(df: DataFrame, x: str, y: str, at: float, by: Sequence[str] = (),
                   tiebreak: str | None = None) -> DataFrame:
    """Linear interpolation of y at x = ``at`` from the bracketing points, per group.

    Uses the greatest x <= at and the least x > at; NULL when either side is
    missing, even on an exact hit, and never extrapolates. Among points sharing
    an x, the lowest ``tiebreak`` wins. One aggregate, no join.
    """
    by = _cols(by)
    tb = F.col(tiebreak) if tiebreak else F.lit(0)
    rows = df.select(*by, x, y, tb.alias("_tiebreak")).where(F.col(x).isNotNull())
    agg = rows.groupBy(*by).agg(*bracket_aggs(x, y, at, "b"))
    return agg.select(*by, interpolation(F.col("b_x0"), F.col("b_y0"), F.col("b_x1"),
                                         F.col("b_y1"), F.lit(float(at))).alias(y))


def interpolation(x0: Column, y0: Column, x1: Column, y1: Column, at: Column) -> Column:
    """y0 + (at - x0)(y1 - y0)/(x1 - x0); NULL when a side is missing."""
    return y0 + (at - x0) * F.try_divide(y1 - y0, x1 - x0)


def peak_point(df: DataFrame, score: Column, cols: Sequence[str], by: Sequence[str] = (),
               tiebreak: Column | None = None) -> DataFrame:
    """The row with the greatest non-NULL score per group; ties go to the lowest tiebreak.

    Returns the group keys, ``score`` and the winner's ``cols``. Partial
    aggregation keeps this one pass with a map-side combine.
    """
    by = _cols(by)
    tb = tiebreak if tiebreak is not None else F.lit(0)
    scored = df.select(*by, *cols, score.alias("_score"), tb.alias("_tb")).where(F.col("_score").isNotNull())
    win = F.max_by(F.struct(F.col("_score").alias("score"), *[F.col(c) for c in cols]),
                   F.struct(F.col("_score"), F.negative(F.col("_tb"))))
    return scored.groupBy(*by).agg(win.alias("_w")).select(*by, "_w.*")


def first_point(df: DataFrame, x: str, y: str, by: Sequence[str] = (), tiebreak: str | None = None) -> DataFrame:
    """y at the least non-negative x per group (lowest tiebreak among equal x)."""
    by = _cols(by)
    tb = F.col(tiebreak) if tiebreak else F.lit(0)
    rows = df.where(F.col(x) >= 0)
    return rows.groupBy(*by).agg(
        F.min_by(F.struct(F.col(x).alias(x), F.col(y).alias(y)), F.struct(F.col(x), tb)).alias("_p")
    ).select(*by, "_p.*")


def chunk_summaries(df: DataFrame, t: str, ys: dict[str, Column], by: Sequence[str], chunk: float,
                    drop_repeats: bool = False, carry_max: Sequence[str] = ()) -> DataFrame:
    """Per (group, time bucket): sample count, first and last sample, and the trapezoid inside the bucket.

    The window runs per bucket, so no task holds a whole long series. Buckets
    combine with :func:`combine_chunk_summaries`; a bucket can be recomputed
    alone when late samples land in it.
    """
    by = _cols(by)
    base = df.select(*by, t, *carry_max, *[e.alias(n) for n, e in ys.items()]).withColumn(
        _CHUNK, F.floor(F.col(t) / F.lit(float(chunk))))
    w = Window.partitionBy(*by, _CHUNK).orderBy(t)
    if drop_repeats:
        base = _drop_repeats(base, t, w)
    rows = base.withColumns({**{f"prev_{n}": F.lag(n).over(w) for n in ys}, f"prev_{t}": F.lag(t).over(w)})
    return rows.groupBy(*by, _CHUNK).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(t).alias("first_t"), F.max(t).alias("last_t"),
        *[F.min_by(F.col(n), F.col(t)).alias(f"first_{n}") for n in ys],
        *[F.max_by(F.col(n), F.col(t)).alias(f"last_{n}") for n in ys],
        *[F.sum(trapezoid_segment(n, t)).alias(f"inner_{n}") for n in ys],
        *[F.max(c).alias(c) for c in carry_max])


def combine_chunk_summaries(summaries: DataFrame, ys: Sequence[str], by: Sequence[str],
                            carry_max: Sequence[str] = ()) -> DataFrame:
    """Whole-series totals from bucket summaries: inner integrals plus the segments joining buckets.

    The window here runs over one row per bucket, not per sample. A series
    without a counted segment gets NULL.
    """
    by = _cols(by)
    wc = Window.partitionBy(*by).orderBy(_CHUNK)
    s = summaries.withColumns({
        **{f"join_{n}": (F.col(f"first_{n}") + F.lag(f"last_{n}").over(wc)) / 2.0
           * (F.col("first_t") - F.lag("last_t").over(wc)) for n in ys}})
    aggs = []
    for n in ys:
        inner, join = F.col(f"inner_{n}"), F.col(f"join_{n}")
        any_seg = F.max(inner.isNotNull() | join.isNotNull())
        aggs.append(F.when(any_seg, F.sum(F.coalesce(inner, F.lit(0.0)) + F.coalesce(join, F.lit(0.0)))).alias(n))
    return s.groupBy(*by).agg(
        F.sum("samples").alias("samples"), F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
        *aggs, *[F.max(c).alias(c) for c in carry_max])
