"""Least-squares fits as mergeable aggregates, and sampling of fitted curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_fit_aggs(y: Column, x: Column, prefix: str = "") -> list[Column]:
    """Count of complete pairs, slope and intercept of y on x.

    Spark's ``regr_*`` aggregates merge partial states, so the fit is one pass
    with a map-side combine. Slope and intercept are NULL with fewer than two
    distinct x values.
    """
    return [
        F.regr_count(y, x).cast("bigint").alias(f"{prefix}points"),
        F.regr_slope(y, x).alias(f"{prefix}slope"),
        F.regr_intercept(y, x).alias(f"{prefix}intercept"),
    ]


def fit_linear(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``points``, ``slope`` and ``intercept`` of the least-squares line of y on x."""
    return df.groupBy(*by).agg(*linear_fit_aggs(F.col(y), F.col(x)))


def fit_exponential_decay(df: DataFrame, t: str, y: str, lower: float, upper: float,
                          by: Sequence[str] = ()) -> DataFrame:
    """Fit ln y on t where lower < y < upper: ``points``, ``tau`` = -1/slope, ``y0`` = exp(intercept)."""
    kept = df.where((F.col(y) > lower) & (F.col(y) < upper))
    fit = kept.groupBy(*by).agg(*linear_fit_aggs(F.ln(F.col(y)), F.col(t)))
    return fit.select(*by, "points", "slope", "intercept",
                      F.try_divide(F.lit(-1.0), F.col("slope")).alias("tau"),
                      F.exp("intercept").alias("y0"))


def sample_points(n: int) -> Column:
    """Array 0..n-1 to explode into evenly spaced sample points."""
    return F.sequence(F.lit(0), F.lit(n - 1))


def sample_fitted_curve(fits: DataFrame, hi: str, n: int, x_name: str, y_expr, keys: Sequence[str]) -> DataFrame:
    """Evaluate each group's fit at n evenly spaced x from 0 to ``hi``, ends included.

    ``y_expr(x_col)`` builds the fitted value from the sample position. Returns
    ``keys``, ``point`` (int), x and y.
    """
    exploded = fits.select(*keys, *[c for c in fits.columns if c not in keys],
                           F.explode(sample_points(n)).alias("point"))
    x = F.col("point") * F.col(hi) / F.lit(float(n - 1))
    with_x = exploded.withColumn(x_name, x)
    return with_x.select(*keys, F.col("point").cast("int").alias("point"), x_name,
                         y_expr(F.col(x_name)))
