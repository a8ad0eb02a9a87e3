"""Distributions of price and rating: quantiles, histograms and a kernel density."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.operators.ranking import exact_quantiles

PRICE_QUANTILES = {"p99": 0.99, "p95": 0.95, "median": 0.5}


def price_quantiles(df: DataFrame, column: str = "price") -> DataFrame:
    """Maximum, 99th and 95th percentile and median of the non-null values,
    exact and linearly interpolated; all null when there is no value."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The ranking has one row or, without values, none; the aggregate makes it one.
    found = exact_quantiles(values, "v", {"max_price": 1.0, **PRICE_QUANTILES})
    return found.agg(*[F.first(name).alias(name) for name in ("max_price", *PRICE_QUANTILES)])


def price_quantiles_approx(df: DataFrame, column: str = "price", accuracy: int = 20000) -> DataFrame:
    """As ``price_quantiles`` from a Greenwald-Khanna sketch of relative rank
    error ``1 / accuracy``, merged across tasks; each result is an input value.
    The maximum stays exact.

    The sketch returns the value at rank ceil(p n) for a fraction p; p is
    chosen from the row count so that this is the rank nearest the exact
    interpolation rank q (n - 1).
    """
    v = F.col(column).cast("double")
    n = df.where(v.isNotNull()).count()
    if n == 0:
        return df.agg(F.max(v).alias("max_price"), *[F.lit(None).cast("double").alias(k) for k in PRICE_QUANTILES])
    fractions = [(round(q * (n - 1)) + 0.5) / n for q in PRICE_QUANTILES.values()]
    qs = F.percentile_approx(v, F.array(*[F.lit(min(f, 1.0)) for f in fractions]), accuracy)
    one = df.agg(F.max(v).alias("max_price"), qs.alias("_q"))
    return one.select("max_price", *[F.col("_q")[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)])


def upper_quantile_cap(df: DataFrame, column: str, q: float = 0.99) -> Column:
    """The exact q quantile of the non-null values, as a scalar subquery."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    return exact_quantiles(values, "v", {"cap": q}).select("cap").scalar()


def trim_outliers(df: DataFrame, column: str = "price", q: float = 0.99) -> DataFrame:
    """Remove rows above the exact q quantile, and rows without a value."""
    cap = upper_quantile_cap(df, column, q)
    return df.where(F.col(column).isNotNull() & (F.col(column) <= cap))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width counts from the minimum to the maximum non-null value.

    Bin k covers [lower, upper) with lower = min + (k - 1) w; the last bin also
    holds the maximum; empty bins appear with 0; a single bin when min equals
    max; no rows without values. Bounds are scalar subqueries and the counts
    are a map-side combined ``groupBy`` of at most ``bins`` rows.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi, n = (bounds.select(c).scalar() for c in ("lo", "hi", "n"))
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((F.col("v") - lo) / width).cast("bigint") + 1
    clamped = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    lower_of = lambda b: lo + (b - 1) * width
    upper_of = lambda b: lo + b * width
    adjusted = (
        F.when(hi == lo, F.lit(1))
        .when((clamped > 1) & (F.col("v") < lower_of(clamped)), clamped - 1)
        .when((clamped < bins) & (F.col("v") >= upper_of(clamped)), clamped + 1)
        .otherwise(clamped)
    )
    counts = values.groupBy(adjusted.cast("bigint").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    laid = grid.join(counts, "bin", "left").where((n > 0) & ((hi > lo) | (F.col("bin") == 1)))
    b = F.col("bin")
    return laid.select(
        b.cast("bigint").alias("bin"),
        F.when(hi == lo, lo).otherwise(lower_of(b)).alias("lower"),
        F.when(hi == lo, lo).otherwise(upper_of(b)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")


def trimmed_values(df: DataFrame, column: str = "price", q: float = 0.99) -> DataFrame:
    return trim_outliers(df.select(F.col(column).cast("double").alias(column)), column, q)


def density_curve(values_df: DataFrame, column: str = "price", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, s n^(-1/5). Values are first reduced to
    distinct values with counts; each distinct value then adds its weighted
    kernel to every grid point, and the per-point sums are combined map-side,
    so the shuffle carries ``points`` rows per task. ``count_scale`` is the
    density in histogram-count units for ``bins`` bins.
    """
    spark = values_df.sparkSession
    values = values_df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("lo"), F.max("v").alias("hi"))
    n, s, lo, hi = (stats.select(c).scalar() for c in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("w")).select(
        "v", "w", lo.alias("_lo"), step.alias("_step"), h.alias("_h"))
    idx = F.sequence(F.lit(0), F.lit(points - 1))
    kernel = lambda i: F.col("w") * F.exp(-F.pow((F.col("_lo") + i * F.col("_step") - F.col("v")) / F.col("_h"), 2) / 2.0)
    contrib = distinct.select(F.posexplode(F.transform(idx, kernel)).alias("point", "k"))
    sums = contrib.groupBy("point").agg(F.sum("k").alias("k"))
    norm = F.lit(1.0) / (n * h * F.lit(math.sqrt(2 * math.pi)))
    grid = spark.range(points).select(F.col("id").alias("point"))
    out = grid.join(sums, "point", "left").where((n >= 2) & (s > 0))
    density = norm * F.coalesce(F.col("k"), F.lit(0.0))
    return out.select(
        F.col("point").cast("bigint").alias("point"),
        (lo + F.col("point") * step).alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(float(bins))).alias("count_scale"),
    ).orderBy("point")


def rating_summary(df: DataFrame, column: str = "review_scores_rating") -> DataFrame:
    """Rated count, exact median, mean and shares at or above 4.5 and 4.8."""
    v = F.col(column).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    median = exact_quantiles(values, "v", {"median": 0.5}).select("median").scalar()
    one = values.agg(
        F.count(F.lit(1)).alias("n_rated"), F.avg("v").alias("mean"),
        F.count_if(F.col("v") >= 4.5).alias("_ge45"), F.count_if(F.col("v") >= 4.8).alias("_ge48"))
    rated = F.col("n_rated")
    return one.select(
        rated, F.when(rated > 0, median).alias("median"), "mean",
        F.try_divide(F.lit(100.0) * F.col("_ge45"), rated).alias("pct_ge_4_5"),
        F.try_divide(F.lit(100.0) * F.col("_ge48"), rated).alias("pct_ge_4_8"),
    )
