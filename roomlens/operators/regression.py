"""Ordinary least squares with standard errors and variance inflation.

One pass over the data gives the number of complete rows, the means and the covariances of all pairs of variables.
Everything else follows from that one row, whatever the number of rows.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions import regularized_beta

SIGNIFICANCE = 0.05
#: Smallest eigenvalue of the features' correlation matrix; below it they count as linearly dependent.
DEPENDENT = 1e-11


def _moments(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows without nulls in ``columns``, their means and their population covariances."""
    rows = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)]).dropna()
    size = len(columns)
    pairs = list(combinations_with_replacement(range(size), 2))
    found = rows.agg(
        F.count(F.lit(1)), *[F.avg(f"v{i}") for i in range(size)], *[F.covar_pop(f"v{i}", f"v{j}") for i, j in pairs]).first()
    covariances = np.zeros((size, size))
    for (i, j), value in zip(pairs, found[1 + size:]):
        covariances[i, j] = covariances[j, i] = value or 0.0
    return found[0], np.array([v or 0.0 for v in found[1:1 + size]]), covariances


def least_squares(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """``target`` explained by an intercept and ``features``, over the rows where none is null: one row per term.

    ``std_error`` is the classical one and ``significant`` a two-sided Student-t test at 5%. ``vif`` is
    1 / (1 - R^2) of a feature explained by the others. With too few rows, or features that are linearly dependent
    on each other and the intercept, all columns but ``term`` and ``n`` are null.
    ``t_value`` and ``significant`` are null if the fit is perfect.
    """
    n, means, covariances = _moments(df, [*features, target])
    size, terms = len(features), ["intercept", *features]
    freedom = n - size - 1
    spread = np.sqrt(np.diag(covariances))[:size]
    fitted = [(None,) * 3] * len(terms)
    if freedom > 0 and spread.all():
        correlations = covariances[:size, :size] / np.outer(spread, spread)
        if np.linalg.eigvalsh(correlations)[0] > DEPENDENT:
            inverse = np.linalg.inv(correlations)
            slopes = inverse @ (covariances[:size, size] / spread) / spread
            residual = max(0.0, n * (covariances[size, size] - slopes @ covariances[:size, size])) / freedom
            leverage = means[:size] / spread
            errors = [math.sqrt(residual * (1 + leverage @ inverse @ leverage) / n), *np.sqrt(residual * np.diag(inverse) / n) / spread]
            values = [means[size] - slopes @ means[:size], *slopes]
            fitted = [(float(v), float(e), f) for v, e, f in zip(values, errors, [None, *np.diag(inverse).tolist()])]
    rows = df.sparkSession.createDataFrame(
        [(term, n, *own) for term, own in zip(terms, fitted)], "term string, n bigint, coefficient double, std_error double, vif double")
    t = F.try_divide("coefficient", "std_error")
    chance = regularized_beta(freedom / (freedom + t * t), F.lit(freedom / 2), F.lit(0.5))
    return rows.select("term", "n", "coefficient", "std_error", t.alias("t_value"), (chance < SIGNIFICANCE).alias("significant"), "vif")
