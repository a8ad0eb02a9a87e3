"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(df: DataFrame, column: str) -> int:
    """The most frequent length of the vectors in ``column``, the longest of equally frequent ones; 0 without any."""
    sizes = df.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return first.length if first else 0


def finite_rows(vectors: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(usable, matrix)``: which vectors have ``length`` finite entries, and those as rows of doubles."""
    usable = np.fromiter((v is not None and len(v) == length for v in vectors), bool, len(vectors))
    matrix = np.array([np.asarray(v, float) for v in vectors[usable]]).reshape(int(usable.sum()), length)
    finite = np.isfinite(matrix).all(axis=1)
    usable[usable] = finite
    return usable, matrix[finite]
