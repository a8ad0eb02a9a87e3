"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def labelled_sample(df: DataFrame, labels: DataFrame, key: str, target: str, rows: int) -> DataFrame:
    """Rows of ``df`` with their ``target`` label: all, or about ``rows`` chosen by a hash of ``key``.

    Labels that are null are left out. The share is set from the number of
    labels, so the sample is small enough to be sent to every executor.
    """
    known = labels.where(F.col(target).isNotNull() & F.col(key).isNotNull()).select(key, target)
    share = min(1.0, rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64(F.lit(3), F.col(key)), F.lit(STEPS)) < int(share * STEPS)
    return df.join(F.broadcast(known.where(chosen)), key)
