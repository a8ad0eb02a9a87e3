"""Exact ranks and quantiles without funnelling the data through one task.

Values are first reduced to one row per distinct value with its weights
(map-side combined, so a value held by a third of the rows is one row).
Running sums over the sorted distinct values then come from range
partitioning: each partition holds a contiguous slice of values, its totals
are small, and offsets from the earlier partitions are broadcast back. The
only unpartitioned window runs over one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.session import materialise

_PART = "_range_part"


def _range_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def running_sums_before(df: DataFrame, order_col: str, weights: list[str],
                        groups: list[str] | None = None) -> DataFrame:
    """Add ``<w>_before`` = sum of ``w`` over rows with a smaller ``order_col``
    in the same group, for each weight column.

    ``(groups, order_col)`` must be unique, as after a ``groupBy``. The range
    partitioned frame is checkpointed to shared storage so that partition
    numbers stay fixed when a lost executor's work is recomputed.
    """
    groups = list(groups or [])
    keys = [*groups, order_col]
    parted = materialise(
        df.repartitionByRange(_range_partitions(df), *[F.col(k).asc_nulls_last() for k in keys])
        .withColumn(_PART, F.spark_partition_id())
    )
    totals = parted.groupBy(_PART, *groups).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    across = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *groups,
        *[F.coalesce(F.sum(f"_tot_{w}").over(across), F.lit(0)).alias(f"_off_{w}") for w in weights],
    )
    within = Window.partitionBy(_PART, *groups).orderBy(F.col(order_col).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    # Without groups there is one row per partition; with groups their number is not known here.
    joined = parted.join(offsets if groups else F.broadcast(offsets), [_PART, *groups], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(within), F.lit(0))).alias(f"{w}_before") for w in weights],
    )


def value_at_rank(value: Column | str, before: Column | str, weight: Column | str, rank: Column) -> Column:
    """The value when the 0-based ``rank`` falls inside this row's run of
    ``weight`` equal values starting at ``before``; null otherwise."""
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(before) if isinstance(before, str) else before
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.when((b <= rank) & (rank < b + w), v)


def quantile_columns(counts: DataFrame, value: str, weight: str, quantiles: dict[str, float],
                     groups: list[str] | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles from a table of distinct values
    and their counts.

    With sorted values v[0..n-1] and h = q (n - 1), the q quantile is
    v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
    Returns one row per group with ``n`` and one column per quantile name.
    """
    groups = list(groups or [])
    ranked = running_sums_before(counts, value, [weight], groups)
    if groups:
        ranked = ranked.join(ranked.groupBy(*groups).agg(F.sum(weight).alias("_n")), groups, "inner")
    else:
        ranked = ranked.withColumn("_n", ranked.agg(F.sum(weight)).scalar())
    aggs = []
    for name, q in quantiles.items():
        h = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs.append(F.max(value_at_rank(value, f"{weight}_before", weight, lo)).alias(f"_{name}_lo"))
        aggs.append(F.max(value_at_rank(value, f"{weight}_before", weight, hi)).alias(f"_{name}_hi"))
        aggs.append(F.first(h - lo).alias(f"_{name}_frac"))
    picked = ranked.groupBy(*groups, "_n").agg(*aggs)
    out = [*[F.col(g) for g in groups], F.col("_n").cast("bigint").alias("n")]
    for name in quantiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def exact_quantiles(df: DataFrame, value: str, quantiles: dict[str, float],
                    groups: list[str] | None = None) -> DataFrame:
    """Exact quantiles of the non-null values of ``value`` per group.

    Groups with no value are absent from the result.
    """
    groups = list(groups or [])
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    return quantile_columns(counts, value, "_cnt", quantiles, groups)


def grouped_percentile(value: str, q: float | list[float], frequency: str | None = None) -> Column:
    """Spark's exact percentile aggregate, optionally weighted by a count column.

    Used for per-group medians of values with few distinct values per group
    (prices, ratings): pre-aggregating to ``(group, value, count)`` first means
    each group's buffer holds its distinct values, not its rows.
    """
    if frequency is None:
        return F.percentile(F.col(value), F.lit(q) if not isinstance(q, list) else F.array(*[F.lit(x) for x in q]))
    pct = F.lit(q) if not isinstance(q, list) else F.array(*[F.lit(x) for x in q])
    return F.percentile(F.col(value), pct, F.col(frequency))


def grouped_median(df: DataFrame, value: str, groups: list[str], alias: str) -> DataFrame:
    """Exact, interpolated median of ``value`` per group, pre-aggregated by
    distinct value so a hot group does not hold its rows in one buffer."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))
    return counts.groupBy(*groups).agg(grouped_percentile(value, 0.5, "_cnt").alias(alias))
