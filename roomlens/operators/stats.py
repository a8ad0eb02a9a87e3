"""Hypothesis tests, effect sizes, confidence intervals and correlations.

Spark reduces the data to per-value counts or per-group moments; only one
row per test or group reaches a distribution function.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions import erfc, regularized_beta, round_half_even, student_t_975
from roomlens.operators.ranking import running_sums_before, value_at_rank
from roomlens.operators.selection import top_k
from roomlens.session import materialise

SIGNIFICANCE = 0.05

RANK_TEST_COLUMNS = ("n1", "n2", "median1", "median2", "u", "z", "p_value", "significant")


def cohort_label(condition_1: Column, condition_2: Column) -> Column:
    """1 for the first cohort, 2 for the second, null for neither. A null
    condition joins no cohort."""
    return F.when(condition_1, F.lit(1)).when(condition_2, F.lit(2))


def _cohort_median(ranked: DataFrame, j: int, n: Column) -> tuple[Column, Column, Column]:
    h = (n - 1).cast("double") * 0.5
    lo = F.floor(h)
    hi = F.least(lo + 1, n - 1)
    c, before = F.col(f"c{j}"), F.col(f"c{j}_before")
    return (F.max(value_at_rank("v", before, c, lo)), F.max(value_at_rank("v", before, c, hi)), h - lo)


def mann_whitney(df: DataFrame, value: str, cohort: Column, alternative: str = "greater") -> DataFrame:
    """Mann-Whitney rank test of cohort 1 against cohort 2 on ``value``.

    Mid-ranks come from per-value cohort counts and exact running sums over
    the sorted distinct values (range partitioned, see ``ranking``). With t
    the size of each tie group: U1 = sum over values of c1 (c2 below + c2 / 2),
    var = n1 n2 / 12 (n + 1 - sum(t^3 - t) / (n (n - 1))), and the normal
    approximation with continuity correction. ``alternative`` is ``greater``
    (one-sided, cohort 1 larger) or ``two-sided``. ``u`` is always U1.
    """
    values = df.select(F.col(value).cast("double").alias("v"), cohort.alias("_cohort")).where(
        F.col("v").isNotNull() & F.col("_cohort").isNotNull())
    counts = values.groupBy("v").agg(
        F.count_if(F.col("_cohort") == 1).alias("c1"), F.count_if(F.col("_cohort") == 2).alias("c2"))
    ranked = running_sums_before(counts, "v", ["c1", "c2"])
    totals = ranked.agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"))
    n1 = F.coalesce(totals.select("n1").scalar(), F.lit(0))
    n2 = F.coalesce(totals.select("n2").scalar(), F.lit(0))
    t = (F.col("c1") + F.col("c2")).cast("double")
    m1_lo, m1_hi, m1_frac = _cohort_median(ranked, 1, n1)
    m2_lo, m2_hi, m2_frac = _cohort_median(ranked, 2, n2)
    one = ranked.agg(
        F.sum(F.col("c1") * (F.col("c2_before") + F.col("c2") * 0.5)).alias("u1"),
        F.sum(t * t * t - t).alias("ties"),
        m1_lo.alias("_m1_lo"), m1_hi.alias("_m1_hi"), m2_lo.alias("_m2_lo"), m2_hi.alias("_m2_hi"),
    )
    a, b = n1.cast("double"), n2.cast("double")
    n = a + b
    var = a * b / 12.0 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    valid = (n1 > 0) & (n2 > 0) & (var > 0)
    u1 = F.coalesce(F.col("u1"), F.lit(0.0))
    if alternative == "greater":
        z = (u1 - a * b / 2.0 - 0.5) / F.sqrt(var)
        p = erfc(z / math.sqrt(2.0)) / 2.0
    elif alternative == "two-sided":
        u = F.greatest(u1, a * b - u1)
        z = (u - a * b / 2.0 - 0.5) / F.sqrt(var)
        p = F.least(F.lit(1.0), erfc(z / math.sqrt(2.0)))
    else:
        raise ValueError(f"unsupported alternative {alternative!r}")
    z = F.when(valid, z)
    p = F.when(valid, p)
    return one.select(
        n1.cast("bigint").alias("n1"), n2.cast("bigint").alias("n2"),
        F.when(n1 > 0, F.col("_m1_lo") + m1_frac * (F.col("_m1_hi") - F.col("_m1_lo"))).alias("median1"),
        F.when(n2 > 0, F.col("_m2_lo") + m2_frac * (F.col("_m2_hi") - F.col("_m2_lo"))).alias("median2"),
        F.when(valid, u1).alias("u"), z.alias("z"), p.alias("p_value"), (p < SIGNIFICANCE).alias("significant"),
    )


def effect_label(d: Column, thresholds: tuple[float, float, float]) -> Column:
    """Label an effect size by its absolute value against three thresholds."""
    small, medium, large = thresholds
    a = F.abs(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(a < small, F.lit("negligible"))
        .when(a < medium, F.lit("small"))
        .when(a < large, F.lit("medium"))
        .otherwise(F.lit("large"))
    )


COHENS_D_THRESHOLDS = (0.2, 0.5, 0.8)
ETA_SQUARED_THRESHOLDS = (0.01, 0.06, 0.14)


def cohens_d(df: DataFrame, value: str, cohort: Column) -> DataFrame:
    """Cohen's d of cohort 1 against cohort 2 with a pooled sample standard
    deviation; null when the pooled value is zero or undefined."""
    v = F.col(value).cast("double")
    one = df.select(v.alias("v"), cohort.alias("_c")).where(F.col("v").isNotNull() & F.col("_c").isNotNull()).agg(
        F.count_if(F.col("_c") == 1).alias("n1"), F.count_if(F.col("_c") == 2).alias("n2"),
        F.avg(F.when(F.col("_c") == 1, F.col("v"))).alias("m1"), F.avg(F.when(F.col("_c") == 2, F.col("v"))).alias("m2"),
        F.var_samp(F.when(F.col("_c") == 1, F.col("v"))).alias("s1"),
        F.var_samp(F.when(F.col("_c") == 2, F.col("v"))).alias("s2"),
    )
    n1, n2 = F.col("n1"), F.col("n2")
    pooled = F.sqrt(F.try_divide((n1 - 1) * F.col("s1") + (n2 - 1) * F.col("s2"), (n1 + n2 - 2).cast("double")))
    d = F.when(pooled > 0, (F.col("m1") - F.col("m2")) / pooled)
    return one.select(n1.cast("bigint").alias("n1"), n2.cast("bigint").alias("n2"), d.alias("d"),
                      effect_label(d, COHENS_D_THRESHOLDS).alias("label"))


def anova_oneway(df: DataFrame, group: str, value: str, min_rows: int = 30) -> DataFrame:
    """One-way ANOVA of ``value`` across non-null groups with at least
    ``min_rows`` rows (rows without a value count toward that), then over
    non-null values only; a group left with no value is not counted in k.

    Per-group moments come from one ``groupBy`` over one scan and are kept; F, its p-value from the
    regularized incomplete beta function, and eta squared from a second
    aggregate over one row per group.
    """
    number = F.col(value).cast("double")
    moments = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.count(number).alias("n_g"), F.avg(number).alias("m_g"), F.var_pop(number).alias("vp_g"))
    moments = materialise(moments.where((F.col("rows") >= min_rows) & (F.col("n_g") > 0)))
    total = moments.agg(F.sum("n_g").alias("_N"), F.sum(F.col("n_g") * F.col("m_g")).alias("_S"))
    n_all = total.select("_N").scalar()
    grand = total.select(F.try_divide(F.col("_S"), F.col("_N").cast("double"))).scalar()
    one = moments.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n_g") * F.pow(F.col("m_g") - grand, 2)).alias("ssb"),
        F.sum(F.col("n_g") * F.col("vp_g")).alias("ssw"),
    )
    k, ssb, ssw = F.col("k"), F.col("ssb"), F.col("ssw")
    n = F.coalesce(n_all, F.lit(0)).cast("bigint")
    valid = (k >= 2) & (n > k)
    f_stat = F.try_divide(F.try_divide(ssb, (k - 1).cast("double")), F.try_divide(ssw, (n - k).cast("double")))
    x = F.try_divide(ssw, ssb + ssw)
    p = regularized_beta(x, (n - k).cast("double") / 2.0, (k - 1).cast("double") / 2.0)
    eta = F.try_divide(ssb, ssb + ssw)
    return one.select(
        k.cast("bigint").alias("k"), n.alias("n"), F.when(valid, f_stat).alias("f_stat"),
        F.when(valid, p).alias("p_value"), F.when(valid, p < SIGNIFICANCE).alias("significant"),
        F.when(valid, eta).alias("eta_squared"),
        F.when(valid, effect_label(eta, ETA_SQUARED_THRESHOLDS)).alias("label"),
    )


def mean_ci(df: DataFrame, group: str, value: str, output_key: str | None = None) -> DataFrame:
    """Per non-null group over its non-null values: n, mean and the 95%
    Student-t interval mean -/+ t s / sqrt(n); interval null when n < 2."""
    v = F.col(value).cast("double")
    grouped = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_s"))
    n = F.col("n")
    half = student_t_975(n - 1) * F.col("_s") / F.sqrt(n.cast("double"))
    return grouped.select(
        F.col(group).alias(output_key or group), n.cast("bigint").alias("n"), "mean",
        F.when(n >= 2, F.col("mean") - half).alias("ci_low"), F.when(n >= 2, F.col("mean") + half).alias("ci_high"))


def mean_ci_top_groups(df: DataFrame, group: str, value: str, k: int = 5) -> DataFrame:
    """``mean_ci`` for the k non-null groups with most rows, priced or not."""
    sizes = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    top = top_k(sizes, "_rows", group, k).select(group)
    return mean_ci(df.join(top, group, "left_semi"), group, value)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over the rows where both values
    are present: regr_sxy / sqrt(regr_sxx regr_syy), null for fewer than two
    rows or a constant column.

    Each row is stacked into one ``(a, b, x, y)`` row per unordered pair and
    the pairs are aggregated together; partial aggregation leaves one row per
    pair and task before the shuffle.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    quoted = [f"CAST(`{c}` AS DOUBLE)" for c in columns]
    stacked = ", ".join(f"'{columns[i]}', '{columns[j]}', {quoted[i]}, {quoted[j]}" for i, j in pairs)
    long = df.selectExpr(f"stack({len(pairs)}, {stacked}) AS (a, b, x, y)")
    per_pair = long.groupBy("a", "b").agg(
        F.expr("regr_count(y, x)").cast("bigint").alias("n"),
        F.expr("try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))").alias("r"))
    one_way, other_way = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    orders = F.when(F.col("a") == F.col("b"), F.array(one_way)).otherwise(F.array(one_way, other_way))
    return per_pair.select(F.explode(orders).alias("pair"), "n", "r").select("pair.a", "pair.b", "n", "r")


def price_drivers(matrix: DataFrame, target: str = "price") -> DataFrame:
    """Other variables by the strength of their correlation with the target,
    sign kept, rounded half to even to 3 decimals."""
    rows = matrix.where((F.col("a") == target) & (F.col("b") != target))
    return rows.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("b").asc()).select(
        F.col("b").alias("feature"), round_half_even(F.col("r"), 3).alias("r_rounded"))
