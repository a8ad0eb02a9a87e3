"""Distribution functions as column expressions.

Spark SQL has no ``erf`` or incomplete beta function, but the JVM that runs
Spark ships Apache Commons Math; ``java_method`` calls its static special
functions inside the query. Statistical operators reduce the data to a
handful of rows first, so these calls never run per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"

# 97.5th percentiles of Student's t for 1 to 29 degrees of freedom
# (two-sided 95% critical values), to 12 significant digits.
T_975_SMALL_DF = (
    12.7062047362, 4.30265272975, 3.18244630528, 2.77644510520, 2.57058183564,
    2.44691185114, 2.36462425159, 2.30600413520, 2.26215716280, 2.22813885199,
    2.20098516009, 2.17881282967, 2.16036865646, 2.14478668792, 2.13144954556,
    2.11990529922, 2.10981557783, 2.10092204024, 2.09302405441, 2.08596344727,
    2.07961384473, 2.07387306790, 2.06865761042, 2.06389856163, 2.05953855275,
    2.05552943864, 2.05183051648, 2.04840714180, 2.04522964213,
)

# 97.5th percentile of the standard normal distribution.
Z_975 = 1.959963984540054


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def erfc(x: Column | str) -> Column:
    """Complementary error function; null in, null out."""
    x = _col(x).cast("double")
    return F.when(x.isNotNull(), F.call_function("java_method", F.lit(_ERF), F.lit("erfc"), x).cast("double"))


def regularized_beta(x: Column | str, a: Column | str, b: Column | str) -> Column:
    """Regularized incomplete beta function I_x(a, b)."""
    x, a, b = (_col(v).cast("double") for v in (x, a, b))
    return F.when(
        x.isNotNull() & a.isNotNull() & b.isNotNull(),
        F.call_function("java_method", F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double"),
    )


def student_t_975(dof: Column | str) -> Column:
    """97.5th percentile of Student's t with ``dof`` degrees of freedom.

    A literal table below 30 degrees of freedom; from 30 up, the
    Cornish-Fisher expansion of Abramowitz and Stegun 26.7.5 around the
    normal quantile, accurate to about 1e-8 at 30 and better above.
    """
    nu = _col(dof).cast("double")
    z = F.lit(Z_975)
    g1 = (z**3 + z) / 4.0
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96.0
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0
    expansion = z + g1 / nu + g2 / nu**2 + g3 / nu**3 + g4 / nu**4
    table = F.array(*[F.lit(v) for v in T_975_SMALL_DF])
    small = F.element_at(table, nu.cast("int"))
    return F.when(nu < 1, F.lit(None).cast("double")).when(nu < 30, small).otherwise(expansion)
