"""Column expressions shared by the operators.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from ``pyspark.sql.functions``, so the work stays inside the JVM and inside
whole-stage code generation. Null handling, rounding and parsing rules live
in exactly one place each.
"""

from roomlens.functions.numeric import (
    cap_upper,
    great_circle_km,
    round_half_away,
    round_half_even,
    safe_divide,
)
from roomlens.functions.text import (
    MISSING_TOKENS,
    null_if_missing_token,
    parse_bathrooms_text,
    parse_decimal_text,
    parse_flag,
    parse_price_text,
    strip_outer_whitespace,
)
from roomlens.functions.dates import parse_iso_date
from roomlens.functions.distributions import (
    erfc,
    regularized_beta,
    student_t_975,
)

__all__ = [
    "MISSING_TOKENS",
    "cap_upper",
    "erfc",
    "great_circle_km",
    "null_if_missing_token",
    "parse_bathrooms_text",
    "parse_decimal_text",
    "parse_flag",
    "parse_iso_date",
    "parse_price_text",
    "regularized_beta",
    "round_half_away",
    "round_half_even",
    "safe_divide",
    "strip_outer_whitespace",
    "student_t_975",
]
