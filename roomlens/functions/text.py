"""Text parsing: prices, bathroom descriptions, flags and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" when raw files are loaded.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "n/a")

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Anything else is junk.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space of any kind, tabs and Unicode spaces too.
OUTER_WHITESPACE_PATTERN = r"(?U)^\s+|\s+$"

# The first number in a bathroom description: digits, optionally a point
# and more digits.
FIRST_NUMBER_PATTERN = r"([0-9]+\.?[0-9]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping case and inner spaces.

    ``trim`` only removes the space character; the regular expression with
    Unicode classes removes tabs, line breaks and other Unicode spaces too.
    """
    return F.regexp_replace(_col(c), OUTER_WHITESPACE_PATTERN, "")


def parse_decimal_text(c: Column | str) -> Column:
    """Read text as a finite decimal number, else null.

    ``try_cast`` alone would accept ``nan``, ``inf`` and ``12d``; the pattern
    guard rejects them, and an exponent that overflows to infinity is null.
    """
    s = strip_outer_whitespace(_col(c))
    value = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(value)


def parse_price_text(c: Column | str) -> Column:
    """Price text such as ``$1,595.00`` to a double: delete every ``$`` and
    comma, then read what is left as a decimal number. Junk gives null."""
    return parse_decimal_text(F.regexp_replace(_col(c), r"[$,]", ""))


def parse_bathrooms_text(c: Column | str) -> Column:
    """Bathroom count from text such as ``1.5 shared baths``.

    Case-insensitive. Any mention of ``half`` gives 0.5, even next to digits;
    otherwise the first number; otherwise null.
    """
    c = _col(c)
    first_number = F.regexp_extract(c, FIRST_NUMBER_PATTERN, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(F.lower(c).contains("half"), F.lit(0.5))
        .when(first_number != "", first_number.try_cast("double"))
    )


def parse_flag(c: Column | str) -> Column:
    """Exactly ``t`` is true and exactly ``f`` false; everything else is null."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def null_if_missing_token(c: Column | str) -> Column:
    """Null a text value that is one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
