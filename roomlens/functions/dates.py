"""Date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; impossible dates and words are null.

    The shape guard keeps the parser from accepting partial or padded text;
    ``try_to_date`` then rejects impossible calendar dates such as
    2025-02-30 without raising under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)
