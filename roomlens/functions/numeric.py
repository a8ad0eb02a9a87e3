"""Rounding, clipping and division that keep nulls and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, unscale: the rounding of derived fields.

    ``bround`` works on the decimal text of the double, so 1.015 would give
    1.02; scaling first and using ``rint`` rounds the binary value instead,
    which is what a scale-round-unscale in floating point produces.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Scale, round half away from zero, unscale: the rounding of SQL reports."""
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def cap_upper(c: Column | str, upper: float) -> Column:
    """Cap a value at ``upper``; nulls stay null (``least`` would skip them)."""
    c = _col(c)
    return F.when(c > F.lit(upper), F.lit(float(upper))).otherwise(c)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient that is null when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance of two points given in degrees, on a sphere, by the haversine formula."""
    lat, to_lat = F.radians(latitude), F.radians(to_latitude)
    up, across = F.sin((to_lat - lat) / 2), F.sin(F.radians(to_longitude - longitude) / 2)
    half_chord = F.sqrt(up * up + F.cos(lat) * F.cos(to_lat) * across * across)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), half_chord))
