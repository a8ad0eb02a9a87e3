"""Points on the earth as points in space, where a grid has cells of one size everywhere.

Degrees of longitude shrink towards the poles and jump at the date line. Points
on a sphere of radius one in space have neither fault, and the straight
distance between two of them grows with their distance over ground.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")


def valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """True for coordinates that lie on the earth, false for others and for nulls."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def in_space(latitude: Column, longitude: Column) -> dict[str, Column]:
    """The columns ``x``, ``y`` and ``z`` of a point on the sphere of radius one."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def straight_squared(a: str, b: str) -> Column:
    """Squared straight distance between the points ``a.x, a.y, a.z`` and ``b.x, b.y, b.z``."""
    return sum(((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in AXES[1:]), (F.col(f"{a}.x") - F.col(f"{b}.x")) ** 2)
