"""Points matched to the boundaries that contain them.

Boundaries are cut into grid cells first. A cell wholly inside a polygon needs
no further test; a cell that an edge passes keeps the few edges that can decide about its points.
Each cell is one row, so a point meets one row at most and is never
paired with boundaries elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions import strip_outer_whitespace
from roomlens.operators.selection import broadcast_if_small
from roomlens.session import materialise
from roomlens.sources.readers import geometry_polygons

#: Coordinates are compared exactly to 12 decimals, so a point on a slanted edge is found to lie on it.
EXACT = "decimal(17,12)"
#: Average number of grid cells over a polygon's bounding box.
CELLS_PER_POLYGON = 256


def _exact(value: Column) -> Column:
    return value.try_cast(EXACT)


def _edges(ring: Column) -> Column:
    """Edges between neighbouring points of a ring, the last and the first included."""

    def edge(point: Column, i: Column) -> Column:
        after = F.get(ring, (i + 1) % F.size(ring))
        return F.struct(
            _exact(point[0]).alias("x1"), _exact(point[1]).alias("y1"), _exact(after[0]).alias("x2"), _exact(after[1]).alias("y2"))

    return F.transform(ring, edge)


def _side(edge: Column, x: Column, y: Column) -> Column:
    """Zero on the edge's line, positive to the left of an edge that leads up."""
    return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)


def _on_edge(edges: Column, x: Column, y: Column) -> Column:
    return F.exists(edges, lambda e: (
        x.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2)) & y.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2))
        & (_side(e, x, y) == 0)))


def _enclosed(edges: Column, x: Column, y: Column) -> Column:
    """Whether an odd number of edges lies to the right of a point that is on none of them."""
    crossed = F.filter(edges, lambda e: ((e.y1 > y) != (e.y2 > y)) & ((_side(e, x, y) > 0) == (e.y2 > e.y1)))
    return F.size(crossed) % 2 == 1


def polygon_contains(rings: Column, x: Column, y: Column) -> Column:
    """Whether a polygon, given as edges per ring, contains a point. Edges belong to it, the inside of later rings does not."""
    outer, holes = F.get(rings, F.lit(0)), F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda hole: _enclosed(hole, x, y) & ~_on_edge(hole, x, y))
    return (_on_edge(outer, x, y) | _enclosed(outer, x, y)) & ~in_hole


def _extent(rings: Column, axis: str) -> list[Column]:
    """Smallest and largest coordinate of all edges; null without edges."""
    ends = F.flatten(F.transform(F.flatten(rings), lambda e: F.array(e[f"{axis}1"], e[f"{axis}2"])))
    return [F.array_min(ends).cast("double"), F.array_max(ends).cast("double")]


def boundary_cells(boundaries: DataFrame, name: str = "neighbourhood") -> tuple[DataFrame, float]:
    """``(row, column, places)`` for every grid cell that a boundary touches, and the cells' size in degrees.

    ``places`` has a struct for each polygon there: its boundary's ``name`` and the ``rings``
    that decide about points of the cell, null where the polygon covers all of it.
    Geometries that are not polygons have no cells.
    """
    polygons = boundaries.select(F.col(name).alias("name"), F.explode(geometry_polygons("geometry")).alias("polygon"))
    polygons = polygons.select("name", F.transform("polygon", _edges).alias("rings"))
    sides = dict(zip(("west", "east", "south", "north"), _extent(F.col("rings"), "x") + _extent(F.col("rings"), "y")))
    polygons = materialise(polygons.withColumns(sides))
    area, count = polygons.agg(F.sum((F.col("east") - F.col("west")) * (F.col("north") - F.col("south"))), F.count(F.lit(1))).first()
    size = ((area or 0) / (CELLS_PER_POLYGON * max(1, count))) ** 0.5 or 1.0

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    # A point just beside a cell's border may be counted to either cell by rounding, so cells overlap a little.
    slack = size / 1024

    def overlapping(at: str, low: str, high: str):
        start, end = F.col(at) * size - slack, (F.col(at) + 1) * size + slack
        return lambda e: (F.greatest(e[low], e[high]).cast("double") >= start) & (F.least(e[low], e[high]).cast("double") <= end)

    def in_each_ring(test) -> Column:
        return F.transform("rings", lambda ring: F.filter(ring, test))

    rows = polygons.where("west is not null").withColumn("row", cells("south", "north"))
    rows = rows.withColumn("rings", in_each_ring(overlapping("row", "y1", "y2")))
    # Points of a row lie between the edges that pass it, which may be few columns of a long boundary.
    rows = rows.withColumns(dict(zip(("west", "east"), _extent(F.col("rings"), "x")))).where("west is not null")
    grid = rows.withColumn("column", cells("west", "east"))
    passed = F.exists(F.flatten("rings"), overlapping("column", "x1", "x2"))
    middle = [_exact((F.col(at) + 0.5) * size) for at in ("column", "row")]
    start = F.col("column") * size - slack
    to_the_right = in_each_ring(lambda e: F.greatest(e.x1, e.x2).cast("double") >= start)
    grid = grid.withColumn("passed", passed).where(F.col("passed") | polygon_contains(F.col("rings"), *middle))
    places = F.collect_list(F.struct("name", F.when(F.col("passed"), to_the_right).alias("rings")))
    return grid.groupBy("row", "column").agg(places.alias("places")), size


def locate_in_boundaries(points: DataFrame, boundaries: DataFrame, recorded: str = "neighbourhood_cleansed",
                         name: str = "neighbourhood") -> DataFrame:
    """Add to every row its ``recorded`` neighbourhood without outer white space, the boundary ``located`` by its
    coordinates, and whether the two agree.

    Of several boundaries that contain a point, the recorded one counts, else the first by name. ``located`` is null outside all
    boundaries and without coordinates. Points stay where they are while the table of cells is small.
    """
    cells, size = boundary_cells(boundaries, name)
    cells = broadcast_if_small(materialise(cells.withColumnsRenamed({"row": "_row", "column": "_column", "places": "_places"})))
    x, y = _exact(F.col("longitude")), _exact(F.col("latitude"))
    own = points.withColumn("_own", strip_outer_whitespace(recorded))
    there = (F.floor(y.cast("double") / size) == cells._row) & (F.floor(x.cast("double") / size) == cells._column)
    containing = F.transform(
        F.filter("_places", lambda p: p.rings.isNull() | polygon_contains(p.rings, x, y)), lambda p: p["name"])
    found = own.join(cells, there, "left").withColumn("_names", containing)
    located = F.when(F.array_contains("_names", F.col("_own")), F.col("_own")).otherwise(F.array_min("_names"))
    return found.withColumns({"recorded": F.col("_own"), "located": located}).withColumn(
        "agrees", F.col("recorded") == F.col("located")).drop("_own", "_row", "_column", "_places", "_names")
