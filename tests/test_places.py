"""Listings in boundaries, the density surface and prices by distance, on shapes and points made here."""

import json
import math
import random
from fractions import Fraction
from statistics import median

from roomlens.operators import geo, spatial

POINT = "id long, latitude double, longitude double, neighbourhood_cleansed string"


def star(rng, x, y, radius, corners=9):
    """A ring with corners at uneven distances, in either direction."""
    ring = []
    for k in range(corners):
        far = radius * rng.uniform(0.5, 1)
        ring.append([round(x + far * math.cos(2 * math.pi * k / corners), 2), round(y + far * math.sin(2 * math.pi * k / corners), 2)])
    return (ring if rng.random() < 0.5 else ring[::-1]) + [ring[0] if rng.random() < 0.5 else ring[-1]]


def made_up_boundaries(rng, count):
    shapes = []
    for k in range(count):
        x, y = rng.randint(0, 30) / 10, rng.randint(0, 30) / 10
        square = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
        polygon = [star(rng, x, y, 1.2), star(rng, x, y, 0.4)] if k % 3 else [square]
        several = k % 2 == 0
        shapes.append((f"n{k}", json.dumps({
            "type": "MultiPolygon" if several else "Polygon",
            "coordinates": [polygon, [star(rng, x + 1, y + 1, 0.5)]] if several else polygon})))
    return shapes


def position(ring, x, y):
    """``(on an edge, inside)``, in exact fractions of the decimal coordinates."""
    on, inside = False, False
    for start, end in zip(ring, ring[1:] + ring[:1]):
        (a, b), (c, d) = ([Fraction(repr(v)) for v in p] for p in (start, end))
        side = (c - a) * (y - b) - (d - b) * (x - a)
        on |= side == 0 and min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d)
        inside ^= (b > y) != (d > y) and (side > 0) == (d > b)
    return on, inside


def contains(geometry, x, y):
    shape = json.loads(geometry)
    polygons = shape["coordinates"] if shape["type"] == "MultiPolygon" else [shape["coordinates"]]
    return any(
        any(position(outer, x, y)) and (False, True) not in [position(hole, x, y) for hole in holes] for outer, *holes in polygons)


def test_located_boundaries_equal_brute_force(spark):
    rng = random.Random(6)
    shapes = made_up_boundaries(rng, 12)
    corners = [p for _, g in shapes for p in json.loads(g)["coordinates"][0] if isinstance(p[0], float)]
    points = []
    for i in range(400):
        a, b = rng.sample(corners, 2) if i % 3 else [rng.choice(corners)] * 2
        # Corners, places between corners of all shapes, and edges' own middles among them.
        points.append((i, (a[1] + b[1]) / 2, (a[0] + b[0]) / 2, rng.choice([None, f" n{rng.randrange(12)}\t"])))
    found = spatial.locate_in_boundaries(spark.createDataFrame(points, POINT), spark.createDataFrame(shapes, "neighbourhood string, geometry string"))
    got = {r.id: (r.recorded, r.located, r.agrees) for r in found.collect()}
    assert len(got) == len(points) and sum(located is not None for _, located, _ in got.values()) > 100
    for i, latitude, longitude, name in points:
        names = [n for n, g in shapes if contains(g, Fraction(repr(longitude)), Fraction(repr(latitude)))]
        recorded = name and name.strip()
        located = recorded if recorded in names else min(names, default=None)
        assert got[i] == (recorded, located, None if recorded is None or located is None else recorded == located)


def test_holes_edges_and_odd_points_and_shapes(spark):
    ring, hole = [[0.0, 0.0], [3.0, 0.0], [3.0, 3.0], [0.0, 3.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
    shapes = [("b", json.dumps({"type": "Polygon", "coordinates": [ring, hole]})), ("point", '{"type":"Point","coordinates":[1.5,1.5]}'),
              ("broken", "{"), ("empty", '{"type":"Polygon","coordinates":[]}'), ("none", None)]
    points = [(0, 0.5, 0.5, "b"), (1, 1.5, 1.5, "b"), (2, 1.0, 1.5, None), (3, 3.0, 3.0, None), (4, None, 1.0, "b"), (5, 1.0, None, None),
              (6, float("nan"), 0.5, None), (7, 1e300, 0.5, None), (8, -181.0, 95.0, None), (0, 0.5, 0.5, "b")]
    boundaries = spark.createDataFrame(shapes, "neighbourhood string, geometry string")
    got = [(r.id, r.located) for r in spatial.locate_in_boundaries(spark.createDataFrame(points, POINT), boundaries).collect()]
    assert sorted(got) == [(0, "b"), (0, "b"), (1, None), (2, "b"), (3, "b"), *((i, None) for i in range(4, 9))]
    without_shapes = spatial.locate_in_boundaries(spark.createDataFrame(points, POINT), boundaries.limit(0))
    assert {r.located for r in without_shapes.collect()} == {None}


def test_surface_keeps_all_listings_and_is_symmetric(spark):
    cells = spark.createDataFrame([(10, -3, 1)], "lat_cell long, lon_cell long, n long")
    one = {(r.lat_cell - 10, r.lon_cell + 3): r.density for r in geo.density_surface(cells).collect()}
    assert len(one) == 49 and round(one[0, 0], 4) == 0.1592 and max(one.values()) == one[0, 0]
    assert all(math.isclose(one[i, j], one[-j, i]) for i, j in one) and math.isclose(sum(one.values()), 1)
    more = spark.createDataFrame([(0, 0, 5), (0, 2, 7), (90, 0, 1)], cells.schema)
    assert math.isclose(sum(r.density for r in geo.density_surface(more).collect()), 13)


def test_rings_around_the_median_centre(spark):
    rows = [(48.0, 16.0, 100.0), (48.0, 16.0, None), (48.02, 16.0, 50.0), (47.98, 16.0, 90.0), (48.0, 16.1, None), (95.0, 16.0, 1.0), (None, 16.0, 1.0)]
    got = {r.ring_km: tuple(r)[1:] for r in geo.price_by_distance(spark.createDataFrame(rows, "latitude double, longitude double, price double")).collect()}
    assert got == {0: (2, 1, 100.0), 2: (2, 2, median([50, 90])), 7: (1, 0, None)}
