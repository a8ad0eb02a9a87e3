"""Comparable prices against a search through all listings, on listings made up for the test."""

import math
import random
from statistics import median

from roomlens.operators.comparables import comparable_prices

LISTING = "id long, price double, latitude double, longitude double, room_type string, accommodates long, comparable_price string"


def km(a, b):
    lat, to = math.radians(a[2]), math.radians(b[2])
    across = math.sin(math.radians(b[3] - a[3]) / 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((to - lat) / 2) ** 2 + math.cos(lat) * math.cos(to) * across**2)))


def expected(rows, row, k):
    on_earth = [r for r in set(rows) if None not in r[2:4] and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    nearest = sorted((round(km(row, r), 9), r[0], r[1]) for r in on_earth if row in on_earth
                     and r[0] != row[0] and r[4:6] == row[4:6] and r[1] is not None and r[1] > 0)[:k]
    if not nearest:
        return row[:2] + (0, None, None, None)
    price = median(n[2] for n in nearest)
    return row[:2] + (len(nearest), round(nearest[-1][0], 6), price, None if row[1] is None else row[1] - price)


def test_equals_a_search_through_all_listings(spark):
    rng = random.Random(3)
    rows = []
    for k in range(260):
        # A crowded building, a town, both sides of the date line, a pole, and the rest of the world.
        latitude, longitude = rng.choice([
            (13.75, 100.5), (13.75, 100.5), (13.7 + rng.random() / 10, 100.4 + rng.random() / 10),
            (-17 + rng.random(), rng.choice([179.9, -179.9])), (89.9, rng.uniform(-180, 180)), (rng.uniform(-90, 90), rng.uniform(-180, 180))])
        rows.append((k if rng.random() < 0.9 else 7, rng.choice([None, 0.0, *(float(p) for p in range(20, 60))]), latitude, longitude,
                     rng.choice(["Private room", "Private room", None]), rng.choice([2, 2, 2, None]), None))
    rows += [(300, 50.0, None, 1.0, "Private room", 2, None), (301, 50.0, 95.0, 1.0, "Private room", 2, None),
             (302, 50.0, 10.0, 1.0, "Tent", 1, None), *rows[:15]]
    found = comparable_prices(spark.createDataFrame(rows, LISTING), k=4).collect()

    def order(row):
        return [(v is None, v or 0) for v in row]

    got = sorted(((*r[:3], None if r[3] is None else round(r[3], 6), *r[4:]) for r in found), key=order)
    assert got == sorted((expected(rows, row, 4) for row in rows), key=order)


def test_no_listings(spark):
    assert comparable_prices(spark.createDataFrame([], LISTING)).collect() == []
