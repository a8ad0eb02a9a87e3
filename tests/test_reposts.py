"""Reposted properties against a comparison of all pairs, on listings made up for the test."""

import math
import random

from roomlens.functions.numeric import EARTH_RADIUS_KM
from roomlens.operators import reposts
from roomlens.operators.components import smallest_linked

LISTING = "id long, name string, host_id long, latitude double, longitude double, property_id string"


def distance_by_table(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def km(a, b):
    lat, to = math.radians(a[3]), math.radians(b[3])
    across = math.sin(math.radians(b[4] - a[4]) / 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(math.sin((to - lat) / 2) ** 2 + math.cos(lat) * math.cos(to) * across**2)))


def on_earth(row):
    return None not in row[3:5] and abs(row[3]) <= 90 and abs(row[4]) <= 180


def linked(a, b):
    if a[1:5] == b[1:5]:
        return True
    if a[2] is None or a[2] != b[2] or a[1] is None or b[1] is None or not (on_earth(a) and on_earth(b)) or km(a, b) > 0.1:
        return False
    x, y = (" ".join(row[1].split()).lower() for row in (a, b))
    return 5 * distance_by_table(x, y) <= max(len(x), len(y))


def smallest_reachable(rows):
    root = {row[0]: row[0] for row in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if root[b[0]] < root[a[0]] and (a[0] == b[0] or linked(a, b)):
                    root[a[0]], changed = root[b[0]], True
    return root


def altered(rng, name):
    letters = list(name)
    for _ in range(rng.randint(0, len(name) // 4)):
        at = rng.randrange(len(letters))
        letters[at:at + 1] = rng.choice(["", "é", letters[at] + "x"])
    return "".join(letters)


def test_edit_distance():
    rng = random.Random(5)
    for _ in range(2000):
        a, b = ("".join(rng.choices("abé🌴", k=rng.randint(0, 9))) for _ in range(2))
        assert reposts.edit_distance(a, b) == distance_by_table(a, b)
    long = "quiet room " * 20
    assert reposts.edit_distance(long, long[:100] + "s" + long[101:] + "!") == 2


def test_reposts_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(reposts, "TILE_ROWS", 8)  # the large host's block is dealt into several tiles
    rng = random.Random(11)
    names = ["Sunny loft by the river", "Quiet room near the park", "Studio  Nine", "🌴 Garden house"]
    rows = []
    for k in range(140):
        latitude, longitude = rng.choice([(13.7, 100.5), (-16.8, 179.9999), (89.9995, 20.0)])
        rows.append((k, altered(rng, rng.choice(names)), 1 if k % 3 else rng.randint(2, 4),
                     latitude + rng.uniform(-9, 9) * 1e-4 * (latitude < 89), longitude + rng.uniform(0, 1e-4), None))
    rows += [(200, None, 1, None, 5.0, None), (201, None, 1, None, 5.0, None), (202, "Far", 1, 95.0, 5.0, None), (203, "far", 1, 95.0, 5.0, None),
             (204, "Loft", None, 1.0, 1.0, None), (205, "Loft", None, 1.0, 1.0, None), (206, "loft", None, 1.0, 1.0, None),
             (207, "", 9, 1.0, 1.0, None), (208, " ", 9, 1.0, 1.0, None), (3, "Moved away", 7, 2.0, 2.0, None), (209, "moved  AWAY", 7, 2.0, 2.0, None)]
    found = reposts.same_properties(spark.createDataFrame(rows + rows[:20], LISTING)).collect()
    expected = smallest_reachable(rows)
    sizes = {root: list(expected.values()).count(root) for root in expected.values()}
    assert sorted(map(tuple, found)) == sorted((i, root, sizes[root]) for i, root in expected.items())
    assert 10 < len(sizes) < len(expected)


def test_no_listings(spark):
    assert reposts.same_properties(spark.createDataFrame([], LISTING)).collect() == []


def test_long_chain_has_one_root(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 101)], "a long, b long")
    assert {r.node: r.root for r in smallest_linked(links).collect()} == {**{n: 0 for n in range(1, 60)}, 101: 100}
