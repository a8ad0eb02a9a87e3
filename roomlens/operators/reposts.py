"""Properties that are listed again under another id, also with a slightly changed name or place.

Links need the same host. Exact reposts are linked by grouping. For the others, each
host's names are compared within blocks of half a kilometre, and large blocks are
dealt into tiles, so no task ever holds a whole host or building.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions import strip_outer_whitespace
from roomlens.functions.numeric import EARTH_RADIUS_KM
from roomlens.functions.sphere import AXES, in_space, valid_coordinates
from roomlens.operators.cleaning import REPOST_KEY
from roomlens.operators.components import smallest_linked
from roomlens.session import materialise, ship_package

BLOCK_KM = 0.5
TILE_ROWS = 256


def edit_distance(a: str, b: str) -> int:
    """Characters to insert, delete or replace to turn one text into the other.

    A column of the usual distance table is held as bits of two whole numbers: where
    the distance rises from one row to the next, and where it falls.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rises, falls, distance = every, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        right_rises = falls | (every & ~(diagonal | rises))
        right_falls = rises & diagonal
        distance += bool(right_rises & last) - bool(right_falls & last)
        right_rises, right_falls = right_rises << 1 | 1, right_falls << 1
        rises = every & (right_falls | ~(diagonal | right_rises))
        falls = right_rises & diagonal & every
    return distance


def similar_names(a: str, b: str) -> bool:
    """Whether at most a fifth of the longer name's characters differ."""
    allowed = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= allowed and edit_distance(a, b) <= allowed


def _links_within(rows: list, reach: float) -> Iterator[tuple[int, int]]:
    """Links that join the similar rows of one tile pair: one less than the rows of a group, never all its pairs."""
    root = list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if sum((a[c] - b[c]) ** 2 for c in AXES) <= reach and top(i) != top(j) and similar_names(a["name"], b["name"]):
                root[top(i)] = top(j)
                yield a["id"], b["id"]


def _near_links(batches: Iterable[pd.DataFrame], reach: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([link for rows in batch["rows"] for link in _links_within(list(rows), reach)], columns=["a", "b"])


def _comparison_tiles(named: DataFrame, km: float) -> DataFrame:
    """One row per pair of tiles with the rows of both.

    A row lies in each block that is within ``km`` of it, so two near rows share a
    block. Blocks of more than ``TILE_ROWS`` rows are dealt into tiles by hash, and each tile meets each.
    """
    side, margin = BLOCK_KM / EARTH_RADIUS_KM, km / EARTH_RADIUS_KM * (1 + 1e-6)
    blocks = named
    for axis in AXES:
        ends = [F.floor((F.col(axis) + sign * margin) / side) for sign in (-1, 1)]
        blocks = blocks.withColumn(f"block_{axis}", F.explode(F.sequence(*ends)))
    block = ["host_id", *[f"block_{axis}" for axis in AXES]]
    tiles = blocks.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*block, F.ceil(F.col("n") / TILE_ROWS).alias("tiles"))
    own = F.pmod(F.xxhash64("name", *AXES), F.col("tiles"))
    dealt = blocks.join(tiles, block).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.where("own <> other or tiles = 1")  # a pair of tiles is compared within both, too
    return dealt.groupBy(*block, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).agg(
        F.collect_list(F.struct("id", "name", *AXES)).alias("rows")).where(F.size("rows") > 1).select("rows")


def _links_to_first(rows: DataFrame, key: list[str]) -> DataFrame:
    """Link each id to the smallest id with equal values in ``key``, where nulls equal nulls."""
    keyed = rows.select("id", F.struct(*key).alias("key"))
    first = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    return keyed.join(first, "key").select(F.col("id").alias("a"), "b")


def same_properties(listings: DataFrame, km: float = 0.1) -> DataFrame:
    """Each distinct id with the smallest id of its property and the number of ids that the property has.

    Two ids are one property if they share a host and either name and coordinates are equal, nulls
    included, or names are similar and valid coordinates at most ``km`` apart. Case and runs
    of white space in names do not count. Ids linked through others are one property too.

    Comparing takes time quadratic in the different names of one host within a block; what a task holds and the links it returns stay bounded.
    """
    rows = materialise(listings.select("id", *REPOST_KEY).distinct())
    plain = F.lower(F.regexp_replace(strip_outer_whitespace("name"), r"(?U)\s+", " "))
    located = rows.where(F.col("name").isNotNull() & F.col("host_id").isNotNull() & valid_coordinates(F.col("latitude"), F.col("longitude")))
    located = located.withColumn("name", plain)
    named = located.groupBy(*REPOST_KEY).agg(F.min("id").alias("id")).select(
        "id", "name", "host_id", *[c.alias(a) for a, c in in_space(F.col("latitude"), F.col("longitude")).items()])

    ship_package(listings.sparkSession)
    reach = (2 * math.sin(km / EARTH_RADIUS_KM / 2)) ** 2
    near = _comparison_tiles(named, km).mapInPandas(lambda batches: _near_links(batches, reach), "a bigint, b bigint")
    links = _links_to_first(rows, list(REPOST_KEY)).union(_links_to_first(located, list(REPOST_KEY))).union(near)

    ids = rows.select("id").distinct().join(smallest_linked(links), F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("property_id"))
    sizes = ids.groupBy("property_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return ids.join(sizes, "property_id").select("id", "property_id", "n_ids")
