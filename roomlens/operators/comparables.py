"""Prices suggested by the nearest comparable listings.

The nearest offers are searched in cubes of space whose size follows the density
around each listing: a city block where offers are dense, a continent where they
are rare. A listing thus meets a few dozen offers at any table size, and the
offers it uses are exact, however far away they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions import great_circle_km
from roomlens.functions.sphere import AXES, in_space, straight_squared, valid_coordinates
from roomlens.session import materialise

# Cubes are halved this many times, down to sides of about 12 metres.
DEPTH = 20
CUBE = ("cube_x", "cube_y", "cube_z")


def _cube_index(value: Column, halvings: Column | int) -> Column:
    """Number of the cube along one axis that holds a value between -1 and 1."""
    cubes = F.pow(F.lit(2.0), F.lit(halvings) if isinstance(halvings, int) else halvings)
    return F.greatest(F.lit(0), F.least(F.floor((value + 1) / 2 * cubes), cubes - 1)).cast("bigint")


def _cubes_of_all_sizes(df: DataFrame) -> DataFrame:
    """Each finest cube with every larger one around it, in the columns ``halvings`` and ``CUBE``."""
    sizes = df.withColumn("halvings", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))))
    return sizes.withColumns({c: F.floor(F.col(f"finest.{c}") / F.pow(F.lit(2.0), DEPTH - F.col("halvings"))).cast("bigint") for c in CUBE})


def _finest_cube(point: str) -> Column:
    return F.struct(*[_cube_index(F.col(f"{point}.{axis}"), DEPTH).alias(c) for axis, c in zip(AXES, CUBE)])


def _useful_offers(located: DataFrame, k: int) -> DataFrame:
    """Distinct offers, without those that can never be among the k nearest.

    Of the offers at one point, a listing uses the lowest ids first, and for each id the lowest
    prices. So k prices each of k + 1 ids are enough, even for a point that holds much of the table.
    """
    place = ("kind", "latitude", "longitude")
    offers = located.where("price > 0").select(*place, "id", "price", "point").distinct()
    cheapest = offers.withColumn("nth", F.row_number().over(Window.partitionBy(*place, "id").orderBy("price"))).where(F.col("nth") <= k)
    first = cheapest.withColumn("nth", F.dense_rank().over(Window.partitionBy(*place).orderBy("id"))).where(F.col("nth") <= k + 1)
    return first.drop("nth")


def _with_reach(asked: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """Add a ``reach`` to each listing: a straight distance within which k offers of other ids surely lie.

    It spans the smallest cube around the listing that holds more than k ids. Each id counts at
    one of its points only, so that counts of small cubes add up to those of larger ones.
    """
    one_point = offers.groupBy("kind", "id").agg(F.min("point").alias("point"))
    finest = one_point.groupBy("kind", _finest_cube("point").alias("finest")).agg(F.count(F.lit(1)).alias("ids"))
    enough = _cubes_of_all_sizes(finest).groupBy("kind", "halvings", *CUBE).agg(F.sum("ids").alias("ids")).where(F.col("ids") > k)
    asked = asked.withColumn("finest", _finest_cube("point"))
    smallest = (_cubes_of_all_sizes(asked.select("kind", "finest").distinct())
                .join(enough, ["kind", "halvings", *CUBE])
                .groupBy("kind", "finest").agg(F.max("halvings").alias("enough_at")))
    side = 2 / F.pow(F.lit(2.0), F.col("enough_at"))
    farthest = [F.greatest(F.col(f"point.{axis}") + 1 - low, low + side - F.col(f"point.{axis}") - 1)
                for axis, low in ((a, _cube_index(F.col(f"point.{a}"), F.col("enough_at")) * side) for a in AXES)]
    reach = F.sqrt(farthest[0] ** 2 + farthest[1] ** 2 + farthest[2] ** 2) * (1 + 1e-9) + 1e-12
    # No two points of the sphere are more than 2 apart.
    return asked.join(smallest, ["kind", "finest"], "left").withColumn("reach", F.least(F.coalesce(reach, F.lit(2.1)), F.lit(2.1))).drop("finest", "enough_at")


def comparable_prices(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each row's id and price beside the median price of its k nearest comparable listings.

    Comparable are priced listings of the same room type and size under another id.
    Ties in distance go to the smaller id, then to the lower price. Rows are never
    dropped: without valid coordinates or comparables they get a count of 0 and nulls.
    """
    valid = valid_coordinates(F.col("latitude"), F.col("longitude"))
    rows = materialise(listings.select(
        "id", "price", "latitude", "longitude", F.struct("room_type", "accommodates").alias("kind"),
        F.when(valid, F.struct(*[c.alias(a) for a, c in in_space(F.col("latitude"), F.col("longitude")).items()])).alias("point")))
    located = rows.where(F.col("point").isNotNull())
    offers = materialise(_useful_offers(located, k))
    listing = ("kind", "id", "latitude", "longitude")
    asked = _with_reach(located.select(*listing, "point").distinct(), offers, k)

    # Cubes at least as wide as the reach: at most three along each axis lie within it.
    halvings = F.greatest(F.lit(0), F.least(F.lit(DEPTH), F.floor(F.log2(2 / F.col("reach"))))).cast("int")
    asked = materialise(asked.withColumn("halvings", halvings))
    searched = asked
    for axis, cube in zip(AXES, CUBE):
        ends = [_cube_index(F.col(f"point.{axis}") + sign * F.col("reach"), F.col("halvings")) for sign in (-1, 1)]
        searched = searched.withColumn(cube, F.explode(F.sequence(*ends)))
    sizes_in_use = F.broadcast(asked.select("halvings").distinct())  # at most DEPTH + 1 rows
    found = _cubes_of_all_sizes(offers.withColumn("finest", _finest_cube("point"))).join(sizes_in_use, "halvings")

    pairs = searched.alias("a").join(found.alias("b"), ["kind", "halvings", *CUBE]).where(
        (F.col("a.id") != F.col("b.id")) & (straight_squared("a.point", "b.point") <= F.col("a.reach") ** 2))
    km = great_circle_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    pairs = pairs.select("kind", *[F.col(f"a.{c}").alias(c) for c in listing[1:]], km.alias("km"),
                         F.col("b.id").alias("other"), F.col("b.price").alias("other_price"))
    nearest = pairs.withColumn("nth", F.row_number().over(Window.partitionBy(*listing).orderBy("km", "other", "other_price"))).where(F.col("nth") <= k)
    suggested = nearest.groupBy(*listing).agg(
        F.count(F.lit(1)).alias("n_comparables"), F.max("km").alias("farthest_km"), F.median("other_price").alias("comparable_price"))
    return rows.join(suggested, list(listing), "left").select(
        "id", "price", F.coalesce("n_comparables", F.lit(0)).cast("bigint").alias("n_comparables"), "farthest_km", "comparable_price",
        (F.col("price") - F.col("comparable_price")).alias("price_gap"))
