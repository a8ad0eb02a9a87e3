"""Geographic summaries: located listings, bounds, density grid and the
per-boundary price table behind a choropleth map, prices by distance from the centre.

The choropleth table matches boundaries to listings by neighbourhood name;
``spatial`` matches them by location.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions import great_circle_km
from roomlens.operators.ranking import exact_quantiles, grouped_percentile
from roomlens.sources.readers import geometry_shape


def located_listings(df: DataFrame) -> DataFrame:
    """Rows with both coordinates, as id, latitude, longitude; out-of-range
    values are kept."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "latitude", "longitude")


def geo_bounds(df: DataFrame) -> DataFrame:
    """Count and coordinate range of located rows."""
    located = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.agg(
        F.count(F.lit(1)).alias("n_located"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )


def geo_density_grid(df: DataFrame, cells_per_degree: float = 100.0) -> DataFrame:
    """Located rows per grid cell; a coordinate v lies in cell floor(v * 100)
    for the default cell of 0.01 degrees. Empty cells are absent."""
    located = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    scale = F.lit(float(cells_per_degree))
    return located.groupBy(
        F.floor(scale * F.col("latitude")).cast("bigint").alias("lat_cell"),
        F.floor(scale * F.col("longitude")).cast("bigint").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("n"))


def density_surface(cells: DataFrame, reach: int = 3) -> DataFrame:
    """Spread each cell's count ``n`` over the cells at most ``reach`` rows and columns away, by Gaussian weights that sum to one.

    ``cells`` comes from ``geo_density_grid``: work grows with occupied cells, not with listings.
    """
    steps = range(-reach, reach + 1)
    weights = {(i, j): math.exp(-(i * i + j * j) / 2) for i in steps for j in steps}
    total = math.fsum(weights.values())
    kernel = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(w / total).alias("w")) for (i, j), w in weights.items()])
    spread = cells.select("lat_cell", "lon_cell", "n", F.explode(kernel).alias("to"))
    return spread.groupBy((F.col("lat_cell") + F.col("to.i")).alias("lat_cell"), (F.col("lon_cell") + F.col("to.j")).alias("lon_cell")).agg(
        F.sum(F.col("n") * F.col("to.w")).alias("density"))


def price_by_distance(df: DataFrame) -> DataFrame:
    """Rows, priced rows and exact median price per one-kilometre ring around the centre.

    The centre is the exact median latitude and longitude of all rows with valid coordinates. Ring 0 is less than 1 km from it.
    """
    located = df.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    centre = [exact_quantiles(located, c, {"middle": 0.5}).select("middle").scalar() for c in ("latitude", "longitude")]
    ring = F.floor(great_circle_km(F.col("latitude"), F.col("longitude"), *centre)).cast("bigint")
    per_price = located.groupBy(ring.alias("ring_km"), "price").agg(F.count(F.lit(1)).alias("rows"))
    return per_price.groupBy("ring_km").agg(
        F.sum("rows").alias("n_listings"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("rows"))), F.lit(0)).alias("n_priced"),
        grouped_percentile("price", 0.5, "rows").alias("median_price"))


def boundary_features(boundaries: DataFrame) -> DataFrame:
    """One row per feature: name as stored, geometry type, polygon count and
    coordinate pairs over all rings."""
    gtype, n_polygons, n_points = geometry_shape("geometry")
    return boundaries.select(
        "neighbourhood", gtype.alias("geometry_type"), n_polygons.alias("n_polygons"),
        n_points.alias("n_points"))


def choropleth_table(boundaries: DataFrame, listings: DataFrame, key: str = "neighbourhood",
                     value: str = "price") -> DataFrame:
    """Per boundary feature: matching listing rows (exact name match) and their
    exact median price. Boundaries without listings stay with 0 and null;
    listing neighbourhoods without a boundary do not appear."""
    keyed = listings.where(F.col(key).isNotNull()).select(key, value)
    per_value = keyed.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    stats = per_value.groupBy(key).agg(F.sum("_rows").alias("n_listings"),
                                       grouped_percentile(value, 0.5, "_rows").alias("median_price"))
    out = boundaries.select(key).join(stats, key, "left")
    return out.select(
        key, F.coalesce(F.col("n_listings"), F.lit(0)).cast("bigint").alias("n_listings"), "median_price")
