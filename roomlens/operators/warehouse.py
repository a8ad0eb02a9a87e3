"""Dimensional model: host, neighbourhood and room type dimensions, the
listing fact, and the reports read from them.

"First row" of a host, neighbourhood or room type is the row with the
smallest id, then the earliest ``last_scraped`` (nulls last). Dimensions are
built with ``min_by`` aggregates, which combine map-side, so a host that
owns a large share of listings never sits in one window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions import round_half_away

DIM_HOST_COLUMNS = (
    "host_id", "host_name", "host_since", "host_tenure_years", "host_is_superhost",
    "host_identity_verified", "host_total_listings_count", "host_response_rate",
)
FACT_MEASURES = (
    "price", "accommodates", "bedrooms", "bathrooms", "minimum_nights", "number_of_reviews",
    "review_scores_rating", "availability_365", "price_per_bedroom", "review_frequency_derived",
    "latitude", "longitude", "validation_flags",
)
NEIGHBOURHOOD_KEY = "neighbourhood_cleansed"
ROOM_TYPE_KEY = ("room_type", "property_type")


def first_row_order(df: DataFrame, id_column: str = "id", scraped: str = "last_scraped") -> Column:
    """Sort key of a row's position: id, then scrape date with nulls last."""
    parts = [F.col(id_column)]
    if scraped in df.columns:
        parts += [F.col(scraped).isNull(), F.col(scraped)]
    return F.struct(*parts)


def _present(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c in df.columns]


def dim_host(enriched: DataFrame) -> DataFrame:
    """One row per host, every value copied from the host's first row, nulls
    included (a null name stays null even if a later row has one)."""
    payload = [c for c in _present(enriched, DIM_HOST_COLUMNS) if c != "host_id"]
    first = F.min_by(F.struct(*payload), first_row_order(enriched)).alias("_first")
    return enriched.groupBy("host_id").agg(first).select("host_id", *[F.col(f"_first.{c}").alias(c) for c in payload])


def _numbered(df: DataFrame, id_name: str, order_cols: list[Column]) -> DataFrame:
    """Number the rows 1..n in the given order.

    Only applied to dimension candidates, one row per distinct category value,
    whose count is bounded by the category vocabulary, not by listings.
    """
    w = Window.orderBy(*order_cols)
    return df.withColumn(id_name, F.row_number().over(w).cast("bigint"))


def dim_neighbourhood(enriched: DataFrame, key: str = NEIGHBOURHOOD_KEY) -> DataFrame:
    """One row per distinct neighbourhood (null is a value and gets a row).

    Ids run 1..n by each value's first row, ties by name with null last. The
    group column comes from the first row; the aggregates are the enriched
    neighbourhood aggregates, null for the null neighbourhood.
    """
    group_col = "neighbourhood_group_cleansed"
    order = first_row_order(enriched)
    aggs = [F.min(order).alias("_first_order")]
    if group_col in enriched.columns:
        aggs.append(F.min_by(F.col(group_col), order).alias(group_col))
    else:
        aggs.append(F.lit(None).cast("string").alias(group_col))
    for c in ("nbhd_median_price", "nbhd_listing_count", "nbhd_avg_review_score"):
        aggs.append(F.first(c, ignorenulls=True).alias(c))
    grouped = enriched.groupBy(key).agg(*aggs)
    numbered = _numbered(grouped, "neighbourhood_id",
                         [F.col("_first_order").asc(), F.col(key).asc_nulls_last()])
    is_null = F.col(key).isNull()
    return numbered.select(
        "neighbourhood_id", key, group_col,
        F.when(~is_null, F.col("nbhd_median_price")).alias("nbhd_median_price"),
        F.when(~is_null, F.col("nbhd_listing_count")).cast("bigint").alias("nbhd_listing_count"),
        F.when(~is_null, F.col("nbhd_avg_review_score")).alias("nbhd_avg_review_score"),
    )


def dim_room_type(cleaned: DataFrame, keys: tuple[str, ...] = ROOM_TYPE_KEY) -> DataFrame:
    """Distinct (room type, property type) pairs, null equal to null, with ids
    1..n by first row, ties by room type then property type, nulls last."""
    grouped = cleaned.groupBy(*keys).agg(F.min(first_row_order(cleaned)).alias("_first_order"))
    numbered = _numbered(grouped, "room_type_id",
                         [F.col("_first_order").asc(), *[F.col(k).asc_nulls_last() for k in keys]])
    return numbered.select("room_type_id", *keys)


def _null_safe_on(left: DataFrame, keys, prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def lookup_dimension_keys(enriched: DataFrame, dim_nbhd: DataFrame, dim_rt: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys; null matches null, so every row
    gets a key. Dimensions that went through ``broadcast_if_small`` leave
    listings where they are."""
    n = dim_nbhd.select(F.col("neighbourhood_id"), F.col(NEIGHBOURHOOD_KEY).alias(f"_n_{NEIGHBOURHOOD_KEY}"))
    r = dim_rt.select(F.col("room_type_id"), *[F.col(k).alias(f"_r_{k}") for k in ROOM_TYPE_KEY])
    with_n = enriched.join(n, _null_safe_on(enriched, [NEIGHBOURHOOD_KEY], "_n_"), "left")
    with_r = with_n.join(r, _null_safe_on(enriched, ROOM_TYPE_KEY, "_r_"), "left")
    return with_r.drop(f"_n_{NEIGHBOURHOOD_KEY}", *[f"_r_{k}" for k in ROOM_TYPE_KEY])


def fact_listing(enriched: DataFrame, dim_nbhd: DataFrame, dim_rt: DataFrame) -> DataFrame:
    """One fact row per enriched row, repeats kept, with surrogate keys and
    the listing measures; ``id`` becomes ``listing_id``."""
    keyed = lookup_dimension_keys(enriched, dim_nbhd, dim_rt)
    measures = _present(keyed, FACT_MEASURES)
    return keyed.select(
        F.col("id").alias("listing_id"), "host_id", "neighbourhood_id", "room_type_id", *measures)


def avg_price_by_neighbourhood(fact: DataFrame, dim_nbhd: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` neighbourhoods with the highest mean price (2 decimals, half
    away from zero), nulls last, ties by name."""
    joined = fact.join(dim_nbhd, "neighbourhood_id", "inner")
    grouped = joined.groupBy(NEIGHBOURHOOD_KEY, "nbhd_listing_count").agg(
        round_half_away(F.avg(fact["price"]), 2).alias("avg_price"))
    return grouped.orderBy(F.col("avg_price").desc_nulls_last(), F.col(NEIGHBOURHOOD_KEY).asc_nulls_last()).limit(k)


def superhost_price_premium(fact: DataFrame, dim_h: DataFrame) -> DataFrame:
    """Mean price and listing count by the host dimension's superhost status;
    null is its own group and the count includes unpriced rows."""
    joined = fact.join(dim_h.select("host_id", "host_is_superhost"), "host_id", "inner")
    return joined.groupBy("host_is_superhost").agg(
        round_half_away(F.avg("price"), 2).alias("avg_price"),
        F.count(F.lit(1)).alias("n_listings"),
    )


def room_type_distribution(fact: DataFrame, dim_rt: DataFrame) -> DataFrame:
    """Listing count and mean price per room type, most listings first."""
    joined = fact.join(dim_rt.select("room_type_id", "room_type"), "room_type_id", "inner")
    grouped = joined.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        round_half_away(F.avg("price"), 2).alias("avg_price"),
    )
    return grouped.orderBy(F.col("n_listings").desc(), F.col("room_type").asc_nulls_last())


def star_join_listing_view(fact: DataFrame, dim_h: DataFrame, dim_nbhd: DataFrame, dim_rt: DataFrame) -> DataFrame:
    """The fact joined to all three dimensions, one row per fact row."""
    joined = (
        fact.join(dim_h.select("host_id", "host_name", "host_is_superhost"), "host_id", "inner")
        .join(dim_nbhd.select("neighbourhood_id", NEIGHBOURHOOD_KEY), "neighbourhood_id", "inner")
        .join(dim_rt, "room_type_id", "inner")
    )
    return joined.select("listing_id", "price", "validation_flags", "host_name", "host_is_superhost",
                         NEIGHBOURHOOD_KEY, "room_type", "property_type")
