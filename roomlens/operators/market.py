"""Market structure: host portfolios, tiers, concentration and group medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.operators.ranking import grouped_percentile

# Portfolio tiers by number of listings; "Large" starts at 21 listings.
TIER_SINGLE = "Single (1)"
TIER_SMALL = "Small (2-5)"
TIER_MEDIUM = "Medium (6-20)"
TIER_LARGE = "Large (20+)"


def host_tier(listings: Column) -> Column:
    return (
        F.when(listings <= 1, F.lit(TIER_SINGLE))
        .when(listings <= 5, F.lit(TIER_SMALL))
        .when(listings <= 20, F.lit(TIER_MEDIUM))
        .otherwise(F.lit(TIER_LARGE))
    )


def _row_order(df: DataFrame) -> Column:
    parts = [F.col("id")]
    if "last_scraped" in df.columns:
        parts += [F.col("last_scraped").isNull(), F.col("last_scraped")]
    return F.struct(*parts)


def first_known(value: str, order: Column) -> Column:
    """The first non-null value in row order (``min_by`` skips null keys)."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Per host: listing rows, first known name and superhost flag (raw text),
    and portfolio tier. A host owning a large share of listings is combined
    map-side by the partial aggregate."""
    order = _row_order(listings)
    grouped = listings.groupBy("host_id").agg(
        first_known("host_name", order).alias("host_name"),
        first_known("host_is_superhost", order).alias("is_superhost"),
        F.count(F.lit(1)).alias("total_listings"),
    )
    return grouped.withColumn("host_type", host_tier(F.col("total_listings")))


def host_segments(portfolio: DataFrame) -> DataFrame:
    """Hosts and the listings they control per tier, most hosts first."""
    return (
        portfolio.groupBy("host_type")
        .agg(F.count(F.lit(1)).alias("n_hosts"), F.sum("total_listings").cast("bigint").alias("n_listings"))
        .orderBy(F.col("n_hosts").desc(), F.col("host_type").asc())
    )


def market_concentration(portfolio: DataFrame) -> DataFrame:
    """Single- versus multi-listing hosts and the large operators' shares of
    listings and of hosts; percentages unrounded, null on a zero divisor."""
    large = F.col("host_type") == TIER_LARGE
    one = portfolio.agg(
        F.count(F.lit(1)).alias("total_hosts"),
        F.count_if(F.col("total_listings") == 1).alias("single_hosts"),
        F.count_if(F.col("total_listings") > 1).alias("multi_hosts"),
        F.coalesce(F.sum(F.when(large, F.col("total_listings"))), F.lit(0)).cast("bigint").alias("large_listings"),
        F.count_if(large).alias("_large_hosts"),
        F.coalesce(F.sum("total_listings"), F.lit(0)).alias("_rows"),
    )
    return one.select(
        "total_hosts", "single_hosts", "multi_hosts",
        F.try_divide(F.lit(100.0) * F.col("single_hosts"), F.col("total_hosts")).alias("single_pct"),
        "large_listings",
        F.try_divide(F.lit(100.0) * F.col("large_listings"), F.col("_rows")).alias("large_listing_pct"),
        F.try_divide(F.lit(100.0) * F.col("_large_hosts"), F.col("total_hosts")).alias("large_host_pct"),
    )


def median_price_by_group(df: DataFrame, groupings: tuple[str, ...] = ("room_type", "neighbourhood"),
                          value: str = "price") -> DataFrame:
    """Exact median and priced count per value of each grouping column; null
    group values are left out; highest median first within a grouping."""
    long = None
    for g in groupings:
        part = df.where(F.col(g).isNotNull()).select(
            F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value"), F.col(value).alias("v"))
        long = part if long is None else long.unionByName(part)
    per_value = long.groupBy("grouping", "group_value", "v").agg(F.count(F.lit(1)).alias("_rows"))
    out = per_value.groupBy("grouping", "group_value").agg(
        grouped_percentile("v", 0.5, "_rows").alias("median_price"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_priced"))
    return out.select("grouping", "group_value", "median_price", "n_priced").orderBy(
        "grouping", F.col("median_price").desc_nulls_last(), F.col("group_value").asc())
