"""Enrichment: review summaries, derived fields and neighbourhood aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions import cap_upper, parse_iso_date, round_half_even, safe_divide
from roomlens.operators.ranking import grouped_percentile
from roomlens.operators.selection import broadcast_if_small
from roomlens.session import materialise

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.44

REVIEW_SUMMARY_COLUMNS = ("listing_id", "review_count_raw", "first_review_date", "last_review_date")
NEIGHBOURHOOD_COLUMNS = ("nbhd_median_price", "nbhd_listing_count", "nbhd_avg_review_score")


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per listing: reviews with an id, and the first and last valid review date.

    A review with an invalid date still counts. The hot listing that holds a
    large share of all reviews is combined map-side by the partial aggregate.
    """
    day = parse_iso_date(F.col("date"))
    return reviews.groupBy("listing_id").agg(
        F.count("id").alias("review_count_raw"),
        F.min(day).alias("first_review_date"),
        F.max(day).alias("last_review_date"),
    )


def join_review_summary(listings: DataFrame, summary: DataFrame, id_column: str = "id") -> DataFrame:
    """Left-join each listing to its review summary, keeping both keys.

    Listings without reviews get null listing id, count and dates. The
    summary has one row per listing, so neither side carries a hot key.
    """
    right = summary.select(*REVIEW_SUMMARY_COLUMNS)
    return listings.join(right, listings[id_column] == right["listing_id"], "left")


def _as_of_lit(as_of: dt.date | str):
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def derived_fields(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Host tenure, derived review frequency and price per bedroom, relative to
    the scrape date (never today's date). Each is skipped when an input column
    is absent. Rounded half to even to 2, 3 and 2 decimals."""
    ref = _as_of_lit(as_of)
    out = {}
    if "host_since" in df.columns:
        days = F.datediff(ref, F.col("host_since")).cast("double")
        out["host_tenure_years"] = round_half_even(days / DAYS_PER_YEAR, 2)
    if "first_review" in df.columns and "number_of_reviews" in df.columns:
        months = F.datediff(ref, F.col("first_review")).cast("double") / DAYS_PER_MONTH
        divisor = F.when(months < 1, F.lit(1.0)).otherwise(months)
        out["review_frequency_derived"] = round_half_even(
            F.col("number_of_reviews").cast("double") / divisor, 3)
    if "price" in df.columns and "bedrooms" in df.columns:
        out["price_per_bedroom"] = round_half_even(safe_divide("price", "bedrooms"), 2)
    return df.withColumns(out) if out else df


def neighbourhood_aggregates(cleaned: DataFrame, key: str = "neighbourhood_cleansed") -> DataFrame:
    """Per neighbourhood: exact median price, row count and mean rating.

    Null neighbourhoods form a group here; callers drop or blank it. Rows are
    first combined to one row per (neighbourhood, price) with their counts and
    rating sums, then one grouped aggregate takes the exact weighted median of
    the distinct prices, so a neighbourhood holding a third of all listings is
    merged from its distinct prices only, in a single shuffle.
    """
    rating = F.col("review_scores_rating").cast("double")
    per_price = cleaned.groupBy(key, "price").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(rating).alias("_rated"), F.sum(rating).alias("_rating_sum"))
    return per_price.groupBy(key).agg(
        grouped_percentile("price", 0.5, "_rows").alias("nbhd_median_price"),
        F.sum("_rows").cast("bigint").alias("nbhd_listing_count"),
        F.try_divide(F.sum("_rating_sum"), F.sum("_rated").cast("double")).alias("nbhd_avg_review_score"),
    )


def join_neighbourhood_stats(listings: DataFrame, stats: DataFrame, key: str = "neighbourhood_cleansed") -> DataFrame:
    """Attach neighbourhood aggregates to every listing; a null neighbourhood
    matches nothing and gets null aggregates.

    The aggregate has one row per neighbourhood. It is computed first and
    broadcast if its row count allows, so listings are not shuffled by a skewed key.
    """
    right = stats.where(F.col(key).isNotNull()).select(F.col(key).alias("_stats_key"), *NEIGHBOURHOOD_COLUMNS)
    right = broadcast_if_small(materialise(right))
    joined = listings.join(right, listings[key] == right["_stats_key"], "left")
    return joined.drop("_stats_key")


def enrich_listings(cleaned: DataFrame, reviews: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One wide row per cleaned row: review summary, derived fields and
    neighbourhood aggregates (10 added columns)."""
    summary = review_summary(reviews)
    with_reviews = join_review_summary(cleaned, summary)
    with_derived = derived_fields(with_reviews, as_of)
    stats = neighbourhood_aggregates(cleaned)
    return join_neighbourhood_stats(with_derived, stats)


def clip_price(df: DataFrame, column: str = "price", upper: float = 10000.0,
               output: str = "price_capped") -> DataFrame:
    """Cap price at ``upper``; missing stays missing, negatives are unchanged."""
    return df.withColumn(output, cap_upper(F.col(column).cast("double"), upper))
