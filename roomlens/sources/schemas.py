"""Declared schemas of a market's raw files.

Columns are listed in file order. Loading binds each declared column to the
file's column of the same name, never by position, and casts it to the
declared type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D = StringType(), LongType(), DoubleType()


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LISTINGS_SUMMARY = _struct([
    ("id", L), ("name", S), ("host_id", L), ("host_name", S), ("neighbourhood_group", S),
    ("neighbourhood", S), ("latitude", D), ("longitude", D), ("room_type", S), ("price", D),
    ("minimum_nights", L), ("number_of_reviews", L), ("last_review", S), ("reviews_per_month", D),
    ("calculated_host_listings_count", L), ("availability_365", L), ("number_of_reviews_ltm", L),
    ("license", S),
])

LISTINGS_DETAILED = _struct([
    ("id", L), ("listing_url", S), ("scrape_id", L), ("last_scraped", S), ("source", S),
    ("name", S), ("description", S), ("neighborhood_overview", S), ("picture_url", S),
    ("host_id", L), ("host_url", S), ("host_name", S), ("host_since", S), ("host_location", S),
    ("host_about", S), ("host_response_time", S), ("host_response_rate", S),
    ("host_acceptance_rate", S), ("host_is_superhost", S), ("host_thumbnail_url", S),
    ("host_picture_url", S), ("host_neighbourhood", S), ("host_listings_count", D),
    ("host_total_listings_count", D), ("host_verifications", S), ("host_has_profile_pic", S),
    ("host_identity_verified", S), ("neighbourhood", S), ("neighbourhood_cleansed", S),
    ("neighbourhood_group_cleansed", S), ("latitude", D), ("longitude", D), ("property_type", S),
    ("room_type", S), ("accommodates", L), ("bathrooms", D), ("bathrooms_text", S), ("bedrooms", D),
    ("beds", D), ("amenities", S), ("price", S), ("minimum_nights", L), ("maximum_nights", L),
    ("minimum_minimum_nights", D), ("maximum_minimum_nights", D), ("minimum_maximum_nights", D),
    ("maximum_maximum_nights", D), ("minimum_nights_avg_ntm", D), ("maximum_nights_avg_ntm", D),
    ("calendar_updated", S), ("has_availability", S), ("availability_30", L), ("availability_60", L),
    ("availability_90", L), ("availability_365", L), ("calendar_last_scraped", S),
    ("number_of_reviews", L), ("number_of_reviews_ltm", L), ("number_of_reviews_l30d", L),
    ("availability_eoy", L), ("number_of_reviews_ly", L), ("estimated_occupancy_l365d", L),
    ("estimated_revenue_l365d", D), ("first_review", S), ("last_review", S),
    ("review_scores_rating", D), ("review_scores_accuracy", D), ("review_scores_cleanliness", D),
    ("review_scores_checkin", D), ("review_scores_communication", D), ("review_scores_location", D),
    ("review_scores_value", D), ("license", S), ("instant_bookable", S),
    ("calculated_host_listings_count", L), ("calculated_host_listings_count_entire_homes", L),
    ("calculated_host_listings_count_private_rooms", L),
    ("calculated_host_listings_count_shared_rooms", L), ("reviews_per_month", D),
])

NEIGHBOURHOODS = _struct([("neighbourhood_group", S), ("neighbourhood", S)])

# The reviewer's name is on disk but is never loaded.
REVIEWS = _struct([("listing_id", L), ("id", L), ("date", S), ("reviewer_id", L), ("comments", S)])

CALENDAR = _struct([
    ("listing_id", L), ("date", S), ("available", S), ("price", S), ("adjusted_price", S),
    ("minimum_nights", L), ("maximum_nights", L),
])

BOUNDARIES = _struct([("type", S), ("neighbourhood", S), ("neighbourhood_group", S), ("geometry", S)])

RAW_SCHEMAS: dict[str, StructType] = {
    "listings_summary": LISTINGS_SUMMARY,
    "listings_detailed": LISTINGS_DETAILED,
    "neighbourhoods": NEIGHBOURHOODS,
    "reviews": REVIEWS,
    "calendar": CALENDAR,
    "boundaries": BOUNDARIES,
}

# The four tables one market snapshot run loads.
SNAPSHOT_TABLES = ("listings_summary", "listings_detailed", "neighbourhoods", "reviews")

AUDIT = StructType([
    StructField("run_timestamp", TimestampType(), True),
    StructField("stage", StringType(), True),
    StructField("table_name", StringType(), True),
    StructField("row_count", LongType(), True),
])

# Columns added or retyped by cleaning.
CLEANED_DATE_COLUMNS = ("host_since", "first_review", "last_review", "last_scraped")
CLEANED_FLAG_COLUMNS = ("host_is_superhost", "host_identity_verified", "instant_bookable")
CLEANED_CATEGORY_COLUMNS = ("room_type", "property_type", "neighbourhood_cleansed")

__all__ = [
    "AUDIT",
    "BOUNDARIES",
    "BooleanType",
    "CALENDAR",
    "CLEANED_CATEGORY_COLUMNS",
    "CLEANED_DATE_COLUMNS",
    "CLEANED_FLAG_COLUMNS",
    "DateType",
    "LISTINGS_DETAILED",
    "LISTINGS_SUMMARY",
    "NEIGHBOURHOODS",
    "RAW_SCHEMAS",
    "REVIEWS",
    "SNAPSHOT_TABLES",
]
