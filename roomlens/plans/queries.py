"""Ready-made queries over one market snapshot folder.

Each function takes a ``SparkSession`` and the folder that holds the market's
raw tables as ``<table>.parquet`` and returns a DataFrame. Queries that
publish or write outputs do so under a fresh folder in the session's shared
storage (see ``roomlens.session.shared_dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.functions import cap_upper, parse_bathrooms_text, parse_iso_date, parse_price_text
from roomlens.operators import (
    activity,
    cleaning,
    distribution,
    enrichment,
    geo,
    market,
    price_history,
    profiling,
    quality_history,
    regression,
    review_words,
    selection,
    spatial,
    stats,
    warehouse,
)
from roomlens.plans import jobs
from roomlens.session import materialise, new_run_dir
from roomlens.sources.market import MarketRegistry, load_market_tables, snapshot_from_folder
from roomlens.sources.readers import modified_at, read_boundaries
from roomlens.sources.sinks import read_audit, read_table

AS_OF = dt.date(2025, 9, 26)
MARKET = "snapshot"
RUN_TIMESTAMP = dt.datetime(2025, 9, 26, 0, 0, 0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table of the snapshot folder, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _detailed(spark, folder):
    return table(spark, folder, "listings_detailed")


def _summary(spark, folder):
    return table(spark, folder, "listings_summary")


def registry_for(folder: str) -> MarketRegistry:
    return MarketRegistry([snapshot_from_folder(MARKET, folder, AS_OF)])


# Cleaning and validation -------------------------------------------------

def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price text of every detailed listing and its parsed number."""
    d = _detailed(spark, folder)
    return d.select("id", F.col("price").alias("price_raw"), parse_price_text("price").alias("price"))


def parse_bathrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Bathroom count parsed from the bathroom description text."""
    d = _detailed(spark, folder)
    return d.select("id", "bathrooms_text", parse_bathrooms_text("bathrooms_text").alias("bathrooms_parsed"))


def backfill_bathrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Bathrooms, filled from text only when the whole column is empty."""
    return cleaning.backfill_bathrooms(_detailed(spark, folder)).select("id", "bathrooms")


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The four listing date columns parsed as dates."""
    d = cleaning.standardize_dates(_detailed(spark, folder))
    return d.select("id", "host_since", "first_review", "last_review", "last_scraped")


def trim_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Room type, property type and neighbourhood without outer white space."""
    d = cleaning.trim_categories(_detailed(spark, folder))
    return d.select("id", "room_type", "property_type", "neighbourhood_cleansed")


def parse_boolean_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The t/f text flags as booleans."""
    d = cleaning.parse_boolean_flags(_detailed(spark, folder))
    return d.select("id", "host_is_superhost", "host_identity_verified", "instant_bookable")


def validation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every validation rule each listing breaks, in one text column."""
    return cleaning.add_validation_flags(_detailed(spark, folder)).select("id", "validation_flags")


def flag_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose id occurs more than once."""
    d = _detailed(spark, folder).select("id", "last_scraped")
    return cleaning.flag_id_duplicates(d)


def flag_repost_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing name, host and exact coordinates with another row."""
    d = _detailed(spark, folder).select("id", *cleaning.REPOST_KEY)
    return cleaning.flag_repost_duplicates(d).select("id", "is_fuzzy_duplicate")


def loaded_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed listings bound to their schema, with missing-value tokens already null."""
    return load_market_tables(spark, registry_for(folder).get(MARKET), ("listings_detailed",))["listings_detailed"]


def cleaned_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned detailed listings, as a lazy plan over the loaded table."""
    return cleaning.clean_listings(loaded_listings(spark, folder))


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of a cleaning run: all, flagged, id-duplicate and repost rows."""
    return cleaning.quality_counts(cleaned_listings(spark, folder))


# Enrichment ----------------------------------------------------------------

def derived_listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Host tenure, review frequency and price per bedroom as of the scrape date."""
    d = cleaning.standardize_dates(cleaning.parse_price(_detailed(spark, folder)))
    return enrichment.derived_fields(d, AS_OF).select(
        "id", "host_tenure_years", "review_frequency_derived", "price_per_bedroom")


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: reviews, first and last valid review date."""
    return enrichment.review_summary(table(spark, folder, "reviews"))


def join_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each detailed listing with its review summary, unreviewed ones kept."""
    listings = _detailed(spark, folder).select("id")
    summary = enrichment.review_summary(table(spark, folder, "reviews"))
    return enrichment.join_review_summary(listings, summary)


def neighbourhood_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Median price, listing count and mean rating per cleaned neighbourhood."""
    stats_ = enrichment.neighbourhood_aggregates(cleaned_listings(spark, folder))
    return stats_.where(F.col("neighbourhood_cleansed").isNotNull())


def neighbourhood_aggregates_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Neighbourhood aggregates with a sketch-based median for very large markets."""
    cleaned = cleaned_listings(spark, folder).where(F.col("neighbourhood_cleansed").isNotNull())
    return cleaned.groupBy("neighbourhood_cleansed").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("nbhd_median_price_approx"),
        F.count(F.lit(1)).alias("nbhd_listing_count"),
        F.avg("review_scores_rating").alias("nbhd_avg_review_score"),
    )


def star_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of enriched listings that the star schema uses, which need
    no reviews. They are kept in the shared checkpoint folder, as the three
    dimensions and the fact all read them."""
    cleaned = cleaned_listings(spark, folder)
    derived = enrichment.derived_fields(cleaned, AS_OF)
    joined = enrichment.join_neighbourhood_stats(derived, enrichment.neighbourhood_aggregates(cleaned))
    used = dict.fromkeys([
        "id", "last_scraped", "neighbourhood_group_cleansed", warehouse.NEIGHBOURHOOD_KEY, *warehouse.ROOM_TYPE_KEY,
        *warehouse.DIM_HOST_COLUMNS, *warehouse.FACT_MEASURES, *enrichment.NEIGHBOURHOOD_COLUMNS])
    return materialise(joined.select(*(c for c in used if c in joined.columns)))


def clip_price(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly price capped at 10,000, missing kept missing."""
    return enrichment.clip_price(_summary(spark, folder)).select("id", "price_capped")


# Star schema ---------------------------------------------------------------

_PUBLISHED: dict[tuple, str] = {}


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The published star schema of a snapshot. It is published by the first query of
    an application that needs it, and again if the listings are newer."""
    uri = f"{folder.rstrip('/')}/listings_detailed.parquet"
    key = (spark.sparkContext.applicationId, uri, modified_at(spark, uri))
    if key not in _PUBLISHED:
        root = jobs.RunLayout(new_run_dir(spark, "star")).catalog
        jobs.publish_star_schema(spark, star_listings(spark, folder), root, RUN_TIMESTAMP)
        _PUBLISHED[key] = root
    return {name: read_table(spark, _PUBLISHED[key], name) for name in jobs.STAR_TABLES}


def dim_host(spark: SparkSession, folder: str) -> DataFrame:
    """Host dimension, one row per host from its first listing row."""
    return warehouse.dim_host(enrichment.derived_fields(cleaned_listings(spark, folder), AS_OF))


def dim_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood dimension with ids by first appearance."""
    return warehouse.dim_neighbourhood(star_listings(spark, folder))


def dim_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Room type dimension with ids by first appearance."""
    return warehouse.dim_room_type(cleaned_listings(spark, folder))


def fact_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Listing fact with surrogate keys and measures."""
    return _star(spark, folder)["fact_listing"]


def avg_price_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dearest neighbourhoods by mean listing price."""
    star = _star(spark, folder)
    return warehouse.avg_price_by_neighbourhood(star["fact_listing"], star["dim_neighbourhood"])


def superhost_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and listing count by the host's superhost status."""
    star = _star(spark, folder)
    return warehouse.superhost_price_premium(star["fact_listing"], star["dim_host"])


def room_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Listing count and mean price per room type."""
    star = _star(spark, folder)
    return warehouse.room_type_distribution(star["fact_listing"], star["dim_room_type"])


def star_join_listing_view(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to all three dimensions."""
    star = _star(spark, folder)
    return warehouse.star_join_listing_view(star["fact_listing"], star["dim_host"], star["dim_neighbourhood"],
                                            star["dim_room_type"])


# Activity ------------------------------------------------------------------

def calendar_availability_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Share of available nights per neighbourhood and night."""
    return activity.availability_by_neighbourhood(table(spark, folder, "calendar"), cleaned_listings(spark, folder))


def host_response_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median response and acceptance rate of hosts per portfolio tier."""
    return activity.host_response_profile(_detailed(spark, folder))


def review_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per listing and calendar month."""
    return activity.reviews_by_month(table(spark, folder, "reviews"))


def review_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """How busy each month of the year is relative to the trend, by reviews up to the last full month before the scrape."""
    return activity.review_seasonality(table(spark, folder, "reviews"), AS_OF)


def distinctive_review_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words most typical of each neighbourhood's reviews."""
    return review_words.distinctive_words(table(spark, folder, "reviews"), cleaned_listings(spark, folder), 20)


def bookable_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of free nights per listing and whether they are long enough for its minimum stay."""
    return activity.bookable_stays(table(spark, folder, "calendar"))


# Jobs that write -----------------------------------------------------------

def load_market_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the four raw tables loaded by declared schema."""
    tables = load_market_tables(spark, registry_for(folder).get(MARKET))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the four loaded raw tables and write the CSV quality report."""
    root = new_run_dir(spark, "quality_report")
    tables = load_market_tables(spark, registry_for(folder).get(MARKET))
    jobs.quality_report_job(tables, f"{root}/quality_report")
    return spark.read.option("header", True).option("escape", '"').schema(
        "table string, column string, dtype string, null_count bigint, null_pct double, n_unique bigint, "
        "table_rows bigint, table_duplicate_rows bigint").csv(f"{root}/quality_report")


def clean_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean detailed listings, write them, and read back the cleaned columns."""
    root = new_run_dir(spark, "clean")
    cleaned, _ = jobs.clean_listings_job(spark, loaded_listings(spark, folder), f"{root}/listings_cleaned")
    return cleaned.select(
        "id", "price", "bathrooms", "host_since", "first_review", "last_review", "last_scraped", "room_type",
        "property_type", "neighbourhood_cleansed", "host_is_superhost", "host_identity_verified",
        "instant_bookable", "validation_flags", "is_id_duplicate", "is_fuzzy_duplicate")


def _enriched(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Cleaned and enriched listings, both written under ``root``."""
    cleaned, _ = jobs.clean_listings_job(spark, loaded_listings(spark, folder), f"{root}/listings_cleaned")
    return jobs.enrich_listings_job(spark, cleaned, table(spark, folder, "reviews"), AS_OF, f"{root}/listings_enriched")


def enrich_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and enrich listings, write both stages, and read back the added columns."""
    return _enriched(spark, folder, new_run_dir(spark, "enrich")).select("id", *enrichment.REVIEW_SUMMARY_COLUMNS, "host_tenure_years",
                           "review_frequency_derived", "price_per_bedroom", *enrichment.NEIGHBOURHOOD_COLUMNS)


def occupancy_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and estimated revenue per enriched listing row, from the table written with all columns."""
    root = new_run_dir(spark, "occupancy")
    written = jobs.occupancy_job(spark, _enriched(spark, folder, root), table(spark, folder, "calendar"), jobs.RunLayout(root).occupancy)
    return written.select("id", "price", "calendar_nights", "unavailable_nights", "occupancy_rate", "revenue_estimate")


def comparable_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """A nightly price for every listing from its ten nearest comparable listings, from the written table."""
    output = jobs.RunLayout(new_run_dir(spark, "comparables")).comparable_prices
    return jobs.comparable_price_job(spark, cleaned_listings(spark, folder), output)


def resolve_reposts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The property that each listing id stands for, so that supply counts properties; from the written table."""
    output = jobs.RunLayout(new_run_dir(spark, "reposts")).properties
    return jobs.resolve_reposts_job(spark, cleaned_listings(spark, folder), output)


def price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each scrape day of the listings into a stored price history, one after the other; periods of unchanged price."""
    uri = jobs.RunLayout(new_run_dir(spark, "history")).price_history
    scrapes = materialise(price_history.price_observations(cleaned_listings(spark, folder)))
    merged = price_history.price_periods(scrapes.limit(0))
    for row in scrapes.select("day").distinct().orderBy("day").collect():
        merged = jobs.merge_price_history(spark, scrapes.where(F.col("day") == row.day), uri)
    return merged.select(*price_history.PERIOD_COLUMNS)


def quality_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each scrape day of the raw listings into a stored quality history, one after the other; quality per day and column."""
    uri = jobs.RunLayout(new_run_dir(spark, "quality_history")).quality_history
    listings, day = loaded_listings(spark, folder), parse_iso_date("last_scraped")
    changes = quality_history.quality_changes(quality_history.scrape_quality(listings.limit(0), day))
    for row in listings.select(day.alias("day")).distinct().where("day is not null").orderBy("day").collect():
        # Compared as text, the day reaches the scan, which skips other scrapes.
        scrape = listings.where(F.col("last_scraped") == row.day.isoformat())
        changes = jobs.merge_quality_history(spark, scrape, day, uri)
    return changes


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema from enriched listings; rows per published table."""
    root = new_run_dir(spark, "publish")
    return jobs.publish_star_schema(spark, _enriched(spark, folder, root), f"{root}/star", RUN_TIMESTAMP)


def market_snapshot_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the market end to end and return the audit rows it appended."""
    root = new_run_dir(spark, "snapshot")
    return jobs.run_market_snapshot(spark, registry_for(folder), MARKET, root, RUN_TIMESTAMP)


def resume_from_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a run from the cleaned Parquet a stopped run left behind."""
    root = new_run_dir(spark, "resume")
    layout = jobs.RunLayout(root)
    tables = load_market_tables(spark, registry_for(folder).get(MARKET))
    jobs.clean_listings_job(spark, tables["listings_detailed"], layout.cleaned)
    audit = jobs.resume_from_cleaned(spark, layout.cleaned, f"{folder.rstrip('/')}/reviews.parquet", AS_OF, root,
                                     RUN_TIMESTAMP)
    return audit.select("table_name", "stage", "row_count")


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only audit table after two runs of the same market."""
    root = new_run_dir(spark, "audit")
    registry = registry_for(folder)
    jobs.run_market_snapshot(spark, registry, MARKET, root, RUN_TIMESTAMP)
    jobs.run_market_snapshot(spark, registry, MARKET, root, RUN_TIMESTAMP + dt.timedelta(days=1))
    return read_audit(spark, jobs.RunLayout(root).catalog)


# Profiling -----------------------------------------------------------------

PROFILED_TABLES = ("listings_summary", "listings_detailed", "neighbourhoods", "reviews", "calendar", "boundaries")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's position and type, per raw table."""
    return profiling.table_shapes({t: table(spark, folder, t) for t in PROFILED_TABLES})


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts, null share and exact distinct counts per column."""
    names = ("listings_detailed", "reviews", "calendar")
    profile = profiling.profile_tables({t: table(spark, folder, t) for t in names})
    return profile.select("table", "column", "null_count", "null_pct", "n_unique")


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile with approximate distinct counts."""
    names = ("listings_detailed", "reviews", "calendar")
    return _union([profiling.profile_columns_approx(table(spark, folder, t), t) for t in names])


def profile_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that repeat an earlier row in every column, per table."""
    names = ("listings_summary", "listings_detailed", "reviews", "calendar")
    listed = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in names])).alias("table"))
    counted = profiling.duplicate_rows({t: table(spark, folder, t) for t in names})
    return listed.join(counted, "table", "left").select(
        "table", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed listing columns with nulls, by null share."""
    return profiling.null_ranking(_detailed(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Moments and exact quartiles of every numeric column."""
    return _union([profiling.describe_numeric(table(spark, folder, t), t) for t in ("listings_detailed", "calendar")])


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Value frequencies of room type, superhost flag and calendar availability."""
    d, cal = _detailed(spark, folder), table(spark, folder, "calendar")
    parts = [
        profiling.value_counts(d, "room_type", "listings_detailed.room_type"),
        profiling.value_counts(d, "host_is_superhost", "listings_detailed.host_is_superhost"),
        profiling.value_counts(cal, "available", "calendar.available"),
    ]
    return _union(parts).orderBy("column", F.col("n").desc(), F.col("value").asc())


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the nightly calendar."""
    return profiling.calendar_coverage(table(spark, folder, "calendar"))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first rows of the detailed listings by id and scrape date."""
    return selection.preview_rows(_detailed(spark, folder), n)


def review_score_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Id and every review score column."""
    d = _detailed(spark, folder)
    scores = selection.select_columns(d, contains="review_scores").columns
    return selection.select_columns(d, ["id", *scores])


# Distributions, selection and geography ------------------------------------

def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum, 99th and 95th percentile and median price."""
    return distribution.price_quantiles(_summary(spark, folder))


def price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based price percentiles for very large markets."""
    return distribution.price_quantiles_approx(_summary(spark, folder))


def median_price_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per room type and per neighbourhood."""
    return market.median_price_by_group(_summary(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width price bins."""
    return distribution.histogram(_summary(spark, folder), "price", 50)


def trimmed_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty price bins after removing prices above the 99th percentile."""
    kept = distribution.trimmed_values(_summary(spark, folder))
    return distribution.histogram(kept, "price", 50)


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of the overall review score."""
    return distribution.histogram(_detailed(spark, folder), "review_scores_rating", 30)


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of trimmed price, in histogram-count units."""
    kept = distribution.trimmed_values(_summary(spark, folder))
    return distribution.density_curve(kept, "price")


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Median, mean and high-score shares of the overall rating."""
    return distribution.rating_summary(_detailed(spark, folder))


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Listings at or below the exact 99th percentile price."""
    return distribution.trim_outliers(_summary(spark, folder)).select("id", "price")


def seeded_sample(spark: SparkSession, folder: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly n listings."""
    return selection.seeded_sample(_summary(spark, folder).select("id", "price"), n, seed)


def reviews_vs_price(spark: SparkSession, folder: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of priced, reviewed listings with capped price."""
    d = _detailed(spark, folder)
    eligible = d.where(F.col("price").isNotNull() & (F.col("number_of_reviews") > 0)).select(
        "id", "number_of_reviews", cap_upper(parse_price_text("price"), 10000.0).alias("price_capped"))
    return selection.seeded_sample(eligible, n, seed)


def located_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with both coordinates."""
    return geo.located_listings(_summary(spark, folder))


def geo_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Count and coordinate range of located listings."""
    return geo.geo_bounds(_summary(spark, folder))


def geo_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Located listings per 0.01-degree cell."""
    return geo.geo_density_grid(_summary(spark, folder))


def listing_density_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Located listings blurred over the grid cells around them."""
    return geo.density_surface(geo_density_grid(spark, folder))


def price_by_distance_to_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and median price per one-kilometre ring around the centre."""
    return geo.price_by_distance(_summary(spark, folder))


def locate_listings_in_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """The boundary that contains each listing, beside its recorded neighbourhood."""
    boundaries = read_boundaries(spark, f"{folder.rstrip('/')}/boundaries.parquet")
    listings = _detailed(spark, folder).select("id", "neighbourhood_cleansed", "latitude", "longitude")
    return spatial.locate_in_boundaries(listings, boundaries).select("id", "recorded", "located", "agrees")


def boundary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary features with geometry type and size."""
    return geo.boundary_features(read_boundaries(spark, f"{folder.rstrip('/')}/boundaries.parquet"))


def choropleth_table(spark: SparkSession, folder: str) -> DataFrame:
    """Median listing price per boundary feature."""
    b = read_boundaries(spark, f"{folder.rstrip('/')}/boundaries.parquet")
    return geo.choropleth_table(b, _summary(spark, folder))


def top_k_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Top neighbourhoods by listing count and by median price."""
    return selection.top_k_groups(_summary(spark, folder))


def filter_min_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods with their row and priced counts and whether they reach 30 rows."""
    return selection.group_sizes(_summary(spark, folder), "neighbourhood")


# Market structure ------------------------------------------------------------

def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: listings, first known name and superhost flag, tier."""
    return market.host_portfolio(_detailed(spark, folder)).select(
        "host_id", "host_name", "is_superhost", "total_listings", "host_type")


def host_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts and listings per portfolio tier."""
    return market.host_segments(market.host_portfolio(_detailed(spark, folder)))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Single versus multi-listing hosts and large operators' shares."""
    return market.market_concentration(market.host_portfolio(_detailed(spark, folder)))


# Statistics ------------------------------------------------------------------

def _h1(spark, folder):
    s = _summary(spark, folder)
    return s, "price", stats.cohort_label(F.col("room_type") == "Entire home/apt", F.col("room_type") == "Private room")


def _h2(spark, folder):
    d = _detailed(spark, folder)
    return d, "review_scores_rating", stats.cohort_label(F.col("host_is_superhost") == "t",
                                                         F.col("host_is_superhost") == "f")


def _h3(spark, folder):
    s = _summary(spark, folder)
    return s, "price", stats.cohort_label(F.col("number_of_reviews") > 10, F.col("number_of_reviews") <= 10)


def room_type_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's cohort in the entire-home against private-room test."""
    s = _summary(spark, folder)
    cohort = F.when(F.col("room_type") == "Entire home/apt", F.lit("entire")).when(
        F.col("room_type") == "Private room", F.lit("private"))
    return s.select("id", "price", cohort.alias("cohort")).withColumn(
        "in_test", F.col("cohort").isNotNull() & F.col("price").isNotNull())


def mann_whitney_room_type_price(spark: SparkSession, folder: str) -> DataFrame:
    """H1: entire homes priced above private rooms (one-sided rank test)."""
    df, v, c = _h1(spark, folder)
    return stats.mann_whitney(df, v, c, "greater")


def mann_whitney_superhost_rating(spark: SparkSession, folder: str) -> DataFrame:
    """H2: superhosts rated above other hosts (one-sided rank test)."""
    df, v, c = _h2(spark, folder)
    return stats.mann_whitney(df, v, c, "greater")


def mann_whitney_review_volume_price(spark: SparkSession, folder: str) -> DataFrame:
    """H3: price differs with more than ten reviews (two-sided rank test)."""
    df, v, c = _h3(spark, folder)
    return stats.mann_whitney(df, v, c, "two-sided")


def weekend_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """H5: nightly calendar prices differ at weekends (two-sided rank test)."""
    nights = table(spark, folder, "calendar").select(parse_iso_date("date").alias("night"), parse_price_text("price").alias("price"))
    weekend = F.dayofweek("night").isin(1, 7)
    return stats.mann_whitney(nights, "price", stats.cohort_label(weekend, ~weekend), "two-sided")


def cohens_d_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's d of H1 to H3."""
    parts = []
    for name, spec in (("H1", _h1), ("H2", _h2), ("H3", _h3)):
        df, v, c = spec(spark, folder)
        parts.append(stats.cohens_d(df, v, c).select(F.lit(name).alias("hypothesis"), "*"))
    return _union(parts)


def anova_neighbourhood_price(spark: SparkSession, folder: str) -> DataFrame:
    """H4: price across neighbourhoods with at least 30 listings."""
    return stats.anova_oneway(_summary(spark, folder), "neighbourhood", "price", 30)


def mean_ci_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per room type with a 95% t interval."""
    return stats.mean_ci(_summary(spark, folder), "room_type", "price")


def mean_ci_top_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price with 95% interval for the five largest neighbourhoods."""
    return stats.mean_ci_top_groups(_summary(spark, folder), "neighbourhood", "price", 5)


CORRELATION_COLUMNS = ("price", "accommodates", "bedrooms", "number_of_reviews", "review_scores_rating",
                       "availability_365", "minimum_nights")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlations of price and six features."""
    d = _detailed(spark, folder).withColumn("price", parse_price_text("price"))
    return stats.correlation_matrix(d, list(CORRELATION_COLUMNS))


def price_driver_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Change in price per unit of each of six features, with standard errors and variance inflation."""
    d = _detailed(spark, folder).withColumn("price", parse_price_text("price"))
    return regression.least_squares(d, CORRELATION_COLUMNS[0], list(CORRELATION_COLUMNS[1:]))


def price_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Features by the strength of their correlation with price."""
    return stats.price_drivers(correlation_matrix(spark, folder))


def hypothesis_test_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The four hypothesis tests with their effect sizes, one row each."""
    effects = cohens_d_effects(spark, folder)
    parts = []
    for name, query in (("H1", mann_whitney_room_type_price), ("H2", mann_whitney_superhost_rating),
                        ("H3", mann_whitney_review_volume_price)):
        mw = query(spark, folder).select(F.lit(name).alias("hypothesis"), F.lit("mann_whitney").alias("test"),
                                         F.col("u").alias("statistic"), "p_value", "significant")
        parts.append(mw.join(effects.select("hypothesis", F.col("d").alias("effect_size"),
                                            F.col("label").alias("effect_label")), "hypothesis", "left"))
    anova = anova_neighbourhood_price(spark, folder).select(
        F.lit("H4").alias("hypothesis"), F.lit("anova").alias("test"), F.col("f_stat").alias("statistic"),
        "p_value", "significant", F.col("eta_squared").alias("effect_size"), F.col("label").alias("effect_label"))
    return _union([*parts, anova])




# Price models ------------------------------------------------------------------
