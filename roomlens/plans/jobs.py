"""Batch jobs of one market snapshot: quality report, cleaning, enrichment and
publication of the star schema with its audit trail.

Layout under a run's output root::

    quality_report/        headed CSV, replaced on each run
    listings_cleaned/      Parquet
    listings_enriched/     Parquet
    star/dim_host/, star/dim_neighbourhood/, star/dim_room_type/,
    star/fact_listing/     Parquet, replaced on each publication
    star/pipeline_metadata/  Parquet, append-only audit rows
    price_history/         Parquet, a version for each merged scrape
    listings_occupancy/    Parquet
    quality_history/       Parquet, a partition for each scrape day
    comparable_prices/     Parquet
    properties/            Parquet, with its counts beside it

Stages hand over through written Parquet, which also cuts the lineage: a
lost executor recomputes from the last written stage, not from raw files.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.operators.activity import add_occupancy
from roomlens.operators.cleaning import clean_listings, quality_count_metrics
from roomlens.operators.comparables import comparable_prices
from roomlens.operators.enrichment import enrich_listings
from roomlens.operators.price_history import merge_observations
from roomlens.operators.profiling import quality_report
from roomlens.operators.quality_history import quality_changes, scrape_quality
from roomlens.operators.reposts import same_properties
from roomlens.operators.selection import broadcast_if_small
from roomlens.operators.warehouse import dim_host, dim_neighbourhood, dim_room_type, fact_listing
from roomlens.session import materialise
from roomlens.sources.market import MarketRegistry, load_market_tables
from roomlens.sources.readers import read_reviews_or_empty
from roomlens.sources.sinks import (
    append_audit,
    audit_rows,
    publish_table,
    read_latest_version,
    read_table,
    replace_partitions,
    write_csv_report,
    write_next_version,
    write_parquet,
    write_parquet_observed,
)

STAR_TABLES = ("dim_host", "dim_neighbourhood", "dim_room_type", "fact_listing")


@dataclass(frozen=True)
class RunLayout:
    """Where one market's run writes its outputs."""

    root: str

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def quality_report(self) -> str:
        return self._join("quality_report")

    @property
    def cleaned(self) -> str:
        return self._join("listings_cleaned")

    @property
    def enriched(self) -> str:
        return self._join("listings_enriched")

    @property
    def price_history(self) -> str:
        return self._join("price_history")

    @property
    def quality_history(self) -> str:
        return self._join("quality_history")

    @property
    def occupancy(self) -> str:
        return self._join("listings_occupancy")

    @property
    def comparable_prices(self) -> str:
        return self._join("comparable_prices")

    @property
    def properties(self) -> str:
        return self._join("properties")

    @property
    def catalog(self) -> str:
        return self._join("star")


def quality_report_job(tables: dict[str, DataFrame], output_uri: str) -> DataFrame:
    """Profile the raw tables before cleaning and replace the CSV report."""
    report = quality_report(tables)
    write_csv_report(report, output_uri)
    return report


def _write_counts(spark: SparkSession, counts: dict, output_uri: str) -> None:
    """Write the counts gathered with a table beside it, as ``<output>_counts``."""
    names = sorted(counts)
    report = spark.createDataFrame([tuple(int(counts[n] or 0) for n in names)], ", ".join(f"{n} bigint" for n in names))
    write_parquet(report, f"{output_uri}_counts")


def clean_listings_job(spark: SparkSession, detailed: DataFrame, output_uri: str) -> tuple[DataFrame, dict]:
    """Clean detailed listings, write them as Parquet, and return the written
    table with the run's counts (all, flagged, id-duplicate, repost rows),
    gathered while writing and written beside it as ``<output>_counts``."""
    counts = write_parquet_observed(clean_listings(detailed), output_uri, quality_count_metrics(), "cleaning_counts")
    _write_counts(spark, counts, output_uri)
    return spark.read.parquet(output_uri), dict(counts)


def enrich_listings_job(spark: SparkSession, cleaned: DataFrame, reviews: DataFrame, as_of: dt.date,
                        output_uri: str) -> DataFrame:
    """Enrich cleaned listings, write them as Parquet, and return the written table."""
    write_parquet(enrich_listings(cleaned, reviews, as_of), output_uri)
    return spark.read.parquet(output_uri)


def merge_price_history(spark: SparkSession, observations: DataFrame, history_uri: str) -> DataFrame:
    """Merge one or more scrapes' prices into the stored price history and return its new version.

    ``observations`` comes from ``price_history.price_observations``. Scrapes may
    come in any order, and one merged again changes nothing.
    """
    return write_next_version(merge_observations(read_latest_version(spark, history_uri), observations), history_uri)


def merge_quality_history(spark: SparkSession, listings: DataFrame, day: Column, history_uri: str) -> DataFrame:
    """Merge the scrapes in ``listings`` into the stored quality history and return how each column changed.

    Only the partitions of the scrapes' own days are written, so a scrape merged again replaces itself,
    and one that arrives late corrects the changes and totals of later days.
    """
    replace_partitions(scrape_quality(listings, day), history_uri, "scrape_date")
    return quality_changes(spark.read.parquet(history_uri))


def occupancy_job(spark: SparkSession, enriched: DataFrame, calendar: DataFrame, output_uri: str) -> DataFrame:
    """Add occupancy and a revenue estimate to enriched listings, write them with all columns, and return the written table."""
    write_parquet(add_occupancy(enriched, calendar), output_uri)
    return spark.read.parquet(output_uri)


def comparable_price_job(spark: SparkSession, cleaned: DataFrame, output_uri: str) -> DataFrame:
    """Suggest a price for every cleaned listing from its nearest comparables, write the suggestions, and return the written table."""
    write_parquet(comparable_prices(cleaned), output_uri)
    return spark.read.parquet(output_uri)


def resolve_reposts_job(spark: SparkSession, cleaned: DataFrame, output_uri: str) -> DataFrame:
    """Write the property of each listing id and return the written table. The numbers of
    ids and of distinct properties are written beside it as ``<output>_counts``."""
    metrics = [F.count(F.lit(1)).alias("listing_ids"), F.count_if(F.col("id") == F.col("property_id")).alias("properties")]
    _write_counts(spark, write_parquet_observed(same_properties(cleaned), output_uri, metrics, "property_counts"), output_uri)
    return spark.read.parquet(output_uri)


def build_star_schema(enriched: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions and the fact over enriched listings. The two
    dimensions of categories are computed at once, as the fact needs them too."""
    d_nbhd = broadcast_if_small(materialise(dim_neighbourhood(enriched)))
    d_rt = broadcast_if_small(materialise(dim_room_type(enriched)))
    return {
        "dim_host": dim_host(enriched),
        "dim_neighbourhood": d_nbhd,
        "dim_room_type": d_rt,
        "fact_listing": fact_listing(enriched, d_nbhd, d_rt),
    }


def publish_star_schema(spark: SparkSession, enriched: DataFrame, catalog_root: str,
                        run_timestamp: dt.datetime) -> DataFrame:
    """Replace the four star tables, then append one audit row per table.

    The dimensions are written first and the fact is keyed against the
    written dimensions, so its surrogate keys always resolve. Row counts are
    observed while each table is written. Audit rows are appended last, so a failed
    publication leaves no audit row. Returns ``(table_name, row_count)``.
    """
    dimensions = {
        "dim_host": dim_host(enriched),
        "dim_neighbourhood": dim_neighbourhood(enriched),
        "dim_room_type": dim_room_type(enriched),
    }
    # The three dimensions are independent Spark jobs; submitting them
    # together lets the scheduler run their stages side by side.
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        futures = {name: pool.submit(publish_table, df, catalog_root, name) for name, df in dimensions.items()}
        counts = {name: f.result() for name, f in futures.items()}
    published_nbhd = broadcast_if_small(read_table(spark, catalog_root, "dim_neighbourhood"))
    published_rt = broadcast_if_small(read_table(spark, catalog_root, "dim_room_type"))
    counts["fact_listing"] = publish_table(fact_listing(enriched, published_nbhd, published_rt), catalog_root,
                                           "fact_listing")
    rows = audit_rows(spark, run_timestamp, counts)
    append_audit(rows, catalog_root)
    return rows.select("table_name", "row_count")


def run_market_snapshot(spark: SparkSession, registry: MarketRegistry, market: str, output_root: str,
                        run_timestamp: dt.datetime) -> DataFrame:
    """Run one market end to end and return the audit rows it appended.

    An unknown market is rejected before anything is read or written.
    Reviews that cannot be read act as an empty table; any other unreadable
    input fails the run.
    """
    snapshot = registry.get(market)
    layout = RunLayout(output_root)
    tables = load_market_tables(spark, snapshot)
    # The quality report profiles the raw tables and shares nothing with
    # cleaning and enrichment, so it runs alongside them; it must finish
    # before anything is published.
    with ThreadPoolExecutor(max_workers=1) as pool:
        report = pool.submit(quality_report_job, tables, layout.quality_report)
        cleaned, _ = clean_listings_job(spark, tables["listings_detailed"], layout.cleaned)
        enriched = enrich_listings_job(spark, cleaned, tables["reviews"], snapshot.as_of, layout.enriched)
        report.result()
    published = publish_star_schema(spark, enriched, layout.catalog, run_timestamp)
    return audit_rows(spark, run_timestamp, {r["table_name"]: r["row_count"] for r in published.collect()})


def resume_from_cleaned(spark: SparkSession, cleaned_uri: str, reviews_uri: str, as_of: dt.date,
                        output_root: str, run_timestamp: dt.datetime, reviews_fmt: str | None = None) -> DataFrame:
    """Finish a run that stopped after cleaning: re-enrich from the cleaned
    Parquet it left, replace any partial outputs, publish, and append the
    audit rows once."""
    layout = RunLayout(output_root)
    cleaned = spark.read.parquet(cleaned_uri)
    reviews = read_reviews_or_empty(spark, reviews_uri, reviews_fmt)
    enriched = enrich_listings_job(spark, cleaned, reviews, as_of, layout.enriched)
    published = publish_star_schema(spark, enriched, layout.catalog, run_timestamp)
    return audit_rows(spark, run_timestamp, {r["table_name"]: r["row_count"] for r in published.collect()})
