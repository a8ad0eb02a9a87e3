"""End-to-end runs: row and column invariants, replacement on rerun, the
audit trail, unknown markets and unreadable reviews."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roomlens.plans import jobs
from roomlens.sources.market import MarketRegistry, UnknownMarketError, load_market_tables, snapshot_from_folder
from roomlens.sources.sinks import read_audit, read_table

TS1 = dt.datetime(2025, 9, 26, 1, 0)
TS2 = dt.datetime(2025, 9, 26, 2, 0)


def _registry(folder):
    return MarketRegistry([snapshot_from_folder("m", folder, "2025-09-26")])


def test_full_run_keeps_rows_and_replaces_on_rerun(spark, sf0001, scratch):
    registry = _registry(sf0001)
    first = {r["table_name"]: r["row_count"] for r in jobs.run_market_snapshot(spark, registry, "m", scratch, TS1).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.run_market_snapshot(spark, registry, "m", scratch, TS2).collect()}
    assert first == second
    detailed = spark.read.parquet(f"{sf0001}/listings_detailed.parquet")
    layout = jobs.RunLayout(scratch)
    cleaned, enriched = spark.read.parquet(layout.cleaned), spark.read.parquet(layout.enriched)
    assert cleaned.count() == enriched.count() == detailed.count() == first["fact_listing"]
    assert (len(cleaned.columns), len(enriched.columns)) == (82, 92)
    fact = read_table(spark, layout.catalog, "fact_listing")
    assert len(fact.columns) == 17 and fact.count() == detailed.count()
    assert fact.where(F.col("neighbourhood_id").isNull() | F.col("room_type_id").isNull()).count() == 0
    assert first["dim_host"] == detailed.select("host_id").distinct().count()
    audit = read_audit(spark, layout.catalog)
    assert audit.count() == 8
    assert {r["run_timestamp"] for r in audit.collect()} == {TS1, TS2}
    report = spark.read.option("header", True).csv(layout.quality_report)
    assert report.count() == 18 + 79 + 2 + 5


def test_changed_rerun_leaves_nothing_of_the_earlier_version(spark, sf0001, sf001, scratch):
    jobs.run_market_snapshot(spark, _registry(sf001), "m", scratch, TS1)
    jobs.run_market_snapshot(spark, _registry(sf0001), "m", scratch, TS2)
    catalog = jobs.RunLayout(scratch).catalog
    detailed = spark.read.parquet(f"{sf0001}/listings_detailed.parquet")
    assert read_table(spark, catalog, "fact_listing").count() == detailed.count()


def test_unknown_market_is_rejected_before_writing(spark, sf0001, scratch):
    target = os.path.join(scratch, "never")
    with pytest.raises(UnknownMarketError):
        jobs.run_market_snapshot(spark, _registry(sf0001), "elsewhere", target, TS1)
    assert not os.path.exists(target)


def test_unreadable_reviews_become_an_empty_table(spark, sf0001, scratch):
    snapshot = snapshot_from_folder("m", sf0001, "2025-09-26")
    snapshot.uris["reviews"] = os.path.join(scratch, "missing.parquet")
    tables = load_market_tables(spark, snapshot)
    assert tables["reviews"].count() == 0
    assert tables["reviews"].columns == ["listing_id", "id", "date", "reviewer_id", "comments"]


def test_unreadable_listings_fail_the_load(spark, sf0001, scratch):
    snapshot = snapshot_from_folder("m", sf0001, "2025-09-26")
    snapshot.uris["listings_detailed"] = os.path.join(scratch, "missing.parquet")
    with pytest.raises(Exception):
        load_market_tables(spark, snapshot)


def test_resume_matches_an_uninterrupted_run(spark, sf0001, scratch):
    whole, resumed = os.path.join(scratch, "whole"), os.path.join(scratch, "resumed")
    expected = jobs.run_market_snapshot(spark, _registry(sf0001), "m", whole, TS1).collect()
    tables = load_market_tables(spark, _registry(sf0001).get("m"))
    layout = jobs.RunLayout(resumed)
    jobs.clean_listings_job(spark, tables["listings_detailed"], layout.cleaned)
    got = jobs.resume_from_cleaned(spark, layout.cleaned, f"{sf0001}/reviews.parquet", dt.date(2025, 9, 26),
                                   resumed, TS1).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    for name in jobs.STAR_TABLES:
        a = read_table(spark, jobs.RunLayout(whole).catalog, name)
        b = read_table(spark, layout.catalog, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert read_audit(spark, layout.catalog).count() == 4


def test_load_binds_declared_schema_and_nulls_tokens(spark, scratch):
    path = os.path.join(scratch, "summary.csv")
    # Made-up rows for the test, with the columns in a different order than declared.
    with open(path, "w", encoding="utf-8") as f:
        f.write('price,id,name,host_id,neighbourhood,room_type\n')
        f.write('"12.5",1,"A ""quoted""\nname",7,N/A,Private room\n')
        f.write('NA,2,None,7,Aster Quay,\n')
    from roomlens.sources.readers import read_declared
    from roomlens.sources.schemas import LISTINGS_SUMMARY
    rows = read_declared(spark, path, LISTINGS_SUMMARY).orderBy("id").collect()
    assert rows[0]["price"] == 12.5 and rows[0]["name"] == 'A "quoted"\nname' and rows[0]["neighbourhood"] is None
    assert rows[1]["price"] is None and rows[1]["name"] is None and rows[1]["room_type"] is None
