"""Calendar, host response and review activity on hand-worked rows."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from roomlens.operators import activity
from roomlens.plans import jobs, queries
from roomlens.sources import readers
from roomlens.sources.readers import read_reviews_or_empty


def test_availability_counts_a_night_once_and_blames_any_other_answer(spark):
    calendar = spark.createDataFrame(
        [(1, "2025-10-01", "t"), (1, "2025-10-01", "t"), (2, "2025-10-01", "t"), (2, "2025-10-01", "f"),
         (3, "2025-10-01", "t"), (1, "2025-02-30", "t")], "listing_id long, date string, available string")
    cleaned = spark.createDataFrame([(1, "B"), (1, "A"), (2, "A"), (2, None), (9, "A")], "id long, neighbourhood_cleansed string")
    got = {r[0]: tuple(r[1:]) for r in activity.availability_by_neighbourhood(calendar, cleaned).collect()}
    night = dt.date(2025, 10, 1)
    assert got == {"A": (night, 2, 1, 0.5), None: (night, 1, 1, 1.0)}


def test_response_profile_weighs_hosts_alike_and_skips_unknown_rates(spark):
    rows = [(1, " 90% ", "N/A"), (2, "50%", "101%"), (3, "100%", "80%"), (3, "80%", None), (4, "", "-5%")]
    got = activity.host_response_profile(spark.createDataFrame(rows, "host_id long, host_response_rate string, host_acceptance_rate string"))
    assert {tuple(r) for r in got.collect()} == {("Single (1)", 3, 2, 70.0, 70.0, 0, None, None), ("Small (2-5)", 1, 1, 90.0, 90.0, 1, 80.0, 80.0)}


def test_reviews_by_month_keeps_invalid_dates_under_null(spark):
    rows = [(7, "2025-01-31"), (7, "2025-01-01"), (7, "2025-02-30")]
    got = activity.reviews_by_month(spark.createDataFrame(rows, "listing_id long, date string")).collect()
    assert {tuple(r) for r in got} == {(7, dt.date(2025, 1, 1), 2), (7, None, 1)}


def test_damaged_reviews_count_as_an_empty_table(spark, sf001, scratch):
    reviews = queries.table(spark, sf001, "reviews").coalesce(1)
    for kind, suffix, options in (("csv", "csv.gz", {"header": True, "compression": "gzip"}), ("parquet", "parquet", {})):
        folder = os.path.join(scratch, kind)
        reviews.write.format(kind).options(**options).save(folder)
        part = next(f for f in os.listdir(folder) if f.startswith("part-"))
        with open(os.path.join(folder, part), "rb") as file:
            data = file.read()
        # Damage made for the test: a cut gzip stream, and zeros over Parquet pages.
        damaged = data[:len(data) // 2] if kind == "csv" else data[:400] + bytes(len(data) // 2) + data[400 + len(data) // 2:]
        path = os.path.join(scratch, f"reviews.{suffix}")
        with open(path, "wb") as file:
            file.write(damaged)
        assert read_reviews_or_empty(spark, path).count() == 0


def test_reviews_are_not_emptied_when_their_checkpoint_cannot_be_written(spark, scratch, monkeypatch):
    spark.range(9).selectExpr("id AS listing_id", "id").write.parquet(f"{scratch}/reviews.parquet")
    with open(f"{scratch}/file", "w"):
        pass

    def into_a_file(df):
        df.write.parquet(f"{scratch}/file/checkpoint")
        return df

    assert read_reviews_or_empty(spark, f"{scratch}/missing.parquet").count() == 0
    monkeypatch.setattr(readers, "materialise", into_a_file)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_reviews_or_empty(spark, f"{scratch}/reviews.parquet")


def test_cleaning_writes_its_counts_beside_the_table(spark, sf001, scratch):
    cleaned, counts = jobs.clean_listings_job(spark, queries.table(spark, sf001, "listings_detailed"), f"{scratch}/cleaned")
    assert spark.read.parquet(f"{scratch}/cleaned_counts").first().asDict() == counts
    assert cleaned.count() in counts.values()


def test_host_dimension_reads_no_reviews(spark, sf001):
    plan = queries.dim_host(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "reviewer_id" not in plan and "listing_id" not in plan
