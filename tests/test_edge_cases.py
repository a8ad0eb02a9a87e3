"""Hand-worked cases for the parsing, cleaning, enrichment, market and
statistics operators, on small rows built here (odd values included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roomlens.functions import parse_bathrooms_text, parse_flag, parse_iso_date, parse_price_text, student_t_975
from roomlens.operators import cleaning, distribution, enrichment, market, profiling, stats, warehouse


def col_values(df, name):
    return [r[name] for r in df.collect()]


def test_parse_price(spark):
    raw = ["$1,595.00", "$0.00", "-$5", "ask", "nan", "inf", "12d", None, " $164.00 ", "1e999", "+.5"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, p string").orderBy("i")
    got = col_values(df.select(parse_price_text("p").alias("v")), "v")
    assert got == [1595.0, 0.0, -5.0, None, None, None, None, None, 164.0, None, 0.5]


def test_parse_bathrooms(spark):
    raw = ["1.5 baths", "Half-bath", "2 and a half baths", "0 baths", "Shared bath", None, "Private HALF-bath"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, t string").orderBy("i")
    got = col_values(df.select(parse_bathrooms_text("t").alias("v")), "v")
    assert got == [1.5, 0.5, 0.5, 0.0, None, None, 0.5]


def test_backfill_bathrooms_is_a_whole_column_test(spark):
    all_null = spark.createDataFrame([(1, None, "2 baths"), (2, None, "2 baths")], "id int, bathrooms double, bathrooms_text string")
    some = spark.createDataFrame([(1, 1.0, "2 baths"), (2, None, "2 baths")], "id int, bathrooms double, bathrooms_text string")
    assert col_values(cleaning.backfill_bathrooms(all_null).orderBy("id"), "bathrooms") == [2.0, 2.0]
    assert col_values(cleaning.backfill_bathrooms(some).orderBy("id"), "bathrooms") == [1.0, None]


def test_dates_are_strict(spark):
    raw = ["2024-02-29", "2025-02-30", "unknown", "", None, "2025-9-26", " 2025-09-26"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, d string").orderBy("i")
    got = col_values(df.select(parse_iso_date("d").alias("v")), "v")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_flags_and_trimming(spark):
    df = spark.createDataFrame([(1, "t", " Private room\t"), (2, "f", "Entire home/apt"), (3, "T", None),
                                (4, "true", " Hotel room ")], "id int, f string, c string").orderBy("id")
    assert col_values(df.select(parse_flag("f").alias("v")), "v") == [True, False, None, None]
    trimmed = cleaning.trim_categories(df, ("c",))
    assert col_values(trimmed, "c") == ["Private room", "Entire home/apt", None, "Hotel room"]
    assert col_values(cleaning.trim_categories(trimmed, ("c",)), "c") == col_values(trimmed, "c")


def test_validation_flags(spark):
    df = spark.createDataFrame(
        [(1, 0.0, None, 181.0, 0), (2, None, 90.0, -180.0, None), (3, -5.0, 95.0, 10.0, 3)],
        "id int, price double, latitude double, longitude double, minimum_nights int").orderBy("id")
    got = col_values(df.select(cleaning.validation_flags_column(df).alias("v")), "v")
    assert got == [
        "negative_or_zero_price;invalid_latitude;invalid_longitude;invalid_minimum_nights;",
        "",
        "negative_or_zero_price;invalid_latitude;",
    ]


def test_repost_flags_treat_nulls_as_equal(spark):
    rows = [(1, None, 7, 1.0, 2.0), (2, None, 7, 1.0, 2.0), (3, None, 7, 1.0, 2.0), (4, "a", 7, 1.0, 2.0),
            (5, "A", 7, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "id int, name string, host_id int, latitude double, longitude double")
    flagged = cleaning.flag_repost_duplicates(df).orderBy("id")
    assert col_values(flagged, "is_fuzzy_duplicate") == [True, True, True, False, False]
    dup = profiling.profile_duplicate_rows(df.drop("id"), "t").first()
    assert (dup["table_rows"], dup["duplicate_rows"]) == (5, 2)


def test_repost_flags_without_key_columns(spark):
    df = spark.createDataFrame([(1,), (1,)], "id int")
    assert col_values(cleaning.flag_repost_duplicates(df), "is_fuzzy_duplicate") == [False, False]
    assert col_values(cleaning.flag_id_duplicates(df), "is_id_duplicate") == [True, True]


def test_derived_fields(spark):
    rows = [(1, dt.date(2020, 9, 26), dt.date(2025, 9, 20), 3, 1000.0, 3.0),
            (2, dt.date(2025, 9, 27), dt.date(2024, 9, 26), 12, 2001.0, 8.0),
            (3, None, None, 0, 1000.0, 0.0)]
    df = spark.createDataFrame(rows, "id int, host_since date, first_review date, number_of_reviews int, "
                                     "price double, bedrooms double")
    out = enrichment.derived_fields(df, "2025-09-26").orderBy("id").collect()
    assert [r["host_tenure_years"] for r in out] == [5.0, -0.0, None]
    assert [r["review_frequency_derived"] for r in out] == [3.0, 1.001, None]
    assert [r["price_per_bedroom"] for r in out] == [333.33, 250.12, None]


def test_review_summary_counts_bad_dates_and_join_keeps_unreviewed(spark):
    reviews = spark.createDataFrame([(1, 10, "2025-01-01"), (1, 11, "unknown"), (1, None, "2025-02-30"),
                                     (2, 12, "2024-05-05"), (9, 13, "2025-10-02")], "listing_id long, id long, date string")
    summary = enrichment.review_summary(reviews)
    got = {r["listing_id"]: (r["review_count_raw"], r["first_review_date"]) for r in summary.collect()}
    assert got == {1: (2, dt.date(2025, 1, 1)), 2: (1, dt.date(2024, 5, 5)), 9: (1, dt.date(2025, 10, 2))}
    listings = spark.createDataFrame([(1,), (3,)], "id long")
    joined = {r["id"]: r["review_count_raw"] for r in enrichment.join_review_summary(listings, summary).collect()}
    assert joined == {1: 2, 3: None}


def test_exact_quantiles(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0)], "price double")
    row = distribution.price_quantiles(df).first()
    assert row["median"] == pytest.approx(2.5)
    assert row["p99"] == pytest.approx(9.79)
    assert row["max_price"] == 10.0
    empty = spark.createDataFrame([(None,)], "price double")
    assert tuple(distribution.price_quantiles(empty).first()) == (None, None, None, None)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 10.0, None)], "v double")
    rows = distribution.histogram(df, "v", 5).collect()
    assert [r["n"] for r in rows] == [2, 1, 0, 0, 1]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in distribution.histogram(same, "v", 5).collect()] == [(1, 3.0, 3.0, 2)]


def test_host_tiers_and_first_known_values(spark):
    rows = []
    for host, n in ((1, 1), (2, 2), (3, 5), (4, 6), (5, 20), (6, 21)):
        rows += [(host * 100 + i, host, None if i == 0 else f"h{host}", "t" if i == 1 else None,
                  "2025-09-26") for i in range(n)]
    df = spark.createDataFrame(rows, "id long, host_id long, host_name string, host_is_superhost string, "
                                     "last_scraped string")
    got = {r["host_id"]: (r["host_type"], r["host_name"]) for r in market.host_portfolio(df).collect()}
    assert got == {1: ("Single (1)", None), 2: ("Small (2-5)", "h2"), 3: ("Small (2-5)", "h3"),
                   4: ("Medium (6-20)", "h4"), 5: ("Medium (6-20)", "h5"), 6: ("Large (20+)", "h6")}
    host_dim = warehouse.dim_host(df.withColumn("host_since", F.lit(None).cast("date")))
    assert {r["host_id"]: r["host_name"] for r in host_dim.collect()}[2] is None


def test_room_type_ids_by_first_appearance(spark):
    rows = [(1, "B", "x", "2025-09-26"), (2, "A", "y", "2025-09-26"), (3, "B", "x", "2025-09-26"),
            (4, None, None, "2025-09-26"), (5, None, None, None)]
    df = spark.createDataFrame(rows, "id long, room_type string, property_type string, last_scraped string")
    got = {(r["room_type"], r["property_type"]): r["room_type_id"] for r in warehouse.dim_room_type(df).collect()}
    assert got == {("B", "x"): 1, ("A", "y"): 2, (None, None): 3}


def _cohorts(spark, a, b):
    rows = [(float(v), 1) for v in a] + [(float(v), 2) for v in b]
    return spark.createDataFrame(rows, "v double, c int")


def test_mann_whitney_known_values(spark):
    df = _cohorts(spark, (3, 4, 4, 6), (1, 2, 4))
    one = stats.mann_whitney(df, "v", F.col("c"), "greater").first()
    assert one["u"] == 10.0
    assert one["z"] == pytest.approx(1.2841, abs=1e-4)
    assert one["p_value"] == pytest.approx(0.0995, abs=1e-4)
    assert (one["median1"], one["median2"]) == (4.0, 2.0)
    two = stats.mann_whitney(df, "v", F.col("c"), "two-sided").first()
    assert two["u"] == 10.0
    assert two["p_value"] == pytest.approx(0.1991, abs=1e-4)


def test_mann_whitney_empty_cohort(spark):
    df = _cohorts(spark, (1.0, 2.0), ())
    row = stats.mann_whitney(df, "v", F.col("c")).first()
    assert row["n2"] == 0 and row["u"] is None and row["p_value"] is None


def test_cohens_d(spark):
    row = stats.cohens_d(_cohorts(spark, (2, 4, 6), (1, 3, 5)), "v", F.col("c")).first()
    assert row["d"] == pytest.approx(0.5)
    assert row["label"] == "medium"


def test_anova_and_eta_squared(spark):
    rows = [("a", float(v)) for v in (1, 2, 3)] + [("b", float(v)) for v in (2, 3, 4)] + \
           [("c", float(v)) for v in (6, 7, 8)]
    df = spark.createDataFrame(rows, "g string, v double")
    row = stats.anova_oneway(df, "g", "v", min_rows=1).first()
    assert row["f_stat"] == pytest.approx(21.0)
    assert row["p_value"] == pytest.approx(0.001953, abs=1e-6)
    assert row["eta_squared"] == pytest.approx(0.875)
    assert row["label"] == "large" and row["significant"] is True


def test_mean_ci(spark):
    df = spark.createDataFrame([("r", float(v)) for v in range(1, 11)] + [("empty", None)], "g string, v double")
    got = {r["g"]: r for r in stats.mean_ci(df, "g", "v").collect()}
    assert got["r"]["mean"] == 5.5
    assert got["r"]["ci_low"] == pytest.approx(3.3341, abs=1e-4)
    assert got["r"]["ci_high"] == pytest.approx(7.6659, abs=1e-4)
    assert got["empty"]["n"] == 0 and got["empty"]["mean"] is None and got["empty"]["ci_low"] is None


def test_student_t_quantiles(spark):
    df = spark.createDataFrame([(n,) for n in (1, 9, 29, 30, 100, 5000)], "n int").orderBy("n")
    got = col_values(df.select(student_t_975("n").alias("t")), "t")
    expected = [12.7062047362, 2.26215716280, 2.04522964213, 2.04227245630, 1.98397151845, 1.96043855124]
    assert all(math.isclose(a, b, rel_tol=2e-8) for a, b in zip(got, expected))


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, None, 7.0), (3.0, 2.0, 7.0), (4.0, 5.0, 7.0)],
                               "x double, y double, k double")
    got = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.8910, abs=1e-4)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "k")] is None
    assert len(got) == 9
