"""Occupancy, free runs, seasonality, review words and the weekend test on hand-worked rows."""

import datetime as dt
import math

import pytest

from roomlens.operators import activity, review_words
from roomlens.plans import queries

CALENDAR = "listing_id long, date string, available string, minimum_nights long"


def nights(spark, listing, states, minimum):
    """One row per night from 1 October 2025; several letters for a night are several rows."""
    rows = [(listing, f"2025-10-{day:02}", state, minimum) for day, several in enumerate(states, 1) for state in several]
    return spark.createDataFrame(rows, CALENDAR)


def test_occupancy_counts_a_night_once_and_keeps_repeated_listings(spark):
    calendar = nights(spark, 1, ["t", "f", "f", "tf"], 1).union(nights(spark, 9, ["t"], 1))
    calendar = calendar.union(spark.createDataFrame([(1, "2025-02-30", "f", 1)], CALENDAR))
    listings = spark.createDataFrame([(1, 100.0), (1, None), (2, 50.0)], "id long, price double")
    got = sorted((tuple(r) for r in activity.add_occupancy(listings, calendar).collect()), key=str)
    assert got == [(1, 100.0, 4, 3, 0.75, 300.0), (1, None, 4, 3, 0.75, None), (2, 50.0, None, None, None, None)]


def test_free_runs_are_stays_gaps_or_undecided(spark):
    calendar = nights(spark, 1, "ttftttft", 3).union(nights(spark, 2, ["t", "tf", "tt"], None))
    got = sorted((tuple(r) for r in activity.bookable_stays(calendar).collect()))
    day = lambda n: dt.date(2025, 10, n)
    assert got == [(1, day(1), 2, 3, False), (1, day(4), 3, 3, True), (1, day(8), 1, 3, None), (2, day(1), 1, None, None), (2, day(3), 1, None, None)]


def test_an_even_flow_of_reviews_has_no_season(spark):
    months = [f"{2020 + m // 12}-{m % 12 + 1:02}-15" for m in range(36)]
    reviews = spark.createDataFrame([(d,) for d in months + ["2023-01-01", "unknown"]], "date string")
    got = {r.month: (r.n_years, r.seasonal_index) for r in activity.review_seasonality(reviews, dt.date(2023, 1, 20)).collect()}
    assert got == {m: (2, 1.0) for m in range(1, 13)}
    assert activity.review_seasonality(reviews.limit(0), dt.date(2023, 1, 20)).collect() == []


def test_typical_words_of_a_neighbourhood(spark):
    comments = [(1, "Sea<br/>view, SEA!"), (1, "the sea"), (1, None), (2, "the bus"), (2, "the été 2 bus"), (3, "sea")]
    places = spark.createDataFrame([(1, "Port"), (1, None), (2, "Mill")], "id long, neighbourhood_cleansed string")
    found = review_words.distinctive_words(spark.createDataFrame(comments, "listing_id long, comments string"), places, 2).collect()
    got = {(r.neighbourhood_cleansed, r.word): r for r in found}
    assert set(got) == {("Port", "sea"), ("Port", "view"), ("Mill", "bus"), ("Mill", "the")}
    sea = got["Port", "sea"]
    table = ((2, 1), (1, 2))
    expected = 2 * sum(o * math.log(o * 6 / (sum(row) * (table[0][j] + table[1][j]))) for row in table for j, o in enumerate(row))
    assert (sea.n_reviews, sea.share, sea.share_elsewhere) == (2, 2 / 3, 1 / 3) and sea.log_likelihood == pytest.approx(expected)


def test_weekend_prices_are_ranked_against_weekdays(spark, scratch):
    weekend, weekday = ["2025-10-04", "2025-10-05", "2025-10-11", "2025-10-12"], ["2025-10-01", "2025-10-02", "2025-10-03"]
    rows = [*zip(weekend, ["$3.00", "4", "4", "6"]), *zip(weekday, ["1", "2", "4"]), ("2025-10-04", None), ("2025-13-04", "9")]
    spark.createDataFrame(rows, "date string, price string").write.parquet(f"{scratch}/calendar.parquet")
    found = queries.weekend_price_test(spark, scratch).first()
    assert (found.n1, found.n2, found.median1, found.median2, found.u) == (4, 3, 4.0, 2.0, 10.0) and round(found.p_value, 4) == 0.1991
    spark.createDataFrame([("2025-10-04", None)], "date string, price string").write.parquet(f"{scratch}/empty/calendar.parquet")
    assert tuple(queries.weekend_price_test(spark, f"{scratch}/empty").first()) == (0, 0, None, None, None, None, None, None)
