"""The quality history against exact counts on rows made here."""

import datetime as dt

from pyspark.sql import functions as F

from roomlens.functions import parse_iso_date
from roomlens.plans import jobs

DAYS = ["2025-09-01", "2025-09-02", "2025-09-05"]


def made_up_rows():
    rows = [(DAYS[i % 3], i % (900 * (1 + i % 3)), None if i % (i % 3 + 2) == 0 else "n" * (i % 90)) for i in range(9000)]
    return [*rows, (None, -1, "lost"), ("2025-02-30", -2, "lost"), ("soon", -3, "lost")]


def test_history_equals_a_full_scan_in_any_order(spark, scratch):
    rows = made_up_rows()
    listings = spark.createDataFrame(rows, "last_scraped string, id long, name string")
    results = []
    for k, order in enumerate([DAYS, [DAYS[2], DAYS[0], DAYS[0], DAYS[1], DAYS[2]]]):
        for day in order:
            merged = jobs.merge_quality_history(spark, listings.where(F.col("last_scraped") == day), parse_iso_date("last_scraped"), f"{scratch}/{k}")
        results.append(sorted(map(tuple, merged.collect())))
    at_once = jobs.merge_quality_history(spark, listings, parse_iso_date("last_scraped"), f"{scratch}/all")
    assert results[0] == results[1] == sorted(map(tuple, at_once.collect())) and len(results[0]) == 9
    shares = {}
    for date, column, n, null_pct, change, unique, to_date in results[0]:
        at = ("last_scraped", "id", "name").index(column)
        own = [r[at] for r in rows if r[0] == date.isoformat()]
        so_far = {r[at] for r in rows if r[0] in DAYS and r[0] <= date.isoformat()} - {None}
        assert n == len(own) and null_pct == 100 * own.count(None) / n
        assert change == (None if date == dt.date(2025, 9, 1) else null_pct - shares[column])
        shares[column] = null_pct
        for found, exact in ((unique, len(set(own) - {None})), (to_date, len(so_far))):
            assert abs(found - exact) <= max(2, 0.05 * exact)


def test_columns_without_values_have_none(spark, scratch):
    listings = spark.createDataFrame([(DAYS[0], None)], "last_scraped string, name string")
    merged = jobs.merge_quality_history(spark, listings, parse_iso_date("last_scraped"), f"{scratch}/history")
    assert {(r.column, r.null_pct, r.n_unique_approx, r.n_unique_to_date_approx) for r in merged.collect()} == {
        ("name", 100.0, 0, 0), ("last_scraped", 0.0, 1, 1)}
