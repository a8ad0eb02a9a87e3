"""Price history, price drivers and amenity premiums against brute force on rows made here."""

import datetime as dt
import itertools
import json
import os
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomlens.functions.text import MISSING_TOKENS
from roomlens.operators import price_history, regression
from roomlens.plans import jobs, queries
from roomlens.sources import sinks

LISTING = "id long, last_scraped date, price double"


def day(n):
    return dt.date(2025, 9, 1) + dt.timedelta(n)


def periods(df):
    return sorted((tuple(r) for r in df.select(*price_history.PERIOD_COLUMNS).collect()), key=str)


def test_history_does_not_depend_on_the_order_or_number_of_merges(spark, scratch):
    rng = random.Random(3)
    rows = [(i, day(d), rng.choice([80.0, 95.0, None])) for i in range(12) for d in range(5) if rng.random() < 0.8]
    rows += [(1, day(2), 99.0), (1, day(2), 70.0), (2, None, 5.0)]
    observed = price_history.price_observations(spark.createDataFrame(rows, LISTING))
    whole = periods(price_history.merge_observations(None, observed))
    for k, order in enumerate([(0, 1, 2, 3, 4), (4, 2, 0, 3, 1), (3, 3, 1, 4, 0, 2, 1)]):
        for d in order:
            merged = jobs.merge_price_history(spark, observed.where(F.col("day") == day(d)), f"{scratch}/history{k}")
        assert periods(merged) == whole
    best = {}
    for i, d, price in rows:
        if d is not None:
            best[i, d] = max((p for p in (price, best.get((i, d))) if p is not None), default=None)
    expected = []
    for i in {i for i, _ in best}:
        changes = []
        for d in sorted(d for j, d in best if j == i):
            if not changes or changes[-1][1] != best[i, d]:
                changes.append((d, best[i, d]))
        for k, (start, price) in enumerate(changes):
            before = changes[k - 1][1] if k else None
            change = None if price is None or before is None else price - before
            expected.append((i, start, changes[k + 1][0] if k + 1 < len(changes) else None, price, change, k + 1 == len(changes)))
    assert whole == sorted(expected, key=str)


def test_history_splits_a_period_when_a_scrape_arrives_late(spark):
    early = price_history.merge_observations(None, spark.createDataFrame([(1, day(1), 80.0), (1, day(3), 80.0)], "id long, day date, price double"))
    late = price_history.merge_observations(early, spark.createDataFrame([(1, day(2), 95.0)], "id long, day date, price double"))
    assert periods(late) == [(1, day(1), day(2), 80.0, None, False), (1, day(2), day(3), 95.0, 15.0, False), (1, day(3), None, 80.0, -15.0, True)]


def test_a_failed_version_is_neither_read_nor_overwritten(spark, scratch):
    uri = f"{scratch}/table"
    assert sinks.read_latest_version(spark, uri) is None
    sinks.write_next_version(spark.range(3), uri)
    os.makedirs(f"{uri}/version=2")  # what a writer that was stopped leaves behind
    assert sinks.read_latest_version(spark, uri).count() == 3
    sinks.write_next_version(sinks.read_latest_version(spark, uri).where("id > 0"), uri)
    assert sorted(os.listdir(uri)) == ["version=1", "version=2", "version=3"] and sinks.read_latest_version(spark, uri).count() == 2


def test_least_squares_equals_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 3)) * [1, 20, 300] + [0, 5, 1000]
    x[:, 2] += 250 * x[:, 0]
    y = 4 + x @ [3, -0.5, 0.01] + rng.normal(size=80)
    rows = [(float(t), *map(float, v)) for t, v in zip(y, x)]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, 1.0), (1.0, None, 1.0, 1.0)], "y double, a double, b double, c double")
    got = {r.term: r for r in regression.least_squares(df, "y", ["a", "b", "c"]).collect()}
    full = np.column_stack((np.ones(80), x))
    beta = np.linalg.lstsq(full, y, rcond=None)[0]
    errors = np.sqrt(((y - full @ beta) ** 2).sum() / 76 * np.diag(np.linalg.inv(full.T @ full)))
    assert np.allclose([got[t].coefficient for t in ("intercept", "a", "b", "c")], beta, rtol=1e-8)
    assert np.allclose([got[t].std_error for t in ("intercept", "a", "b", "c")], errors, rtol=1e-8)
    assert {r.n for r in got.values()} == {80} and got["intercept"].vif is None
    for k, term in enumerate("abc"):
        others = np.delete(full, k + 1, axis=1)
        rest = x[:, k] - others @ np.linalg.lstsq(others, x[:, k], rcond=None)[0]
        assert np.isclose(got[term].vif, ((x[:, k] - x[:, k].mean()) ** 2).sum() / (rest ** 2).sum(), rtol=1e-8)
        assert got[term].significant == (abs(got[term].t_value) > 1.9917)  # two-sided 5% at 76 degrees of freedom


@pytest.mark.parametrize("rows", [
    [(float(i), float(i % 5), 2.0 * (i % 5) + 1) for i in range(30)],  # one feature follows from the other
    [(float(i), float(i % 5), 7.0) for i in range(30)],  # one does not vary
    [(1.0, 2.0, 3.0), (2.0, 5.0, 1.0), (0.0, 1.0, 1.0)],  # as many rows as terms
    [],
])
def test_least_squares_without_a_unique_answer_is_null(spark, rows):
    got = regression.least_squares(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [(t, len(rows), None, None, None, None, None) for t in ("intercept", "a", "b")]


def test_loaded_listings_hold_no_missing_value_tokens(spark, data_root):
    hosts = queries.dim_host(spark, os.path.join(data_root, "sf0.1"))
    assert hosts.where(F.col("host_response_rate").isin(*MISSING_TOKENS) | F.col("host_name").isin(*MISSING_TOKENS)).count() == 0
    assert hosts.where("host_response_rate is null").count() > 0
