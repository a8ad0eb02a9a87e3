"""Sketch-based queries stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from roomlens.plans import queries


def _rank_ok(values, estimate, q, tolerance):
    """``estimate`` is an input value whose rank range contains a rank within
    ``tolerance * n`` of the exact rank q (n - 1), or within one rank where
    that is less: below that, an exact rank between two distinct values has
    no input value close enough."""
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    lo = values.index(estimate)
    hi = n - 1 - values[::-1].index(estimate)
    target = q * (n - 1)
    slack = max(tolerance * n, 1.0)
    return lo - slack <= target <= hi + slack


def test_price_quantiles_approx_rank_error(spark, sf001):
    row = queries.price_quantiles_approx(spark, sf001).first()
    prices = [r["price"] for r in queries.table(spark, sf001, "listings_summary").where("price IS NOT NULL").collect()]
    assert row["max_price"] == max(prices)
    for name, q in (("p99", 0.99), ("p95", 0.95), ("median", 0.5)):
        assert _rank_ok(prices, row[name], q, 0.001), name


def test_neighbourhood_median_approx_rank_error(spark, sf001):
    approx = {r["neighbourhood_cleansed"]: r for r in queries.neighbourhood_aggregates_approx(spark, sf001).collect()}
    exact = {r["neighbourhood_cleansed"]: r for r in queries.neighbourhood_aggregates(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    by_group = {}
    for r in queries.cleaned_listings(spark, sf001).where(F.col("price").isNotNull()).select(
            "neighbourhood_cleansed", "price").collect():
        by_group.setdefault(r["neighbourhood_cleansed"], []).append(r["price"])
    for name, row in approx.items():
        assert row["nbhd_listing_count"] == exact[name]["nbhd_listing_count"]
        prices = by_group.get(name, [])
        if not prices:
            assert row["nbhd_median_price_approx"] is None
        else:
            assert _rank_ok(prices, row["nbhd_median_price_approx"], 0.5, 0.01), name


def test_profile_columns_approx_error(spark, sf001):
    exact = {(r["table"], r["column"]): r for r in queries.profile_columns(spark, sf001).collect()}
    approx = {(r["table"], r["column"]): r for r in queries.profile_columns_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, row in approx.items():
        truth = exact[key]["n_unique"]
        assert row["null_count"] == exact[key]["null_count"] and row["null_pct"] == exact[key]["null_pct"]
        if truth < 40:
            assert abs(row["n_unique_approx"] - truth) <= 2, key
        else:
            assert abs(row["n_unique_approx"] - truth) <= 0.05 * truth, key
