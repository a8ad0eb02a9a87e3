"""Rank tests, ANOVA and table profiles against the same figures worked out
from the tables with numpy."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from roomlens.plans import queries


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _rank_test(one, two, two_sided):
    """U by comparing all pairs, and the normal approximation's p-value."""
    one, two = one.dropna().to_numpy(float), two.dropna().to_numpy(float)
    u = (one[:, None] > two).sum() + (one[:, None] == two).sum() / 2
    n, pairs = len(one) + len(two), len(one) * len(two)
    ties = np.unique(np.concatenate((one, two)), return_counts=True)[1].astype(float)
    deviation = math.sqrt(pairs / 12 * (n + 1 - (ties ** 3 - ties).sum() / (n * (n - 1))))
    z = ((max(u, pairs - u) if two_sided else u) - pairs / 2 - 0.5) / deviation
    return u, min(1.0, math.erfc(z / math.sqrt(2)) / (1 if two_sided else 2))


def test_rank_tests_compare_all_pairs(spark, sf0001):
    detailed, summary = _read(sf0001, "listings_detailed"), _read(sf0001, "listings_summary")
    rating, superhost = detailed.review_scores_rating, detailed.host_is_superhost
    many = summary.number_of_reviews > 10
    few = summary.number_of_reviews <= 10
    for query, expected in (
        (queries.mann_whitney_superhost_rating, _rank_test(rating[superhost == "t"], rating[superhost == "f"], False)),
        (queries.mann_whitney_review_volume_price, _rank_test(summary.price[many], summary.price[few], True)),
    ):
        row = query(spark, sf0001).first()
        assert (row["u"], row["p_value"]) == pytest.approx(expected, rel=1e-5, abs=1e-9)


def test_anova_splits_the_variance(spark, sf001):
    summary = _read(sf001, "listings_summary")
    large = summary.groupby("neighbourhood").filter(lambda g: len(g) >= 30).dropna(subset=["price"])
    groups = [g.price.to_numpy(float) for _, g in large.groupby("neighbourhood")]
    between = sum(len(g) * (g.mean() - large.price.mean()) ** 2 for g in groups)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    row = queries.anova_neighbourhood_price(spark, sf001).first()
    assert (row["k"], row["n"]) == (len(groups), len(large))
    assert row["f_stat"] == pytest.approx(between / (len(groups) - 1) / (within / (len(large) - len(groups))))
    assert row["eta_squared"] == pytest.approx(between / (between + within))


def test_hypothesis_summary_repeats_the_single_tests(spark, sf0001):
    rows = {r["hypothesis"]: r for r in queries.hypothesis_test_summary(spark, sf0001).collect()}
    assert sorted(rows) == ["H1", "H2", "H3", "H4"]
    singles = (queries.mann_whitney_room_type_price, queries.mann_whitney_superhost_rating, queries.mann_whitney_review_volume_price)
    for name, query in zip(("H1", "H2", "H3"), singles):
        one = query(spark, sf0001).first()
        assert (rows[name]["statistic"], rows[name]["p_value"]) == pytest.approx((one["u"], one["p_value"]))
    effects = {r["hypothesis"]: r["d"] for r in queries.cohens_d_effects(spark, sf0001).collect()}
    assert {h: rows[h]["effect_size"] for h in effects} == pytest.approx(effects)


def test_profiles_state_every_table_and_column(spark, sf0001):
    shapes = queries.profile_shape(spark, sf0001).toPandas()
    for name in queries.PROFILED_TABLES:
        table, own = _read(sf0001, name), shapes[shapes.table == name].sort_values("position")
        assert own.column.tolist() == table.columns.tolist()
        assert set(own.table_rows) == {len(table)} and set(own.n_columns) == {table.shape[1]}

    report = queries.quality_report_job(spark, sf0001).where("table like '%detailed%'").toPandas().set_index("column")
    detailed = _read(sf0001, "listings_detailed")
    assert set(report.table_rows) == {len(detailed)}
    assert report.null_count["id"] == detailed.id.isna().sum() and report.n_unique["id"] == detailed.id.nunique()
