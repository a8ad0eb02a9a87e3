"""Plan properties: filters and projections reach the scan, no Python UDF
runs in relational queries, and results do not depend on partitioning."""

import pytest

from roomlens.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["avg_price_by_neighbourhood", "clean_listings_job", "review_summary",
                                  "profile_columns", "mann_whitney_room_type_price", "correlation_matrix"])
def test_no_python_udf_in_plan(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_reaches_the_scan(spark, sf0001):
    df = queries.geo_bounds(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<latitude:double,longitude:double>" in plan
    assert "IsNotNull(latitude)" in plan


def test_results_survive_repartition(spark, sf0001):
    from roomlens.operators import cleaning
    detailed = queries.table(spark, sf0001, "listings_detailed")
    a = cleaning.clean_listings(detailed).select("id", "validation_flags", "is_id_duplicate", "is_fuzzy_duplicate")
    b = cleaning.clean_listings(detailed.repartition(5)).select("id", "validation_flags", "is_id_duplicate",
                                                                "is_fuzzy_duplicate")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
