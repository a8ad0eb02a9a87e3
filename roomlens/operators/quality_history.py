"""Data quality per column from scrape to scrape, without reading earlier scrapes again.

For each scrape day and column the history keeps the number of rows and nulls, and a
HyperLogLog sketch of the distinct values. Sketches of several days can be united, so
the number of distinct values to date comes from a few kilobytes a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.operators.profiling import comparable_text_sql

#: Sketches have two to this power registers; the standard error is then below one percent.
SKETCH_BITS = 14


def scrape_quality(listings: DataFrame, day: Column) -> DataFrame:
    """``(scrape_date, column, table_rows, nulls, sketch)`` for every scrape day in ``listings``; rows without one are left out.

    All columns are counted in one pass over the long form of the table; only sketches are shuffled.
    """
    keys = {name: F.expr(comparable_text_sql(listings, name)) for name in listings.columns}
    dated = listings.select(day.alias("_scrape_date"), *[key.alias(name) for name, key in keys.items()]).where(F.col("_scrape_date").isNotNull())
    long = dated.unpivot("_scrape_date", list(keys), "column", "value")
    return long.groupBy(F.col("_scrape_date").alias("scrape_date"), "column").agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"))


def quality_changes(history: DataFrame) -> DataFrame:
    """Null share of each column and scrape day, its change since the day before, and approximate distinct values on the day and to date."""
    by_day = Window.partitionBy("column").orderBy("scrape_date")
    shares = history.withColumn("null_pct", 100 * F.col("nulls") / F.col("table_rows"))
    return shares.select(
        "scrape_date", "column", "table_rows", "null_pct",
        (F.col("null_pct") - F.lag("null_pct").over(by_day)).alias("null_pct_change"),
        F.hll_sketch_estimate("sketch").alias("n_unique_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_day)).alias("n_unique_to_date_approx"))
