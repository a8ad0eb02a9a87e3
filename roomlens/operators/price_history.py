"""Price history of listings: periods of unchanged price, kept up scrape by scrape.

Every period keeps the days on which it was observed. A scrape that arrives late can therefore
split a period where it belongs, and merging scrapes in any order, or one of them
twice, gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ("id", "valid_from", "valid_to", "price", "price_change", "is_current")


def price_observations(cleaned: DataFrame) -> DataFrame:
    """``(id, day, price)`` for every listing and scrape day: the highest price of repeated rows, null if none has one."""
    dated = cleaned.where(F.col("last_scraped").isNotNull())
    return dated.groupBy("id", F.col("last_scraped").alias("day")).agg(F.max("price").alias("price"))


def price_periods(observations: DataFrame) -> DataFrame:
    """Successive observations of equal price (null equals null) as one period, with the days observed.

    ``observations`` has one row for each listing and day, so a listing's group holds its scrapes only.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    changed = ~F.lag("price").over(by_day).eqNullSafe(F.col("price"))
    numbered = observations.withColumn("changed", changed.cast("int")).withColumn("number", F.sum("changed").over(by_day))
    periods = numbered.groupBy("id", "number").agg(
        F.min("day").alias("valid_from"), F.first("price").alias("price"), F.sort_array(F.collect_list("day")).alias("observed"))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    periods = periods.withColumn("valid_to", F.lead("valid_from").over(in_order))
    periods = periods.withColumn("price_change", F.col("price") - F.lag("price").over(in_order))
    return periods.withColumn("is_current", F.col("valid_to").isNull()).select(*PERIOD_COLUMNS, "observed")


def merge_observations(history: DataFrame | None, observations: DataFrame) -> DataFrame:
    """``history`` with the observations of one or more scrapes added; None stands for no history yet.

    A day observed before keeps the higher of both prices.
    """
    if history is not None:
        known = history.select("id", F.explode("observed").alias("day"), "price")
        observations = known.unionByName(observations).groupBy("id", "day").agg(F.max("price").alias("price"))
    return price_periods(observations)
