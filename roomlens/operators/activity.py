"""Calendar, host response and review activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions import parse_iso_date, strip_outer_whitespace
from roomlens.operators.market import host_tier
from roomlens.operators.ranking import grouped_percentile


def calendar_nights(calendar: DataFrame, *figures: Column) -> DataFrame:
    """One row per listing and ``night``, ``free`` only if every entry says ``t``, with further aggregate ``figures``.

    Entries without a valid date are left out.
    """
    free = F.coalesce(F.col("available") == "t", F.lit(False))
    entries = calendar.withColumn("night", parse_iso_date("date")).where(F.col("night").isNotNull())
    return entries.groupBy("listing_id", "night").agg(F.bool_and(free).alias("free"), *figures)


def availability_by_neighbourhood(calendar: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Listings with a calendar entry and available ones, per neighbourhood and night.

    Repeated entries of a listing and night count once, as available only if
    all say ``t``. A listing named under several neighbourhoods counts for the
    first by name, and one under none, or not in ``cleaned``, for null.
    Entries without a valid date are left out.
    """
    nights = calendar_nights(calendar)
    places = cleaned.groupBy(F.col("id").alias("listing_id")).agg(F.min("neighbourhood_cleansed").alias("neighbourhood_cleansed"))
    counted = nights.join(places, "listing_id", "left").groupBy("neighbourhood_cleansed", "night").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_if("free").alias("n_available"))
    return counted.withColumn("available_share", F.col("n_available") / F.col("n_listings"))


def add_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each listing row's calendar nights, how many are unavailable, their share, and the revenue they stand for.

    Every unavailable night counts as sold at the row's own price. Listings without nights get nulls, and
    repeated listing rows all get the same nights. The calendar is reduced to one row per listing before it is joined.
    """
    nights = calendar_nights(calendar).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("calendar_nights"), F.count_if(~F.col("free")).alias("unavailable_nights"))
    joined = listings.join(nights.withColumnRenamed("listing_id", "_listing"), F.col("id") == F.col("_listing"), "left").drop("_listing")
    return joined.withColumns({
        "occupancy_rate": F.col("unavailable_nights") / F.col("calendar_nights"),
        "revenue_estimate": F.col("unavailable_nights") * F.col("price"),
    })


def bookable_stays(calendar: DataFrame) -> DataFrame:
    """Runs of consecutive free nights per listing, and whether each is long enough for its minimum stay.

    ``minimum_stay`` is the highest one stated for the run's nights. A run that is too short is
    undecided, not lost, while it reaches the listing's last calendar night or no minimum is stated.
    """
    nights = calendar_nights(calendar, F.max("minimum_nights").alias("minimum"))
    by_night = Window.partitionBy("listing_id").orderBy("night")
    last = F.max("night").over(Window.partitionBy("listing_id"))
    # Consecutive nights keep their distance from their place among the free ones.
    free = nights.withColumn("last", last).where("free").withColumn("run", F.date_sub("night", F.row_number().over(by_night)))
    runs = free.groupBy("listing_id", "run").agg(
        F.min("night").alias("first_night"), F.count(F.lit(1)).alias("n_nights"), F.max("minimum").alias("minimum_stay"),
        F.bool_or(F.col("night") == F.col("last")).alias("open"))
    long_enough = F.col("n_nights") >= F.col("minimum_stay")
    bookable = F.when(long_enough, True).when(F.col("minimum_stay").isNotNull() & ~F.col("open"), False)
    return runs.select("listing_id", "first_night", "n_nights", "minimum_stay", bookable.alias("bookable"))


def percent_value(text: Column) -> Column:
    """The number of a text such as ``97%``, from 0 to 100; null for any other text."""
    number = F.regexp_extract(strip_outer_whitespace(text), r"^([0-9]+(?:[.][0-9]+)?|[.][0-9]+)%$", 1)
    value = F.when(number != "", number.try_cast("double"))
    return F.when(value <= 100, value)


def host_response_profile(listings: DataFrame) -> DataFrame:
    """Hosts per portfolio tier and the mean and exact median of their known response and acceptance rates.

    A host's rate is the mean over its rows that state one, and each host weighs the same.
    """
    rates = {"response": "host_response_rate", "acceptance": "host_acceptance_rate"}
    hosts = listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("rows"), *(F.avg(percent_value(F.col(c))).alias(k) for k, c in rates.items()))
    hosts = hosts.withColumn("host_type", host_tier(F.col("rows")))
    # One row for each distinct rate keeps the exact median small for any number of hosts.
    medians = [
        hosts.where(F.col(k).isNotNull()).groupBy("host_type", k).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host_type").agg(grouped_percentile(k, 0.5, "n").alias(f"median_{k}_rate"))
        for k in rates
    ]
    tiers = hosts.groupBy("host_type").agg(
        F.count(F.lit(1)).alias("n_hosts"),
        *(c for k in rates for c in (F.count(k).alias(f"n_{k}"), F.avg(k).alias(f"mean_{k}_rate"))))
    for median in medians:
        tiers = tiers.join(median, "host_type", "left")
    return tiers.select("host_type", "n_hosts", *(f"{what}{k}{end}" for k in rates for what, end in (("n_", ""), ("mean_", "_rate"), ("median_", "_rate"))))


def reviews_by_month(reviews: DataFrame) -> DataFrame:
    """Reviews per listing and month; those without a valid date are counted under a null month."""
    month = F.trunc(parse_iso_date("date"), "month")
    return reviews.groupBy("listing_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n_reviews"))


def review_seasonality(reviews: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month of the year: how many reviews it has relative to the trend, on average over the years.

    The trend of a month is the mean of the year around it. Months count from the first review to the last full month
    before ``as_of``, those without reviews as zero, and only where the series reaches half a year to both sides.
    """
    month = F.trunc(parse_iso_date("date"), "month")
    last = F.lit(as_of.replace(day=1) - dt.timedelta(days=1)).cast("date")
    counts = reviews.groupBy(month.alias("start")).agg(F.count(F.lit(1)).alias("n")).where(F.col("start") <= last)
    starts = counts.agg(F.explode(F.sequence(F.min("start"), F.trunc(last, "month"), F.expr("interval 1 month"))).alias("start"))
    # One row for each month, however many reviews there are.
    series = starts.join(counts, "start", "left").select("start", F.coalesce("n", F.lit(0)).alias("n"))
    order = Window.orderBy("start")
    near = F.sum("n").over(order.rowsBetween(-5, 5))
    trend = (near + (F.lag("n", 6).over(order) + F.lead("n", 6).over(order)) / 2) / 12
    ratios = series.select(F.month("start").cast("bigint").alias("month"), F.try_divide(F.col("n"), trend).alias("ratio")).where("ratio is not null")
    return ratios.groupBy("month").agg(F.count(F.lit(1)).alias("n_years"), F.avg("ratio").alias("seasonal_index"))
