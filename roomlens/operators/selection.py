"""Projections, filters, samples and top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.operators.ranking import grouped_median

#: Rows of a table of categories that every executor can hold, about 10 MB.
LOOKUP_ROWS = 100_000


def select_columns(df: DataFrame, columns: list[str] | None = None, contains: str | None = None,
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Keep the listed columns that exist (in the order given), or every column
    whose name contains a substring (in file order); then rename."""
    if columns is not None:
        keep = [c for c in columns if c in df.columns]
    elif contains is not None:
        keep = [c for c in df.columns if contains in c]
    else:
        keep = list(df.columns)
    out = df.select(*[F.col(f"`{c}`") for c in keep])
    return out.withColumnsRenamed(rename) if rename else out


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of the chosen columns that exist."""
    present = [c for c in columns if c in df.columns]
    return df.dropna(subset=present) if present else df


def seed_hash(seed: int, id_column: str = "id") -> Column:
    """A repeatable pseudo-random integer per row: the first eight hex digits
    of md5("<seed>:<id>"). It depends on the row's id only, never on
    partitioning, so every layout draws the same rows."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_sample(df: DataFrame, n: int = 2000, seed: int = 42, id_column: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same on any layout.

    Rows are ranked by their seeded hash, then by every output column so that
    ties between repeated ids are broken the same way everywhere. The top-n
    is taken per task and merged (``TakeOrderedAndProject``), so the work is
    one pass and the driver receives n rows at most.
    """
    order = [seed_hash(seed, id_column), *[F.col(f"`{c}`").asc_nulls_last() for c in df.columns]]
    return df.orderBy(*order).limit(n)


def broadcast_if_small(lookup: DataFrame, max_rows: int = LOOKUP_ROWS) -> DataFrame:
    """Mark a table of categories for broadcast if it has at most ``max_rows`` rows.

    The rows that it is joined to then stay where they are, however many share
    a category. A larger table is left to the planner. ``lookup`` is counted, so
    it should be cheap to read, such as a materialised or published table.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest measure, nulls last, ties by key."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def top_k_groups(df: DataFrame, key: str = "neighbourhood", value: str = "price",
                 k_count: int = 10, k_median: int = 5) -> DataFrame:
    """Two rankings of non-null groups: by rows (priced or not) and by exact
    median of non-null values (groups without values excluded)."""
    keyed = df.where(F.col(key).isNotNull())
    by_count = top_k(keyed.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("value")), "value", key, k_count)
    medians = grouped_median(keyed.select(key, value), value, [key], "value").where(F.col("value").isNotNull())
    by_median = top_k(medians, "value", key, k_median)

    def ranked(frame: DataFrame, label: str) -> DataFrame:
        # ``frame`` holds at most k rows; the window orders that small result.
        from pyspark.sql import Window
        w = Window.orderBy(F.col("value").desc_nulls_last(), F.col(key).asc_nulls_last())
        return frame.select(F.lit(label).alias("ranking"), F.row_number().over(w).cast("bigint").alias("rank"),
                            F.col(key).alias("neighbourhood"), F.col("value").cast("double").alias("value"))

    return ranked(by_count, "listing_count").unionByName(ranked(by_median, "median_price"))


def preview_rows(df: DataFrame, n: int = 5, order: tuple[str, ...] = ("id", "last_scraped"),
                 columns: tuple[str, ...] = ("id", "name", "room_type", "price")) -> DataFrame:
    """The first n rows in the stated order, projected for inspection."""
    keys = [F.col(c).asc_nulls_last() for c in order if c in df.columns]
    return df.orderBy(*keys).limit(n).select(*[c for c in columns if c in df.columns])


def group_sizes(df: DataFrame, key: str, value: str = "price", min_rows: int = 30) -> DataFrame:
    """Per non-null group: all rows, rows with a value, and whether the group
    reaches ``min_rows`` rows (unpriced rows count toward it)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_priced"))
        .withColumn("kept", F.col("n_rows") >= min_rows)
    )


def keep_min_group_size(df: DataFrame, key: str, min_rows: int = 30) -> DataFrame:
    """Rows of non-null groups with at least ``min_rows`` rows.

    The kept groups are one row each; the semi join is broadcast by adaptive
    execution once measured, so the rows are not shuffled by a hot key.
    """
    kept = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= min_rows)
        .select(key)
    )
    return df.join(kept, key, "left_semi")
