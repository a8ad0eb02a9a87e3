"""Cleaning and validation of detailed listings. No operator drops a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions import (
    parse_bathrooms_text,
    parse_flag,
    parse_iso_date,
    parse_price_text,
    strip_outer_whitespace,
)
from roomlens.sources.schemas import CLEANED_CATEGORY_COLUMNS, CLEANED_DATE_COLUMNS, CLEANED_FLAG_COLUMNS

REPOST_KEY = ("name", "host_id", "latitude", "longitude")


def parse_price(df: DataFrame, column: str = "price", output: str | None = None) -> DataFrame:
    """Replace (or add as ``output``) a numeric price parsed from price text."""
    if column not in df.columns:
        return df
    source = df.schema[column].dataType.simpleString()
    parsed = parse_price_text(F.col(column)) if source == "string" else F.col(column).cast("double")
    return df.withColumn(output or column, parsed)


def backfill_bathrooms(df: DataFrame, column: str = "bathrooms", text_column: str = "bathrooms_text") -> DataFrame:
    """Use the parsed bathroom text only when the whole bathroom column is null.

    This is a test on the column, not a per-row coalesce: one scalar subquery
    counts the non-null values, and every row keeps its own value unless that
    count is zero.
    """
    if text_column not in df.columns:
        return df
    parsed = parse_bathrooms_text(F.col(text_column))
    if column not in df.columns:
        return df.withColumn(column, parsed)
    present = df.agg(F.count(column)).scalar()
    return df.withColumn(column, F.when(present == 0, parsed).otherwise(F.col(column).cast("double")))


def standardize_dates(df: DataFrame, columns: tuple[str, ...] = CLEANED_DATE_COLUMNS,
                      fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse the listed date columns that exist; invalid values become null."""
    present = {c: parse_iso_date(F.col(c), fmt) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def trim_categories(df: DataFrame, columns: tuple[str, ...] = CLEANED_CATEGORY_COLUMNS) -> DataFrame:
    """Strip outer white space (tabs and Unicode spaces too), keeping case."""
    present = {c: strip_outer_whitespace(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def parse_boolean_flags(df: DataFrame, columns: tuple[str, ...] = CLEANED_FLAG_COLUMNS) -> DataFrame:
    """Map exactly ``t`` to true and ``f`` to false; anything else is null."""
    present = {c: parse_flag(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def validation_flags_column(df: DataFrame, price: Column | None = None) -> Column:
    """The ``;``-terminated names of the rules a row breaks, in a fixed order;
    the empty string for a clean row."""
    parts: list[Column] = []
    if price is None and "price" in df.columns:
        price = F.col("price")
    if price is not None:
        parts.append(F.when(price.isNotNull() & (price <= 0), F.lit("negative_or_zero_price;")))
    if "latitude" in df.columns and "longitude" in df.columns:
        lat, lon = F.col("latitude"), F.col("longitude")
        parts.append(F.when(lat.isNull() | (lat < -90) | (lat > 90), F.lit("invalid_latitude;")))
        parts.append(F.when(lon.isNull() | (lon < -180) | (lon > 180), F.lit("invalid_longitude;")))
    if "minimum_nights" in df.columns:
        nights = F.col("minimum_nights")
        parts.append(F.when(nights.isNotNull() & (nights <= 0), F.lit("invalid_minimum_nights;")))
    if not parts:
        return F.lit("")
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])


def add_validation_flags(df: DataFrame, output: str = "validation_flags") -> DataFrame:
    """Record every broken rule in one text column; rows are kept."""
    price = None
    if "price" in df.columns and df.schema["price"].dataType.simpleString() == "string":
        price = parse_price_text(F.col("price"))
    return df.withColumn(output, validation_flags_column(df, price))


def flag_shared_keys(df: DataFrame, keys: list[str], output: str) -> DataFrame:
    """Flag every row whose key (nulls equal to nulls) occurs in two or more rows.

    The keys that repeat are found by a map-side combined ``groupBy``, so a key
    held by a third of the table is one row after the partial aggregate. That
    set of repeated keys is usually tiny and adaptive execution broadcasts it
    when its measured size allows; otherwise the join shuffles and skewed
    partitions are split.
    """
    if not keys:
        return df.withColumn(output, F.lit(False))
    renamed = [f"_key_{i}" for i in range(len(keys))]
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.lit(True).alias("_repeated"))
    )
    base = df.drop(output) if output in df.columns else df
    cond = reduce(lambda a, b: a & b, [base[k].eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
    joined = base.join(repeated, cond, "left")
    return joined.withColumn(output, F.coalesce(F.col("_repeated"), F.lit(False))).drop(*renamed, "_repeated")


def flag_id_duplicates(df: DataFrame, id_column: str = "id", output: str = "is_id_duplicate") -> DataFrame:
    """``is_id_duplicate`` on every row whose id occurs more than once."""
    return flag_shared_keys(df, [id_column] if id_column in df.columns else [], output)


def flag_repost_duplicates(df: DataFrame, key: tuple[str, ...] = REPOST_KEY,
                           output: str = "is_fuzzy_duplicate") -> DataFrame:
    """``is_fuzzy_duplicate`` on every row whose name, host and exact
    coordinates match another row's; only the key columns present are used,
    and with none present every row is false."""
    return flag_shared_keys(df, [c for c in key if c in df.columns], output)


def clean_listings(df: DataFrame) -> DataFrame:
    """The cleaning stage: parse price, back-fill bathrooms, parse dates, strip
    categories, map flags, add validation flags and both duplicate flags.

    Keeps every row and every input column, and adds three columns.
    """
    return (
        df.transform(parse_price)
        .transform(backfill_bathrooms)
        .transform(standardize_dates)
        .transform(trim_categories)
        .transform(parse_boolean_flags)
        .transform(lambda d: d.withColumn("validation_flags", validation_flags_column(d)))
        .transform(flag_id_duplicates)
        .transform(flag_repost_duplicates)
    )


def quality_count_metrics() -> list[Column]:
    """Cleaning counts as aggregate columns: all rows, flagged rows, rows
    sharing an id and repost rows. Usable in ``agg`` or ``observe``."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("validation_flags") != "").alias("flagged_rows"),
        F.count_if(F.col("is_id_duplicate")).alias("id_duplicate_rows"),
        F.count_if(F.col("is_fuzzy_duplicate")).alias("repost_rows"),
    ]


def quality_counts(cleaned: DataFrame) -> DataFrame:
    """One row of cleaning counts."""
    return cleaned.agg(*quality_count_metrics())
