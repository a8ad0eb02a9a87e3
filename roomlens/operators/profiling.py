"""Profiling and data-quality summaries of raw tables.

Column profiles use a long form: every column is cast to text and unpivoted
to ``(column, value)``, so one map-side combined ``groupBy`` yields null
counts and exact distinct counts for all columns at once, without the
row-multiplying ``Expand`` that many exact distinct counts in one aggregate
would plan. Long text values are replaced by their SHA-256 digest before the
shuffle, which keeps the exchanged rows narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from roomlens.functions import round_half_even
from roomlens.operators.ranking import quantile_columns
from roomlens.session import materialise

# Text of at least this many characters is compared by its SHA-256 digest.
DIGEST_FROM_CHARS = 64

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


_SCHEMA_LIST = "table string, column string, position bigint, dtype string"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _columns_of(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column with 1-based position and Spark type name,
    taken from the schemas (no data is read)."""
    rows = [(t, f.name, i + 1, f.dataType.simpleString()) for t, df in tables.items()
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, _SCHEMA_LIST)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, Spark type name, the table's
    row count and column count. All row counts come from one aggregate."""
    spark = next(iter(tables.values())).sparkSession
    columns = _columns_of(spark, tables)
    counted = _union_all([df.select(F.lit(t).alias("table")) for t, df in tables.items()]).groupBy("table").agg(
        F.count(F.lit(1)).alias("table_rows"))
    widths = spark.createDataFrame([(t, len(df.columns)) for t, df in tables.items()], "table string, n_columns bigint")
    return columns.join(widths, "table").join(counted, "table", "left").select(
        "table", "column", "position", "dtype", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        "n_columns")


def profile_shape(df: DataFrame, table: str) -> DataFrame:
    """Shape of one table (see ``table_shapes``)."""
    return table_shapes({table: df})


def comparable_text_sql(df: DataFrame, name: str) -> str:
    """SQL for a text key per value that is equal exactly when the values are equal.

    Text of 64 characters or more is replaced by its SHA-256 digest, which is
    always exactly 64 hex characters, so kept text and digests never meet.
    Adding zero to a double turns -0.0 into 0.0, so equal numbers share a key.
    """
    c = _quoted(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return f"CASE WHEN length({c}) >= {DIGEST_FROM_CHARS} THEN sha2({c}, 256) ELSE {c} END"
    if dtype.simpleString() in ("double", "float"):
        return f"CAST({c} + 0.0D AS STRING)"
    return f"CAST({c} AS STRING)"


ROW_KEY = "\u0000row"


def _keyed(df: DataFrame, with_row_digest: bool = False) -> DataFrame:
    exprs = [f"{comparable_text_sql(df, n)} AS {_quoted(n)}" for n in df.columns]
    if with_row_digest:
        exprs.append(f"{row_digest_sql(df)} AS {_quoted(ROW_KEY)}")
    return df.selectExpr(*exprs)


def _long_form(df: DataFrame, table: str, with_row_digest: bool = False) -> DataFrame:
    """``(table, column, value)`` rows; with ``with_row_digest`` each row also
    contributes its digest under a reserved column name, so repeated rows are
    counted in the same shuffle as the column values."""
    keyed = _keyed(df, with_row_digest)
    names = keyed.columns
    return keyed.unpivot([], names, "column", "value").select(F.lit(table).alias("table"), "column", "value")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_statistics(tables: dict[str, DataFrame], with_row_digest: bool = False) -> DataFrame:
    """Null counts, exact distinct counts and row counts for every column of
    every table, from one shuffle over the stacked long forms."""
    parts = [_long_form(df, t, with_row_digest) for t, df in tables.items() if df.columns]
    per_value = _union_all(parts).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("table", "column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("n_unique"),
        F.sum("_n").cast("bigint").alias("_rows"),
    )


def profile_tables(tables: dict[str, DataFrame], with_duplicates: bool = False) -> DataFrame:
    """Per table and column: null count, null share (2 decimals, half to even;
    0.0 for an empty table) and exact distinct non-null values, with the
    table's rows; with ``with_duplicates`` also the table's repeated rows."""
    spark = next(iter(tables.values())).sparkSession
    columns = _columns_of(spark, tables)
    stats = column_statistics(tables, with_duplicates)
    if with_duplicates:
        # One row per table and column: the window spreads the digest row's
        # figure over its table without a second pass over the data.
        repeated = F.when(F.col("column") == ROW_KEY, F.col("_rows") - F.col("n_unique"))
        stats = stats.withColumn("table_duplicate_rows", F.max(repeated).over(Window.partitionBy("table")).cast(
            "bigint")).where(F.col("column") != ROW_KEY)
    joined = columns.join(stats, ["table", "column"], "left")
    null_count = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    extra = [F.coalesce(F.col("table_duplicate_rows"), F.lit(0)).alias("table_duplicate_rows")] if with_duplicates else []
    return joined.select(
        "table", "column", null_count.alias("null_count"),
        F.when(rows == 0, F.lit(0.0)).otherwise(round_half_even(F.lit(100.0) * null_count / rows, 2)).alias("null_pct"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
        "position", "dtype", rows.cast("bigint").alias("table_rows"), *extra,
    )


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: null count, null share (2 decimals, half to even; 0.0 for an
    empty table) and exact number of distinct non-null values."""
    return profile_tables({table: df}).orderBy("position").select(
        "table", "column", "null_count", "null_pct", "n_unique")


def profile_columns_approx(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """As ``profile_columns`` with HyperLogLog++ distinct counts.

    The same long form as the exact profile, but each column's values feed one
    sketch per task, so only sketches cross the shuffle, never the values. One
    sketch per group keeps the aggregate narrow; dozens of sketches in a
    single aggregate row are far slower to update.
    """
    long = _long_form(df, table)
    stats = long.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("n_unique_approx"),
    )
    rows = df.agg(F.count(F.lit(1))).scalar()
    columns = _columns_of(df.sparkSession, {table: df})
    joined = columns.join(stats, "column", "left")
    null_count = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "table", "column", null_count.alias("null_count"),
        F.when(rows == 0, F.lit(0.0)).otherwise(round_half_even(F.lit(100.0) * null_count / rows, 2)).alias("null_pct"),
        F.coalesce(F.col("n_unique_approx"), F.lit(0)).cast("bigint").alias("n_unique_approx"),
        "position",
    ).orderBy("position").drop("position")


def row_digest_sql(df: DataFrame) -> str:
    """SQL for the SHA-256 of a row's JSON form: equal exactly when all columns
    are equal, nulls equal to nulls (a null field is omitted, names are kept)."""
    fields = ", ".join(f"'{n}', {comparable_text_sql(df, n)}" for n in df.columns)
    return f"sha2(to_json(named_struct({fields})), 256)"


def row_digest(df: DataFrame) -> Column:
    return F.expr(row_digest_sql(df))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, and rows that repeat an earlier row in every column
    (three equal rows count two). Rows are grouped by their digest, map-side
    combined, all tables in one shuffle."""
    parts = [df.select(F.lit(t).alias("table"), row_digest(df).alias("_digest")) for t, df in tables.items()]
    per_row = _union_all(parts).groupBy("table", "_digest").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("table").agg(
        F.sum("_n").cast("bigint").alias("table_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"),
    )


def profile_duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows and repeated rows of one table; an empty table gives zeros."""
    spark = df.sparkSession
    base = spark.range(1).select(F.lit(table).alias("table"))
    return base.join(duplicate_rows({table: df}), "table", "left").select(
        "table", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Stacked profile of every column of every table: type, nulls, distinct
    values, the table's rows and its repeated rows. Tables without rows are
    skipped. One scan and one shuffle profile every column and count the
    repeated rows of all tables."""
    profile = profile_tables(tables, with_duplicates=True).where(F.col("table_rows") > 0)
    return profile.select("table", "column", "dtype", "null_count", "null_pct", "n_unique", "table_rows",
                          "table_duplicate_rows")


def null_ranking(df: DataFrame) -> DataFrame:
    """Columns with at least one null, by null share descending, then name."""
    names = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{n}`").isNull()).alias(f"_null_{i}") for i, n in enumerate(names)])
    exploded = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"_null_{i}").cast("bigint").alias("null_count"))
        for i, n in enumerate(names)])).alias("c"))
    out = exploded.select(
        F.col("c.column").alias("column"), F.col("c.null_count").alias("null_count"),
        round_half_even(F.lit(100.0) * F.col("c.null_count") / F.col("_rows"), 2).alias("null_pct"),
    ).where(F.col("null_count") > 0)
    return out.orderBy(F.col("null_pct").desc(), F.col("column").asc())


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe_numeric(df: DataFrame, table: str) -> DataFrame:
    """Per numeric column: count, mean, sample std (null below 2 values), min,
    exact interpolated quartiles, max; a column with no values has count 0.

    The table is read once, into counts per distinct value. Moments and exact
    quartiles (see ``roomlens.operators.ranking``) both come from these.
    """
    names = numeric_columns(df)
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "table string, column string, count bigint, mean double, std double, "
                                         "min double, p25 double, p50 double, p75 double, max double")
    long = df.select(*[F.col(f"`{n}`").cast("double").alias(n) for n in names]).unpivot(
        [], names, "column", "value")
    counts = materialise(long.where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    means = counts.groupBy("column").agg(
        F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    # One row for each numeric column.
    apart = counts.join(F.broadcast(means.select("column", "mean")), "column").groupBy("column").agg(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)).alias("squares"))
    moments = means.join(apart, "column").withColumn("std", F.sqrt(F.when(F.col("count") > 1, F.col("squares") / (F.col("count") - 1))))
    quartiles = quantile_columns(counts, "value", "n", _QUARTILES, ["column"]).drop("n")
    columns = _columns_of(spark, {table: df}).where(F.col("column").isin(*names)).select(
        "column", F.col("position").alias("_pos"))
    out = columns.join(moments, "column", "left").join(quartiles, "column", "left")
    return out.select(
        F.lit(table).alias("table"), "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max", "_pos",
    ).orderBy("_pos").drop("_pos")


def value_counts(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """Frequency of each non-null value, most frequent first, then by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(label or column).alias("column"), "value", "n")
        .orderBy(F.col("n").desc(), F.col("value").asc())
    )


def calendar_coverage_aggregates() -> list[Column]:
    """Additive counts behind the calendar audit; they merge by summing."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("price").isNull()).alias("price_null_count"),
        F.count_if(F.col("adjusted_price").isNull()).alias("adjusted_price_null_count"),
        F.count_if(F.col("available") == "t").alias("available_t"),
        F.count_if(F.col("available") == "f").alias("available_f"),
    ]


def calendar_coverage_from_counts(counts: DataFrame) -> DataFrame:
    """The audit row from its additive counts."""
    total = F.col("total_rows")

    def pct(c: str) -> Column:
        return F.when(total == 0, F.lit(None).cast("double")).otherwise(
            round_half_even(F.lit(100.0) * F.col(c) / total, 2))

    return counts.select(
        total.cast("bigint").alias("total_rows"), F.col("price_null_count").cast("bigint").alias("price_null_count"),
        pct("price_null_count").alias("price_null_pct"), pct("adjusted_price_null_count").alias("adjusted_price_null_pct"),
        F.col("available_t").cast("bigint").alias("available_t"), F.col("available_f").cast("bigint").alias("available_f"),
        (total - F.col("available_t") - F.col("available_f")).cast("bigint").alias("available_other"),
    )


def calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Rows, price gaps and the availability split of the nightly calendar."""
    return calendar_coverage_from_counts(calendar.agg(*calendar_coverage_aggregates()))
