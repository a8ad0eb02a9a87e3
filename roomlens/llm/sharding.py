"""Uniform random order for a corpus that does not fit in memory, cut into shards.

Two passes: rows are scattered into memory-sized buckets by a seeded hash of
their key, then every bucket is put into random order by a Fisher-Yates shuffle
and written. The buckets one after another are a uniformly random sequence of
all rows, which is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.llm.expressions import without

#: Buckets whose running row counts one task adds up.
OFFSET_GROUP = 1024


def bucket_offsets(counts: DataFrame) -> DataFrame:
    """Rows in all lower buckets, for each row of ``counts(bucket, n)``.

    Running sums are taken within groups of buckets and over the groups'
    totals, so that no task holds every bucket.
    """
    grouped = counts.withColumn("part", F.expr(f"bucket div {OFFSET_GROUP}"))
    inside = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = grouped.groupBy("part").agg(F.sum("n").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("part_offset"))
    return (
        grouped.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(parts, "part")
        .select("bucket", (F.col("inside") + F.col("part_offset")).alias("offset"))
    )


def write_shuffled_shards(
    df: DataFrame, path: str, key: list[str], size: F.Column, shards: int = 16, bucket_bytes: int = 16 << 20, seed: int = 17,
) -> DataFrame:
    """Write the rows of ``df`` in random order to ``path``, one folder per shard, and read them back.

    ``key`` identifies a row; with ``seed`` it alone decides the row's bucket, unless that bucket
    is over twice ``bucket_bytes``, as when many rows share a key: then its rows are dealt
    over all buckets by a hash of all their columns and a number for equal rows.
    The order within buckets also depends on the number of shuffle partitions,
    so a repeated run with the same settings gives the same order. ``size`` is a row's
    size in bytes. Adds ``shard`` (0 to ``shards`` - 1; row counts differ by
    one at most) and ``slot``, the row's place in its shard, without gaps;
    input columns of these names are replaced. Rows equal in every column are
    kept as often as they occur, and rows with a null key are ordinary rows.
    An empty input gives an empty table.
    """
    df = without(df, "shard", "slot")
    row_hash = F.xxhash64(F.lit(seed), *(F.col(k) for k in key))
    total, volume = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, -(-int(volume) // bucket_bytes))
    bucket = F.pmod(F.col("hash"), F.lit(buckets))
    measured = df.select(row_hash.alias("hash"), size.alias("size")).groupBy(bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    full = [r.bucket for r in measured.where(F.col("size") > 2 * bucket_bytes).collect()] if buckets > 1 else []
    entries = df.select(row_hash.alias("hash"), F.struct(*df.columns).alias("row"))
    if full:
        equal = Window.partitionBy("same").orderBy("same")
        dealt = entries.where(bucket.isin(full)).select(F.xxhash64(F.lit(seed), "row").alias("same"), "row")
        dealt = dealt.select(F.xxhash64("same", F.row_number().over(equal)).alias("hash"), "row")
        entries = entries.where(~bucket.isin(full)).union(dealt)
    offsets = bucket_offsets(entries.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))

    # Sorted first, so that a task that runs again shuffles the same sequence.
    scattered = entries.select(bucket.alias("bucket"), F.struct("hash", "row").alias("entry"))
    shuffled = (
        scattered.groupBy("bucket").agg(F.shuffle(F.sort_array(F.collect_list("entry")), seed).alias("entries"))
        .join(offsets, "bucket")
        .select("offset", F.posexplode("entries").alias("place", "entry"))
        .select("entry.row.*", (F.col("offset") + F.col("place")).alias("slot"))
    )
    shard = F.expr(f"cast(slot * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    cut = shuffled.withColumn("shard", shard).withColumn("slot", F.col("slot") - first)
    cut.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(cut.schema).parquet(path)
