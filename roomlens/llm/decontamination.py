"""Find benchmark passages inside documents by winnowing.

Word 4-grams are hashed, and of every 7 hashes in a row the smallest is kept. Two
texts that share 10 words in a row share those 7 hashes and so a kept one. Kept
hashes of documents are joined with those of the benchmark, and each meeting
is extended word by word to both sides to see whether it is part of 10 shared words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import plain_words
from roomlens.session import materialise, ship_package

WINDOW = 10
GRAM = 4
REACH = WINDOW - GRAM
#: Bits of the filter that drops document hashes which no item has. Its size is the same for any benchmark.
FILTER_BITS = 24
PLACE = "struct<hash:bigint,place:int,length:int,middle:string,before:array<string>,after:array<string>>"


def _gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    mixed = np.full(max(0, len(codes) - length + 1), length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` values in a row, by doubling."""
    done, span = values, 1
    while span < width:
        step = min(span, width - span)
        done = pick(done[:-step], done[step:])
        span += step
    return done


def winnowed(hashes: np.ndarray, width: int = REACH + 1) -> np.ndarray:
    """Places of hashes that are the smallest of some ``width`` in a row; ties are all kept."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    largest_minimum = _sliding(np.concatenate((edge, _sliding(hashes, width, np.minimum), edge)), width, np.maximum)
    return np.flatnonzero(largest_minimum == hashes)


def _place(words: list[bytes], at: int, length: int, value: np.uint64, reach: int) -> tuple:
    decoded = lambda part: [w.decode("utf-8", "surrogatepass") for w in part]
    before = words[max(0, at - reach):at][::-1]
    return int(value.astype(np.int64)), at, length, b" ".join(words[at:at + length]).decode("utf-8", "surrogatepass"), decoded(before), decoded(words[at + length:at + length + reach])


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _item_places(words: list[bytes]) -> list[tuple]:
    codes = _codes(words)
    if not words:
        return []
    if len(words) < WINDOW:
        return [_place(words, 0, len(words), _gram_hashes(codes, len(words))[0], 0)]
    hashes = _gram_hashes(codes, GRAM)
    return [_place(words, int(at), GRAM, hashes[at], REACH) for at in winnowed(hashes)]


def _document_places(words: list[bytes], known: np.ndarray, short_lengths: list[int]) -> list[tuple]:
    """Places whose hash the filter knows: kept 4-grams, and all grams as long as an item of few words."""
    codes, places = _codes(words), []
    for length, kept_only in [(GRAM, True), *((n, False) for n in short_lengths)]:
        hashes = _gram_hashes(codes, length)
        at = winnowed(hashes) if kept_only else np.arange(len(hashes))
        slots = hashes[at] & np.uint64((1 << FILTER_BITS) - 1)
        at = at[known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1]
        places += [_place(words, int(i), length, hashes[i], REACH) for i in at]
    return places


def _same_words(a: Column, b: Column) -> Column:
    """How many words two lists share from their beginning on."""
    apart = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(apart > 0, apart - 1).otherwise(F.size(a)).cast("int")


def _covered(spans: Column) -> Column:
    """Number of places in the union of sorted ``(start, stop)`` spans."""
    def step(acc: Column, s: Column) -> Column:
        more = F.greatest(s["stop"] - F.greatest(s["start"], acc["at"]), F.lit(0))
        return F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), (acc["n"] + more).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")), step, lambda acc: acc["n"])


def _filter(grams: DataFrame) -> np.ndarray:
    """The benchmark's hashes as a bit set: at most 2 MB, put together by Spark."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    octets = grams.groupBy(F.shiftright(slot, 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(hash & 7 as int))")).alias("bits"))
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for at, bits in octets.collect():
        known[at] = bits
    return known


def benchmark_overlap(
    df: DataFrame, benchmark: DataFrame, id_column: str, text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for every row of ``df``.

    ``n_hit`` counts the words inside any 10 words in a row that a benchmark
    item has too; an item of fewer words counts as a whole. ``items`` holds the
    ids of those items as sorted strings. Null and empty texts have no words and
    items without words match nothing. Repeated rows and ids are each counted for
    themselves. Items with a null id mark words but are not listed. Other
    columns are not read.
    """
    spark = df.sparkSession
    ship_package(spark)

    def item_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, len(w), p) for i, t in zip(batch["item"], batch["text"]) for w in [plain_words(t)] for p in _item_places(w)]
            yield pd.DataFrame(rows, columns=["item", "item_words", "at"])

    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    grams = materialise(items.mapInPandas(item_grams, f"item string, item_words int, at {PLACE}").select("item", "item_words", "at.*"))
    lengths = [r[0] for r in grams.where(F.col("item_words") < WINDOW).select("item_words").distinct().collect()]
    known = spark.sparkContext.broadcast(_filter(grams))

    def document_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [plain_words(t) for t in batch["text"]]
            places = [_document_places(w, known.value, lengths) for w in split]
            yield pd.DataFrame({"id": batch["id"], "n_words": [len(w) for w in split], "places": places})

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    # Once written, a row keeps the number it is given here.
    found = materialise(rows.mapInPandas(document_grams, f"id {kind}, n_words bigint, places array<{PLACE}>"))
    found = found.withColumn("number", F.monotonically_increasing_id())

    hits = found.select("number", F.explode("places").alias("p")).select("number", "p.*")
    other = grams.select("hash", "middle", "item", "item_words", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    start = F.col("place") - _same_words(F.col("before"), F.col("item_before"))
    stop = F.col("place") + F.col("length") + _same_words(F.col("after"), F.col("item_after"))
    spans = (
        hits.join(other, ["hash", "middle"])
        .select("number", "item", start.alias("start"), stop.alias("stop"), F.least("item_words", F.lit(WINDOW)).alias("needed"))
        .where("stop - start >= needed")
    )
    by_row = spans.groupBy("number").agg(
        F.collect_set("item").alias("items"), F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    return found.join(by_row, "number", "left").select(
        "id", "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_passages(df: DataFrame, benchmark: DataFrame, id_column: str) -> DataFrame:
    """``df`` without the rows that share a passage with the benchmark; rows without an id stay."""
    hit = benchmark_overlap(df, benchmark, id_column).where("n_hit > 0").select(F.col("id").alias(id_column)).distinct()
    return df.join(hit, id_column, "left_anti")
