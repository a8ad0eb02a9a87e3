"""Near-duplicate texts by SimHash: fingerprints, exact links within a few bits, groups.

Links come from tiled comparison. Two fingerprints that differ in at most r bits
are equal in one of r + 1 blocks of bits, so the distinct fingerprints are sorted
once for each block and cut into tiles. Each tile is compared with itself and with
later tiles that begin with the block value it ends with, by exclusive-or and bit
counts in numpy; parts whose numbers of set bits differ by more than r are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.components import connected_components, local_stars
from roomlens.llm.expressions import fresh_name
from roomlens.session import materialise, ship_package

BITS = 64
SEED = 42
TILE = 2048
#: Rows of a tile compared in one numpy step, in order of their bit counts.
STRIP = 256


def simhash(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint; 0 without words. A to Z count as a to z, and words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _links_within(values: np.ndarray, others: np.ndarray | None, radius: int) -> list[np.ndarray]:
    """Index pairs of ``values`` and ``others`` (or later ``values``) at most ``radius`` bits apart."""
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    right = order if others is None else np.argsort(np.bitwise_count(others), kind="stable")
    right_ones = ones[order] if others is None else np.bitwise_count(others)[right]
    right_values = (values if others is None else others)[right]
    pairs = []
    for at in range(0, len(order), STRIP):
        rows = order[at:at + STRIP]
        low = np.searchsorted(right_ones, max(0, int(ones[rows[0]]) - radius), "left")
        low = max(low, at) if others is None else low
        high = np.searchsorted(right_ones, int(ones[rows[-1]]) + radius, "right")
        near = np.bitwise_count(values[rows, None] ^ right_values[None, low:high]) <= radius
        i, j = np.nonzero(near)
        pairs.append(np.stack((rows[i], right[low + j])))
    return pairs


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)``: links that connect exactly the fingerprints linked by chains of at most ``radius`` bits.

    ``fingerprints`` has one distinct non-null long per row. Within a compared
    pair of tiles, linked values are returned as links to the smallest of them, so there
    are never more links than values compared.
    """
    blocks = radius + 1
    cuts = [round(k * BITS / blocks) for k in range(blocks + 1)]
    name = fingerprints.columns[0]
    value = F.col(name)
    keys = F.array(*(
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft(value, BITS - cuts[k + 1]), BITS - cuts[k + 1] + cuts[k]).alias("key"))
        for k in range(blocks)
    ))
    rows = fingerprints.select(value.alias("value"), F.explode(keys).alias("by")).select("by.*", "value", F.bit_count("value").alias("ones"))
    # Bit counts and values are part of the order, so that a frequent key spans many partitions.
    ordered = rows.repartitionByRange("block", "key", "ones", "value").sortWithinPartitions("block", "key", "ones", "value")

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("block", sort=False):
                for at in range(0, len(part), TILE):
                    tile = part.iloc[at:at + TILE]
                    yield pd.DataFrame({
                        "block": [int(tile.block.iloc[0])], "first_key": [int(tile.key.iloc[0])], "last_key": [int(tile.key.iloc[-1])],
                        "first": [[int(tile.ones.iloc[0]), int(tile.value.iloc[0])]],
                        "low": [int(tile.ones[tile.key == tile.key.iloc[0]].min())],
                        "high": [int(tile.ones[tile.key == tile.key.iloc[-1]].max())],
                        "members": [tile.value.to_numpy(np.int64).tobytes()],
                    })

    tile_schema = "block int, first_key bigint, last_key bigint, first array<bigint>, low int, high int, members binary"
    cut = materialise(ordered.mapInPandas(tiles, tile_schema))

    def inside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch.members:
                values = np.frombuffer(members, np.int64).view(np.uint64)
                a, b = local_stars(values, _links_within(values, None, radius)).view(np.int64)
                yield pd.DataFrame({"a": a, "b": b})

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, two in zip(batch.members, batch.others):
                values, others = (np.frombuffer(x, np.int64).view(np.uint64) for x in (one, two))
                pairs = [np.stack((i, j + len(values))) for i, j in _links_within(values, others, radius)]
                a, b = local_stars(np.concatenate((values, others)), pairs).view(np.int64)
                yield pd.DataFrame({"a": a, "b": b})

    later = cut.select(
        F.col("block").alias("block_"), F.col("first_key").alias("key_"), F.col("first").alias("first_"),
        F.col("low").alias("low_"), F.col("members").alias("others"))
    # A later tile shares keys with this one only if it begins with this one's last key.
    adjoining = cut.join(later, (F.col("block") == F.col("block_")) & (F.col("last_key") == F.col("key_")) & (
        (F.col("first_key") < F.col("key_")) | (F.col("first") < F.col("first_"))) & (F.col("low_") <= F.col("high") + radius))
    schema = "a bigint, b bigint"
    return cut.select("members").mapInPandas(inside, schema).union(adjoining.select("members", "others").mapInPandas(between, schema)).distinct()


def simhash_groups(df: DataFrame, id_column: str, text: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``df``.

    ``fingerprint`` is 64 bits as a long. ``component_id`` is the smallest id
    that chains of fingerprints at most ``radius`` bits apart reach, the row's
    own included. Null and empty texts have fingerprint zero and are linked
    like any other; rows with a null id keep it and belong to their group.
    Only distinct fingerprints are compared. Other columns are not read.
    """
    spark = df.sparkSession
    ship_package(spark)

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    prints = materialise(rows.mapInPandas(fingerprints, f"id {kind}, fingerprint bigint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(labelled.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(df: DataFrame, id_column: str, **options) -> DataFrame:
    """``df`` with only the row of smallest id of each near-duplicate group; rows without an id stay."""
    own = fresh_name(df, "kept_id")
    groups = simhash_groups(df, id_column, **options)
    kept = groups.where("id = component_id").select(F.col("id").alias(own)).distinct()
    return df.join(kept, df[id_column] == kept[own], "left").where(F.col(own).isNotNull() | F.col(id_column).isNull()).drop(own)
