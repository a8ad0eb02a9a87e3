"""Near-duplicate embeddings by product quantisation: links of at least a given cosine, and groups.

A coarse k-means sorts unit vectors into inverted lists. What a vector differs by from the
centre of its list is coded in parts of about eight entries, one byte each. Every vector visits the
lists nearest to it and adds up looked-up products with the codes there. As the error of every code is known,
no link in a visited list is lost by this; what may reach the cosine is then compared exactly.

How many lists are visited follows from trial neighbours exactly at the smallest cosine, of which 99 in 100 must be
found. The centres and codes are fitted on a bounded sample; all vectors are indexed.

Vectors within half the greatest angle of their list's centre are all linked to each other. They are
counted per list instead of compared, so a large group of close copies costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.components import connected_components, local_stars
from roomlens.llm.vectors import common_length, finite_rows
from roomlens.session import materialise, ship_package

#: Rows that centres and codes are fitted on, at most about this many.
SAMPLE = 20000
CODE_WIDTH = 8
CODE_WORDS = 256
#: Share of trial neighbours that the visited lists must hold.
FOUND = 0.99
TILE = 1024
STRIP = 32
#: Rounding in sums of products of doubles stays below this.
MARGIN = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the inverted lists, code words of each part of the residuals, and the number of lists to visit."""

    cosine: float
    centres: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]
    visits: int

    def record(self, kind: type) -> np.dtype:
        """Layout of an indexed vector in a tile."""
        return np.dtype([
            ("node", np.int64), ("copies", np.int64), ("home", np.int32), ("visited", np.int32, (self.visits,)),
            ("codes", np.uint8, (len(self.parts),)), ("error", np.float64), ("vector", kind, (self.centres.shape[1],)),
        ])


def units(matrix: np.ndarray) -> np.ndarray:
    """Rows divided by their lengths, whatever their size; no row may be zero."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _closeness(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Falls with the distance between each row and centre."""
    return rows @ centres.T - (centres * centres).sum(axis=1) / 2


def _centres(rows: np.ndarray, count: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """k-means. Rows far from all centres so far are likelier to begin a new one, so a dense group takes few of them."""
    chosen = [int(rng.integers(len(rows)))]
    apart = ((rows - rows[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < count and apart.sum() > 1e-12:
        chosen.append(int(rng.choice(len(rows), p=apart / apart.sum())))
        apart = np.minimum(apart, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    centres = rows[chosen]
    for _ in range(steps):
        nearest = _closeness(rows, centres).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        centres[filled] = np.add.reduceat(rows[order], starts) / np.diff(np.append(starts, len(rows)))[:, None]
    return centres


def fit_index(sample: np.ndarray, lists: int, cosine: float, seed: int = 1) -> VectorIndex:
    """Fit on unit vectors; ``lists`` is the number of inverted lists to aim for."""
    rng = np.random.default_rng(seed)
    centres = _centres(sample, min(lists, len(sample)), rng)
    residuals = sample - centres[_closeness(sample, centres).argmax(axis=1)]
    parts = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // CODE_WIDTH))
    words = [_centres(residuals[:, part], min(CODE_WORDS, len(sample)), rng) for part in parts]

    tried = sample[rng.integers(len(sample), size=4096)]
    aside = rng.normal(size=tried.shape)
    aside -= (aside * tried).sum(axis=1, keepdims=True) * tried
    near = cosine * tried + np.sqrt(1 - cosine ** 2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    one, two = _closeness(tried, centres), _closeness(near, centres)
    rows = np.arange(len(tried))
    ranks = np.minimum((one > one[rows, two.argmax(axis=1)][:, None]).sum(axis=1), (two > two[rows, one.argmax(axis=1)][:, None]).sum(axis=1))
    return VectorIndex(cosine, centres, parts, words, 1 + int(np.quantile(ranks, FOUND, method="higher")))


def _indexed(vectors: DataFrame, index: VectorIndex, kind: type) -> DataFrame:
    """Add to ``(node, copies, vector)``: home list, visited lists, whether near the centre, and the tile record without the vector."""
    record = index.record(kind)
    directions = index.centres / np.maximum(np.linalg.norm(index.centres, axis=1, keepdims=True), 1e-12)
    half = np.sqrt((1 + index.cosine) / 2) + MARGIN
    width = record.fields["vector"][1]

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.frombuffer(b"".join(batch["vector"]), kind).reshape(len(batch), -1)
            rows = units(raw.astype(float))
            facts = np.zeros(len(batch), record)
            nearest = np.argsort(-_closeness(rows, index.centres), axis=1, kind="stable")[:, :index.visits]
            home = nearest[:, 0]
            left = rows - index.centres[home]
            for k, (part, words) in enumerate(zip(index.parts, index.words)):
                codes = _closeness(left[:, part], words).argmax(axis=1)
                facts["codes"][:, k] = codes
                left[:, part] -= words[codes]
            facts["node"], facts["copies"], facts["home"], facts["visited"] = batch["node"], batch["copies"], home, nearest
            facts["error"] = np.linalg.norm(left, axis=1)
            packed = facts.tobytes()
            yield pd.DataFrame({
                "node": batch["node"], "least_id": batch["least_id"], "copies": batch["copies"], "vector": batch["vector"],
                "home": home, "visited": list(nearest), "central": (rows * directions[home]).sum(axis=1) >= half,
                "facts": [packed[at:at + width] for at in range(0, len(packed), record.itemsize)],
            })

    id_kind = vectors.schema["least_id"].dataType.simpleString()
    return vectors.mapInPandas(locate, (
        f"node bigint, least_id {id_kind}, copies bigint, vector binary, home int, visited array<int>, central boolean, facts binary"))


def _tiles(rows: DataFrame) -> DataFrame:
    """``(list, central, node, record)`` with up to ``TILE`` records of one list and one kind joined; a long list spans many partitions."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (number, central), own in batch.groupby(["list", "central"], sort=False):
                tiles = [b"".join(own["record"].iloc[at:at + TILE]) for at in range(0, len(own), TILE)]
                yield pd.DataFrame({"list": number, "central": central, "tile": tiles})

    ordered = rows.repartitionByRange("list", "central", "node").sortWithinPartitions("list", "central", "node")
    return ordered.mapInPandas(cut, "list int, central boolean, tile binary")


def _search(index: VectorIndex, kind: type, number: int, members: np.ndarray, visitors: np.ndarray) -> pd.DataFrame:
    """Links between the members of list ``number`` and vectors that visit it: copies linked to each, and its smallest partner by chains."""
    rows, others = units(visitors["vector"].astype(float)), units(members["vector"].astype(float))
    products = np.repeat(rows @ index.centres[number], len(members)).reshape(len(rows), -1)
    for k, (part, words) in enumerate(zip(index.parts, index.words)):
        products += np.take(rows[:, part] @ words.T, members["codes"][:, k], axis=1)
    possible = products + members["error"] >= index.cosine - MARGIN
    possible &= visitors["node"][:, None] != members["node"]
    linked = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(rows), STRIP):
        columns = np.flatnonzero(possible[at:at + STRIP].any(axis=0))
        near = (rows[at:at + STRIP] @ others[columns].T >= index.cosine) & possible[at:at + STRIP, columns]
        i, j = np.nonzero(near)
        linked.append(np.stack((i + at, columns[j])))
    i, j = np.concatenate(linked, axis=1)
    # A member that visits the other's list finds the link from there itself.
    unseen = (members["visited"][j] != visitors["home"][i][:, None]).all(axis=1)
    nodes, place = np.unique(np.concatenate((visitors["node"][i], members["node"][j])), return_inverse=True)
    a, b = place[:len(i)], place[len(i):]
    counts = np.bincount(a, members["copies"][j], len(nodes)) + np.bincount(b, visitors["copies"][i] * unseen, len(nodes))
    least = nodes.copy()
    root, node = local_stars(nodes, [np.stack((a, b))])
    least[np.searchsorted(nodes, node)] = root
    return pd.DataFrame({"node": nodes, "links": counts.astype(np.int64), "root": least})


def link_embeddings(df: DataFrame, id_column: str, column: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``df``.

    ``n_links`` counts the other rows whose vectors have at least ``cosine`` with the row's own, in doubles, repeated rows
    included; ``component_id`` is the smallest id that chains of such links reach. Vectors that are null or zero, hold null or
    non-finite entries, or differ in length from most others link with nothing. Rows without an id belong to groups but name none.
    """
    spark = df.sparkSession
    ship_package(spark)
    length = common_length(df, column)
    kind = np.float32 if "array<float>" in df.schema[column].dataType.simpleString() else np.float64
    id_kind = df.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usable, matrix = finite_rows(batch["vector"], length)
            filled = matrix.any(axis=1)
            usable[usable] = filled
            packed = np.full(len(batch), None, object)
            # Adding zero turns negative zeros into positive ones.
            packed[usable] = [row.tobytes() for row in (matrix[filled] + 0.0).astype(kind)]
            yield pd.DataFrame({"id": batch["id"], "vector": packed})

    rows = df.select(F.col(id_column).alias("id"), F.col(column).alias("vector")).mapInPandas(pack, f"id {id_kind}, vector binary")
    usable = rows.where("vector is not null")
    total = usable.count()
    if not total:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    share = F.lit(min(1.0, SAMPLE / total) * (1 << 30))
    sample = usable.where(F.pmod(F.xxhash64(F.lit(5), "id", "vector"), F.lit(1 << 30)) <= share).select("vector").toPandas()["vector"]
    fitted = units(np.frombuffer(b"".join(sample), kind).reshape(-1, length).astype(float))
    index = fit_index(fitted, round(total ** 0.5 / 2), cosine)

    distinct = usable.groupBy("vector").agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    indexed = materialise(_indexed(distinct.withColumn("node", F.monotonically_increasing_id()), index, kind))
    record = F.concat("facts", "vector").alias("record")
    members = _tiles(indexed.select(F.col("home").alias("list"), "central", "node", record))
    visits = indexed.select(F.explode("visited").alias("list"), "home", "central", "node", record)
    visitors = _tiles(visits.select("list", (F.col("central") & (F.col("list") == F.col("home"))).alias("central"), "node", "record"))
    # Tiles are too large to broadcast, whatever size the planner expects.
    pairs = members.alias("m").join(visitors.hint("merge").alias("v"), F.expr("m.list = v.list and not (m.central and v.central)")).select(
        "m.list", F.col("m.tile").alias("members"), F.col("v.tile").alias("visitors"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        layout = index.record(kind)
        for batch in batches:
            for number, one, two in batch.itertuples(index=False):
                yield _search(index, kind, number, np.frombuffer(one, layout), np.frombuffer(two, layout))

    found = materialise(pairs.mapInPandas(search, "node bigint, links bigint, root bigint"))
    central = indexed.where("central").groupBy("home").agg(F.sum("copies").alias("central_copies"), F.min("node").alias("central_node"))
    placed = indexed.select("node", "least_id", "copies", "vector", "home", "central").join(F.broadcast(central), "home", "left")
    links = found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(
        placed.where("central").select("node", "central_node"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = placed.join(counted, "node", "left").join(connected_components(links), "node", "left").select(
        "vector", "least_id", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.when(F.col("central"), F.col("central_copies")).otherwise(F.col("copies")) - 1).alias("n_links"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labelled = grouped.join(least, "root").select("vector", "n_links", "component_id")
    return rows.join(labelled, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
