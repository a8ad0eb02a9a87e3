"""Sampled SentencePiece segmentations of whole texts, without repeats.

A text's lattice has an edge for every piece that can cover a stretch of it. Each
segmentation's log chance is perturbed by Gumbel noise, and best-first search returns
the k largest, which is a sample of k without replacement. The search holds sets of
segmentations: those that follow a known path up to a node and leave it there by
another edge. The chance of a set is known exactly, so its best member's perturbed value can be
drawn before the member itself is, and only k members ever are.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice, repeat
from math import exp, expm1, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.session import ship_package

SPACE = "▁"
#: Stands in for a text's own U+2581, which is spelt in bytes; a lone surrogate is never part of a text.
OWN_MARK = "\udc81"
#: No piece goes on after a letter or digit with anything else, or contains a line break, so texts fall into
#: stretches: spaces, other signs, then letters and digits. "²" is left out, as one piece has a full stop after it.
#: Words without signs come first, as most are found soonest so.
_STRETCHES = re.compile(f"{SPACE}*+[^\\W_²]+|\n|(?=[^\n]){SPACE}*(?:[^\\w{SPACE}\n]|[_²])*[^\\W_²]*")
#: Edges kept for words that come again, about 60 MB; the store is emptied beyond.
HELD_EDGES = 3_000_000
#: Parts stretches that are looked at together; no piece contains it.
GAP = "\0"
#: Characters of new stretches looked at together, unless a single stretch is longer.
CHUNK = 200_000
#: Texts that segmentations are drawn for at a time, and their characters.
TEXTS = 500
CHARACTERS = 1_000_000
#: Factors that turn a seed into the next one and into a random number.
SEED_STEP = np.uint64(6364136223846793005)
SEED_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: What is known of an edge lies together in memory, as it is read together.
EDGE = np.dtype([("upto", np.float64), ("log", np.float32), ("target", np.int32), ("piece", np.int32), ("node", np.int32)], align=True)


class Pieces:
    """A SentencePiece vocabulary with byte fallback.

    Ids follow frequency, so a piece's chance is taken as in proportion to 1 / id.
    ``sharpness`` is the power it is raised to. Lower values give more varied
    segmentations.
    """

    def __init__(self, model_file: str, sharpness: float = 0.3):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        total = np.log(np.sum(1 / np.arange(1.0, size + 1)))
        plain = {
            model.id_to_piece(i): i for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        octets = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(octets) < 256 or any(_STRETCHES.match(p)[0] != p or GAP in p for p in plain if not p.isdigit()):
            raise ValueError(f"{model_file}: pieces must fall back to bytes and not cross the ends of words")
        self.of_byte = np.array([octets[b] for b in range(256)], np.int32)
        self.logs = -sharpness * (np.log(np.arange(1.0, size + 1)) + total)
        self.longest = max(map(len, plain))
        # All beginnings of pieces, numbered, and how each goes on: its number and the next character.
        begun = {"": 0}
        for piece in plain:
            for k in range(1, len(piece) + 1):
                begun.setdefault(piece[:k], len(begun))
        steps = np.array([begun[b[:-1]] << 21 | ord(b[-1]) for b in begun if b] + [np.iinfo(np.int64).max])
        self.after = np.argsort(steps) + 1
        self.steps = steps[self.after - 1]
        # Every character is looked up as a beginning, so these have a table of their own; others lead to the end of ``steps``.
        self.first_steps = np.full(0x110000, len(steps) - 1, np.int32)
        singles = np.flatnonzero(self.steps < 1 << 21)
        self.first_steps[self.steps[singles]] = singles
        self.piece_of = np.array([plain.get(b, -1) for b in begun], np.int32)
        spelt = [b""] * size
        for piece, i in plain.items():
            spelt[i] = piece.replace(SPACE, " ").encode()
        for byte, i in octets.items():
            spelt[i] = bytes([byte])
        self.spelt = np.frombuffer(b"".join(spelt), np.uint8)
        self.sizes = np.fromiter(map(len, spelt), np.int64, size)
        self.ends = np.cumsum(self.sizes)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, to the last character."""
        sizes = self.sizes[ids]
        stops = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.ends[ids] - stops, sizes)
        return self.spelt[at].tobytes()[1:].decode("utf-8", "surrogatepass")


def _utf8(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of bytes of each character and its bytes, in a row of four."""
    size = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    shifts = 6 * (size[:, None] - 1 - np.arange(4))
    octets = 0x80 | codes[:, None] >> np.maximum(shifts, 0) & 0x3F
    octets[:, 0] = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size] | codes >> shifts[:, 0]
    return size, octets


def _with_room(held: np.ndarray, used: int, more: int) -> np.ndarray:
    """``held``, or a copy of twice the length if ``more`` entries do not fit behind the ``used`` ones."""
    if used + more <= len(held):
        return held
    longer = np.empty(2 * (used + more), held.dtype)
    longer[:used] = held[:used]
    return longer


class Lattice:
    """Edges of all stretches seen so far, one node after another.

    For each edge ``edges`` has the chance, given the node, of it or an edge before it,
    the log chance of it alone, the node it leads to (-1 at a stretch's end), its piece
    and the node it leaves. ``first_edges`` has each node's first edge and, at last, the number of edges.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)  # of the stretches, in the order they were seen
        self._starts = np.empty(0, np.int64)
        self._edges, self.n_edges = np.empty(0, EDGE), 0
        self._first_edges, self.n_nodes = np.zeros(1, np.int64), 0

    @property
    def edges(self) -> np.ndarray:
        return self._edges[:self.n_edges]

    @property
    def first_edges(self) -> np.ndarray:
        return self._first_edges[:self.n_nodes + 1]

    def starts_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the first nodes of its stretches, in order."""
        known, found = len(self.numbers), []
        for text in texts:
            stretches = _STRETCHES.findall(SPACE + (text or "").replace(SPACE, OWN_MARK).replace(" ", SPACE))
            found.append(np.fromiter(map(self.numbers.__getitem__, stretches), np.int64, len(stretches)))
        self._starts = _with_room(self._starts, known, len(self.numbers) - known)
        new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
        # Chunks end before the stretch that would make them too long.
        first, upto = 0, np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        while first < len(new):
            stop = max(first + 1, int(np.searchsorted(upto, CHUNK + (upto[first - 1] if first else 0), "right")))
            self._starts[known + first:known + stop] = self._add(new[first:stop])
            first = stop
        return [self._starts[numbers] for numbers in found]

    def _covering(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces start and stop in a row of characters, and which; -1 for a character that no piece begins and ends with."""
        pieces, found = self.pieces, []
        at, head, size = np.flatnonzero(left), 0, 0
        alone = left == 0
        while len(at):
            step = head << 21 | codes[at + size]
            where = np.searchsorted(pieces.steps, step) if size else pieces.first_steps[step]
            on = pieces.steps[where] == step
            at, head, size = at[on], pieces.after[where[on]], size + 1
            piece = pieces.piece_of[head]
            whole = piece >= 0
            found.append((at[whole], at[whole] + size, piece[whole]))
            if size == 1:
                alone[at[whole]] = True
        spelt = np.flatnonzero(~alone)
        found.append((spelt, spelt + 1, np.full(len(spelt), -1, np.int32)))
        return tuple(map(np.concatenate, zip(*found)))

    def _add(self, stretches: list[str]) -> np.ndarray:
        """Put new stretches behind the others; the first node of each."""
        codes = np.frombuffer((GAP.join(stretches) + GAP).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches)) + 1
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes)) - 1  # characters up to the stretch's end
        start, stop, piece = self._covering(codes, left)
        # Nodes by their distance from the end; the longest pieces, which are the likeliest, come first.
        order = np.argsort((left[start] * len(codes) + start) * (self.pieces.longest + 1) - (stop - start))
        start, stop, piece = start[order], stop[order], piece[order]
        firsts = np.flatnonzero(np.diff(start, prepend=-1))
        degrees = np.diff(firsts, append=len(start))
        logs = np.where(piece < 0, log(1e-3), self.pieces.logs[piece])

        onward = np.zeros(len(codes))  # log of the summed weight of all ways to the end
        nodes = np.searchsorted(left[start[firsts]], np.arange(1, left.max() + 2))
        edges = np.append(firsts, len(start))[nodes]
        for i, j, a, b in zip(nodes[:-1].tolist(), nodes[1:].tolist(), edges[:-1].tolist(), edges[1:].tolist()):
            ways, own = logs[a:b] + onward[stop[a:b]], firsts[i:j] - a
            most = np.maximum.reduceat(ways, own)
            total = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, degrees[i:j])), own))
            onward[start[firsts[i:j]]] = total
            logs[a:b] = ways - np.repeat(total, degrees[i:j])
        sums = np.concatenate(([0.0], np.cumsum(np.exp(logs))))
        upto = sums[1:] - np.repeat(sums[firsts], degrees)
        upto[firsts + degrees - 1] = 1.0

        known = self.n_nodes
        node_at = np.full(len(codes), -1)
        node_at[start[firsts]] = known + np.arange(len(firsts))
        target = node_at[stop]
        # A character without a piece is a chain of bytes, with nodes of their own between them.
        spelt = np.flatnonzero(piece < 0)
        own = codes[start[spelt]]
        length, octets = _utf8(np.where(own == ord(OWN_MARK), ord(SPACE), own))
        piece[spelt] = self.pieces.of_byte[octets[:, 0]]
        inner = np.arange(1, 4) < length[:, None]
        following = np.where(np.arange(2, 5) < length[:, None], known + len(firsts) + np.cumsum(inner).reshape(inner.shape), target[spelt, None])
        target[spelt] = np.where(length > 1, known + len(firsts) + np.cumsum(length - 1) - (length - 1), target[spelt])
        extra = int(inner.sum())

        fresh = (
            np.append(upto, np.ones(extra)), np.append(logs, np.zeros(extra)), np.append(target, following[inner]),
            np.append(piece, self.pieces.of_byte[octets[:, 1:][inner]]))
        ends = np.append(firsts + degrees, len(start) + 1 + np.arange(extra))
        fresh += (known + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)),)
        self._first_edges = _with_room(self._first_edges, known + 1, len(ends))
        self._first_edges[known + 1:known + 1 + len(ends)] = self.n_edges + ends
        self._edges = _with_room(self._edges, self.n_edges, ends[-1])
        for name, values in zip(EDGE.names, fresh):
            self._edges[name][self.n_edges:self.n_edges + len(values)] = values
        self.n_nodes, self.n_edges = known + len(ends), self.n_edges + len(fresh[0])
        return node_at[np.cumsum(sizes) - sizes]


def _log_inclusion(margin: float) -> float:
    """Log chance that Gumbel noise lifts a log chance over a threshold that lies ``margin`` below it."""
    return margin if margin < -30 else log(-expm1(-exp(min(margin, 700.0))))


class Sampler:
    """Draws from a lattice's edges as they are now."""

    def __init__(self, lattice: Lattice):
        self.upto, self.logs, self.targets, self.ids, self.nodes = (lattice.edges[name] for name in EDGE.names)
        self.first_edges = lattice.first_edges

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random edges from each node to its stretch's end: which of ``nodes`` each belongs to, and the edges, in text order.

        The edges depend on the node and its seed alone, not on the nodes beside it.
        """
        owner, owners, edges = np.arange(len(nodes)), [], []
        lengths = np.zeros(len(nodes), np.int64)
        while len(nodes):
            seeds = seeds * SEED_STEP + SEED_STEP
            mixed = (seeds ^ seeds >> np.uint64(30)) * SEED_MIX
            edge, chance = self.first_edges[nodes], (mixed ^ mixed >> np.uint64(31)) * 2.0 ** -64
            beyond = np.flatnonzero(chance >= self.upto[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[chance[beyond] >= self.upto[edge[beyond]]]
            owners.append(owner)
            edges.append(edge)
            lengths[owner] += 1
            nodes = self.targets[edge]
            on = nodes >= 0
            owner, nodes, seeds = owner[on], nodes[on], seeds[on]
        walked, firsts = np.empty(lengths.sum(), np.int64), np.cumsum(lengths) - lengths
        for k, (owner, edge) in enumerate(zip(owners, edges)):
            walked[firsts[owner] + k] = edge
        return np.repeat(np.arange(len(lengths)), lengths), walked

    def _walks(self, starts: list[np.ndarray], randoms: list[np.random.Generator]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``walk`` for several texts at once."""
        sizes = np.fromiter(map(len, starts), np.int64, len(starts))
        stops = np.cumsum(sizes)
        drawn = np.array([r.integers(1 << 63) for r in randoms], np.uint64)
        if not stops[-1]:
            return repeat((np.empty(0, np.int64),) * 2)
        place = np.arange(stops[-1]) - np.repeat(stops - sizes, sizes)
        seeds = np.repeat(drawn, sizes) + place.astype(np.uint64) * SEED_MIX
        owners, edges = self.walk(np.concatenate(starts), seeds)
        cuts = np.searchsorted(owners, stops)
        return ((owners[i:j] - first, edges[i:j]) for i, j, first in zip([0, *cuts], cuts, stops - sizes))

    def _others(self, edge: int, excluded: tuple[int, ...]) -> np.ndarray:
        """Edges that leave the same node as ``edge``, without the excluded ones."""
        node = self.nodes[edge]
        return np.array([e for e in range(self.first_edges[node], self.first_edges[node + 1]) if e not in excluded], np.int64)

    def _branch(self, starts: np.ndarray, random: np.random.Generator, known: tuple | None) -> tuple:
        """The known beginning of the best member of a set, where it leaves the known path, and the stretches left to walk."""
        if known is None:
            return np.empty(0, np.int64), np.empty(0, np.int64), 0, (), 0, starts
        edges, owners, at, excluded = known
        free = self._others(int(edges[at]), excluded)
        weights = np.exp(self.logs[free].astype(float))
        turn = free[np.searchsorted(np.cumsum(weights), random.random() * weights.sum(), "right").clip(max=len(free) - 1)]
        word = int(owners[at])
        inside = self.targets[turn]
        rest = starts[word + 1:] if inside < 0 else np.concatenate(([inside], starts[word + 1:]))
        return owners[:at + 1], np.concatenate((edges[:at], [turn])), at, excluded, word + 1 if inside < 0 else word, rest

    def distinct(self, starts: list[np.ndarray], k: int, randoms: list[np.random.Generator]) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``k`` different segmentations, likeliest after noise first: piece ids, log chance, log chance to be in the sample."""
        found, ties = [[] for _ in starts], count()
        heaps = [[(-random.gumbel(), next(ties), None)] for random in randoms]
        for _ in range(k):
            open_ = [t for t, heap in enumerate(heaps) if heap]
            if not open_:
                break
            best = [heapq.heappop(heaps[t]) for t in open_]
            branches = [self._branch(starts[t], randoms[t], known) for t, (_, _, known) in zip(open_, best)]
            walks = self._walks([b[-1] for b in branches], [randoms[t] for t in open_])
            for t, (value, _, _), (owners, edges, at, excluded, word, _), (more, then) in zip(open_, best, branches, walks):
                owners, edges = np.concatenate((owners, more + word)), np.concatenate((edges, then))
                chance, sets = self._remaining(edges, at, excluded, -value, k, randoms[t])
                found[t].append((edges, chance))
                for bound, where, gone in sets:
                    heapq.heappush(heaps[t], (-bound, next(ties), (edges, owners, where, gone)))
        following = [-heap[0][0] if heap else -np.inf for heap in heaps]
        return [[(self.ids[e], chance, _log_inclusion(chance - after)) for e, chance in own] for own, after in zip(found, following)]

    def _remaining(self, edges: np.ndarray, at: int, excluded: tuple[int, ...], value: float, k: int,
                   random: np.random.Generator) -> tuple[float, list[tuple[float, int, tuple[int, ...]]]]:
        """A segmentation's log chance, and the sets that remain of its own: to leave the path at one of its edges from ``at`` on.

        Of each of the ``k`` + 1 best sets, its best member's perturbed value, the edge where it leaves, and the edges it may not take.
        """
        logs = self.logs[edges].astype(float)
        sums = np.cumsum(logs)
        left = -np.expm1(logs[at:])
        if not len(left):
            return 0.0, []
        left[0] = np.exp(self.logs[self._others(int(edges[at]), (*excluded, int(edges[at])))]).sum()
        choices = np.flatnonzero(left > 0)
        mass = np.log(left[choices]) + (sums - logs)[at + choices]
        # Drawn for every edge, so that rounding of a chance near zero does not shift later draws.
        best = mass - np.log(np.exp(mass - value) + random.standard_exponential(len(left))[choices])
        sets = []
        for i in np.argpartition(-best, min(k, len(best) - 1))[:k + 1] if len(best) else ():
            where = at + int(choices[i])
            sets.append((float(best[i]), where, (*excluded, int(edges[where])) if where == at else (int(edges[where]),)))
        return float(sums[-1]), sets


def _held_together(texts: pd.Series) -> Iterator[slice]:
    """Stretches of rows with up to ``TEXTS`` texts, of ``CHARACTERS`` in all unless a single text is longer."""
    first, held = 0, 0
    for at, text in enumerate(texts):
        size = len(text or "")
        if at > first and (at - first == TEXTS or held + size > CHARACTERS):
            yield slice(first, at)
            first, held = at, 0
        held += size
    if first < len(texts):
        yield slice(first, len(texts))


def sample_segmentations(df: DataFrame, key: str, text: str = "text", samples: int = 2, model_dir: str | None = None, seed: int = 1,
                         decode: bool = True) -> DataFrame:
    """``(key, sample, piece_ids, log_chance, log_inclusion, decoded)`` with up to ``samples`` different rows for every row of ``df``.

    ``log_chance`` is the segmentation's natural log chance among all of the
    text, and ``log_inclusion`` that of a sample this large to hold it, for weighting.
    ``decoded`` is the text read back from the ids, or null without ``decode``. Draws depend on ``seed`` and the row's key
    alone. Texts with fewer segmentations have fewer rows: a null or empty text
    has one. Rows that share key and text have equal samples. ``model_dir`` holds
    ``piece_bpe_32k.model`` and is by default the folder named by TOKENIZER_DIR.
    """
    spark = df.sparkSession
    ship_package(spark)
    pieces = spark.sparkContext.broadcast(Pieces(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(pieces.value)
        for whole in batches:
            for part in _held_together(whole["text"]):
                batch = whole.iloc[part]
                if len(lattice.edges) > HELD_EDGES:
                    lattice.clear()
                starts = lattice.starts_of(list(batch["text"]))
                randoms = [np.random.Generator(np.random.PCG64(crc32((name or "").encode()) + (seed << 32))) for name in batch["name"]]
                drawn = Sampler(lattice).distinct(starts, samples, randoms)
                rows = [
                    (own, k, ids, chance, inclusion, pieces.value.decode(ids) if decode else None)
                    for own, found in zip(batch["key"], drawn) for k, (ids, chance, inclusion) in enumerate(found)]
                yield pd.DataFrame(rows, columns=["key", "sample", "piece_ids", "log_chance", "log_inclusion", "decoded"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(key).cast("string").alias("name"), F.col(text).alias("text"))
    return rows.mapInPandas(sampled, f"key {kind}, sample int, piece_ids array<int>, log_chance double, log_inclusion double, decoded string")
