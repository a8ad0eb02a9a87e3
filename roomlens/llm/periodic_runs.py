"""Stretches of text that repeat one passage over and over, and texts without the repeats.

A run is a stretch of words with a smallest period that no neighbouring word extends. Every
run holds a Lyndon word as long as its period, for one of two opposite orders of the words. The first
phase of Baier's suffix sorter groups positions by the longest Lyndon word that begins there;
it is run for both orders, and each Lyndon word found is extended to both
sides by common-extension queries.

Runs of at least ``MIN_WORDS`` words and three periods repeat every stretch of ``WINDOW`` words in them, so only
words within repeated stretches are sorted; all runs lie there as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.session import ship_package

MIN_WORDS = 24
MIN_PERIODS = 3
#: A run of MIN_WORDS words still repeats this many of them one period later.
WINDOW = 16
#: Texts are searched together until they hold so many words.
BATCH_WORDS = 1 << 18


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each position, for words in the order of ``ranks``.

    Groups of positions are taken from the highest down. Each member of a group lengthens the
    nearest earlier position of a lower group by the group's own word; positions
    lengthened equally often move together to a new group just above their old one.
    """
    members: list[list[int]] = []
    group = [0] * len(ranks)
    by_rank = defaultdict(list)
    for position, rank in enumerate(ranks):
        by_rank[rank].append(position)
    for number, rank in enumerate(sorted(by_rank)):
        members.append(by_rank[rank])
        for position in by_rank[rank]:
            group[position] = number
    lengths = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    left = list(range(-1, len(ranks) - 1))  # nearest earlier position that may be in a lower group
    done = bytearray(len(ranks) + 1)  # the last entry stands for "none" and is never done
    result = [0] * len(ranks)
    current = len(members) - 1
    while current >= 0:
        own = [p for p in members[current] if group[p] == current]
        length = lengths[current]
        for position in own:
            done[position] = 1
            result[position] = length
        times: dict[int, int] = {}
        for position in own:
            found = left[position]
            while done[found]:
                found = left[found]
            at = position
            while left[at] != found:
                left[at], at = found, left[at]
            if found >= 0:
                times[found] = times.get(found, 0) + 1
        moved = defaultdict(list)
        for position, often in times.items():
            moved[-often, group[position]].append(position)
        for (often, old), positions in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = len(members)
            members.append(positions)
            lengths.append(lengths[old] - often * length)
            below.append(old)
            above.append(above[old])
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
            for position in positions:
                group[position] = new
        current = below[current]
    return result


class CommonExtensions:
    """How far two positions of a sequence agree to the right or left, from names of its stretches of doubling length."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [np.unique(words, return_inverse=True)[1]]
        while 2 << len(self.names) - 1 <= longest:
            last, step = self.names[-1], 1 << len(self.names) - 1
            pairs = last[:-step] * (int(last.max()) + 1) + last[step:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on (``step`` 1), or before them (``step`` -1)."""
        size, total = len(self.names[0]), np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            width, names = 1 << level, self.names[level]
            one, two = (x + total if step > 0 else x - total - width for x in (a, b))
            inside = (np.minimum(one, two) >= 0) & (np.maximum(one, two) + width <= size)
            same = names[np.where(inside, one, 0)] == names[np.where(inside, two, 0)]
            total += np.where(inside & same, width, 0)
        return total


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of at least ``min_words`` words and three periods, by start and period.

    No run may be longer than ``longest``.
    """
    ranks = words.tolist()
    starts = np.arange(len(words))
    extensions = CommonExtensions(words, longest)
    found = []
    for order in (ranks, [-r for r in ranks]):
        period = np.array(lyndon_lengths(order), np.int64)
        root = MIN_PERIODS * period <= longest
        at, period = starts[root], period[root]
        before = extensions.agree(at, at + period, -1)
        length = before + period + extensions.agree(at, at + period, 1)
        enough = length >= np.maximum(min_words, MIN_PERIODS * period)
        found.append(np.stack((at - before, length, period), axis=1)[enough])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_stretches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in stretches of ``WINDOW`` words that occur more than once in their text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) < WINDOW:
        return covered[:-1] > 0
    odd = np.array([0x9E3779B97F4A7C15], np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * odd
    mixed ^= mixed >> np.uint64(29)
    factor = odd
    width = 1
    while width < WINDOW:
        mixed = mixed[:-width] * factor + mixed[width:]
        factor, width = factor * factor, 2 * width
    # A chance equality only adds words to be sorted.
    mixed ^= text[:len(mixed)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(text[:len(mixed)] == text[WINDOW - 1:])
    order = at[np.argsort(mixed[at])]
    same = mixed[order[1:]] == mixed[order[:-1]]
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """``find_runs`` for each of several texts, given as words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    names: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((names[w] for text in texts for w in text), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    kept = np.flatnonzero(_repeated_stretches(words, text))
    result = [np.zeros((0, 3), np.int64)] * len(texts)
    if not len(kept):
        return result
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(text[kept]) > 0)) + 1
    bounds = np.concatenate(([0], breaks, [len(kept)]))
    # A word that occurs nowhere else between stretches keeps runs within them.
    joined = np.insert(words[kept], breaks, len(names) + np.arange(len(breaks)))
    origin = np.insert(kept, breaks, -1)
    runs = find_runs(joined, int(np.diff(bounds).max()))
    runs[:, 0] = origin[runs[:, 0]]
    owner = text[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(sizes) - sizes)[owner]
    for k in np.unique(owner):
        result[k] = runs[owner == k]
    return result


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that lie in a run after its first period."""
    if not len(runs):
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d])


def periodic_runs(df: DataFrame, id_column: str, text: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``df``.

    ``runs`` lists ``(start, length, period)`` in words, counted from 0, by start and then period: every stretch of at
    least 24 words and three periods. ``collapsed`` is the text with one space between words, where each run
    keeps its first period only. Words end at ASCII white space and are compared exactly. Null and empty texts have no runs and an empty
    ``collapsed``. Repeated rows and rows without an id are kept; other columns are not read.
    """
    ship_package(df.sparkSession)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for at, (key, value) in enumerate(zip(batch["id"], batch["text"]), 1):
                ids.append(at - 1)
                texts.append((value or "").encode("utf-8", "surrogatepass").split())
                held += len(texts[-1])
                if held < BATCH_WORDS and at < len(batch):
                    continue
                runs = runs_of_texts(texts)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[ids],
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in runs],
                    "collapsed": [collapsed(w, r).decode("utf-8", "surrogatepass") for w, r in zip(texts, runs)],
                })
                ids, texts, held = [], [], 0

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(search, f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
