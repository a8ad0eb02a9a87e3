"""Text quality by a generalised additive model with pairwise interactions.

Cyclic boosting visits the features in turn and fits a tree of three leaves to
what the model still gets wrong. A feature's trees add up to a table with one number per
bin. Then pairs of features get tables of their own in the same way. A score is a sum
of table entries, found for many texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.expressions import without
from roomlens.llm.sampling import labelled_sample
from roomlens.session import ship_package

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "exclamations", "full_stops", "commas", "bars",
    "lines", "distinct_words", "repeated_lines", "non_ascii_share", "short_words", "longest_word", "top_word",
)
BINS = 32
PAIR_BINS = 8
_SYMBOLS = np.frombuffer(b"#$%&*@^~=+<>{}[]\\/_`", np.uint8)


def text_features(text: str | None) -> list[float]:
    """Numbers that describe how a text is written, from bytes, words and lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(256, np.int64)
    for at in range(0, len(data), 1 << 20):
        counts += np.bincount(np.frombuffer(data[at:at + (1 << 20)], np.uint8), minlength=256)
    words, lines = data.lower().split(), data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    tally: dict[bytes, int] = {}
    for word in words:
        tally[word] = tally.get(word, 0) + 1
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    return [
        np.log1p(len(words)), lengths.sum() / n, counts[65:91].sum() / letters, counts[48:58].sum() / size, counts[_SYMBOLS].sum() / size,
        counts[33] / n, counts[46] / n, counts[44] / n, counts[124] / n, len(lines) / n, len(tally) / n,
        1 - len(set(lines)) / len(lines), counts[128:].sum() / size, (lengths <= 3).sum() / n,
        float(np.log1p(lengths.max(initial=0))), max(tally.values(), default=0) / n,
    ]


@dataclass(frozen=True)
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)], axis=1)

    def chance(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        coarse = b * PAIR_BINS // BINS
        for k, (f, g) in enumerate(self.pairs):
            total += self.pair_tables[k, coarse[:, f], coarse[:, g]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _three_leaves(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value by bin of the best two cuts."""
    s, w = (np.concatenate(([0.0], np.cumsum(v))) for v in (slope, weight))
    i, j = np.triu_indices(len(s))
    best = np.argmax(_gain(s[i], w[i]) + _gain(s[j] - s[i], w[j] - w[i]) + _gain(s[-1] - s[j], w[-1] - w[j]))
    out = np.empty(len(slope))
    for a, b in ((0, i[best]), (i[best], j[best]), (j[best], len(slope))):
        out[a:b] = (s[b] - s[a]) / (w[b] - w[a] + 1.0)
    return out


def _four_quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf value by cell of the best cut of either feature."""
    s, w = (np.pad(v, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for v in (slope, weight))
    quarters = lambda v: np.stack((v, v[:, -1:] - v, v[-1:, :] - v, v[-1, -1] - v[:, -1:] - v[-1:, :] + v))
    qs, qw = quarters(s), quarters(w)
    gains = _gain(qs, qw).sum(axis=0)
    a, b = np.unravel_index(np.argmax(gains), gains.shape)
    leaf = qs[:, a, b] / (qw[:, a, b] + 1.0)
    out = np.empty_like(slope)
    out[:a, :b], out[:a, b:], out[a:, :b], out[a:, b:] = leaf
    return float(gains[a, b] - _gain(s[-1, -1], w[-1, -1])), out


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, n_pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Boost all features in turn for ``rounds``, then the ``n_pairs`` pairs that explain most of the rest."""
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) if len(x) else np.empty(0) for f in range(x.shape[1])]
    model = AdditiveModel(base, edges, np.zeros((x.shape[1], BINS)), [], np.zeros((n_pairs, PAIR_BINS, PAIR_BINS)))
    if not len(x):
        return model
    b = model.bins(x)
    total = np.full(len(x), base)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(x.shape[1]):
            slope, weight = wrong()
            step = rate * _three_leaves(np.bincount(b[:, f], slope, BINS), np.bincount(b[:, f], weight, BINS))
            model.tables[f] += step
            total += step[b[:, f]]
    coarse = b * PAIR_BINS // BINS

    def fitted(f: int, g: int) -> tuple[float, np.ndarray, np.ndarray]:
        cell = coarse[:, f] * PAIR_BINS + coarse[:, g]
        grids = (np.bincount(cell, v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in wrong())
        return *_four_quarters(*grids), cell

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -fitted(*p)[0])
    model.pairs.extend(ranked[:n_pairs])
    for _ in range(pair_rounds):
        for k, pair in enumerate(model.pairs):
            _, leaves, cell = fitted(*pair)
            model.pair_tables[k] += rate * leaves
            total += rate * leaves.ravel()[cell]
    return model


def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])


def fit_quality(df: DataFrame, labels: DataFrame, key: str, target: str, text: str = "text", rows: int = 30_000) -> AdditiveModel:
    """Fit on the texts of ``df`` that have a 0 or 1 in ``target``; ``rows`` bounds how many are used.

    Only the text is looked at. Without labels every text has chance one half.
    """
    ship_package(df.sparkSession)
    sample = labelled_sample(df.select(key, F.col(text).alias("text")), labels, key, target, rows)
    described = sample.select(F.pandas_udf(_features, "array<double>")("text").alias("x"), F.col(target).cast("double").alias("y")).toPandas()
    x = np.array(described.x.tolist(), float).reshape(len(described), len(FEATURES))
    return fit_additive(x, described.y.to_numpy(float))


def score_quality(df: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``score``: the chance, 0 to 1, that a text is good. Null counts as empty, and an input column ``score`` is replaced."""
    ship_package(df.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pd.Series(model.chance(x))

    return without(df, "score").withColumn("score", score(F.col(text)))
