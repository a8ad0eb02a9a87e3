"""Severity grades for abusive texts by cumulative-link ordinal regression.

The chance of reaching each grade is a logistic function of the same weighted sum of
word counts, less the grade's own threshold. Thresholds are ordered, so the
chances fall from grade to grade, and their sum is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.expressions import without
from roomlens.llm.sampling import labelled_sample
from roomlens.llm.words import plain_words
from roomlens.session import materialise, ship_package


#: Chi square that a word without any bearing on the label exceeds once in a thousand times.
SIGNIFICANT = 10.83


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by word and one ``threshold`` for each grade above zero, in rising order."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """For each text the chance of at least grade 1, 2, ..."""
        scores = np.array([self._score(t) for t in texts], float).reshape(-1, 1)
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores, -50, 50)))

    def _score(self, text: str | None) -> float:
        counts: dict[bytes, int] = {}
        for word in plain_words(text):
            if word in self.weights:
                counts[word] = counts.get(word, 0) + 1
        return sum(self.weights[w] * np.log1p(n) for w, n in sorted(counts.items()))


def _gradient(x: np.ndarray, grades: np.ndarray, weights: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the mean negative log-likelihood. Thresholds are the first of ``steps`` and then rise by exp of the others."""
    thresholds = np.cumsum(np.concatenate((steps[:1], np.exp(steps[1:]))))
    below = 1 / (1 + np.exp(np.clip(x @ weights[:, None] - thresholds, -50, 50)))
    below = np.hstack((np.zeros((len(x), 1)), below, np.ones((len(x), 1))))
    slope = below * (1 - below)
    rows = np.arange(len(x))
    chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
    upper, lower = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
    by_threshold = np.zeros(len(thresholds) + 2)
    np.subtract.at(by_threshold, grades + 1, upper)
    np.add.at(by_threshold, grades, lower)
    later = np.cumsum(by_threshold[1:-1][::-1])[::-1] / len(x)
    later[1:] *= np.exp(steps[1:])
    return x.T @ (upper - lower) / len(x), later


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, top_grade: int, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by full-batch Adam steps."""
    value = np.concatenate((np.zeros(x.shape[1]), [1.0], np.zeros(top_grade - 1)))
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for k in range(1, steps + 1):
        by_weight, by_step = _gradient(x, grades, value[:x.shape[1]], value[x.shape[1]:])
        slope = np.concatenate((by_weight + penalty * value[:x.shape[1]], by_step))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        value -= 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.999 ** k)) + 1e-8)
    return value[:x.shape[1]], np.cumsum(np.concatenate((value[x.shape[1]:][:1], np.exp(value[x.shape[1] + 1:]))))


def fit_severity(
    df: DataFrame, labels: DataFrame, key: str, target: str, text: str = "text", rows: int = 20_000, terms: int = 500, top_grade: int = 3,
) -> SeverityModel:
    """Learn from texts labelled 0 or 1; ``rows`` bounds the labelled texts used and ``terms`` the words.

    The words are those whose presence tells the two classes apart best (chi
    square). Labels say only whether a text is abusive, so abusive texts are graded by
    how many abusive words they hold: thirds of them get grades 1 to 3. Abusive are
    words found at least ten times as often in abusive texts. Without
    labels of both classes, or words that tell them apart, every text has severity 0.
    """
    ship_package(df.sparkSession)

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [pd.Series(plain_words(t), dtype=object).value_counts() for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "words": [c.index.tolist() for c in counted], "counts": [c.tolist() for c in counted]})

    sample = labelled_sample(df.select(key, F.col(text).alias("text")), labels, key, target, rows)
    chosen = sample.select("text", (F.col(target) > 0).cast("int").alias("label"))
    counted = materialise(chosen.mapInPandas(distinct_words, "label int, words array<binary>, counts array<int>"))
    size, bad = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if bad in (0, size):
        return SeverityModel({}, np.full(top_grade, 50.0))
    seen = counted.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n"))
    excess = F.col("bad") - F.col("n") * (bad / size)
    chi_square = excess * excess / (F.col("n") * (1 - F.col("n") / (size + 1.0)) * (bad / size) * (1 - bad / size))
    ranked = seen.where((F.col("n") >= 3) & (chi_square > SIGNIFICANT)).orderBy(F.desc(chi_square), "word").limit(terms).collect()
    if not ranked:
        return SeverityModel({}, np.full(top_grade, 50.0))
    vocabulary = {bytes(r.word): k for k, r in enumerate(ranked)}
    marked = np.array([r.bad * (size - bad + 1) >= 10 * (r.n - r.bad + 1) * bad for r in ranked], bool)

    listed = F.array(*(F.lit(bytearray(w)) for w in vocabulary))
    pairs = F.filter(F.arrays_zip("words", "counts"), lambda p: F.array_contains(listed, p["words"]))
    few = counted.select("label", pairs.alias("pairs")).collect()  # at most ``rows`` rows of ``terms`` counts
    x = np.zeros((len(few), len(vocabulary)))
    for i, row in enumerate(few):
        for word, n in row.pairs:
            x[i, vocabulary[bytes(word)]] = n
    abusive = np.array([r.label for r in few]) > 0
    mentions = x[:, marked].sum(axis=1)
    cuts = np.quantile(mentions[abusive], np.arange(1, top_grade) / top_grade)
    grades = np.where(abusive, 1 + (mentions[:, None] > cuts).sum(axis=1), 0)
    weights, thresholds = fit_cumulative_link(np.log1p(x), grades, top_grade)
    return SeverityModel({w: float(weights[k]) for w, k in vocabulary.items()}, thresholds)


def score_severity(df: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (the most that is likelier than not) and ``toxic`` (grade above 0).

    Null and empty texts are scored like a text with none of the words. Input columns with
    these names are replaced.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.chances(list(texts))))

    df = without(df, "severity", "grade", "toxic")
    each = F.array_sort(chances(F.col(text)))
    scored = df.select("*", each.alias("severity"))
    grade = F.size(F.filter("severity", lambda c: c >= 0.5))
    return scored.withColumn("grade", grade).withColumn("toxic", F.col("grade") > 0).withColumn(
        "severity", F.aggregate("severity", F.lit(0.0), lambda a, c: a + c))
