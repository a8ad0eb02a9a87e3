"""Log-likelihood of whole texts under a gated recurrent language model.

The output softmax is factored: first the word's class given the state, then the word
within its class of 64, both from the state. Only frequent words are members themselves. All
others share a member by their ending and are weighted within it by their counts in the
whole training text, so that every word has a chance.
Counts and network learn from all training texts. In each round, every task trains a copy
of the network on its own texts by truncated backpropagation in numpy, and the copies'
weights are averaged. The state is carried from window to window through a text. Texts are
dealt to streams of like length, so that numpy works on many of them at every step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from heapq import heapreplace
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.session import materialise, ship_package

#: Stands for the end of a text, which is a token too. No word is empty.
END = b""
CLASS_WORDS = 64
LISTED = 2048
LISTED_CLASSES = LISTED // CLASS_WORDS
ENDINGS = 128
STATE = 32
WINDOW = 24
#: Longer texts are learned from in pieces side by side, each from an empty state. They are scored in one go.
PIECE = 1024
#: Words whose counts every task holds, at most. Counts of rarer words are joined.
COMMON_WORDS = 200_000
#: Distinct words that a task counts before it hands them on.
HELD_COUNTS = 300_000
#: Weights are averaged so many times while all training texts are read once.
ROUNDS = 4
#: A task has about so many tokens at least, so that tiny partitions do not each train a copy.
TASK_TOKENS = 1_000_000
#: Texts that a task lines up by length at a time.
HELD_TEXTS = 4096
#: Pieces in which weights are sent to be averaged.
BLOCKS = 32


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


@dataclass
class Network:
    """Gated recurrent unit whose inputs are rows of a table: listed words first, then endings."""

    inputs: np.ndarray
    recurrent: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def start(cls, class_mass: np.ndarray, word_mass: np.ndarray) -> Network:
        """Predicts by frequency alone until it is trained."""
        random = np.random.default_rng(5)
        small = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        log = lambda mass: np.log(mass / mass.sum(axis=-1, keepdims=True)).astype(np.float32)
        mass = np.concatenate((word_mass, class_mass[LISTED_CLASSES:].reshape(-1, CLASS_WORDS)))
        return cls(small(LISTED + ENDINGS, 3 * STATE), small(STATE, 3 * STATE), 0.1 * small(STATE, len(mass)), log(mass.sum(axis=1)),
                   0.1 * small(len(mass), STATE, CLASS_WORDS), log(mass))

    def step(self, state: np.ndarray, symbols: np.ndarray, over: np.ndarray | None = None) -> tuple[np.ndarray, tuple]:
        """The states after ``symbols``, empty where a text is ``over``, and what their slopes need."""
        given = self.inputs.take(symbols, axis=0).reshape(-1, 3, STATE).swapaxes(0, 1)
        carried = state @ self.recurrent.reshape(STATE, 3, STATE).swapaxes(0, 1)  # each gate in one piece
        gates = carried[:2]
        gates += given[:2]
        keep, reset = _softsign(gates)
        gates += 1
        gates *= 0.5
        fresh = reset * carried[2]
        fresh += given[2]
        _softsign(fresh)
        after = state - fresh
        after *= keep
        after += fresh
        if over is not None:
            after[over] = 0
        return after, (state, gates, fresh, carried[2], over)

    def output(self, states: np.ndarray, symbols: np.ndarray, slopes: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log chance of each symbol before its state is updated; with ``slopes`` also the loss's slope by state."""
        order = np.argsort(symbols.astype(np.int16), kind="stable")  # members of a class side by side
        states, (classes, members) = states.take(order, axis=0), np.divmod(symbols[order], CLASS_WORDS)
        cuts = np.searchsorted(classes, np.arange(len(self.to_word) + 1))
        spans = [(c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts))]
        by_class = states @ self.to_class
        by_class += self.class_bias
        by_word = np.empty((len(order), CLASS_WORDS), states.dtype)
        for c, span in spans:
            np.matmul(states[span], self.to_word[c], out=by_word[span])
            by_word[span] += self.word_bias[c]
        chance, back = np.empty(len(order), states.dtype), None
        chance[order] = _log_softmax(by_class, classes, slopes is not None) + _log_softmax(by_word, members, slopes is not None)
        if slopes is not None:
            slopes.to_class += states.T @ by_class
            slopes.class_bias += by_class.sum(axis=0)
            by_state = by_class @ self.to_class.T
            for c, span in spans:
                slopes.to_word[c] += states[span].T @ by_word[span]
                slopes.word_bias[c] += by_word[span].sum(axis=0)
                by_state[span] += by_word[span] @ self.to_word[c].T
            back = np.empty_like(by_state)
            back[order] = by_state
        return chance, back


def _softsign(x: np.ndarray) -> np.ndarray:
    """``x / (1 + |x|)`` in place. Bounded as the hyperbolic tangent is, but without an exponential."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=x)


def _slope(sign: np.ndarray) -> np.ndarray:
    """Slope of the softsign where it is ``sign``."""
    slope = np.abs(sign)
    np.subtract(1, slope, out=slope)
    return np.square(slope, out=slope)


def _log_softmax(logits: np.ndarray, chosen: np.ndarray, slopes: bool) -> np.ndarray:
    """Log chance of the chosen column of each row. With ``slopes``, ``logits`` become the loss's slopes by them."""
    rows = np.arange(len(logits))
    logits -= logits.max(axis=1, keepdims=True)
    picked = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    if slopes:
        logits *= (1 / total)[:, None]
        logits[rows, chosen] -= 1
    return picked - np.log(total)


def _streams(texts: list[np.ndarray], width: int) -> tuple[list[int], np.ndarray, np.ndarray, Iterator[list[np.ndarray]]]:
    """Deals texts to streams of like length, in each of which one text follows another.

    Returns the texts' numbers stream by stream, their symbols in that order, where a text is over,
    and for each window the places that the streams reach at each of its steps.
    """
    streams = [(0, k, []) for k in range(min(width, len(texts)))]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, k, own = streams[0]
        own.append(i)
        heapreplace(streams, (length + len(texts[i]), k, own))
    streams.sort(reverse=True)
    order = [i for _, _, own in streams for i in own]
    symbols = np.concatenate([texts[i] for i in order])
    over = np.zeros(len(symbols), bool)
    over[np.cumsum([len(texts[i]) for i in order]) - 1] = True
    return order, symbols, over, _windows(np.array([length for length, _, _ in streams]))


def _windows(lengths: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Places in streams that stand one after another, longest first. The shorter ones drop out in the end."""
    starts = np.cumsum(lengths) - lengths
    left = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    for start in range(0, len(left), WINDOW):
        yield [starts[:left[t]] + t for t in range(start, min(start + WINDOW, len(left)))]


def log_chances(network: Network, texts: list[np.ndarray], width: int = 512) -> np.ndarray:
    """Natural log chance of each whole text, given as symbols that end with the text's end."""
    total = np.zeros(len(texts))
    if not texts:
        return total
    order, symbols, over, windows = _streams(texts, width)
    chances = np.empty(len(symbols))
    state = np.zeros((width, STATE), np.float32)
    for places in windows:
        states = []
        for at in places:
            state = state[:len(at)]
            states.append(state)
            state, _ = network.step(state, symbols[at], over[at])
        at = np.concatenate(places)
        chances[at], _ = network.output(np.concatenate(states), symbols[at])
    total[order] = np.add.reduceat(chances, np.flatnonzero(np.r_[True, over[:-1]]))
    return total


def train(network: Network, groups: Iterable[list[np.ndarray]], width: int = 512, rate: float = 0.012) -> int:
    """Adam steps on windows of a few tokens; slopes stop at a window's start, the state goes on. How many tokens were learned from."""
    names = [f.name for f in fields(Network)]
    zeros = lambda: Network(*(np.zeros_like(getattr(network, n)) for n in names))
    mean, spread, k, learned = zeros(), zeros(), 0, 0
    for texts in groups:
        _, symbols, over, windows = _streams([t[at:at + PIECE] for t in texts for at in range(0, len(t), PIECE)], width)
        state = np.zeros((width, STATE), np.float32)
        for places in windows:
            now = [symbols[at] for at in places]
            states, traces = [], []
            for at, seen in zip(places, now):
                state = state[:len(seen)]
                states.append(state)
                state, trace = network.step(state, seen, over[at])
                traces.append(trace)
            slopes = zeros()
            _, back = network.output(np.concatenate(states), np.concatenate(now), slopes)
            _backwards(network, slopes, np.split(back, np.cumsum([len(s) for s in states])[:-1]), traces, now)
            k += 1
            tokens_seen = sum(map(len, now))
            pace = rate * tokens_seen / (len(places[0]) * WINDOW)  # few streams are left near the end of the longest
            learned += tokens_seen
            for n in names:
                slope, m, v = getattr(slopes, n), getattr(mean, n), getattr(spread, n)
                slope *= np.float32(1 / tokens_seen)
                m *= np.float32(0.9)
                m += slope  # ten times the running mean, and a hundred times that of the squares
                v *= np.float32(0.99)
                v += np.square(slope, out=slope)
                np.sqrt(v, out=slope)
                slope += np.float32(1e-5)
                np.divide(m, slope, out=slope)
                slope *= np.float32(pace * (1 - 0.99 ** k) ** 0.5 / (1 - 0.9 ** k))
                getattr(network, n)[...] -= slope
    return learned


def _backwards(network: Network, slopes: Network, back: list[np.ndarray], traces: list[tuple], symbols: list[np.ndarray]) -> None:
    now = np.concatenate(symbols)
    by_inputs = np.empty((len(now), 3 * STATE), back[0].dtype)
    by_carried = np.empty((len(now), STATE), back[0].dtype)  # of the new part; the gates' are those by inputs
    to_gates, to_fresh = network.recurrent[:, :2 * STATE].T, network.recurrent[:, 2 * STATE:].T
    end, after = len(now), np.zeros((0, STATE), back[0].dtype)
    for slope, (state, gates, fresh, carried, over) in zip(back[::-1], traces[::-1]):
        if len(after) < len(state):
            after = np.concatenate((after, np.zeros((len(state) - len(after), STATE), after.dtype)))
        if over is not None:
            after[over] = 0
        own = slice(end - len(state), end)
        end -= len(state)
        by_keep, by_reset, by_fresh = by_inputs[own].reshape(-1, 3, STATE).swapaxes(0, 1)
        steep = _slope(2 * gates - 1)
        steep *= 0.5
        np.multiply(state - fresh, after, out=by_keep)
        by_keep *= steep[0]
        kept = after * gates[0]
        after -= kept
        after *= _slope(fresh)
        by_fresh[...] = after
        np.multiply(after, gates[1], out=by_carried[own])
        after *= carried
        np.multiply(after, steep[1], out=by_reset)
        kept += slope
        after = by_inputs[own, :2 * STATE] @ to_gates
        after += by_carried[own] @ to_fresh
        after += kept
    states = np.concatenate([t[0] for t in traces]).T
    slopes.recurrent[:, :2 * STATE] += states @ by_inputs[:, :2 * STATE]
    slopes.recurrent[:, 2 * STATE:] += states @ by_carried
    # Sums by symbol: the frequent ones each at once, the others' first occurrences together, then their second ones, and so on
    order = np.argsort(now.astype(np.int16), kind="stable")
    counts = np.bincount(now)
    starts = np.cumsum(counts) - counts
    for symbol in np.flatnonzero(counts > 8):
        slopes.inputs[symbol] += by_inputs.take(order[starts[symbol]:starts[symbol] + counts[symbol]], axis=0).sum(axis=0)
    for k in range(8):
        few = np.flatnonzero((counts > k) & (counts <= 8))
        slopes.inputs[few] += by_inputs.take(order[starts[few] + k], axis=0)


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """``(word, ending, n)`` of all tokens of all rows."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                held.update(tokens(value))
                if len(held) > HELD_COUNTS:
                    yield frame(held)
                    held.clear()
        yield frame(held)

    def frame(held: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": list(held), "ending": [ending(w) for w in held], "n": list(held.values())})

    each = df.select(F.col(text).alias("text")).mapInPandas(counted, "word binary, ending int, n bigint")
    return each.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, in falling order: as many as fit in ``most`` without leaving out a word as frequent as another.

    How many words share each count is a small table, as large counts are rare. Only the chosen words reach the driver besides.
    """
    held, least = 0, None
    for n, words in sorted(counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        held += words
        if held > most:
            break
        least = n
    chosen = counts.where(F.col("n") >= least).select("word", "n").collect() if least else []
    return sorted(((bytes(r.word), r.n) for r in chosen), key=lambda word: (-word[1], word[0]))


def symbols_of(words: list[bytes], places: dict[bytes, int]) -> np.ndarray:
    found = np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))
    for i in np.flatnonzero(found < 0):
        found[i] = LISTED + ending(words[i])
    return found


def train_on_all(network: Network, training: DataFrame, places: dict[bytes, int], n_tokens: int, passes: int = 1) -> tuple[Network, int]:
    """The network after learning from the ``text`` of every row of ``training``, which holds ``n_tokens``,
    and how many tokens it learned from in all passes.

    The rows are dealt over the rounds by a hash, so that each is learned from once a pass. Copies
    count by the tokens that they learned from, and no task holds more than one network's weights.
    """
    if not n_tokens:
        return network, 0
    spark = training.sparkSession
    shapes = [v.shape for v in vars(network).values()]
    cuts = np.cumsum([v.size for v in vars(network).values()])[:-1]
    flat = lambda n: np.concatenate([v.ravel() for v in vars(n).values()])
    total = 0
    for k in range(passes * ROUNDS):
        before = spark.sparkContext.broadcast((network, places))

        def learned(batches: Iterator[pd.DataFrame], before=before) -> Iterator[pd.DataFrame]:
            start, places = before.value
            own = Network(*(v.copy() for v in vars(start).values()))
            texts = (symbols_of(tokens(value), places) for batch in batches for value in batch["text"])
            if n := train(own, iter(lambda: list(islice(texts, HELD_TEXTS)), [])):
                yield pd.DataFrame({"block": range(BLOCKS), "n": n, "weights": [(w * float(n)).tobytes() for w in np.array_split(flat(own).astype(float), BLOCKS)]})

        def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, list] = {}
            for batch in batches:
                for block, n, weights in batch.itertuples(index=False):
                    held = sums.setdefault(block, [0, 0.0])
                    held[0] += n
                    held[1] = held[1] + np.frombuffer(weights)
            yield pd.DataFrame([(b, n, w.tobytes()) for b, (n, w) in sums.items()], columns=["block", "n", "weights"])

        schema = "block int, n bigint, weights binary"
        dealt = training.where(F.pmod(F.xxhash64(F.lit(11), "id", "text"), F.lit(ROUNDS)) == k % ROUNDS).select("text")
        copies = dealt.coalesce(-(-n_tokens // TASK_TOKENS)).mapInPandas(learned, schema)
        sums = sorted(copies.repartition("block").mapInPandas(added, schema).collect())
        before.unpersist()
        if sums:
            total += sums[0].n
            mean = np.concatenate([np.frombuffer(r.weights) / r.n for r in sums]).astype(np.float32)
            network = Network(*(v.reshape(shape) for v, shape in zip(np.split(mean, cuts), shapes)))
    return network, total


def score_texts(df: DataFrame, id_column: str, train_on: Column, text: str = "text", passes: int = 1) -> DataFrame:
    """``(id, train, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``df``.

    All rows for which ``train_on`` is true are learned from, for the counts and by the network, which
    reads them ``passes`` times. Once is enough for large collections; a small one gains from more.
    ``score`` is the log10 chance of the whole text. ``base_score`` is the same under word frequencies alone, with half a count added for each
    word and one unseen word. ``n_known`` counts the tokens found in training texts. Null texts are
    empty and have one token, their end. Repeated rows and ids are scored each for itself.
    """
    spark = df.sparkSession
    ship_package(spark)
    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(train_on, F.lit(False)).alias("train"), F.col(text).alias("text"))
    training = rows.where("train")
    counts = materialise(word_counts(training, "text"))
    n_total, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = frequent_words(counts, COMMON_WORDS)
    listed = dict.fromkeys([END, *(w for w, _ in common[:LISTED - 1])])
    places = {w: LISTED + ending(w) for w, _ in common} | {w: k for k, w in enumerate(listed)}
    frequency = dict(common)

    mass = np.array([*(frequency.get(w, 0) for w in listed), *[0] * (LISTED - len(listed))]) + 0.5
    others = np.zeros((ENDINGS, 2))
    for e, n, words in counts.groupBy("ending").agg(F.sum("n"), F.count(F.lit(1))).collect():
        others[e] = n, words
    for w in listed:
        others[ending(w)] -= (frequency.get(w, 0), w in frequency)
    rest = others[:, 0] + 0.5 * (others[:, 1] + 1)  # of each ending: its words' counts plus half for each and for an unseen one
    word_mass = mass.reshape(LISTED_CLASSES, CLASS_WORDS)
    network = Network.start(np.concatenate((word_mass.sum(axis=1), rest)), word_mass)

    network, _ = train_on_all(network, training, places, n_total, passes)
    # Sizes are set by the constants above, whatever the corpus.
    shared = spark.sparkContext.broadcast((network, common, places, np.log10(rest)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, common, places, log_rest = shared.value
        ranks = {w: k for k, (w, _) in enumerate(common)}
        log_counts = np.log10(np.array([n for _, n in common] + [1.0]) + 0.5)
        symbols = np.array([places[w] for w, _ in common] + [0], np.int32)
        for whole in batches:
            for at in range(0, len(whole), HELD_TEXTS):
                batch = whole.iloc[at:at + HELD_TEXTS]
                out, sequences = [], []
                for value in batch["text"]:
                    words = tokens(value)
                    found = np.fromiter(map(ranks.get, words, repeat(-1)), np.int32, len(words))
                    own, known = symbols[found], found >= 0
                    rare = [words[i] for i in np.flatnonzero(~known)]
                    own[~known] = [LISTED + ending(w) for w in rare]
                    by_count = log_counts[found]
                    unlisted = own >= LISTED
                    sequences.append(own)
                    out.append((len(words), int(known.sum()), by_count[known].sum(),
                                by_count[known & unlisted].sum() - log_rest[own[unlisted] - LISTED].sum(), rare))
                frame = pd.DataFrame(out, columns=["n_tokens", "n_common", "base_part", "score_part", "rare"])
                frame["score_part"] += log_chances(network, sequences) / np.log(10)
                frame.insert(0, "id", batch["id"].to_numpy())
                frame.insert(1, "train", batch["train"].to_numpy())
                yield frame

    schema = f"id {kind}, train boolean, n_tokens bigint, n_common bigint, base_part double, score_part double, rare array<binary>"
    # Once written, a row keeps the number it is given here.
    parts = materialise(rows.mapInPandas(scored, schema)).withColumn("number", F.monotonically_increasing_id())
    rare = parts.select("number", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("number").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_part"))
    spread = float(np.log10(n_total + 0.5 * (n_distinct + 1)))
    added = F.coalesce("rare_part", F.lit(0.0))
    return parts.join(rare, "number", "left").select(
        "id", "train", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_total).cast("bigint").alias("train_tokens"),
        (F.col("base_part") + added - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("score_part") + added).alias("score"),
    )
