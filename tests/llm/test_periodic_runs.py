"""Periodic runs against brute force on word sequences made here."""

import random

from roomlens.llm import periodic_runs


def brute_runs(words, least=24):
    """All runs by trying every period; a stretch counts with its smallest period only."""
    found, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period) and (start, length) not in seen:
                seen.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(160):
        words += [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 12))] * rng.randint(1, 9)
        words = words[:len(words) - rng.randrange(4)]
    return words


def test_lyndon_lengths_equal_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        ranks = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 25))]
        ranks += ranks[:7] * rng.randrange(4)
        smaller = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) for i in range(len(ranks))]
        assert periodic_runs.lyndon_lengths(ranks) == [j - i for i, j in enumerate(smaller)]


def test_runs_of_many_texts_equal_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
        assert [[tuple(r) for r in runs.tolist()] for runs in periodic_runs.runs_of_texts(texts)] == [brute_runs(t) for t in texts]


def test_collapsed_texts_of_odd_rows(spark):
    line = "please reply soon "
    long = " ".join(f"n{i % 7000}" for i in range(30000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one  two\nthree"), (5, "so " + line * 9 + "bye"), (5, "so " + line * 9 + "bye"),
        (None, "a " * 24), (6, "a " * 23), (7, long), (8, "  café " * 12),
    ]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "id long, text string, runs string, collapsed int")
    got = sorted(((r.id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(df, "id").collect()), key=str)
    assert got == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two three"),
        (5, [(1, 27, 3)], "so please reply soon bye"), (5, [(1, 27, 3)], "so please reply soon bye"),
        (None, [(0, 24, 1)], "a"), (6, [], " ".join("a" * 23)), (7, [(0, 30000, 7000)], " ".join(long.split()[:7000])),
        (8, [(0, 24, 2)], "  café"),
    ], key=str)
    assert periodic_runs.periodic_runs(df.limit(0), "id").collect() == []
