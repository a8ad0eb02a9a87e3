"""Fingerprints, near duplicates and benchmark passages against brute force on rows made here."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roomlens.llm import decontamination, simhash
from roomlens.llm.components import connected_components
from roomlens.llm.minhash import fingerprint_text, likeness, minhash_fingerprint

DOCS = "doc_id long, text string, spans string, n_words int, row string"


def made_up(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_docs(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], DOCS)


def test_minhash_estimates_shared_shingles(spark):
    rows = []
    for i in range(60):
        a = made_up(i, 300, 10 ** 6).split()
        b = a[:200] + made_up(i + 1000, 100, 10 ** 6).split()
        x, y = ({tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in (a, b))
        rows.append((" ".join(a), " ".join(b), len(x & y) / len(x | y)))
    df = spark.createDataFrame(rows, "a string, b string, truth double")
    error = df.select((likeness(minhash_fingerprint(F.col("a")), minhash_fingerprint(F.col("b"))) - F.col("truth")).alias("e"))
    mean, spread = error.agg(F.avg("e"), F.stddev("e")).first()
    assert abs(mean) < 0.03 and spread < 0.08


def test_minhash_of_empty_short_and_equal_texts(spark):
    df = spark.createDataFrame([(None,), ("",), (" \n",), ("One  two",), ("one two",)], "text string")
    prints = [r[0] for r in df.select(fingerprint_text(minhash_fingerprint(F.col("text")))).collect()]
    assert prints[:3] == ["", "", ""] and prints[3] == prints[4] and len(prints[3]) == 256
    pair = df.limit(1).select(minhash_fingerprint(F.lit("")).alias("a"), minhash_fingerprint(F.lit("x")).alias("b"))
    assert pair.select(likeness(F.col("a"), F.col("a")), likeness(F.col("a"), F.col("b")), likeness(F.col("b"), F.col("b"))).first()[:] == (1.0, 0.0, 1.0)


def test_tiles_link_what_brute_force_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    monkeypatch.setattr(simhash, "STRIP", 5)
    rng = np.random.default_rng(4)
    # Few bits vary, so that blocks of bits are shared by many values and span tiles.
    values = np.unique(rng.integers(0, 1 << 12, 600) << rng.integers(0, 3, 600) * 20).astype(np.int64)
    df = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    roots = dict(connected_components(simhash.near_links(df, 2)).collect())
    label = list(range(len(values)))
    for _ in range(len(values)):
        before = list(label)
        for i in range(len(values)):
            near = np.flatnonzero(np.bitwise_count((values ^ values[i]).view(np.uint64)) <= 2)
            label[i] = min(label[j] for j in near)
        if label == before:
            break
    expected, found = defaultdict(set), defaultdict(set)
    for v, group in zip(values.tolist(), label):
        expected[group].add(v)
        found[roots.get(v, v)].add(v)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, found.values()))


def test_simhash_groups_and_kept_rows(spark):
    text = made_up(1, 300)
    near = text.replace(text.split()[0], "other", 1)
    docs = odd_docs(spark, [(5, text), (3, text.upper()), (9, near), (4, made_up(2, 300)), (7, None), (8, ""), (8, "")])
    groups = {r.id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs, "doc_id").collect()}
    assert groups[3] == groups[5] and groups[5][1] == 3 and groups[4][1] == 4
    assert groups[7] == groups[8] == (0, 7)
    hashes = [xxhash.xxh64_intdigest("a b c", seed=42), xxhash.xxh64_intdigest("b c d", seed=42)]
    assert simhash.simhash("A b\tc  d", 3) == hashes[0] & hashes[1]
    kept = simhash.keep_one_per_group(docs, "doc_id")
    assert kept.columns == docs.columns and {3, 4, 7} <= {r.doc_id for r in kept.collect()} <= {3, 4, 7, 9}
    assert simhash.simhash_groups(docs.limit(0), "doc_id").count() == 0


def brute_force(text, items):
    words = decontamination.plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = decontamination.plain_words(item_text)
        n = min(10, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_passages_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    items = [(i, made_up(seed * 100 + i, rng.choice([0, 3, 4, 9, 10, 11, 40]), 50)) for i in range(12)] + [(3, None), (12, "The,same;thing")]
    texts = []
    for i in range(40):
        parts = [made_up(seed * 999 + i, rng.randrange(30), 50)]
        for _ in range(rng.randrange(4)):
            words = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(words) + 1)
            parts += [" ".join(words[at:at + rng.randrange(5, 30)]).upper(), made_up(i, rng.randrange(12), 50)]
        texts.append((i, " - ".join(parts)))
    docs = odd_docs(spark, [*texts, (40, None), (41, ""), (41, texts[0][1])])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.benchmark_overlap(docs, benchmark, "doc_id").collect())
    assert got == sorted((i, *brute_force(t, items)) for i, t in [*texts, (40, None), (41, ""), (41, texts[0][1])])


def test_passages_of_empty_tables(spark):
    docs = odd_docs(spark, [(1, made_up(1, 30))])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert tuple(decontamination.benchmark_overlap(docs, benchmark, "doc_id").first()) == (1, 30, 0, [])
    assert decontamination.without_benchmark_passages(docs, benchmark, "doc_id").count() == 1
    assert decontamination.benchmark_overlap(docs.limit(0), benchmark, "doc_id").count() == 0
