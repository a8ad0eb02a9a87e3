"""Embedding links and whitening against brute force on vectors made here."""

from fractions import Fraction

import numpy as np
import pytest

from roomlens.llm import embedding_links, queries, whitening

NAN, INF = float("nan"), float("inf")


def embeddings(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", 1.5) for i, v in rows], "vec_id long, embedding array<float>, vector string, n_links double")


def brute_links(rows, cosine):
    """``{row number: (other rows linked, smallest id reached)}``"""
    units = {}
    for at, (_, v) in enumerate(rows):
        if v is not None and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v, np.float32).astype(float)
            units[at] = v / np.linalg.norm(v)
    group = {at: at for at in range(len(rows))}
    links = {at: [b for b in units if b != at and at in units and units[at] @ units[b] >= cosine] for at in group}
    while True:
        new = {a: min([group[a], *(group[b] for b in links[a])]) for a in group}
        if new == group:
            break
        group = new
    return {a: (len(links[a]), min(rows[b][0] for b in group if group[b] == group[a])) for a in group}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 32)
    rng = np.random.default_rng(3)
    tight, wide = rng.normal(size=(2, 8))
    vectors = [
        *rng.normal(size=(150, 8)),
        *(tight + 0.05 * rng.normal(size=(120, 8))),
        *(wide + 0.35 * rng.normal(size=(60, 8))),
        *([tight] * 40), 3 * wide, 1e-30 * wide, 1e30 * wide,
    ]
    odd = [None, [], [0.0] * 8, [NAN] * 8, [INF] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 5]
    values = [[float(x) for x in v] for v in vectors] + odd
    order = rng.permutation(len(values))
    rows = [(int(i), v) for i, v in zip(order, values)]
    got = {r.id: (r.n_links, r.component_id) for r in embedding_links.link_embeddings(embeddings(spark, rows), "vec_id").collect()}
    want = {rows[at][0]: found for at, found in brute_links(rows, 0.9).items()}
    # Visited lists may miss links between loosely related vectors, but never add any.
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= 0.95 * len(want)
    close = set(order[150:270]) | set(order[330:370])
    assert all(got[i] == want[i] for i in close) and len({got[i][1] for i in close}) == 1


def test_links_of_empty_and_unusable_vectors(spark):
    assert embedding_links.link_embeddings(embeddings(spark, []), "vec_id").collect() == []
    rows = embedding_links.link_embeddings(embeddings(spark, [(1, None), (2, [0.0, 0.0]), (2, [0.0, 0.0])]), "vec_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1), (2, 0, 2), (2, 0, 2)]
    same = embedding_links.link_embeddings(embeddings(spark, [(7, [1.0, 0.0]), (4, [1.0, -0.0]), (9, [-1.0, 0.0])]), "vec_id").collect()
    assert sorted(map(tuple, same)) == [(4, 1, 4), (7, 1, 4), (9, 0, 9)]


@pytest.mark.parametrize("prime", [2147483647, 101])
def test_polynomial_modulo_equals_exact_one(prime):
    rng = np.random.default_rng(prime)
    for size in (1, 2, 5, 7):
        matrix = rng.integers(-3, 4, (size, size)).astype(object)
        # Newton's identities give the coefficients from the traces of powers.
        power, traces, exact = np.eye(size, dtype=object), [], [Fraction(1)]
        for k in range(1, size + 1):
            power = power @ matrix
            traces.append(int(np.trace(power)))
            exact.append(-sum(exact[k - j] * traces[j - 1] for j in range(1, k + 1)) / k)
        assert whitening.polynomial_modulo(matrix, prime).tolist() == [int(c) % prime for c in reversed(exact)]


def test_roots_with_repeats():
    polynomial = [1]
    for root in (0, 3, 3, 8, 20, 21):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [whitening.roots_above(polynomial, p) for p in (0, 2, 3, 8, 20, 21)] == [5, 5, 3, 2, 1, 0]
    assert [round(float(r), 12) for r in whitening.largest_roots(polynomial, 6)] == [21, 20, 8, 3, 3, 0]


def test_whitening_equals_numpy_and_leaves_variance_one(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 6)) * [1, 0.9, 0.5, 0.5, 0.2, 0.01] + 2).astype(np.float32).astype(float)
    odd = [None, [], [NAN] * 6, [None] + [1.0] * 5, [1.0, 2.0]]
    df = embeddings(spark, [*enumerate(v.tolist() for v in vectors), *((1000 + i, v) for i, v in enumerate(odd))])
    model = whitening.fit_whitening(df, components=4)
    grid = np.floor(1024 * vectors).astype(int)
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert model.n == 300 and np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((model.directions * directions.T[::-1][:4]).sum(axis=1)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and model.identity_error < 1e-12
    rows = {r.id: r for r in whitening.whiten(df, model, "vec_id").collect()}
    assert sorted(rows) == list(range(300))
    assert all(rows[i].deviation == sum(int(x) ** 2 for x in 300 * grid[i] - grid.sum(axis=0)) for i in rows)
    white = np.array([rows[i].whitened for i in range(300)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-10


def test_whitening_of_equal_variances_large_entries_and_constant_tables(spark):
    corners = [(i, [1000.0 * a, 1000.0 * b, 1000.0 * c]) for i, (a, b, c) in enumerate([(1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)])]
    model = whitening.fit_whitening(embeddings(spark, corners))
    assert len(model.variances) == 3 and np.ptp(model.variances) < 1e-6 and model.identity_error < 1e-12
    same = embeddings(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])
    flat = whitening.whiten(same, whitening.fit_whitening(same), "vec_id").collect()
    assert [(r.id, r.deviation, r.whitened) for r in flat] == [(1, 0, []), (2, 0, [])]
    empty = embeddings(spark, [(1, None)])
    assert whitening.whiten(empty, whitening.fit_whitening(empty), "vec_id").collect() == []


def test_queries_over_embeddings(spark, scratch):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.random.default_rng(2).normal(size=(40, 9)))] + [(40, None)]
    rows.append((41, rows[3][1]))
    embeddings(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    groups = {r.vec_id: r for r in queries.embedding_groups(spark, scratch).collect()}
    assert len(groups) == 42 and not groups[41].kept and groups[41].component_id == 3 and groups[40].kept
    white = queries.whitened_embeddings(spark, scratch).collect()
    assert sorted((r.vec_id, r.component) for r in white) == [(i, c) for i in range(42) if i != 40 for c in range(1, 9)]
    assert {r.n for r in white} == {41} and max(r.identity_error for r in white) < 1e-4
