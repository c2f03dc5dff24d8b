"""Whitening and near duplicates of embeddings against brute force, on vectors made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from logrollup.llm.embedding_dedup import least_reached, near_duplicate_vectors
from logrollup.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, n string"
ODD = [None, [], [None] * 8, [1.0] * 7 + [float("nan")], [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", None) for i, v, label in rows], SCHEMA)


def random_vectors(n, dims=8, seed=3):
    made = np.random.default_rng(seed).normal(size=(n, dims)) * np.linspace(0.1, 2, dims)
    return made.astype(np.float32).astype(float)


@pytest.mark.parametrize("fit", ["rows", "distinct"])
def test_whitening_equals_a_direct_decomposition(spark, fit):
    made = random_vectors(60)
    rows = [(i, made[0 if i < 30 else i].tolist(), 1) for i in range(60)]  # half of them share one vector
    rows += [(None, made[5].tolist(), None), (59, made[59].tolist(), 1)] + [(100 + i, v, 1) for i, v in enumerate(ODD)]
    got = whiten(frame(spark, rows), components=5, fit=fit).collect()

    usable = [(i, v) for i, v, _ in rows if v not in ODD and i != 103]
    x = np.floor(1024 * np.array([v for _, v in usable])).astype(np.int64) + 100_000
    fitted = x if fit == "rows" else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    centred = fitted - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1][:5], axes[:, ::-1][:, :5]
    expected = (x - total / n) @ axes / np.sqrt(variance)
    exact = [sum((n * int(a) - int(t)) ** 2 for a, t in zip(row, total)) for row in x]

    assert Counter(r.vec_id for r in got) == Counter(i for i, _ in usable)
    by_row = {(i, far): e for (i, _), far, e in zip(usable, exact, expected)}
    signs = np.sign([r.whitened for r in got[:1]][0]) * np.sign(by_row[got[0].vec_id, got[0].deviation])
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert np.allclose(r.whitened * signs, by_row[r.vec_id, r.deviation], atol=1e-8)
        assert np.allclose(r.explained, variance / np.trace(centred.T @ centred / n))


def test_whitening_without_variance_or_rows(spark):
    same = whiten(frame(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(2, 0, [], [], 0.0)] * 2
    assert whiten(frame(spark, [(1, None, 0)])).collect() == []
    assert whiten(frame(spark, [])).collect() == []
    flat = whiten(frame(spark, [(i, [float(i), 1.0], 0) for i in range(9)]), components=8).collect()
    assert {len(r.whitened) for r in flat} == {1}


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [float(i % 2) * 2.0**29, 0.0], 0) for i in range(100)]
    assert {r.deviation for r in whiten(frame(spark, rows)).collect()} == {None}


def brute_force(rows, cosine=0.93):
    """Links, then components by repeated passes over all rows."""
    usable = [v is not None and len(v) == 8 and None not in v and bool(np.isfinite(v).all()) and any(v) and label is not None
              for _, v, label in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for (_, v, _), ok in zip(rows, usable)]
    linked = [[j for j in range(len(rows)) if j != i and usable[i] and usable[j] and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= cosine]
              for i in range(len(rows))]
    least = [(i is None, i or 0) for i, _, _ in rows]
    while (new := [min([least[i], *(least[j] for j in linked[i])]) for i in range(len(rows))]) != least:
        least = new
    return Counter((row[0], len(near), None if c[0] else c[1], row[0] == (None if c[0] else c[1]))
                   for row, near, c in zip(rows, linked, least))


@pytest.mark.parametrize("spread", [0.01, 0.15, 0.3], ids=["tight", "wide", "at the border"])
def test_near_duplicate_vectors_equal_brute_force(spark, spread):
    """A third of all rows in one group, chains of groups, copies, scaled copies and unusable vectors."""
    rng = np.random.default_rng(int(spread * 100))
    base = rng.normal(size=(12, 8))
    rows = []
    for i in range(600):
        near = base[0 if i % 3 == 0 else rng.integers(12)] + spread * rng.normal(size=8)
        rows.append((1000 - i, near.astype(np.float32).astype(float).tolist(), int(rng.integers(3)) if i % 3 else 1))
    rows += [(2000 + i, rows[5][1], rows[5][2]) for i in range(40)] + [(3000, [4 * x for x in rows[5][1]], rows[5][2])]
    rows += [(None, rows[7][1], rows[7][2]), (7, rows[8][1], None), (8, [0.0] * 8, 1), (9, [-0.0] + [1.0] * 7, 1), (10, [0.0] + [1.0] * 7, 1)]
    rows += [rows[0], rows[0]] + [(4000 + i, v, 1) for i, v in enumerate(ODD)]
    got = near_duplicate_vectors(frame(spark, rows)).collect()
    assert Counter(map(tuple, got)) == brute_force(rows)


def test_near_duplicate_vectors_of_few_rows(spark):
    assert near_duplicate_vectors(frame(spark, [])).collect() == []
    assert list(map(tuple, near_duplicate_vectors(frame(spark, [(3, None, 1)])).collect())) == [(3, 0, 3, True)]


def test_least_reached_follows_chains():
    linked = np.eye(6, dtype=bool) | np.eye(6, k=1, dtype=bool)
    linked[3] = False
    left, right = least_reached(linked, np.arange(10, 16), np.arange(0, 6))
    assert left.tolist() == [0, 0, 0, 13, 4, 4] and right.tolist() == [0, 0, 0, 0, 4, 4]
