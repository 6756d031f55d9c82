"""Vector codes and hard negatives against plain comparison of all vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.hard_negatives import angles_to, mine_hard_negatives, reference_directions, score_bounds
from pulsegrid.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, whole string, norm int, row string, code string"


def _vectors(count=150, dims=8):
    """Made-up vectors: clusters, one very common vector, ties, nulls and numbers that aren't finite."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(4, dims))
    rows = [(i, (middles[i % 4] + rng.normal(size=dims) / 3).astype(np.float32).tolist(), i % 3) for i in range(count)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(40)]
    rows += [(2000, [0.0] * dims, 1), (2001, None, 1), (2002, [None] * dims, 1), (2003, rows[3][1], None)]
    return rows + [(2004, [math.nan] * dims, 0), (2005, [1.0] * (dims - 1) + [math.inf], 2)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "a", 1, "b", "c") for r in rows[::-1]], SCHEMA).repartition(3)


def _kept(rows, scale):
    return [
        (i, [math.floor(scale * x) for x in v], label)
        for i, v, label in sorted(rows, key=lambda r: r[0])
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]


def _plain_codes(rows, parts, entries, rounds, scale):
    kept = _kept(rows, scale)
    cut = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for done in range(rounds + 1):
        far = [((cut[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        nearest = [f.argmin(axis=1) for f in far]
        for p in range(parts if done < rounds else 0):
            for e in set(nearest[p].tolist()):
                books[p][e] = cut[nearest[p] == e, p].sum(axis=0) // (nearest[p] == e).sum()
    errors = sum(f.min(axis=1) for f in far)
    return {i: (label, [int(n[k]) for n in nearest], int(errors[k])) for k, (i, _, label) in enumerate(kept)}, books


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 5, 3), (2, 16, 6), (8, 400, 1)])
def test_codes(spark, parts, entries, rounds):
    rows = _vectors()
    coded, books = compress_vectors(_frame(spark, rows), parts, entries, rounds, scale=100)
    want, want_books = _plain_codes(rows, parts, entries, rounds, 100)
    assert {r.vec_id: (None if r.label is None else int(r.label), r.codes, r.error) for r in coded.collect()} == want
    assert np.array_equal(books, want_books)


def test_codes_of_odd_tables(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0
    assert books.size == 0
    same = [(5, [0.5] * 8, 1), (5, [0.5] * 8, 1), (None, [0.25] * 8, None)]
    coded, _ = compress_vectors(_frame(spark, same), rounds=2)
    assert sorted((r.vec_id or -1, r.codes, r.error) for r in coded.collect()) == [(-1, [2] * 8, 0), (5, [0] * 8, 0), (5, [0] * 8, 0)]
    with pytest.raises(ValueError, match="components"):
        compress_vectors(_frame(spark, [(1, [1.0] * 8, 0), (2, [1.0] * 7, 0)]))
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(_frame(spark, [(1, [1e30] * 8, 0)]))


def test_pivots_save_comparisons():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, size=(16, 8))
    parts = entries[rng.integers(0, 16, 3000)] + rng.integers(-300, 300, size=(3000, 8))
    pivots = choose_pivots(entries, 4)
    far = np.sqrt(((parts[:, None] - pivots) ** 2).sum(axis=2)).astype(np.float32)
    nearest, least, computed = nearest_entries(parts, far.astype(float), entries, pivots)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert np.array_equal(nearest, every.argmin(axis=1))
    assert np.array_equal(least, every.min(axis=1))
    assert computed < every.size / 4


def _plain_negatives(rows, anchors, positives, negatives, low, high, scale):
    kept = [(i, np.array(v), label) for i, v, label in _kept(rows, scale) if label is not None]
    found = set()
    for a, vector, own in kept:
        if a % anchors:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, v, label in kept if i != a)
        for best, p, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [(s, i) for s, i, label in scored if label != own and low * -best <= 100 * -s <= high * -best]
            found |= {(a, p, rank + 1, i, -best, -s) for rank, (s, i) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize(("anchors", "positives", "negatives", "window", "block"), [
    (10, 5, 10, (30, 90), 4096), (3, 2, 3, (10, 100), 7), (10, 50, 500, (0, 100), 4096),
])
def test_hard_negatives(spark, anchors, positives, negatives, window, block):
    rows = _vectors()
    found = mine_hard_negatives(_frame(spark, rows), F.col("vec_id") % anchors == 0, positives, negatives, window, 100, block)
    want = _plain_negatives(rows, anchors, positives, negatives, *window, 100)
    assert len(want) > 50
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_hard_negatives_of_odd_tables(spark):
    every = F.lit(True)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), every).count() == 0
    rows = [(None, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2)]
    assert mine_hard_negatives(_frame(spark, rows), every).count() == 0  # nobody has a positive
    found = mine_hard_negatives(_frame(spark, [*rows, (3, [1.0, 0.5], 1)]), every, scale=10)
    assert sorted(map(tuple, found.collect())) == [(1, 3, 1, 2, 100, 50), (3, 1, 1, 2, 100, 50)]


def test_score_bounds_hold():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-300, 300, size=(400, 6)), np.zeros((1, 6), int), np.full((3, 6), 7)]).astype(float)
    norms, angles = angles_to(vectors, reference_directions(vectors, 4))
    angles = angles.astype(np.float32).astype(float)
    for k in range(0, len(vectors), 9):
        low, high = score_bounds(norms, angles, norms[k], angles[k])
        scores = vectors @ vectors[k]
        assert (low <= scores).all()
        assert (scores <= high).all()
        assert high[k] - scores[k] < 1 + 1e-5 * scores[k]
