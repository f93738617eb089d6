"""Vector codes against rounds of plain nearest-entry search."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from retailcast.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string, id int"


def test_neighbours_on_the_curve_are_neighbours():
    for axes, side in ((2, 16), (3, 8), (4, 4)):
        points = np.array(list(itertools.product(range(side), repeat=axes)))
        keys = vector_codes.hilbert_keys(points)
        assert sorted(keys.tolist()) == list(range(side**axes))
        walk = points[np.argsort(keys)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def brute(rows, parts, entries, rounds):
    """Codes, errors and codebooks, in whole Python numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]
    for _ in range(rounds):
        nearest = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [v[p] for v, a in zip(cut, nearest) if a[p][1] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    return [(i, [k for _, k in a], sum(d for d, _ in a)) for (i, _), a in zip(kept, assign())], books


@pytest.mark.parametrize("spread", [0.01, 0.2, 4.0])
def test_same_as_plain_search(spark, spread):
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 8))
    vectors = [[float(x) for x in np.float32(centres[r.integers(12)] + spread * r.normal(size=8))] for _ in range(900)]
    rows = [(i, v, i % 3, "c", 1) for i, v in enumerate(vectors)]
    rows += [(900, vectors[4], None, None, None), rows[7], rows[7], (None, vectors[9], 1, "c", 1)]
    rows += [(i, [round(x) * 0.5 for x in vectors[i]], 1, "c", 1) for i in range(1, 60)]  # ties
    odd = [(-1, None, 1, "", 1), (-2, [], 1, "", 1), (-3, [1.0] * 7 + [None], 1, "", 1), (-4, [1.0] * 7 + [math.nan], 1, "", 1), (-5, [math.inf] * 8, 1, "", 1)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got, books = vector_codes.compress(df, parts=4, entries=20)
    assert got.columns == ["vec_id", "label", "id", "codes", "error"]
    want, want_books = brute(rows, 4, 20, 2)
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert books.tolist() == want_books
    assert sorted(((x.vec_id, x.codes, x.error) for x in got.collect()), key=key) == sorted(want, key=key)


def test_short_lists_lose_no_nearest_entry(monkeypatch):
    monkeypatch.setattr(vector_codes, "DISTANCES", 20_000)
    r = np.random.default_rng(5)
    points, book = r.integers(-40, 40, (1000, 3)), r.integers(-40, 40, (30, 3))
    points = points[np.argsort(vector_codes.hilbert_keys(points))]
    starts = np.arange(0, 1000, vector_codes.BLOCK)
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    entry, whole = vector_codes.nearest_entries(points, low, high, book)
    assert (entry == ((points[:, None] - book) ** 2).sum(2).argmin(1)).all()
    assert all(len(set(entry[a : a + vector_codes.BLOCK])) == 1 for a, one in zip(starts, whole) if one >= 0)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(5, [0.5, -0.5, 0.25, 0.001], 1, "c", 1)], SCHEMA)
    got, books = vector_codes.compress(one, parts=2)
    assert got.select("vec_id", "codes", "error").collect() == [(5, [0, 0], 0)] and books.tolist() == [[[128, -128]], [[64, 0]]]
    assert vector_codes.compress(one.limit(0), parts=2)[0].count() == 0
    with pytest.raises(ValueError, match="3 equal parts"):
        vector_codes.compress(one, parts=3)
