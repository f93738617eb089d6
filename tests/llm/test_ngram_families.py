"""Joining one family of near copies, many of which are similar to no other set."""

from __future__ import annotations

import time

import numpy as np
import pytest

from retailcast.llm.ngram_join import linked


def family(n: int, size: int, change: float, seed: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Made-up sets that lack up to a share ``change`` of a common base and hold other n-grams instead, rarest first."""
    r = np.random.default_rng(seed)
    base, others = r.integers(0, 1 << 63, (2, max(n, size))).astype(np.uint64)
    base = base[:size]
    sets = [np.union1d(base[r.random(size) >= r.random() * change], r.choice(others, r.integers(1, int(size * change) + 2))) for _ in range(n)]
    grams, counts = np.unique(np.concatenate(sets), return_counts=True)
    return [s[np.lexsort((s, counts[np.searchsorted(grams, s)]))] for s in sets], np.array([len(s) for s in sets])


def groups(sets: list[np.ndarray], sizes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The same by comparing all pairs."""
    group = np.array([np.flatnonzero(known == k)[0] for k in known])
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 75 * (sizes[i] + sizes[j] - both) and group[i] != group[j]:
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("n, size, change", [(1, 5, 0.5), (2, 1, 0.0), (40, 3, 0.4), (90, 60, 0.3), (120, 30, 0.5)])
def test_groups_are_those_of_all_pairs(n, size, change):
    sets, sizes = family(n, size, change, n)
    alone = np.arange(n)
    assert linked(sets, sizes, 75).tolist() == groups(sets, sizes, alone).tolist()
    assert linked(sets, sizes, 75, alone // 2 * 2 + 7).tolist() == groups(sets, sizes, alone // 2 * 2).tolist()


def test_large_family_takes_seconds():
    sets, sizes = family(2_500, 400, 0.25, 1)
    start = time.monotonic()
    found = linked(sets, sizes, 75)
    assert time.monotonic() - start < 30
    assert 500 < np.bincount(found).max() < 2_400 and len(np.unique(found)) > 500
