"""Keys under which near duplicates find each other."""

from __future__ import annotations

import numpy as np
import pytest

from adrank.llm.near_duplicates import index_keys


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_linked_sets_share_one_of_few_keys(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(2, 60), 100, 255, 256, 300, 1000]:
        union = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        apart = n * (100 - percent) // 100
        gone, k = rng.permutation(n)[:apart], int(rng.integers(0, apart + 1))
        sets = np.delete(union, gone[:k]), np.delete(union, gone[k:])
        if apart:
            assert len(np.intersect1d(*[index_keys(own, percent) for own in sets]))
        if percent == 90:
            assert len(index_keys(union, percent)) <= 2 * (n // 9 + 1)


@pytest.mark.parametrize("percent", [80, 90])
def test_a_quoted_passage_makes_no_candidates(percent):
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 2**64, 30, dtype=np.uint64)
    sets = [np.unique(np.append(passage, rng.integers(0, 2**64, 270, dtype=np.uint64))) for _ in range(100)]
    keys = np.concatenate([np.unique(index_keys(own, percent)) for own in sets])
    shared = len(keys) - len(np.unique(keys))
    assert shared <= 30
