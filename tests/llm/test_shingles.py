"""What similar sets are promised to share: leading hashes and regions, from every similarity on."""

import numpy as np
import pytest

from paysift.llm.shingles import leading, region_keys


def pairs(percent, n_pairs=1500):
    """Random pairs of sets as far apart as ``percent`` similarity allows, of equal and of unequal sizes."""
    random = np.random.default_rng(percent)
    for _ in range(n_pairs):
        common = int(random.integers(1, 400))
        others = common * (100 - percent) // percent
        left = int(random.choice([0, others, random.integers(0, others + 1)]))
        values = np.unique(random.integers(0, 1 << 64, common + others, dtype=np.uint64))
        a, b = values.copy(), values.copy()
        order = random.permutation(len(values))
        yield np.delete(a, order[:left]), np.delete(b, order[left:others])


@pytest.mark.parametrize("percent", [50, 60, 80, 90, 100])
def test_similar_sets_share_what_is_promised(percent):
    for a, b in pairs(percent):
        assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
        for cells in (leading, region_keys):
            (of_a, least_a), (of_b, least_b) = cells(a, percent), cells(b, percent)
            assert len(np.intersect1d(of_a, of_b)) >= max(least_a, least_b) >= 1
