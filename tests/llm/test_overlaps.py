import numpy as np
import pytest

from basalt.llm.shingle_join import overlaps


@pytest.mark.parametrize("fragment", [3, 2048])
def test_overlaps_of_near_copies_and_others(fragment):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 52, 400, np.uint64)
    sets = [np.unique(np.append(np.delete(base, rng.integers(0, 400, i)), rng.integers(0, 900, 7 * i).astype(np.uint64))) for i in range(12)]
    sets += [rng.choice(900, 300, replace=False).astype(np.uint64), np.array([1 << 51], np.uint64)]
    for left, right in ((sets, sets), (sets[:5], sets[5:]), (sets[:1], sets[-1:])):
        expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
        assert overlaps(left, right, fragment).tolist() == expected
