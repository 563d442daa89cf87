"""Array helpers against plain loops on small random rows."""

import numpy as np

from storeloom.llm.textarrays import count_before, covered


def test_covered_spans_and_counts_match_loops():
    random = np.random.default_rng(1)
    for size in [0, *random.integers(1, 40, 500).tolist()]:
        starts = random.integers(0, size, 6 if size else 0)
        ends = np.minimum(starts + random.integers(1, 7, len(starts)), size)
        expected = [any(a <= k < b for a, b in zip(starts, ends)) for k in range(size)]
        assert covered(size, starts, ends).tolist() == expected
        at = np.sort(np.concatenate(([0], random.integers(0, size + 1, 3), [size])))
        assert count_before(np.array(expected, bool), at).tolist() == [sum(expected[:k]) for k in at]
