"""Hard negatives and their packed scores against plain products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, row string, score string"


@pytest.mark.parametrize("high", [3, 250, 40_000, 1 << 28])
def test_packed_scores_are_exact(high):
    rng = np.random.default_rng(high)
    anchors, candidates = rng.integers(-high, high + 1, (5, 9)), rng.integers(-high, high + 1, (23, 9))
    longest = max((anchors**2).sum(axis=1).max(), (candidates**2).sum(axis=1).max())
    bits = min(64, int(longest).bit_length() + 2)
    packed, raised = hard_negatives.pack(candidates, bits)
    assert len(packed) == -(-23 // (64 // bits))
    assert (hard_negatives.packed_scores(anchors, packed, raised, bits, 23) == anchors @ candidates.T).all()


def plain(rows, positives, negatives):
    """The definition, pair by pair."""
    kept = [(i, c, [int(np.floor(256 * x)) for x in v]) for i, c, v in rows if i is not None and c is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in kept:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, c) for i, c, v in kept if i != anchor)
        for p, i, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
            out += [(anchor, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(hard)]
    return sorted(out)


def test_negatives_equal_the_definition(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 7)
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.9]) for _ in range(6)]) for i in range(90)]
    rows += [(100, 1, rows[0][2]), (105, 2, rows[0][2][:3]), (110, None, rows[1][2]), (115, 1, None), (120, 1, [0.1, None]), (125, 0, [float("nan")])]
    rows += [(130, 0, [float("-inf"), 1.0]), (None, 1, rows[2][2])]
    vectors = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    got = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, 2)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []
