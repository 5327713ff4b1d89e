"""Hard negatives against a brute-force version in whole numbers, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from arrears.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id long, score string"
LONG = 2**63


def _vectors(size: float) -> list[tuple]:
    """Made-up vectors around a few centres, with ties, repeated rows, nulls, infinities and other lengths."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(240):
        vector = [x + rng.gauss(0, size / 3) for x in rng.choice(centres)]
        rows.append((i, vector, rng.randrange(3)))
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 3)]  # equal vectors of other ids
    rows += rows[:5] + [(7, [9.0] * 6, 2)]
    rows += [(400, None, 1), (401, [1.0, None] + [0.0] * 4, 1), (402, [math.inf] + [0.0] * 5, 1), (403, [math.nan] * 6, 1),
             (404, rows[0][1], None), (None, rows[0][1], 1), (410, [], 1), (420, [1.0, 2.0], 1), (430, [1.0, 1.5], 2), (440, [1.0, 1.9], 1)]
    return [(i, v, label, 0, "clash") for i, v, label in rows]


def _expected(rows, positives=5, negatives=5, step=10):
    best = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v):
            best[i] = min(best.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in best.items()}
    out = set()
    for a, (own, v) in whole.items():
        if a % step:
            continue
        scores = [
            (-max(-LONG, min(LONG - 1, sum(x * y for x, y in zip(v, w)))), i, label)
            for i, (label, w) in whole.items() if i != a and len(w) == len(v)
        ]
        scores.sort()
        for p, i, _ in [s for s in scores if s[2] == own][:positives]:
            fit = [s for s in scores if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("size", [0.1, 3e4, 1e9])
def test_mined_negatives_equal_brute_force(spark, size):
    rows = _vectors(size)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), anchor_step=10).collect()
    want = _expected(rows)
    assert len(want) > 100
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_vectors_and_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).count() == 0
    one_label = [(i, [1.0, 0.5], 1, 0, "") for i in range(12)]
    assert hard_negatives.mine(spark.createDataFrame(one_label, SCHEMA), anchor_step=3).count() == 0


@pytest.mark.parametrize("width", [20, 26, 27, 50, 60])
def test_packed_scores_are_exact(width):
    rng = np.random.default_rng(width)
    candidates, anchors = rng.uniform(-1, 1, (9, 5)), rng.uniform(-1, 1, (4, 5))
    want = np.floor(64 * anchors) @ np.floor(64 * candidates).T
    assert (hard_negatives.Packed(candidates, 64, width).scores(anchors) == want).all()
