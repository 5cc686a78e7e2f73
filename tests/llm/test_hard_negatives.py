"""Hard negatives against a plain search of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wearwatch.llm import hard_negatives
from wearwatch.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def all_pairs(rows, asks, positives=5, negatives=5):
    known = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for a, (label, vector) in known.items():
        if not asks(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in known.items() if i != a)
        for top, p, _ in [x for x in ranked if x[2] == label][:positives]:
            near = [x for x in ranked if x[2] != label and 80 * -top <= 100 * -x[0] <= 100 * -top][:negatives]
            found |= {(a, p, rank, i, -top, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def vectors(seed, n, width, labels=4):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(labels)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        # Eighths are exact in floats of any width.
        rows.append((i, [round(8 * (x + rng.gauss(0, 0.4))) / 8 for x in centre], rng.choice([centres.index(centre), rng.randrange(labels)])))
    return rows


@pytest.mark.parametrize("width", [5, 16, 40])
def test_negatives_equal_all_pairs_in_small_blocks(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "SLICE", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK", 9)
    rows = vectors(width, 300, width)
    rows += [(300 + i, rows[3][1], i % 3) for i in range(60)]  # ties
    rows += [(400, None, 1), (401, rows[5][1], None), (None, rows[5][1], 1), (402, [1.0, None], 1), (403, [float("nan")], 1)]
    rows += [(405, [float("inf")] * width, 1), (410, [], 1), (415, [0.0] * width, 2), (420, rows[5][1][:3], 2), (5, rows[5][1], rows[5][2])]
    random.Random(1).shuffle(rows)
    result = mine_hard_negatives(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), F.col("vec_id") % 5 == 0)
    expected = all_pairs(rows, lambda i: i % 5 == 0)
    assert len(expected) > 500
    assert {tuple(r) for r in result.collect()} == expected


def test_large_components_stay_exact(spark):
    rows = [(0, [60000.0, 1 / 256], 1), (1, [60000.0, 3 / 256], 1), (2, [60000.0, 2 / 256], 2), (3, [60000.0, 1 / 256], 2)]
    result = mine_hard_negatives(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), F.col("vec_id") == 0)
    assert {tuple(r) for r in result.collect()} == all_pairs(rows, lambda i: i == 0)


def test_no_rows_and_no_positives(spark):
    for rows in ([], [(0, [1.0], 1, ""), (1, [1.0], 2, "")]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0
