"""Hard negatives against a search over all pairs in plain numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplytics.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def brute_force(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        best = np.lexsort((ids, -scores))
        for p in [i for i in best if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in best if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(inside[:3])}
    return found


def mined(spark, rows: list[tuple], every: int) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect()]


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 70)
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    monkeypatch.setattr(negatives, "TOGETHER", 4)
    rng = np.random.default_rng(3)
    rows = [(i, i % 3, (rng.integers(-2, 4, 4) / 8).tolist()) for i in range(300)]  # many equal scores
    rows += [(i, i % 2, [0.5, 0.25, 0.0, 0.125]) for i in range(300, 400)]  # copies
    found = mined(spark, rows, 10)
    assert len(found) == len(set(found)) > 400
    assert set(found) == brute_force(rows, 10)


def test_unusable_rows_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.75, 0.0]), (3, 2, [0.25, 0.0])]
    bad = [(4, None, [0.8, 0.0]), (5, 2, None), (6, 2, [0.8, None]), (7, 2, [0.8, float("nan")]), (8, 2, [0.8, float("inf")]), (None, 2, [0.8, 0.0])]
    shorter_and_repeated = [(9, 2, [0.625]), (2, 2, [0.75, 0.0])]
    expected = [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 9, 65536, 40960)]
    assert sorted(mined(spark, good + bad + shorter_and_repeated, 50)) == expected
    assert mined(spark, [], 50) == []
    assert mined(spark, good[:1], 50) == []
