"""Shuffled shards: exact sizes, every arrangement equally likely."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm.running import in_pieces, running_sums, running_xors
from shoplytics.llm.sharding import communication_matrix, shuffled_shards


def test_matrix_keeps_both_totals():
    rng = np.random.default_rng(1)
    for rows_in in ([5, 0, 7, 1], [1], [0, 0], [3_000_000_000, 4_000_000_001]):
        total = sum(rows_in)
        rows_out = np.array([total // 3 + (i < total % 3) for i in range(3)])
        counts = communication_matrix(np.array(rows_in), rows_out, rng)
        assert (counts >= 0).all()
        assert counts.sum(axis=1).tolist() == rows_in
        assert counts.sum(axis=0).tolist() == rows_out.tolist()


def test_matrix_follows_the_hypergeometric_law():
    # Of 4 rows in a partition and 2 in another one, 3 go to each shard: C(4,k) C(2,3-k) / C(6,3).
    rng = np.random.default_rng(2)
    draws = Counter(int(communication_matrix(np.array([4, 2]), np.array([3, 3]), rng)[0, 0]) for _ in range(20_000))
    for k, share in {1: 4 / 20, 2: 12 / 20, 3: 4 / 20}.items():
        assert draws[k] / 20_000 == pytest.approx(share, abs=0.015)


def test_shards_hold_every_row_once_without_gaps(spark):
    # Repeated rows, nulls, a very long text and a column that clashes with the result's.
    rows = [(1, "a", 9)] * 40 + [(None, None, None), (2, "long " * 100_000, 1), (3, "", 2)]
    docs = spark.createDataFrame(rows, "id long, text string, shard int").repartition(5)
    placed = shuffled_shards(docs, 4).collect()
    assert Counter((r.id, r.text) for r in placed) == Counter((i, t) for i, t, _ in rows)
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}
    assert [len(slots[s]) for s in range(4)] == [11, 11, 11, 10]
    assert all(v == list(range(len(v))) for v in slots.values())


def test_seeds_shuffle_anew_and_small_tables_work(spark):
    docs = spark.range(0, 600, numPartitions=6)
    first, again, other = ({r.id: (r.shard, r.slot) for r in shuffled_shards(docs, 3, seed).collect()} for seed in (1, 1, 2))
    assert first == again != other
    # Each input partition of 100 rows spreads over all shards, about a third each.
    spread = Counter((i // 100, shard) for i, (shard, _) in first.items())
    assert all(15 <= spread[p, s] <= 52 for p, s in product(range(6), range(3)))
    assert shuffled_shards(docs.limit(0), 3).count() == 0
    assert sorted(r.shard for r in shuffled_shards(docs.limit(2), 3).collect()) == [0, 1]


def test_running_sums_span_pieces(spark):
    # One key holds most rows, so that its rows lie in several pieces.
    rows = spark.range(0, 4000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key"), "id", (F.col("id") % 7).alias("n"))
    by = ["key"], ["id"]
    summed = running_xors(running_sums(in_pieces(rows, *by), *by, {"upto": "n"}), *by, {"mixed": "n"})
    total, mixed = Counter(), Counter()
    for r in sorted(summed.collect(), key=lambda r: r.id):
        total[r.key] += r.n
        mixed[r.key] ^= r.n
        assert (r.upto, r.mixed) == (total[r.key], mixed[r.key])
