"""Uniformly shuffled shards of exact sizes.

How many rows each input partition gives to each shard is drawn first, as a
matrix whose rows add up to the partitions and whose columns to the shards. In
a uniform shuffle these counts follow a multivariate hypergeometric law. Each
partition is then permuted by itself and cut up by its counts, the rows go to
their shards, and the shards are permuted again. So every arrangement of the
rows is equally likely, and no shard is ever topped up or cut afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.running import in_pieces, running_sums
from shoplytics.llm.storage import stored


def communication_matrix(rows_in: np.ndarray, rows_out: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """How many rows go from each partition to each shard in a uniform shuffle with these exact totals.

    Rows choose their shards independently at first. Shards that got too many
    then give up that many, drawn evenly from their rows, and these fill the
    others in random order. No row is preferred anywhere, so the counts have
    the hypergeometric law, also for totals beyond the reach of numpy's own
    sampler (10^9 rows).
    """
    counts = rng.multinomial(rows_in, rows_out / max(rows_out.sum(), 1))
    surplus = counts.sum(axis=0) - rows_out
    given_up = []
    for shard in np.flatnonzero(surplus > 0):
        ends = np.cumsum(counts[:, shard])
        parts = np.searchsorted(ends, rng.choice(ends[-1], surplus[shard], replace=False), side="right")
        np.subtract.at(counts[:, shard], parts, 1)
        given_up.append(parts)
    if given_up:
        free = np.repeat(np.arange(len(rows_out)), np.maximum(-surplus, 0))
        np.add.at(counts, (rng.permutation(np.concatenate(given_up)), free), 1)
    return counts


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot``, the place in the shard's random order (from 0, no gaps).

    Shard sizes differ by one at most. The same input files and ``seed`` give
    the same shards. Nulls, repeated rows and long texts are rows like any
    other, and an empty table stays empty. Columns named ``shard`` or ``slot``
    are replaced.

    The Spark driver holds a count for each input partition and shard, and no rows.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*columns).alias("row") if columns else F.struct(F.lit(0)).alias("row")
    drawn = rows.select(row, F.monotonically_increasing_id().alias("at")).withColumn("draw", F.xxhash64(F.lit(seed), F.lit("first"), "at"))
    # After the sort, the lower 33 bits of the new numbers count the rows of a partition in their drawn order.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    permuted = stored(drawn.sortWithinPartitions("draw", "at").select("row", "at", F.spark_partition_id().alias("part"), place.alias("place")), "permuted")

    parts = permuted.groupBy("part").count().orderBy("part").collect()
    rows_in = np.array([p["count"] for p in parts], dtype=np.int64)
    total = int(rows_in.sum())
    rows_out = np.array([total // shards + (i < total % shards) for i in range(shards)], dtype=np.int64)
    ends = communication_matrix(rows_in, rows_out, np.random.default_rng(seed)).cumsum(axis=1)
    cuts = rows.sparkSession.createDataFrame([(p["part"], e.tolist()) for p, e in zip(parts, ends)], "part int, ends array<long>")

    dealt = permuted.join(cuts, "part").select(
        "row",
        "at",
        F.expr("size(filter(ends, e -> e <= place))").alias("shard"),
        F.xxhash64(F.lit(seed), F.lit("second"), "at").alias("draw"),
        F.lit(1).cast("long").alias("one"),
    )
    by = ["shard"], ["draw", "at"]
    placed = running_sums(in_pieces(dealt, *by), *by, {"upto": "one"})
    return placed.select(*[F.col("row")[c].alias(c) for c in columns], "shard", (F.col("upto") - 1).alias("slot"))
