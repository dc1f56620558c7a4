"""Hard negatives for training embedding models.

For an anchor and one of its positives, a hard negative is a row with another
label whose score is high, but clearly below the positive's. The windows of
allowed scores of an anchor's positives overlap. Their upper limits cut the
scores into disjoint slots: each task keeps the best few rows of each slot, and
a window's answer is the best of its own slot and those below it.

Anchors and rows meet in blocks of bounded size, with one matrix product each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

ROWS = 4096  # rows of a block
ANCHORS = 2048  # anchors of a block
TOGETHER = 256  # anchors whose scores are held at once


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives`` best rows of the same label.

    Gives ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. A negative scores between ``low``
    and ``high`` percent of the positive. ``is_anchor`` is a condition on the
    columns of ``vectors``.

    Scores are inner products of components scaled and rounded down to whole
    numbers, so they are exact (up to 2^53) and the same on every run. Equal
    scores are ordered by id. Rows with a null id, label or vector, or with a
    null or non-finite component, take no part. Of rows that share an id, the
    one with the smallest label and vector counts. Shorter vectors are filled up
    with zeros. An anchor without positives or without rows in a window gives
    no row for it; an empty table gives none at all.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    ).where("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    one_each = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = stored(one_each.select("id", "row.*"), "vectors")

    anchors = rows.where("anchor").drop("anchor")
    alike = _scored(rows, anchors, "anchor_id long, score long, id long", _best_positives(positives, scale))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = alike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    windows = chosen.select(
        "anchor_id",
        F.struct(
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.expr(f"bigint(ceil(cast(score AS decimal(20)) * {int(low)} / 100))").alias("least"),
            F.expr(f"bigint(floor(cast(score AS decimal(20)) * {int(high)} / 100))").alias("most"),
        ).alias("window"),
    ).where("window.least <= window.most")
    windows = stored(windows.groupBy("anchor_id").agg(F.collect_list("window").alias("windows")), "windows")

    limits = windows.select(
        F.col("anchor_id").alias("id"), F.expr("array_sort(array_distinct(windows.most))").alias("limits"), F.array_min("windows.least").alias("least")
    )
    unlike = _scored(rows, stored(anchors.join(limits, "id"), "anchors"), "anchor_id long, slot long, score long, id long", _best_negatives(negatives, scale))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    kept = unlike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    slots = kept.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "score", (-F.col("id")).alias("minus_id"))), asc=False).alias("found"))
    # Slots are named by their upper limits, so a window's slots are those named by its own limit or a lower one.
    inside = F.expr(f"slice(filter(found, f -> f.slot <= window.most and f.score >= window.least), 1, {int(negatives)})")
    return (
        windows.join(slots, "anchor_id")
        .select("anchor_id", "found", F.explode("windows").alias("window"))
        .select("anchor_id", "window", F.posexplode(inside).alias("place", "negative"))
        .select(
            "anchor_id",
            "window.positive_id",
            (F.col("place") + 1).alias("rank"),
            (-F.col("negative.minus_id")).alias("negative_id"),
            "window.positive_score",
            F.col("negative.score").alias("negative_score"),
        )
    )


def _scored(rows: DataFrame, anchors: DataFrame, schema: str, best: Callable) -> DataFrame:
    """What ``best`` keeps of each block of rows for each block of anchors.

    Blocks are dealt by row number, so none grows with a label or a group of
    copies. Each row is sent once for each block of anchors.
    """
    row_blocks, anchor_blocks = (-(-table.count() // size) or 1 for table, size in ((rows, ROWS), (anchors, ANCHORS)))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        numbered = table.withColumn(own, F.monotonically_increasing_id() % own_blocks)
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    left = dealt(rows.drop("anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInPandas(best, schema)


def _matrix(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return np.floor(out * scale)


def _products(rows: pd.DataFrame, anchors: pd.DataFrame, scale: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The scores of all rows for a few anchors at a time."""
    width = max((len(v) for table in (rows, anchors) for v in table["vector"]), default=0)
    right = _matrix(rows["vector"], width, scale).T
    for start in range(0, len(anchors) if len(rows) else 0, TOGETHER):
        some = anchors.iloc[start : start + TOGETHER]
        yield some, _matrix(some["vector"], width, scale) @ right


def _top(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``most`` highest scores of each line, equal ones by id; those of minus infinity never count."""
    least = np.partition(scores, -most, axis=1)[:, -most] if scores.shape[1] > most else np.full(len(scores), -np.inf)
    line, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    return line[place < most], column[place < most]


def _whole(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -9.2e18, 9.2e18).astype(np.int64)


def _best_positives(most: int, scale: int) -> Callable:
    def best(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        for some, scores in _products(rows, anchors, scale):
            own = some["id"].to_numpy()
            scores[(some["label"].to_numpy()[:, None] != labels) | (own[:, None] == ids)] = -np.inf
            line, column = _top(scores, ids, most)
            found.append(pd.DataFrame({"anchor_id": own[line], "score": _whole(scores[line, column]), "id": ids[column]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "score": [], "id": []}, dtype="int64")

    return best


def _best_negatives(most: int, scale: int) -> Callable:
    def best(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        for some, scores in _products(rows, anchors, scale):
            own, least = some["id"].to_numpy(), some["least"].to_numpy()
            scores[(some["label"].to_numpy()[:, None] == labels) | (scores < least[:, None])] = -np.inf
            # Limits rise; a line with fewer of them repeats its highest, which leaves its further slots empty.
            slots = max(map(len, some["limits"]))
            limits = np.array([[*x, *[x[-1]] * (slots - len(x))] for x in some["limits"]], dtype=float)
            for k in range(slots):
                above = limits[:, k - 1, None] if k else -np.inf
                line, column = _top(np.where((scores > above) & (scores <= limits[:, k, None]), scores, -np.inf), ids, most)
                slot = _whole(limits[line, k])
                found.append(pd.DataFrame({"anchor_id": own[line], "slot": slot, "score": _whole(scores[line, column]), "id": ids[column]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "slot": [], "score": [], "id": []}, dtype="int64")

    return best
