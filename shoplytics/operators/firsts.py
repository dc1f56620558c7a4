"""First non-null value of each column per group, by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_non_null_by(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per ``keys`` with each of ``columns`` taken separately from the
    earliest row, by ``order``, where that column is not null.

    ``min_by`` is a partial aggregate, so a key holding a large share of the
    rows is combined map-side before the shuffle.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(c) for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs)
