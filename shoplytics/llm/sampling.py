"""Bounded samples that come out the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_group(rows: DataFrame, group: str, most: int, id_col: str = "id") -> DataFrame:
    """At most ``most`` rows of each value of ``group``, those whose ids hash lowest.

    Groups are counted first and thinned by the hash to about twice the wanted
    number, so that only this remainder is ranked, however large a group is.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("in_group")).withColumnRenamed(group, "of_group")
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 11) / float(1 << 53)
    thin = rows.withColumn("draw", draw).join(F.broadcast(counts) if counts.limit(1001).count() <= 1000 else counts, F.col(group).eqNullSafe(F.col("of_group")))
    thin = thin.where(F.col("draw") * F.col("in_group") <= 2 * most + 50)
    rank = F.row_number().over(Window.partitionBy(group).orderBy("draw", id_col))
    return thin.withColumn("rank", rank).where(F.col("rank") <= most).select(*rows.columns)
