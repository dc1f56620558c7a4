"""Date intervals: one row per day, date spines and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_days(
    df: DataFrame, start: str, end: str, day: str = "day", index: str | None = None
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    A reversed interval gives no rows (``sequence`` would count backwards) and
    an interval with equal ends gives one. With ``index``, the 0-based day
    number within the interval is added as an int column.
    """
    days = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end)))
    if index is None:
        return df.withColumn(day, F.explode(days))
    return df.select("*", F.posexplode(days).alias("_pos", day)).withColumn(
        index, F.col("_pos").cast("int")
    ).drop("_pos")


def date_spine(df: DataFrame, day: str = "day") -> DataFrame:
    """Every date from the earliest to the latest ``day`` of ``df``, both included.

    The bounds come from one global partial aggregate; no rows when ``df`` is empty.
    """
    bounds = df.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi")).where(F.col("_lo").isNotNull())
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(day))
