"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.sinks import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread of the table, not a
    second run of what made it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Hint that a stored table of a few short columns goes to every task, if it has at most ``max_rows`` rows.

    The hint saves a shuffle of the other side. Without it the same join runs
    as a shuffled one.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
