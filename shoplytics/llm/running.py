"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored


def in_pieces(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows``, stored in pieces of the whole table's order, with the number of the ``piece``.

    A window over ``keys`` would send all rows of a key to one task. Here a
    large key spreads over several pieces, and each piece can hold the end of
    one key that began in an earlier one.
    """
    return stored(rows.repartitionByRange(*keys, *order).withColumn("piece", F.spark_partition_id()), "pieces")


def running_sums(pieces: DataFrame, keys: list[str], order: list[str], values: dict[str, str]) -> DataFrame:
    """Rows of ``in_pieces`` with running sums within ``keys``, the row's own value included.

    ``values`` maps each new column to the column that it sums up. Rows that
    agree in keys and order take their places in any order.
    """
    return _running(pieces, keys, order, values, F.sum, lambda a, b: a + b)


def running_xors(pieces: DataFrame, keys: list[str], order: list[str], values: dict[str, str]) -> DataFrame:
    """As ``running_sums``, with the exclusive or of whole numbers in place of their sum."""
    return _running(pieces, keys, order, values, F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _running(
    pieces: DataFrame, keys: list[str], order: list[str], values: dict[str, str], total: Callable, plus: Callable[[Column, Column], Column]
) -> DataFrame:
    so_far = Window.partitionBy(*keys, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy(*keys, "piece").agg(*[total(v).alias(n) for n, v in values.items()], F.count("*").alias("rows"))
    before = totals.select(*keys, "piece", *[total(n).over(earlier).alias(f"before_{n}") for n in values], F.sum("rows").over(earlier).alias("before"))
    # At most one key of a piece began before it, so this table has no more rows than there are pieces.
    carried = F.broadcast(before.where("before > 0").drop("before"))
    summed = pieces.withColumns({n: total(v).over(so_far) for n, v in values.items()}).join(carried, [*keys, "piece"], "left")
    return summed.select(*pieces.columns, *[plus(F.col(n), F.coalesce(F.col(f"before_{n}"), F.lit(0))).alias(n) for n in values])
