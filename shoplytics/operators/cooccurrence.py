"""Co-occurrence counts and association rules over baskets.

Counting pairs by joining baskets with themselves emits every pair of every
order, which grows with the square of basket size and of hot orders. Here
each order is first reduced to its sorted set of distinct items (bounded by
the catalogue, combined map-side), identical sets are counted once with a
weight, and only then are the pairs of each distinct set generated, block by
block, so that a basket of thousands of items needs no large row. At
category level there are at most a few hundred distinct sets however many
orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of a set that are paired at once; a row holds the pairs of two such blocks at most.
_BLOCK = 100


def basket_sets(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct item sets with the number of baskets holding exactly that set.

    Returns ``items`` (sorted distinct items, array) and ``weight`` (bigint).
    Null items are ignored; a basket without items is dropped.
    """
    per_basket = (
        baskets.where(F.col(item).isNotNull())
        .groupBy(basket)
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
    )
    return per_basket.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))


def pair_counts(sets: DataFrame) -> DataFrame:
    """Baskets holding both items, for every ordered pair found together.

    Input: ``basket_sets`` output. Output: ``a``, ``b``, ``both`` for every
    ordered pair, a with itself included (``both`` = baskets holding a).
    """
    # Sets are cut into blocks, and each pair of blocks becomes a row of its own, dealt out to all tasks.
    part = lambda k: F.slice("items", F.col(k) * _BLOCK + 1, _BLOCK)
    blocks = F.expr(f"sequence(0, (size(items) - 1) div {_BLOCK})")
    met = (
        sets.select("weight", "items", F.explode(blocks).alias("i"))
        .select("weight", "items", "i", F.explode(F.sequence("i", F.expr(f"int((size(items) - 1) div {_BLOCK})"))).alias("j"))
        .select("weight", part("i").alias("these"), part("j").alias("those"))
    )
    upper = (
        met.repartition("these", "those")
        .select("weight", F.explode("these").alias("a"), "those")
        .select("weight", "a", F.explode(F.expr("filter(those, b -> b >= a)")).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("both"))
    )
    lower = upper.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "both"
    )
    return upper.unionByName(lower)


def association_rules(sets: DataFrame) -> DataFrame:
    """Rules ind_item -> dep_item with counts and confidence.

    ``ind_count`` = baskets holding ind_item, ``cross_count`` = baskets
    holding both, ``confidence`` = cross_count / ind_count.
    """
    pairs = pair_counts(sets)
    singles = pairs.where(F.col("a") == F.col("b")).select(
        F.col("a").alias("ind_item"), F.col("both").alias("ind_count")
    )
    rules = pairs.select(
        F.col("a").alias("ind_item"), F.col("b").alias("dep_item"), F.col("both").alias("cross_count")
    ).join(singles, "ind_item")
    return rules.select(
        "ind_item",
        F.col("ind_count").cast("bigint").alias("ind_count"),
        "dep_item",
        F.col("cross_count").cast("bigint").alias("cross_count"),
        (F.col("cross_count").cast("double") / F.col("ind_count").cast("double")).alias("confidence"),
    )
