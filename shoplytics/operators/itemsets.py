"""Frequent itemsets over baskets, exact, without a support floor on set size."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every non-empty subset of a sorted array, as sorted arrays, by bit masks.
_SUBSETS = (
    "transform(sequence(1, cast(shiftleft(1, size(items)) - 1 as int)), "
    "m -> filter(items, (x, i) -> (shiftright(m, i) & 1) = 1))"
)

# Distinct sets larger than this are mined with FP-growth instead of subset enumeration.
MAX_ENUMERATED_SET = 16


def frequent_itemsets(sets: DataFrame, min_support: float | str | Fraction = "0.01") -> DataFrame:
    """All item sets held by at least ``min_support`` of the baskets.

    Input: ``basket_sets`` output (distinct sorted sets with weights). When
    every distinct set is small (at most ``MAX_ENUMERATED_SET`` items, as
    for product categories), each distinct set contributes all its subsets
    with its weight and the totals are filtered: exact, and bounded by the
    number of distinct sets, not of baskets. Larger sets go through Spark's
    FP-growth with the same inclusive threshold.

    Returns ``items`` (sorted array), ``size`` (int), ``orders`` (bigint) and
    ``support`` (double).
    """
    frac = Fraction(str(min_support)) if not isinstance(min_support, Fraction) else min_support
    totals = sets.agg(F.sum("weight").alias("n"), F.max(F.size("items")).alias("k")).first()
    n_baskets = int(totals["n"] or 0)
    widest = int(totals["k"] or 0)
    # orders >= frac * N, tested exactly as orders * den >= num * N
    threshold = F.col("orders") * F.lit(frac.denominator) >= F.lit(frac.numerator * n_baskets)
    if widest <= MAX_ENUMERATED_SET:
        counted = (
            sets.select("weight", F.explode(F.expr(_SUBSETS)).alias("items"))
            .groupBy("items")
            .agg(F.sum("weight").alias("orders"))
        )
    else:
        counted = _fp_growth(sets, frac, n_baskets)
    return counted.where(threshold).select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders").cast("double") / F.lit(float(n_baskets))).alias("support"),
    )


def _fp_growth(sets: DataFrame, frac: Fraction, n_baskets: int) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    baskets = sets.select("items", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))).alias("_c")).select(
        "items"
    )
    min_count = -(-frac.numerator * n_baskets // frac.denominator)
    # FP-growth keeps sets with count >= ceil(minSupport * N); aim just below min_count.
    support = (min_count - 0.5) / n_baskets if n_baskets else 1.0
    model = FPGrowth(itemsCol="items", minSupport=max(support, 0.0), minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))
