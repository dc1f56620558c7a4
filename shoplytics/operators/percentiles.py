"""Exact percentiles of small integer measures from value histograms.

Discount depths are whole percentages, so a group's values collapse into a
histogram of (value, count) with at most a few hundred entries however many
lines the group holds. Histograms are built with partial aggregation, merged
across days or periods with a sum, and the percentile is read from the
cumulative counts: exact, and without collecting a group's rows anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.exact import int_div


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, count: str = "n") -> DataFrame:
    """Counts of each non-null ``value`` per ``keys``."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count))


def exact_percentile(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str = "n",
    q: float | str | Fraction = "0.9",
    out: str = "p",
) -> DataFrame:
    """The ``q`` percentile per ``keys`` of integer ``value`` from a histogram.

    Uses the linear-interpolation definition: the value at position q*(n-1)
    of the ascending values, interpolated between its neighbours, then
    truncated toward zero to a whole number. ``q`` is taken as an exact
    fraction, so positions are whole ranks plus an exact remainder.
    Returns ``keys``, ``out`` (int) and ``<out>_n`` (the value count n).
    """
    frac = Fraction(str(q)) if not isinstance(q, Fraction) else q
    num, den = frac.numerator, frac.denominator
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.withColumn("_cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    n = F.sum(count).over(Window.partitionBy(*keys))
    cum = cum.withColumn("_total", n)
    # position q*(n-1) = lo_rank + rem/den, with lo_rank a whole 0-based rank.
    scaled = (F.col("_total") - 1) * F.lit(num)
    cum = cum.withColumn("_lo_rank", int_div(scaled, F.lit(den))).withColumn(
        "_rem", scaled - F.col("_lo_rank") * F.lit(den)
    )
    agg = cum.groupBy(*keys).agg(
        F.first("_total").alias("_total"),
        F.first("_rem").alias("_rem"),
        F.min(F.when(F.col("_cum") > F.col("_lo_rank"), F.col(value))).alias("_v_lo"),
        F.min(F.when(F.col("_cum") > F.col("_lo_rank") + 1, F.col(value))).alias("_v_hi"),
    )
    v_hi = F.coalesce(F.col("_v_hi"), F.col("_v_lo"))
    scaled_value = F.col("_v_lo") * F.lit(den) + F.col("_rem") * (v_hi - F.col("_v_lo"))
    return agg.select(
        *keys,
        int_div(scaled_value, F.lit(den)).cast("int").alias(out),
        F.col("_total").cast("bigint").alias(f"{out}_n"),
    )
