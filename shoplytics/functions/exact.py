"""Exact arithmetic on money and ratios.

Percentages are compared at whole-number boundaries (12.5 rounds to 12, 22.8
truncates to 22), so they are computed from integer cents and integer ranks
instead of floating point, which could move a value across a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """A money amount with two decimals as a whole number of cents."""
    return (amount * F.lit(100)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero; null when ``b`` is zero."""
    return F.when(b != 0, F.call_function("div", a.cast("bigint"), b.cast("bigint")))


def half_even_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for integer columns, rounded half to even, exactly.

    Null when either input is null or ``den`` is zero.
    """
    negative = (num < 0) != (den < 0)
    a = F.abs(num.cast("bigint"))
    b = F.abs(den.cast("bigint"))
    q = int_div(a, b)
    r = a - q * b
    rounded = F.when(r * 2 > b, q + 1).when((r * 2 == b) & (q % 2 == 1), q + 1).otherwise(q)
    return F.when(den != 0, F.when(negative, -rounded).otherwise(rounded))


def truncated_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for integer columns, truncated toward zero; null if ``den`` is zero."""
    return int_div(num, den)


def half_even_ratio_sql(num: str, den: str) -> str:
    """SQL for ``num / den`` of integer expressions, rounded half to even, exactly.

    Null when ``den`` is zero or either side is null.
    """
    a = f"abs(CAST({num} AS BIGINT))"
    b = f"abs(CAST({den} AS BIGINT))"
    q = f"({a} div {b})"
    r = f"({a} - {q} * {b})"
    rounded = f"(CASE WHEN {r} * 2 > {b} OR ({r} * 2 = {b} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return f"(CASE WHEN {den} <> 0 THEN CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{rounded} ELSE {rounded} END END)"
