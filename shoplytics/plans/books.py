"""The daily cash book: what paid orders brought in, less refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.plans.refunds import distinct_refunds

_PARTS = ("discount", "shipping", "taxes", "total")


def _money(c: Column | str) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)")


def order_amounts(current: DataFrame) -> DataFrame:
    """Each order's amounts, from its lowest line, beside the value of its goods; ``adds_up`` if they agree."""
    top = F.min_by(F.struct("currency", "paid_at", F.col("discount_amount").alias("discount"), "shipping", "taxes", "total"), "line_no")
    per_order = current.groupBy("order_name").agg(top.alias("top"), _money(F.sum(F.col("lineitem_quantity") * F.col("lineitem_price"))).alias("goods"))
    found = per_order.select("order_name", "top.currency", "top.paid_at", "goods", *[_money(f"top.{c}").alias(c) for c in _PARTS])
    return found.withColumn("adds_up", F.expr("goods - discount + shipping + taxes = total"))


def unbalanced_orders(amounts: DataFrame) -> DataFrame:
    """Paid orders whose amounts don't add up to their total."""
    return amounts.where("paid_at IS NOT NULL AND NOT adds_up").drop("adds_up")


def refunds_of_unknown_orders(amounts: DataFrame, refunds: DataFrame) -> DataFrame:
    return distinct_refunds(refunds).join(amounts.select("order_name"), "order_name", "left_anti").select(*refunds.columns)


def daily_cash_book(amounts: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sums per day and currency of the paid orders that add up, and of all refunds of known orders.

    An order counts on the day of its payment, a refund on its own day. Orders
    without a currency make up a currency of their own.
    """
    nothing = _money(F.lit(0))
    booked = amounts.where("paid_at IS NOT NULL AND adds_up").select(
        F.to_date("paid_at").alias("day"), "currency", F.lit(1).alias("orders"), "goods", *_PARTS, nothing.alias("refunded")
    )
    returned = distinct_refunds(refunds).join(amounts.select("order_name", "currency"), "order_name").select(
        F.to_date("refunded_at").alias("day"), "currency", F.lit(0), nothing, *[nothing for _ in _PARTS], _money("amount")
    )
    sums = ("goods", *_PARTS, "refunded")
    book = booked.union(returned).groupBy("day", "currency").agg(F.sum("orders").cast("bigint").alias("orders"), *[_money(F.sum(c)).alias(c) for c in sums])
    return book.withColumn("net", _money(F.col("total") - F.col("refunded")))
