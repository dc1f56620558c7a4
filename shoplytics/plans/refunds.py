"""Sales net of the refunds booked on their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = ["order_name", "line_no"]


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Each refund once; rows that repeat a refund's id are copies."""
    return refunds.dropDuplicates(["refund_id"])


def sales_after_refunds(tm: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every transaction line with what was refunded on it and what is left.

    A line may have several refunds, and a negative amount takes one back. More
    may be refunded than was sold: net figures are not cut off at 0. A line
    without revenue has no net revenue.
    """
    per_line = (
        distinct_refunds(refunds)
        .groupBy(*LINE)
        .agg(
            F.sum(F.coalesce("quantity", F.lit(0))).alias("refunded_quantity"),
            F.sum("amount").cast("decimal(38,2)").alias("refunded_amount"),
            F.max("refunded_at").alias("last_refund_at"),
        )
    )
    sales = tm.select(*LINE, "email", "sku", "created_at", "quantity", "revenue").join(per_line, LINE, "left")
    return sales.withColumns(
        {
            "refunded_quantity": F.coalesce("refunded_quantity", F.lit(0).cast("bigint")),
            "refunded_amount": F.coalesce("refunded_amount", F.lit(0).cast("decimal(38,2)")),
        }
    ).select(
        *sales.columns,
        (F.col("quantity") - F.col("refunded_quantity")).alias("net_quantity"),
        (F.col("revenue") - F.col("refunded_amount").cast("double")).alias("net_revenue"),
    )


def refunds_without_sale(tm: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds of lines that the transaction master does not hold, each once."""
    return distinct_refunds(refunds).join(tm.select(*LINE), LINE, "left_anti").select(*refunds.columns)
