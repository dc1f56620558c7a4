"""Load monitoring for the order export: data-quality checks and batch summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.plans.orders import is_header

# A row is late when it was exported more than this many hours after the order was created.
LATE_AFTER_HOURS = 48

QUALITY_CHECKS = (
    "rows",
    "repeated_rows",
    "superseded_rows",
    "late_rows",
    "headerless_orders",
    "negative_price_lines",
    "blank_sku_lines",
    "missing_email_lines",
)


def is_late(hours: int = LATE_AFTER_HOURS):
    """Whether a row was exported more than ``hours`` after its order was created."""
    return F.col("exported_at") > F.col("created_at") + F.expr(f"INTERVAL {int(hours)} HOURS")


def export_quality_report(order_lines: DataFrame, late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Rows meeting each data-quality check, all checks present.

    Three levels of partial aggregates and no window: rows are grouped into
    copies of one (order, line, export), copies into exports of an order,
    and exports into orders, where the newest export's figures are picked
    with ``max_by``. Every level combines map-side, so an order holding a
    large share of the export never gathers its rows in one task.
    """
    copies = order_lines.groupBy("order_name", "line_no", "exported_at").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(is_late(late_hours)).alias("_late"),
        F.max(F.col("lineitem_price") < 0).alias("_neg"),
        F.max(F.col("lineitem_sku").isNull() | (F.trim(F.col("lineitem_sku")) == "")).alias("_blank"),
        F.max(F.col("email").isNull()).alias("_noemail"),
        F.max(is_header(F.col("subtotal"))).alias("_header"),
    )

    def flag_sum(c):
        return F.sum(F.when(F.col(c), 1).otherwise(0))

    exports = copies.groupBy("order_name", "exported_at").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.sum(F.when(F.col("_late"), F.col("_copies")).otherwise(0)).alias("late"),
        flag_sum("_neg").alias("neg"),
        flag_sum("_blank").alias("blank"),
        flag_sum("_noemail").alias("noemail"),
        F.max("_header").alias("header"),
    )
    newest = F.struct("rows", "neg", "blank", "noemail", "header")
    per_order = exports.groupBy("order_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("repeated").alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
        F.max_by(newest, F.col("exported_at")).alias("cur"),
    ).select(
        "rows",
        "repeated_rows",
        (F.col("rows") - F.col("cur.rows")).alias("superseded_rows"),
        "late_rows",
        F.when(F.col("cur.header"), 0).otherwise(1).alias("headerless_orders"),
        F.col("cur.neg").alias("negative_price_lines"),
        F.col("cur.blank").alias("blank_sku_lines"),
        F.col("cur.noemail").alias("missing_email_lines"),
    )
    totals = per_order.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_CHECKS])
    stacked = F.array(
        *[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("row_count")) for c in QUALITY_CHECKS]
    )
    return totals.select(F.inline(stacked))


def export_batch_summary(order_lines: DataFrame, late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per export batch: rows, orders, first-seen orders, re-exported orders and late rows."""
    per_pair = order_lines.groupBy("exported_at", "order_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(is_late(late_hours), 1).otherwise(0)).alias("_late"),
    )
    first_seen = F.min("exported_at").over(Window.partitionBy("order_name"))
    marked = per_pair.withColumn("_new", F.when(F.col("exported_at") == first_seen, 1).otherwise(0))
    g = marked.groupBy("exported_at").agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("_new").cast("bigint").alias("new_orders"),
        F.sum("_late").cast("bigint").alias("late_rows"),
    )
    return g.select(
        "exported_at",
        "row_count",
        "orders",
        "new_orders",
        (F.col("orders") - F.col("new_orders")).alias("reexported_orders"),
        "late_rows",
    )
