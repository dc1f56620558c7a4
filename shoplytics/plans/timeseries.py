"""Daily and monthly sales series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.intervals import date_spine
from shoplytics.plans.attribution import with_day


def sales_date_spine(tm: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale day, both included."""
    return date_spine(with_day(tm).select("day"), "day")


def daily_sales_series(tagged: DataFrame, measure: str = "revenue") -> DataFrame:
    """Gap-free daily ``measure`` with the number of distinct campaigns live for the day's sales."""
    revenue = tagged.groupBy("day").agg(F.sum(measure).alias("revenue"))
    campaigns = (
        tagged.where(F.col("num_campaigns") > 0)
        .select("day", F.explode("campaigns").alias("campaign"))
        .groupBy("day")
        .agg(F.countDistinct("campaign").alias("campaigns"))
    )
    spine = date_spine(tagged.select("day"), "day")
    out = spine.join(revenue, "day", "left").join(campaigns, "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"),
    )


def tagged_revenue_share(tagged: DataFrame) -> DataFrame:
    """Per day, revenue of sales with a live campaign versus sales without."""
    tagged_rev = F.coalesce(F.sum(F.when(F.col("num_campaigns") > 0, F.col("revenue"))), F.lit(0.0))
    untagged_rev = F.coalesce(F.sum(F.when(F.col("num_campaigns") == 0, F.col("revenue"))), F.lit(0.0))
    g = tagged.groupBy("day").agg(tagged_rev.alias("tagged_revenue"), untagged_rev.alias("untagged_revenue"))
    total = F.col("tagged_revenue") + F.col("untagged_revenue")
    return g.select(
        "day",
        "tagged_revenue",
        "untagged_revenue",
        F.when(total != 0, F.col("tagged_revenue") / total).alias("tagged_share"),
    )


def approx_daily_buyers(tm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per sales day (HyperLogLog++, ``rsd`` relative error)."""
    return (
        with_day(tm)
        .where(F.col("email").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("email", rsd).cast("bigint").alias("buyers"))
    )


def monthly_category_revenue(tm: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units, gross, discount, shipping cost and revenue per family and category."""
    lines = tm.join(products.select("sku", "h0", "h1"), "sku").withColumn(
        "month", F.trunc(F.to_date(F.col("created_at")), "month")
    )
    return lines.groupBy("month", "h0", "h1").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("order_name").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
        F.coalesce(F.sum("discount"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum("shipping_cost"), F.lit(0.0)).alias("shipping_cost"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
