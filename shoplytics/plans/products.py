"""The product dimension: one row per SKU with a two-level category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.categories import category_sql, family_sql


def _with_categories(df: DataFrame, name: str = "name") -> DataFrame:
    categorised = df.selectExpr("*", f"{category_sql(name)} AS h1")
    return categorised.selectExpr("*", f"{family_sql('h1')} AS h0")


def line_name_categories(order_lines: DataFrame) -> DataFrame:
    """Category (H1) and family (H0) of every distinct product title."""
    names = order_lines.select(F.col("lineitem_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    return _with_categories(names)


def product_master(current: DataFrame) -> DataFrame:
    """One row per non-blank SKU with the name of its earliest titled line.

    Earliest is by (created_at, order_name, line_no) among the SKU's lines with
    a non-null title; a SKU never sold with a title gets a null name and
    OTHER/OTHER. Renamed SKUs appear once.
    """
    first = current.where("lineitem_sku IS NOT NULL AND lineitem_sku <> ''").groupBy(
        F.col("lineitem_sku").alias("sku")
    ).agg(
        F.expr(
            "min_by(lineitem_name, CASE WHEN lineitem_name IS NOT NULL "
            "THEN struct(created_at, order_name, line_no) END)"
        ).alias("name")
    )
    return _with_categories(first)


def sku_name_conflicts(current: DataFrame) -> DataFrame:
    """SKUs sold under two or more distinct titles, with those titles."""
    titled = current.where(
        "lineitem_sku IS NOT NULL AND lineitem_sku <> '' AND lineitem_name IS NOT NULL"
    )
    per_name = titled.groupBy(F.col("lineitem_sku").alias("sku"), F.col("lineitem_name").alias("name")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    g = per_name.groupBy("sku").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count(F.lit(1)).alias("name_count"),
        F.sum("_n").alias("lines"),
    )
    return g.where(F.col("name_count") > 1).select(
        "sku", "names", F.col("name_count").cast("bigint"), F.col("lines").cast("bigint")
    )
