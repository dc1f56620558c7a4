"""List price changes and the sales around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS_AROUND = 7


def price_changes(price_list: DataFrame) -> DataFrame:
    """``sku``, ``changed_on``, ``old_price`` and ``new_price`` of each real change.

    The latest entry for a day corrects earlier ones. A SKU's first price, and
    the old price entered again, change nothing.
    """
    valid = price_list.groupBy("sku", "valid_from").agg(F.max_by("unit_price", "entered_at").alias("new_price"))
    old = F.lag("new_price").over(Window.partitionBy("sku").orderBy("valid_from"))
    return valid.select("sku", F.col("valid_from").alias("changed_on"), old.alias("old_price"), "new_price").where("old_price <> new_price")


def sku_price_changes(price_list: DataFrame, sku_daily: DataFrame, day_campaigns: DataFrame, days: int = DAYS_AROUND) -> DataFrame:
    """Daily units and revenue in the ``days`` before and from each price change, and the campaigns live then.

    A change with both campaign lists empty shows the effect of the price alone.
    """
    change = ["sku", "changed_on", "old_price", "new_price"]
    around = price_changes(price_list).select(
        *change, F.explode(F.expr(f"sequence(date_sub(changed_on, {days}), date_add(changed_on, {days - 1}))")).alias("day")
    )
    known = around.join(sku_daily.select("sku", "day", "units", "revenue"), ["sku", "day"], "left").join(
        day_campaigns.select("sku", "day", "campaigns"), ["sku", "day"], "left"
    )
    sides = {"before": F.col("day") < F.col("changed_on"), "after": F.col("day") >= F.col("changed_on")}

    def daily(figure: str) -> list:
        return [
            (F.coalesce(F.sum(F.when(on_side, F.col(figure))), F.lit(0)).cast("double") / days).alias(f"{side}_daily_{figure}")
            for side, on_side in sides.items()
        ]

    campaigns = [
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(on_side, F.col("campaigns")))))).alias(f"{side}_campaigns")
        for side, on_side in sides.items()
    ]
    return known.groupBy(*change).agg(*daily("units"), *daily("revenue"), *campaigns)


def price_periods(price_list: DataFrame) -> DataFrame:
    """``sku``, ``valid_from``, ``valid_to`` (null for the last one) and ``unit_price`` of each list price."""
    valid = price_list.groupBy("sku", "valid_from").agg(F.max_by("unit_price", "entered_at").alias("unit_price"))
    in_time = Window.partitionBy("sku").orderBy("valid_from")
    starts = valid.withColumn("before", F.lag(F.struct("unit_price")).over(in_time)).where("before IS NULL OR NOT before.unit_price <=> unit_price")
    return starts.select("sku", "valid_from", F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"), "unit_price")


def sales_without_list_price(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Sales of SKUs that have no list price, or none yet on the day of the sale."""
    first = periods.groupBy("sku").agg(F.min("valid_from").alias("priced_from"))
    return sales.join(first, "sku", "left").where("priced_from IS NULL OR to_date(created_at) < priced_from").select(*sales.columns)


def realised_prices(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """What each list price brought while it was in force, and what of it was lost on the way.

    ``sales`` are transaction lines in the currency of the price list, with their
    ``refunded_amount``. They are added up per SKU and day before they meet the
    prices, so a best-seller is no more work than another SKU.
    """
    figures = ("units", "gross", "discount", "shipping_cost", "refunded")
    daily = sales.groupBy("sku", F.to_date("created_at").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("gross").alias("gross"), F.sum("discount").alias("discount"),
        F.sum("shipping_cost").alias("shipping_cost"), F.sum("refunded_amount").alias("refunded"),
    )
    dated = daily.join(periods, "sku").where("day >= valid_from AND (valid_to IS NULL OR day <= valid_to)")
    sums = dated.groupBy("sku", "valid_from").agg(*[F.sum(c).alias(c) for c in figures])
    found = periods.join(sums, ["sku", "valid_from"], "left").fillna(0, list(figures))
    found = found.withColumn("list_value", (F.col("units") * F.col("unit_price")).cast("decimal(38,2)"))
    net = F.expr("double(gross) - discount - shipping_cost - double(refunded)")
    return found.select(
        "sku",
        "valid_from",
        "valid_to",
        "unit_price",
        F.col("units").cast("bigint"),
        "list_value",
        (F.col("list_value") - F.col("gross")).cast("decimal(38,2)").alias("markdown"),
        F.round("discount", 4).alias("discount"),
        F.round("shipping_cost", 4).alias("shipping_cost"),
        F.col("refunded").cast("decimal(38,2)").alias("refunded"),
        F.round(net, 4).alias("net_revenue"),
        F.when(F.col("list_value") != 0, F.round(net / F.col("list_value").cast("double"), 4)).alias("realised"),
    )
