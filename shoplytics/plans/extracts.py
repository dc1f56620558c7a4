"""Sales data that may leave the company: no customer can be told from it."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Customers that an area must have to be named.
MIN_CUSTOMERS = 10


def pseudonym(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text, as hexadecimal digits."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def _customers(rows: DataFrame, *area: str) -> DataFrame:
    """Number of customers of each area."""
    return rows.select(*area, "customer").distinct().groupBy(*area).agg(F.count("*").alias("customers"))


def agency_sales_extract(tagged: DataFrame, current: DataFrame, secret: bytes, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Tagged sales with pseudonyms for customers, and with areas that many customers share.

    A sale names its province and the first three characters of its zip code if
    ``min_customers`` customers or more have sales there. Of the others, it names
    the province if that many of their customers share it. Spark's query plans
    and event logs show the key, so don't pass them on with the extract.
    """
    place = current.groupBy("order_name").agg(F.min_by(F.struct("billing_province", "billing_zip"), "line_no").alias("at"))
    filled = lambda c: F.nullif(F.trim(c), F.lit(""))
    sales = tagged.join(
        place.select("order_name", filled("at.billing_province").alias("province"), F.substring(filled("at.billing_zip"), 1, 3).alias("zip_area")), "order_name", "left"
    ).select(
        pseudonym(F.lower(F.trim("email")), secret).alias("customer"), "day", "sku", "quantity", "revenue", "campaigns", "province", "zip_area"
    )
    enough = F.col("customers") >= min_customers
    named = sales.where("province IS NOT NULL AND zip_area IS NOT NULL")
    areas = _customers(named, "province", "zip_area").where(enough).select("province", "zip_area")
    rest = sales.join(areas, ["province", "zip_area"], "left_anti")
    provinces = _customers(rest.where("province IS NOT NULL"), "province").where(enough).select("province", F.lit(True).alias("shown"))
    coarse = rest.join(provinces, "province", "left").withColumns(
        {"province": F.when(F.col("shown"), F.col("province")), "zip_area": F.lit(None).cast("string")}
    )
    return sales.join(areas, ["province", "zip_area"], "left_semi").select(*sales.columns).unionByName(coarse.select(*sales.columns))
