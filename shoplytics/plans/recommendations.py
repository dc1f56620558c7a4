"""Products that a customer has never bought and is likely to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.cooccurrence import basket_sets, pair_counts
from shoplytics.plans.attribution import with_day
from shoplytics.sources.sinks import fresh_folder, write_table

#: Products kept for each product as often bought by the same customers.
RELATED = 20
#: Buyers of a product that weigh as much as the whole shop in judging what they buy, too.
PRIOR_BUYERS = 200


def customer_skus(tm: DataFrame) -> DataFrame:
    """``email`` (trimmed, lower case), ``sku`` and ``day`` of paid retail sales."""
    retail = with_day(tm).where("wholesale = 0 AND free = 0 AND sku IS NOT NULL AND sku <> '' AND email IS NOT NULL")
    return retail.select(F.lower(F.trim("email")).alias("email"), "sku", "day").distinct()


def sku_recommendations(bought: DataFrame, cutoff: dt.date, offers: int = 5, days: int = 90) -> DataFrame:
    """The ``offers`` best products for each customer known by ``cutoff``, and whether they bought them in the ``days`` after.

    ``bought`` comes from ``customer_skus`` and is read several times. A product
    scores by its share of all customers, raised where buyers of the customer's
    products take it more often than others do. Candidates are the most popular
    products, as many as are needed to find enough new ones, and the products
    related to those bought; so no customer meets the whole catalogue.
    """
    owned = bought.where(F.col("day") <= F.lit(cutoff)).select("email", "sku").distinct()
    everyone = owned.select("email").distinct().count() or 1
    by_buyers = Window.orderBy(F.desc("buyers"), "sku")
    popular = owned.groupBy("sku").agg(F.count("*").alias("buyers")).select(
        "sku", "buyers", (F.col("buyers") / everyone).alias("share"), F.row_number().over(by_buyers).alias("place")
    )

    pairs = pair_counts(basket_sets(owned, "email", "sku")).where("a <> b")
    shares = popular.select(F.col("sku").alias("b"), "share")
    related = pairs.join(popular.select(F.col("sku").alias("a"), "buyers"), "a").join(shares, "b").select(
        "a", "b", "share", ((F.col("both") + PRIOR_BUYERS * F.col("share")) / (F.col("buyers") + PRIOR_BUYERS) - F.col("share")).alias("more")
    )
    best = Window.partitionBy("a").orderBy(F.desc("more"), "b")
    related = related.where("more > 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= RELATED)

    # What a customer meets by a place among the popular products (numbers) or by a product bought. It is stored, as
    # Spark then knows that it is short and sends it to the customers, who stay where their products were gathered.
    suggestions = popular.select(F.col("place").alias("by_place"), F.lit(None).cast("string").alias("by_sku"), "sku", "share", F.lit(0.0).alias("more")).union(
        related.select(F.lit(None).cast("int"), "a", "b", "share", "more")
    )
    path = fresh_folder(bought.sparkSession, "suggestions")
    write_table(suggestions.select(F.struct("by_place", "by_sku").alias("by"), "sku", "share", "more"), path)
    by_place = F.transform(F.sequence(F.lit(1), F.size("skus") + offers), lambda n: F.struct(n.alias("by_place"), F.lit(None).cast("string").alias("by_sku")))
    by_sku = F.transform("skus", lambda s: F.struct(F.lit(None).cast("int").alias("by_place"), s.alias("by_sku")))
    scored = (
        owned.groupBy("email")
        .agg(F.collect_set("sku").alias("skus"))
        .select("email", "skus", F.explode(F.concat(by_place, by_sku)).alias("to"))
        .join(bought.sparkSession.read.parquet(path), F.col("by").eqNullSafe(F.col("to")))
        .where(~F.array_contains("skus", F.col("sku")))
        .groupBy("email", "sku")
        .agg(F.sum(F.col("more") / F.size("skus")).alias("more"), F.first("share").alias("share"))
    )
    order = Window.partitionBy("email").orderBy(F.desc(F.round(F.col("share") + F.col("more"), 9)), "sku")
    chosen = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers)
    later = bought.where((F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.lit(cutoff + dt.timedelta(days=days)))).select("email", "sku", F.lit(1).alias("bought")).distinct()
    return chosen.join(later, ["email", "sku"], "left").select("email", "rank", "sku", F.coalesce("bought", F.lit(0)).alias("bought"))
