"""Market baskets: co-purchase rules, frequent category sets and cross-sell gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.cooccurrence import association_rules, basket_sets
from shoplytics.operators.itemsets import frequent_itemsets

# Thresholds for a rule to drive offers: joint orders and confidence, both strict.
MIN_CROSS = 5
MIN_CONFIDENCE = 0.5
# Share of retail orders a category set must reach to count as frequent.
MIN_SUPPORT = "0.01"


def retail_baskets(tm: DataFrame, products: DataFrame, level: str = "h1") -> DataFrame:
    """(order_name, item) for paid retail lines at hierarchy ``level`` (sku, h1 or h0)."""
    retail = tm.where((F.col("wholesale") == 0) & (F.col("free") == 0)).select("order_name", "sku")
    cols = ["sku"] if level == "sku" else ["sku", level]
    dim = products.select(*cols)
    return retail.join(dim, "sku").select("order_name", F.col(level).alias("item"))


def basket_rules(tm: DataFrame, products: DataFrame, level: str = "h1") -> DataFrame:
    """Ordered co-purchase rules between items of ``level``, the diagonal included."""
    return association_rules(basket_sets(retail_baskets(tm, products, level), "order_name", "item"))


def strong_rules(rules: DataFrame, min_cross: int = MIN_CROSS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules with more than ``min_cross`` joint orders and confidence above ``min_confidence``."""
    return rules.where(
        (F.col("cross_count") > min_cross)
        & (F.col("confidence") > min_confidence)
        & (F.col("ind_item") != F.col("dep_item"))
    )


def frequent_category_sets(tm: DataFrame, products: DataFrame, min_support=MIN_SUPPORT, level: str = "h1") -> DataFrame:
    """Every set of categories bought together in at least ``min_support`` of retail orders."""
    sets = basket_sets(retail_baskets(tm, products, level), "order_name", "item")
    return frequent_itemsets(sets, min_support)


def owned_items(tm: DataFrame, products: DataFrame, level: str = "h1") -> DataFrame:
    """Distinct (email, item) a customer has bought, free and wholesale lines included."""
    dim = products.select("sku", level)
    return tm.join(dim, "sku").select("email", F.col(level).alias("item")).distinct()


def cross_sell_gaps(
    strong: DataFrame,
    tm: DataFrame,
    products: DataFrame,
    stats: DataFrame,
    master: DataFrame,
    level: str = "h1",
) -> DataFrame:
    """Customers owning a strong rule's first item but not its second, with history.

    The strong rules are bounded by the square of the number of items and are
    broadcast; ownership is de-duplicated per (email, item) before joining, so
    a customer with many orders contributes at most one row per item.
    """
    owned = owned_items(tm, products, level)
    rules = strong
    candidates = owned.join(rules, F.col("item") == F.col("ind_item")).drop("item")
    gaps = candidates.join(
        owned.select("email", F.col("item").alias("dep_item")), ["email", "dep_item"], "left_anti"
    )
    out = gaps.join(stats.select("email", "orders", "last_purchase"), "email").join(
        master.select("email", "billing_province"), "email"
    )
    return out.select(
        "email",
        "ind_item",
        "ind_count",
        "dep_item",
        "cross_count",
        "confidence",
        "orders",
        "last_purchase",
        "billing_province",
    )


def offers_by_province(gaps: DataFrame) -> DataFrame:
    """Cross-sell offers per billing province and offered item."""
    return gaps.groupBy("billing_province", "dep_item").agg(
        F.countDistinct("email").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("offers"),
    )
