"""Customers: purchase statistics, the customer master and identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.categories import CATEGORIES
from shoplytics.operators.components import connected_components
from shoplytics.operators.firsts import first_non_null_by
from shoplytics.sources.schemas import ADDRESS_COLUMNS


def category_column(category: str) -> str:
    """Name of the per-category order count column, e.g. ``orders_balm``."""
    return f"orders_{category.lower()}"


def customer_stats(tm: DataFrame, products: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Orders, last purchase and orders per category for every customer.

    Lines are first reduced to one row per (email, order) with a flag per
    category, so each distinct-order count becomes a plain sum and a customer
    holding many orders is combined map-side.
    """
    lines = tm.join(products.select("sku", "h1"), "sku")
    per_order = lines.groupBy("email", "order_name").agg(
        F.max("created_at").alias("_last"),
        *[F.max(F.when(F.col("h1") == c, 1).otherwise(0)).alias(category_column(c)) for c in categories],
    )
    return per_order.groupBy("email").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.max("_last").alias("last_purchase"),
        *[F.sum(category_column(c)).cast("bigint").alias(category_column(c)) for c in categories],
    )


def retail_orders(tm: DataFrame) -> DataFrame:
    """Orders holding at least one paid retail line (neither wholesale nor free)."""
    return tm.where((F.col("wholesale") == 0) & (F.col("free") == 0)).select("order_name").distinct()


def customer_master(
    current: DataFrame, tm: DataFrame, stats: DataFrame, headers: DataFrame, categories=CATEGORIES
) -> DataFrame:
    """First known addresses, purchase statistics and total spend per retail customer.

    Each address field separately comes from the customer's earliest row, by
    (created_at, order_name, line_no), where it is not null. Spend counts each
    retail order's header subtotal once. Most lines carry no address; only
    those that do are moved with all their columns.
    """
    retail = retail_orders(tm)
    known = current.where(F.col("email").isNotNull())
    addressed = known.where(F.coalesce(*ADDRESS_COLUMNS).isNotNull()).join(retail, "order_name", "left_semi")
    profile = first_non_null_by(addressed, ["email"], ADDRESS_COLUMNS, ["created_at", "order_name", "line_no"])
    orders = known.select("email", "order_name").distinct().join(retail, "order_name", "left_semi")
    spend = (
        orders.join(headers.select("order_name", "subtotal"), "order_name", "left")
        .groupBy("email")
        .agg(F.sum("subtotal").cast("decimal(38,2)").alias("total_spend"))
    )
    stat_cols = ["orders", "last_purchase", *[category_column(c) for c in categories]]
    out = spend.join(profile, "email", "left").join(stats.select("email", *stat_cols), "email", "left")
    return out.select("email", *ADDRESS_COLUMNS, *stat_cols, "total_spend")


def _name_checks(current: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    pairs = (
        current.where(F.col("email").isNotNull() & F.col("billing_name").isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    # Per-key totals by partial aggregation, joined back: a key shared by a
    # large share of the pairs is combined map-side, and the join's skewed
    # partition is split by adaptive execution, where a window would hold
    # the whole key in one task. Spark splits only what it shuffles for the
    # join itself, so the totals are dealt out anew first.
    totals = pairs.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name), F.sum("_rows").cast("bigint").alias("row_count")
    )
    flagged = pairs.join(totals.where(F.col(count_name) > 1).hint("rebalance"), key)
    return flagged.select(key, value, count_name, "row_count")


def identity_conflicts(current: DataFrame) -> DataFrame:
    """Emails used with more than one billing name, with each of those names."""
    return _name_checks(current, "email", "billing_name", "name_count").select(
        "email", "billing_name", "name_count", "row_count"
    )


def shared_billing_names(current: DataFrame) -> DataFrame:
    """Billing names used with more than one email, with each of those emails."""
    return _name_checks(current, "billing_name", "email", "email_count").select(
        "billing_name", "email", "email_count", "row_count"
    )


def identity_clusters(current: DataFrame) -> DataFrame:
    """Emails grouped into people: case and space variants, and shared name and street.

    Links go through keys (the trimmed lower-cased email; the exact billing
    name and street), so a key shared by many emails adds one membership per
    email instead of all pairs.
    """
    rows = current.where(F.col("email").isNotNull())
    by_email = rows.select("email", F.concat(F.lit("e:"), F.lower(F.trim(F.col("email")))).alias("key"))
    by_address = rows.where(F.col("billing_name").isNotNull() & F.col("billing_street").isNotNull()).select(
        "email", F.to_json(F.array(F.col("billing_name"), F.col("billing_street"))).alias("key")
    )
    by_address = by_address.select("email", F.concat(F.lit("a:"), F.col("key")).alias("key"))
    members = by_email.unionByName(by_address)
    comp = connected_components(members, "email", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comp.join(sizes, "component").select("email", F.col("component").alias("cluster"), "cluster_size")


def customer_cohorts(tm: DataFrame) -> DataFrame:
    """Retention by cohort: customers grouped by the month of their first order.

    For each cohort month and each later month offset (0 for the first
    month), ``customers`` = cohort members with an order in that month,
    ``cohort_size`` = members of the cohort and ``retention`` = their ratio.
    Emails are compared exactly. Orders are reduced to one row per (email,
    order) and then per (email, month) before any join, so a customer with
    many orders adds at most one row per active month.
    """
    orders = (
        tm.where("email IS NOT NULL")
        .groupBy("email", "order_name")
        .agg(F.min("created_at").alias("_at"))
        .select("email", F.trunc(F.to_date("_at"), "month").alias("month"))
    )
    active = orders.distinct()
    first = active.groupBy("email").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    offsets = active.join(first, "email").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "email",
    )
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
    )
