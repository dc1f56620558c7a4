"""Promotion lift: sales before, during and after each campaign, per promoted SKU.

Everything is computed for all campaigns and SKUs in one set-based plan.
Sales are first reduced to (SKU, day) totals and to (SKU, day, percent)
histograms of discount depth, both bounded by SKUs x days whatever the order
volume. Each campaign's periods are expanded to days and equi-joined to those
reductions on (SKU, day), so no interval join and no per-campaign loop is
needed, and percentiles stay exact because histograms add up across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.intervals import explode_days
from shoplytics.operators.percentiles import exact_percentile, value_histogram
from shoplytics.plans.attribution import with_day

PERIODS = ("PRE", "DURING", "POST")
# Days in each baseline period before and after a campaign.
BASELINE_DAYS = 7
# Percentile of line discount depth reported for a period.
DISCOUNT_PERCENTILE = "0.9"


def sku_daily_sales(tm: DataFrame) -> DataFrame:
    """Units, revenue and line count per SKU and sales day."""
    return (
        with_day(tm)
        .where(F.col("sku").isNotNull())
        .groupBy("sku", "day")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
    )


def discount_histograms(tm: DataFrame, keys=("sku", "day")) -> DataFrame:
    """Counts of each (nominal, actual) discount percent per ``keys``, non-free lines only."""
    lines = with_day(tm).where(
        (F.col("free") == 0) & F.col("nominal_pct").isNotNull() & F.col("actual_pct").isNotNull() & F.col("sku").isNotNull()
    )
    melted = lines.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("nominal").alias("kind"), F.col("nominal_pct").alias("value")),
                F.struct(F.lit("actual").alias("kind"), F.col("actual_pct").alias("value")),
            )
        ).alias("m"),
    ).select(*keys, "m.kind", "m.value")
    return value_histogram(melted, [*keys, "kind"], "value")


def _pivot_percentiles(pct: DataFrame, keys) -> DataFrame:
    return pct.groupBy(*keys).agg(
        F.max(F.when(F.col("kind") == "nominal", F.col("p"))).alias("nominal_p90"),
        F.max(F.when(F.col("kind") == "actual", F.col("p"))).alias("actual_p90"),
        F.max("p_n").alias("lines"),
    )


def discount_depth(tm: DataFrame, q: str = DISCOUNT_PERCENTILE) -> DataFrame:
    """Exact 90th-percentile nominal and actual discount per SKU over its whole history."""
    hist = discount_histograms(tm, keys=("sku",))
    pct = _pivot_percentiles(exact_percentile(hist, ["sku", "kind"], "value", q=q), ["sku"])
    skus = tm.where(F.col("sku").isNotNull()).select("sku").distinct()
    out = skus.join(pct, "sku", "left")
    return out.select(
        "sku",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("nominal_p90"), F.lit(0)).cast("int").alias("nominal_p90"),
        F.coalesce(F.col("actual_p90"), F.lit(0)).cast("int").alias("actual_p90"),
    )


def approx_discount_depth(tm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 90th-percentile discount depth per SKU, rank error about n/accuracy."""
    ok = (F.col("free") == 0) & F.col("nominal_pct").isNotNull() & F.col("actual_pct").isNotNull()
    g = tm.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.when(ok, 1)).cast("bigint").alias("lines"),
        F.percentile_approx(F.when(ok, F.col("nominal_pct")), 0.9, accuracy).alias("nominal_p90"),
        F.percentile_approx(F.when(ok, F.col("actual_pct")), 0.9, accuracy).alias("actual_p90"),
    )
    return g.select(
        "sku",
        "lines",
        F.coalesce(F.col("nominal_p90"), F.lit(0)).cast("int").alias("nominal_p90"),
        F.coalesce(F.col("actual_p90"), F.lit(0)).cast("int").alias("actual_p90"),
    )


def period_bounds(schedule: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """PRE, DURING and POST periods of each campaign with live days."""
    live = schedule.where(F.col("live_days") > 0)
    periods = F.array(
        F.struct(
            F.lit("PRE").alias("period"),
            F.date_sub(F.col("start_date"), days).alias("lo"),
            F.date_sub(F.col("start_date"), 1).alias("hi"),
        ),
        F.struct(F.lit("DURING").alias("period"), F.col("start_date").alias("lo"), F.col("end_date").alias("hi")),
        F.struct(
            F.lit("POST").alias("period"),
            F.date_add(F.col("end_date"), 1).alias("lo"),
            F.date_add(F.col("end_date"), days).alias("hi"),
        ),
    )
    return live.select("campaign", F.inline(periods)).select(
        "campaign", "period", "lo", "hi", (F.datediff("hi", "lo") + 1).cast("int").alias("days_in_period")
    )


def period_sales(
    calendar: DataFrame,
    schedule: DataFrame,
    tm: DataFrame,
    day_campaigns: DataFrame,
    days: int = BASELINE_DAYS,
    discount_scope: str = "period",
) -> DataFrame:
    """Units, revenue, discount depth and overlapping campaigns per campaign, SKU and period.

    ``discount_scope='period'`` takes percentiles over the period's lines;
    ``'history'`` over the SKU's whole history, equal in all three periods.
    """
    pairs = calendar.select("campaign", "sku").distinct()
    periods = pairs.join(period_bounds(schedule, days), "campaign")
    keys = ["campaign", "sku", "period"]
    expanded = explode_days(periods.select(*keys, "lo", "hi"), "lo", "hi", "day").select(*keys, "day")

    totals = (
        expanded.join(sku_daily_sales(tm).select("sku", "day", "units", "revenue"), ["sku", "day"])
        .groupBy(*keys)
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    overlaps = (
        expanded.join(day_campaigns.select("sku", "day", "campaigns"), ["sku", "day"])
        .select(*keys, F.explode("campaigns").alias("other"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("other")).alias("overlapping"))
    )
    if discount_scope == "period":
        hist = (
            expanded.join(discount_histograms(tm), ["sku", "day"])
            .groupBy(*keys, "kind", "value")
            .agg(F.sum("n").alias("n"))
        )
        pct = _pivot_percentiles(exact_percentile(hist, [*keys, "kind"], "value", q=DISCOUNT_PERCENTILE), keys)
        joined_pct = periods.join(pct, keys, "left")
    elif discount_scope == "history":
        depth = discount_depth(tm).select("sku", "nominal_p90", "actual_p90")
        joined_pct = periods.join(depth, "sku", "left")
    else:
        raise ValueError(f"discount_scope must be 'period' or 'history', not {discount_scope!r}")

    out = joined_pct.join(totals, keys, "left").join(overlaps, keys, "left")
    return out.select(
        "campaign",
        "sku",
        "period",
        "lo",
        "hi",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("nominal_p90"), F.lit(0)).cast("int").alias("nominal_p90"),
        F.coalesce(F.col("actual_p90"), F.lit(0)).cast("int").alias("actual_p90"),
        F.coalesce(F.col("overlapping"), F.array().cast("array<string>")).alias("overlapping"),
    )


def promo_lift(ps: DataFrame, schedule: DataFrame, baseline_divisor: int = BASELINE_DAYS) -> DataFrame:
    """Daily units and revenue before, during and after, with lift, per campaign and SKU.

    PRE and POST totals are divided by ``baseline_divisor``, DURING by the
    campaign's live days. Lift = during / mean(pre, post) - 1; both lifts are
    0 when the unit baseline is not positive, and revenue lift is null when
    the revenue baseline is 0.
    """

    def pick(period: str, col: str):
        return F.max(F.when(F.col("period") == period, F.col(col)))

    def first_list(period: str):
        return F.max(F.when(F.col("period") == period, F.col("overlapping")))

    wide = ps.groupBy("campaign", "sku").agg(
        *[pick(p, c).alias(f"{p.lower()}_{c}") for p in PERIODS for c in ("units", "revenue", "nominal_p90", "actual_p90")],
        *[first_list(p).alias(f"{p.lower()}_campaigns") for p in PERIODS],
    )
    wide = wide.join(
        schedule.select("campaign", "start_date", "end_date", "live_days", "code", "content", "audience_size"),
        "campaign",
    )
    div = F.lit(float(baseline_divisor))
    live = F.col("live_days").cast("double")
    wide = (
        wide.withColumn("pre_daily_qty", F.col("pre_units").cast("double") / div)
        .withColumn("during_daily_qty", F.col("during_units").cast("double") / live)
        .withColumn("post_daily_qty", F.col("post_units").cast("double") / div)
        .withColumn("pre_daily_rev", F.col("pre_revenue") / div)
        .withColumn("during_daily_rev", F.col("during_revenue") / live)
        .withColumn("post_daily_rev", F.col("post_revenue") / div)
    )
    qty_base = F.col("pre_daily_qty") + F.col("post_daily_qty")
    rev_base = F.col("pre_daily_rev") + F.col("post_daily_rev")
    no_units = qty_base <= 0
    qty_lift = F.when(no_units, F.lit(0.0)).otherwise(F.col("during_daily_qty") / (qty_base / F.lit(2.0)) - F.lit(1.0))
    rev_lift = (
        F.when(no_units, F.lit(0.0))
        .when(rev_base == 0, F.lit(None).cast("double"))
        .otherwise(F.col("during_daily_rev") / (rev_base / F.lit(2.0)) - F.lit(1.0))
    )
    return wide.select(
        "campaign",
        "sku",
        "start_date",
        "end_date",
        "live_days",
        "code",
        "content",
        "audience_size",
        F.col("during_nominal_p90").alias("during_nominal_discount"),
        F.col("during_actual_p90").alias("during_actual_discount"),
        F.col("pre_nominal_p90").alias("pre_nominal_discount"),
        F.col("pre_actual_p90").alias("pre_actual_discount"),
        F.col("post_nominal_p90").alias("post_nominal_discount"),
        F.col("post_actual_p90").alias("post_actual_discount"),
        "pre_daily_qty",
        "during_daily_qty",
        "post_daily_qty",
        "pre_daily_rev",
        "during_daily_rev",
        "post_daily_rev",
        qty_lift.alias("qty_lift"),
        rev_lift.alias("rev_lift"),
        "pre_campaigns",
        "during_campaigns",
        "post_campaigns",
    )


def promo_lift_by_category(
    ps: DataFrame, products: DataFrame, schedule: DataFrame, baseline_divisor: int = BASELINE_DAYS
) -> DataFrame:
    """Promotion lift per campaign and product category, pooling its SKUs of each category."""
    tagged = ps.join(products.select("sku", "h1"), "sku")

    def total(period: str, col: str):
        return F.sum(F.when(F.col("period") == period, F.col(col)))

    wide = tagged.groupBy("campaign", "h1").agg(
        F.countDistinct("sku").cast("bigint").alias("skus"),
        *[total(p, c).alias(f"{p.lower()}_{c}") for p in PERIODS for c in ("units", "revenue")],
    ).join(schedule.select("campaign", "live_days"), "campaign")
    div = F.lit(float(baseline_divisor))
    live = F.col("live_days").cast("double")
    pre_q = F.coalesce(F.col("pre_units"), F.lit(0)).cast("double") / div
    dur_q = F.coalesce(F.col("during_units"), F.lit(0)).cast("double") / live
    post_q = F.coalesce(F.col("post_units"), F.lit(0)).cast("double") / div
    pre_r = F.coalesce(F.col("pre_revenue"), F.lit(0.0)) / div
    dur_r = F.coalesce(F.col("during_revenue"), F.lit(0.0)) / live
    post_r = F.coalesce(F.col("post_revenue"), F.lit(0.0)) / div
    wide = wide.select(
        "campaign",
        "h1",
        "skus",
        pre_q.alias("pre_daily_qty"),
        dur_q.alias("during_daily_qty"),
        post_q.alias("post_daily_qty"),
        pre_r.alias("pre_daily_rev"),
        dur_r.alias("during_daily_rev"),
        post_r.alias("post_daily_rev"),
    )
    qty_base = F.col("pre_daily_qty") + F.col("post_daily_qty")
    rev_base = F.col("pre_daily_rev") + F.col("post_daily_rev")
    no_units = qty_base <= 0
    return wide.select(
        "campaign",
        "h1",
        "skus",
        "pre_daily_qty",
        "during_daily_qty",
        "post_daily_qty",
        F.when(no_units, F.lit(0.0))
        .otherwise(F.col("during_daily_qty") / (qty_base / F.lit(2.0)) - F.lit(1.0))
        .alias("qty_lift"),
        "pre_daily_rev",
        "during_daily_rev",
        "post_daily_rev",
        F.when(no_units, F.lit(0.0))
        .when(rev_base == 0, F.lit(None).cast("double"))
        .otherwise(F.col("during_daily_rev") / (rev_base / F.lit(2.0)) - F.lit(1.0))
        .alias("rev_lift"),
    )
