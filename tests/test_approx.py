"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.plans import promotions, timeseries


def test_approx_daily_buyers_within_bound(spark, tables_dir):
    shop = jobs.Shop(spark, tables_dir)
    approx = timeseries.approx_daily_buyers(shop.tm)
    exact = (
        shop.tm.where("email IS NOT NULL")
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.countDistinct("email").alias("exact"))
    )
    rows = approx.join(exact, "day", "full").collect()
    assert rows
    for r in rows:
        e, b = r["exact"], r["buyers"]
        assert b is not None and e is not None
        assert abs(b - e) <= (1 if e < 20 else 0.05 * e), (r["day"], e, b)


def test_approx_discount_depth_rank_bound(spark, tables_dir):
    shop = jobs.Shop(spark, tables_dir)
    approx = {r["sku"]: r for r in promotions.approx_discount_depth(shop.tm).collect()}
    ok = "free = 0 AND nominal_pct IS NOT NULL AND actual_pct IS NOT NULL AND sku IS NOT NULL"
    values = {}
    for r in shop.tm.where(ok).select("sku", "nominal_pct").collect():
        values.setdefault(r["sku"], []).append(r["nominal_pct"])
    for sku, row in approx.items():
        vals = sorted(values.get(sku, []))
        n = len(vals)
        assert row["lines"] == n
        if n == 0:
            assert row["nominal_p90"] == 0
            continue
        ranks = [i + 1 for i, v in enumerate(vals) if v == row["nominal_p90"]]
        assert ranks and min(abs(k - 0.9 * n) for k in ranks) <= 0.01 * n + 1, (sku, vals, row["nominal_p90"])
