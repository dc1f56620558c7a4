"""The standard reports on a small shop whose figures are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shoplytics import jobs
from shoplytics.plans import baskets
from tests.builders import audience_df, campaigns_df, lines_df, order_line, products_sheet_df, staff_df

FIRST, SECOND = dt.datetime(2023, 3, 2, 2), dt.datetime(2023, 3, 7, 2)
ANN, BOB, CAT, DAN = (f"{n}@example.test" for n in ("ann", "bob", "cat", "dan"))


def _on(day: int) -> dt.date:
    return dt.date(2023, 3, day)


@pytest.fixture(scope="module")
def shop_dir(spark):
    """Made-up orders of one week in March; the first one was exported twice, and one row came twice."""
    at = lambda day: dt.datetime(2023, 3, day, 15)
    line = lambda *a, day, exported=SECOND, **f: order_line(*a, created=at(day), exported=exported, **f)
    rows = [
        line("#1", 1, 9, 10.00, "A", "Face Sunscreen", day=1, exported=FIRST, subtotal=90, email=ANN),
        line("#1", 1, 2, 10.00, "A", "Face Sunscreen", day=1, subtotal=20, email=ANN, billing_name="Ann"),
        line("#2", 1, 1, 10.00, "A", "Face Sunscreen", day=3, subtotal=12, discount_code="spring ", discount_amount=3, email=ANN),
        line("#2", 2, 1, 5.00, "B", "Lip Balm", day=3, email=ANN),
        line("#3", 1, 3, 5.00, "B", "Lip Balm", day=3, subtotal=15, email=BOB),
        line("#4", 1, 1, 10.00, "A", "Sunscreen, new look", day=5, subtotal=9, discount_code="SPRING", discount_amount=1, email=CAT, billing_name="Ann"),
        line("#5", 1, 1, 2.00, " ", "Tip", day=6, email=None),
        line("#6", 1, 1, 0.00, "C", "Gift Box", day=6, subtotal=1, email=BOB),
        line("#6", 1, 1, 0.00, "C", "Gift Box", day=6, subtotal=1, email=BOB),
    ]
    sheet = [("Spring", "2023-03-03", "2023-03-04", "Spring", "email", "2"), ("Care", "2023-03-03", "2023-03-03", None, "sms", "1"), ("Soon", "TBD", None, None, None, None)]
    tables = {
        "order_lines": lines_df(spark, rows),
        "campaigns": campaigns_df(spark, sheet),
        "campaign_audience": audience_df(spark, [("Spring", [ANN, DAN]), ("Care", [BOB, ""])]),
        "campaign_products": products_sheet_df(spark, [("Spring", "A"), ("Care", "All")]),
        "staff_rules": staff_df(spark),
    }
    root = tempfile.mkdtemp(prefix="shoplytics-reports-")
    for name, table in tables.items():
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_load_reports(spark, shop_dir):
    found = dict(_rows(jobs.export_quality_report(spark, shop_dir)))
    assert found == {
        "rows": 9, "repeated_rows": 1, "superseded_rows": 1, "late_rows": 4, "headerless_orders": 1,
        "negative_price_lines": 0, "blank_sku_lines": 1, "missing_email_lines": 1,
    }
    assert _rows(jobs.export_batch_summary(spark, shop_dir)) == [(FIRST, 1, 1, 1, 0, 0), (SECOND, 8, 6, 5, 1, 4)]
    assert _rows(jobs.headerless_orders(spark, shop_dir), "order_name", "lines", "gross", "email") == [("#5", 1, Decimal("2.00"), None)]


def test_products(spark, shop_dir):
    assert _rows(jobs.product_master(spark, shop_dir), "sku", "name", "h1", "h0") == [
        (" ", "Tip", "OTHER", "OTHER"), ("A", "Face Sunscreen", "SUNSCREEN", "SUNPROTECTION"), ("B", "Lip Balm", "BALM", "OTHER"), ("C", "Gift Box", "OTHER", "OTHER"),
    ]
    assert _rows(jobs.sku_name_conflicts(spark, shop_dir)) == [("A", ["Face Sunscreen", "Sunscreen, new look"], 2, 3)]
    assert jobs.line_name_categories(spark, shop_dir).count() == 5
    revenue = {r.sku: (r.lines, r.units, float(r.gross), r.discount, r.revenue) for r in jobs.sku_net_revenue(spark, shop_dir).collect()}
    assert revenue["A"] == pytest.approx((3, 4, 40.0, 3.0, 37.0)) and revenue["B"] == pytest.approx((2, 4, 20.0, 1.0, 19.0))


def test_customers(spark, shop_dir):
    stats = jobs.customer_stats(spark, shop_dir)
    at = lambda day: dt.datetime(2023, 3, day, 15)
    assert _rows(stats, "email", "orders", "last_purchase", "orders_sunscreen", "orders_balm", "orders_other") == [
        (ANN, 2, at(3), 2, 1, 0), (BOB, 2, at(6), 0, 1, 1), (CAT, 1, at(5), 1, 0, 0),
    ]
    assert _rows(jobs.shared_billing_names(spark, shop_dir), "billing_name", "email", "email_count") == [("Ann", ANN, 2), ("Ann", CAT, 2)]


def test_daily_and_monthly_series(spark, shop_dir):
    assert _rows(jobs.date_spine(spark, shop_dir)) == [(_on(d),) for d in range(1, 7)]
    assert _rows(jobs.daily_sales_series(spark, shop_dir)) == [
        (_on(1), 20.0, 0), (_on(2), 0.0, 0), (_on(3), 27.0, 2), (_on(4), 0.0, 0), (_on(5), 9.0, 0), (_on(6), 0.0, 0),
    ]
    shares = {r.day: (r.tagged_revenue, r.untagged_revenue, r.tagged_share) for r in jobs.tagged_revenue_share(spark, shop_dir).collect()}
    assert shares == {_on(1): (0.0, 20.0, 0.0), _on(3): (27.0, 0.0, 1.0), _on(5): (0.0, 9.0, 0.0), _on(6): (0.0, 0.0, None)}
    months = jobs.monthly_category_revenue(spark, shop_dir)
    assert _rows(months, "month", "h1", "lines", "orders", "units", "revenue") == [(_on(1), "BALM", 2, 2, 4, 19.0), (_on(1), "OTHER", 1, 1, 1, 0.0), (_on(1), "SUNSCREEN", 3, 3, 4, 37.0)]


def test_campaign_reach_and_overlap(spark, shop_dir):
    assert _rows(jobs.overlapping_campaigns(spark, shop_dir, "2023-03-04", "2023-03-09")) == [("Spring",)]
    assert _rows(jobs.overlapping_campaigns(spark, shop_dir, "2023-03-01", "2023-03-09", sku="B")) == [("Care",)]
    assert _rows(jobs.campaign_overlaps(spark, shop_dir)) == [("Care", "Spring", 1, 1, 1)]
    assert ("campaigns", "Soon", "no_start") in _rows(jobs.campaign_workbook_ingest(spark, shop_dir))
    card = jobs.campaign_scorecard(spark, shop_dir)
    assert _rows(card, "campaign", "live_days", "skus", "recipients", "converted_units", "converted_buyers") == [("Care", 1, 4, 1, 3, 1), ("Spring", 2, 1, 2, 1, 1)]
    assert _rows(jobs.campaign_response_rates(spark, shop_dir)) == [("Care", 1, 1, 1.0), ("Spring", 2, 1, 0.5)]


def test_campaign_sales(spark, shop_dir):
    live = jobs.campaign_live_sales(spark, shop_dir)
    assert _rows(live, "campaign", "day", "day_index", "units", "revenue") == [("Care", _on(3), 0, 5, 27.0), ("Spring", _on(3), 0, 1, 8.0), ("Spring", _on(4), 1, 0, 0.0)]
    rates = jobs.recipient_uplift(spark, shop_dir)
    columns = ("campaign", "recipients", "recipient_buyers", "recipient_rate", "others", "other_buyers", "other_rate")
    assert _rows(rates, *columns) == [("Care", 1, 1, 1.0, 2, 1, 0.5), ("Spring", 1, 1, 1.0, 2, 0, 0.0)]
    assert _rows(jobs.code_redemptions(spark, shop_dir)) == [("Spring", "Spring", 1, 1, Decimal("3.00"), Decimal("1.00"))]
    lift = {(r.campaign, r.h1): r for r in jobs.promo_lift_by_category(spark, shop_dir).collect()}
    spring = lift["Spring", "SUNSCREEN"]
    assert (spring.skus, spring.pre_daily_qty, spring.during_daily_qty, spring.post_daily_qty) == pytest.approx((1, 2 / 7, 1 / 2, 1 / 7))
    assert spring.qty_lift == pytest.approx(4 / 3)


def test_offers_by_province(spark):
    gaps = spark.createDataFrame([("ON", "BALM", ANN), ("ON", "BALM", ANN), ("ON", "BALM", BOB), (None, "BALM", CAT)], "billing_province string, dep_item string, email string")
    assert _rows(baskets.offers_by_province(gaps)) == [("ON", "BALM", 2, 3), (None, "BALM", 1, 1)]
