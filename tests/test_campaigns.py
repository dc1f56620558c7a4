"""Campaign schedule, days, scope, calendar and promotion lift on hand-made sheets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplytics.plans import attribution, campaigns, orders, promotions
from tests.builders import audience_df, campaigns_df, lines_df, order_line, products_sheet_df, staff_df


def test_schedule_and_days_hand_worked(spark):
    sheet = campaigns_df(
        spark,
        [
            ("A", "2021-03-01", None, "a1", "email", "1,200"),
            ("B", "TBD", "2021-03-05", None, None, "300"),
            ("C", "2021-03-10", "2021-03-08", "c1", "sms", " 40 "),
            ("D ", "2021-04-01", "2021-04-03", "d2", "sms", "7"),
            ("D", "2021-04-01", "2021-04-02", "d1", "sms", "7"),
            (None, "2021-05-01", "2021-05-01", "n1", "sms", "7"),
        ],
    )
    sched = {r["campaign"]: r for r in campaigns.campaign_schedule(sheet).collect()}
    assert set(sched) == {"A", "C", "D", None} and sched[None]["code"] == "n1"
    assert sched["A"]["end_date"] == dt.date(2021, 3, 8) and sched["A"]["live_days"] == 8
    assert sched["A"]["audience_size"] == -1 and sched["C"]["audience_size"] == 40
    assert sched["C"]["live_days"] == 0 and sched["C"]["span_days"] == -2
    assert sched["D"]["end_date"] == dt.date(2021, 4, 2) and sched["D"]["code"] == "d1"
    days = campaigns.campaign_days(campaigns.campaign_schedule(sheet)).collect()
    a_days = sorted((r["day"], r["day_index"]) for r in days if r["campaign"] == "A")
    assert [i for _, i in a_days] == list(range(8))
    assert not [r for r in days if r["campaign"] == "C"]


def test_scope_keeps_explicit_and_expands_wildcard(spark):
    products = spark.createDataFrame([("S1",), ("S2",)], "sku string")
    sheet = products_sheet_df(spark, [("A", "All"), ("A", "X9"), ("B", "ALL"), ("B", " S1 "), ("C", None), (None, "S2")])
    got = sorted((r["campaign"], r["sku"]) for r in campaigns.campaign_scope(sheet, products).collect())
    assert got == [("A", "S1"), ("A", "S2"), ("A", "X9"), ("B", "ALL"), ("B", "S1")]


def test_audience_long_and_targets(spark):
    # made-up recipient lists
    aud = audience_df(spark, [("A ", [" x@example.test", "X@example.test", None, "", "x@example.test"]), ("Z", ["z@example.test"])])
    long = sorted((r["campaign"], r["email"]) for r in campaigns.campaign_audience_long(aud).collect())
    assert long == [("A", "X@example.test"), ("A", "x@example.test"), ("Z", "z@example.test")]
    sheet = campaigns_df(spark, [("A", "2021-03-01", "2021-03-02", None, None, None), ("B", "2021-03-01", "2021-03-01", None, None, None)])
    sched = campaigns.campaign_schedule(sheet)
    days = campaigns.campaign_days(sched)
    scope = spark.createDataFrame([("A", "S1"), ("A", "S2"), ("B", "S1")], "campaign string, sku string")
    targets = campaigns.campaign_targets(sched, days, scope, campaigns.campaign_audience_long(aud)).collect()
    per = {}
    for r in targets:
        per[r["campaign"]] = per.get(r["campaign"], 0) + 1
    assert per == {"A": 2 * 2 * 2, "B": 1}
    assert [r["email"] for r in targets if r["campaign"] == "B"] == [None]


def test_targets_are_dealt_over_many_tasks(spark):
    # made-up recipient list
    aud = audience_df(spark, [("A", [f"{i}@example.test" for i in range(200)])])
    sched = campaigns.campaign_schedule(campaigns_df(spark, [("A", "2021-03-01", "2021-03-02", None, None, None)]))
    scope = spark.createDataFrame([("A", "S1"), ("A", "S2")], "campaign string, sku string")
    targets = campaigns.campaign_targets(sched, campaigns.campaign_days(sched), scope, campaigns.campaign_audience_long(aud))
    per_task = targets.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 200 * 2 * 2
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _daily_sales(spark):
    rows = []
    for d in range(1, 32):
        day = dt.datetime(2021, 3, d, 12, 0, 0)
        rows.append(order_line(f"#{d}", 1, 1, 10.00, sku="S1", created=day, subtotal=10))
    return lines_df(spark, rows)


def test_promo_lift_hand_worked(spark):
    tm = orders.transaction_master(_daily_sales(spark), staff_df(spark))
    sheet = campaigns_df(spark, [("P", "2021-03-10", "2021-03-12", "p", "email", "10")])
    sched = campaigns.campaign_schedule(sheet)
    days = campaigns.campaign_days(sched)
    scope = spark.createDataFrame([("P", "S1")], "campaign string, sku string")
    aud = campaigns.campaign_audience_long(audience_df(spark, [("P", ["a@example.test"])]))
    cal = campaigns.campaign_calendar(sched, days, scope, aud)
    dc = campaigns.sku_day_campaigns(cal)
    lift = promotions.promo_lift(promotions.period_sales(cal, sched, tm, dc), sched).collect()[0]
    assert (lift["pre_daily_qty"], lift["during_daily_qty"], lift["post_daily_qty"]) == pytest.approx((1, 1, 1))
    assert lift["qty_lift"] == pytest.approx(0.0) and lift["rev_lift"] == pytest.approx(0.0)
    assert lift["during_campaigns"] == ["P"] and lift["pre_campaigns"] == []
    ref_ps = promotions.period_sales(cal, sched, tm, dc, days=8, discount_scope="history")
    ref = promotions.promo_lift(ref_ps, sched).collect()[0]
    assert (ref["pre_daily_qty"], ref["during_daily_qty"], ref["post_daily_qty"]) == pytest.approx((8 / 7, 1, 8 / 7))
    assert ref["qty_lift"] == pytest.approx(-0.125)


def test_tagging_keeps_rows_and_conversions_need_recipient(spark):
    sales = _daily_sales(spark)
    tm = orders.transaction_master(sales, staff_df(spark))
    sheet = campaigns_df(spark, [("P", "2021-03-10", "2021-03-12", "p", "email", "10")])
    sched = campaigns.campaign_schedule(sheet)
    days = campaigns.campaign_days(sched)
    scope = spark.createDataFrame([("P", "S1")], "campaign string, sku string")
    # the buyer of order #11 is on the list, with stray spaces
    aud = campaigns.campaign_audience_long(audience_df(spark, [("P", [" buyer-11@example.test "])]))
    cal = campaigns.campaign_calendar(sched, days, scope, aud)
    tagged = attribution.tag_sales(tm, campaigns.sku_day_campaigns(cal))
    assert tagged.count() == tm.count()
    assert tagged.where("num_campaigns > 0").count() == 3
    conv = attribution.campaign_conversions(attribution.converting_lines(tm, cal, aud)).collect()
    assert [(r["campaign"], r["code"], r["sku"], r["units"]) for r in conv] == [("P", "p", "S1", 1)]
