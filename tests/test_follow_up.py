"""Hand-worked cases for refunds, price changes, status history, staff rules, code use and campaign costs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplytics.plans import attribution, orders, prices, refunds
from shoplytics.sources.schemas import CAMPAIGN_COSTS_SCHEMA, PRICE_LIST_SCHEMA, REFUNDS_SCHEMA
from tests.builders import lines_df, order_line, staff_df

DAY = dt.date(2023, 3, 8)
NIGHT = dt.datetime(2023, 3, 8, 2)


def test_refunds_are_netted_once_and_strays_set_aside(spark):
    tm = spark.createDataFrame(
        [("#1", 1, "a@x.test", "S", NIGHT, 3, 30.0), ("#1", 2, "a@x.test", "S", NIGHT, 1, None)],
        "order_name string, line_no int, email string, sku string, created_at timestamp_ntz, quantity long, revenue double",
    )
    rows = [(1, "#1", 1, 1, "10.00"), (1, "#1", 1, 1, "10.00"), (2, "#1", 1, None, "-2.50"), (3, "#9", 1, 1, "4.00")]
    table = spark.createDataFrame([(i, o, n, q, Decimal(a), NIGHT, None) for i, o, n, q, a in rows], REFUNDS_SCHEMA)
    found = {r.line_no: r for r in refunds.sales_after_refunds(tm, table).collect()}
    assert (found[1].refunded_quantity, found[1].refunded_amount, found[1].net_quantity, found[1].net_revenue) == (1, Decimal("7.50"), 2, 22.5)
    assert (found[2].refunded_quantity, found[2].net_quantity, found[2].net_revenue, found[2].last_refund_at) == (0, 1, None, None)
    assert [r.refund_id for r in refunds.refunds_without_sale(tm, table).collect()] == [3]


def test_price_change_counts_corrected_entries_and_both_weeks(spark):
    first = dt.date(2023, 1, 1)
    entries = [(first, "5.00", 1), (DAY, "50.00", 1), (DAY, "6.00", 2), (DAY, "6.00", 2), (dt.date(2023, 5, 1), "6.00", 1)]
    table = spark.createDataFrame([("S", d, Decimal(p), NIGHT.replace(hour=h)) for d, p, h in entries], PRICE_LIST_SCHEMA)
    sold = [(DAY - dt.timedelta(8), 99), (DAY - dt.timedelta(7), 7), (DAY, 14), (DAY + dt.timedelta(6), 7), (DAY + dt.timedelta(7), 99)]
    daily = spark.createDataFrame([("S", d, n, float(n)) for d, n in sold], "sku string, day date, units long, revenue double")
    live = spark.createDataFrame([("S", DAY, ["b", "a"]), ("S", DAY + dt.timedelta(1), ["a"])], "sku string, day date, campaigns array<string>")
    (row,) = prices.sku_price_changes(table, daily, live).collect()
    assert (row.changed_on, row.old_price, row.new_price) == (DAY, Decimal("5.00"), Decimal("6.00"))
    assert (row.before_daily_units, row.after_daily_units, row.after_daily_revenue) == (1.0, 3.0, 3.0)
    assert (row.before_campaigns, row.after_campaigns) == ([], ["a", "b"])


def test_status_that_returns_starts_a_new_period(spark):
    nights = [NIGHT + dt.timedelta(n) for n in range(4)]
    states = ["paid", "paid", None, "paid"]
    rows = [order_line("#1", 1, 1, 5, exported=at, financial_status=s) for at, s in zip(nights, states, strict=True)]
    rows += [order_line("#1", 2, 1, 5, exported=nights[0], financial_status="other"), rows[0]]
    found = orders.order_status_history(lines_df(spark, rows)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.financial_status, r.exports) for r in found] == [
        (nights[0], nights[2], "paid", 2),
        (nights[2], nights[3], None, 1),
        (nights[3], None, "paid", 1),
    ]


def test_staff_rules_count_each_match_and_the_case_option(spark):
    lines = spark.createDataFrame(
        [("#1", 1, "Ann@Shop.test", "Main 1", 5.0), ("#1", 2, "bob@shop.test", None, None), ("#2", 1, "c@x.test", "main 1 ", 2.0), ("#3", 1, None, "Main 1", 9.0)],
        "order_name string, line_no int, email string, h_shipping_street string, revenue double",
    )
    rules = staff_df(spark, [(1, "email_fragment", "@shop"), (2, "shipping_street", "Main 1"), (3, "email", "nobody@x.test")])
    found = orders.staff_rule_impact(lines, rules).orderBy("rule_id").collect()
    assert [tuple(r)[3:] for r in found] == [(2, 1, 5.0, 1, 1), (2, 2, 7.0, 1, 1), (0, 0, 0.0, 0, 0)]


def test_code_leakage_and_return_on_spend(spark):
    schedule = spark.createDataFrame([("A", "SUN", 2), ("B", "UNKNOWN", 1), ("C", "sun", 1)], "campaign string, code string, live_days int")
    audience = spark.createDataFrame([("A", "Ann@x.test"), ("B", "ann@x.test")], "campaign string, email string")
    headers = spark.createDataFrame([(f"#{n}", " sun", Decimal(n)) for n in range(4)], "order_name string, discount_code string, discount_amount decimal(18,2)")
    emails = spark.createDataFrame([("#0", "ann@X.test "), ("#1", " "), ("#2", "bob@x.test"), ("#3", "BOB@x.test")], "order_name string, email string")
    found = attribution.campaign_code_leakage(headers, emails, schedule, audience).collect()
    assert [tuple(r) for r in found] == [("A", "SUN", 4, 1, 2, 1, Decimal("5.00"))]

    costs = spark.createDataFrame([(1, "A ", None, None, Decimal(10)), (2, "A", None, None, None), (3, "Z", None, None, Decimal(-1))], CAMPAIGN_COSTS_SCHEMA)
    converted = spark.createDataFrame([(["A", "B"], 20.0), (["A"], None)], "campaigns array<string>, revenue double")
    lift = spark.createDataFrame([("A", 1.0, 7.0, 3.0)], "campaign string, pre_daily_rev double, during_daily_rev double, post_daily_rev double")
    found = {r.campaign: tuple(r)[1:] for r in attribution.campaign_return_on_spend(costs, schedule, converted, lift).collect()}
    assert found == {
        "A": (Decimal(10), 20.0, 10.0, 2.0, 1.0),
        "B": (Decimal(0), 20.0, 0.0, None, None),
        "C": (Decimal(0), 0.0, 0.0, None, None),
        "Z": (Decimal(-1), 0.0, 0.0, None, None),
    }
