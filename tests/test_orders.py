"""Transaction master: latest export, headers, allocation, staff rules."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplytics.plans import orders
from tests.builders import lines_df, order_line, staff_df


def _allocated(spark, rows, rules=()):
    current = orders.current_order_lines(lines_df(spark, rows))
    return orders.allocate(current, staff_df(spark, rules))


def test_allocation_hand_worked(spark):
    # One order: 2 x 15.00, 1 x 10.00, a gift at 0.00 and a credit at -3.00.
    rows = [
        order_line("#1", 1, 2, 15.00, subtotal=35, discount_amount=5, taxes=2, shipping_method="Free Shipping"),
        order_line("#1", 2, 1, 10.00),
        order_line("#1", 3, 1, 0.00),
        order_line("#1", 4, 1, -3.00),
    ]
    got = {r["line_no"]: r for r in orders.line_allocations(_allocated(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert [got[i]["discount"] for i in (1, 2, 3)] == pytest.approx([3.75, 1.25, 0.0])
    assert [got[i]["tax"] for i in (1, 2, 3)] == pytest.approx([1.5, 0.5, 0.0])
    assert [got[i]["shipping_cost"] for i in (1, 2, 3)] == pytest.approx([7.5, 2.5, 0.0])
    assert [got[i]["revenue"] for i in (1, 2, 3)] == pytest.approx([18.75, 6.25, 0.0])
    # 12.5 rounds half to even
    assert [got[i]["nominal_pct"] for i in (1, 2, 3)] == [12, 12, 0]
    assert [got[i]["actual_pct"] for i in (1, 2, 3)] == [38, 38, 0]
    assert [got[i]["free"] for i in (1, 2, 3)] == [0, 0, 1]


def test_headerless_order_keeps_null_revenue(spark):
    rows = [order_line("#2", 1, 1, 20.00, subtotal=0), order_line("#2", 2, 1, 5.00)]
    tm = orders.transaction_master_from(_allocated(spark, rows)).collect()
    assert len(tm) == 2
    assert all(r["revenue"] is None and r["discount"] is None and r["nominal_pct"] is None for r in tm)
    assert all(r["discount_code"] is None and r["shipping_method"] is None for r in tm)


def test_header_defaults(spark):
    rows = [order_line("#3", 1, 1, 20.00, subtotal=20)]
    h = orders.order_headers(orders.current_order_lines(lines_df(spark, rows))).collect()[0]
    assert (h["discount_code"], h["shipping_method"], float(h["discount_amount"])) == ("NONE", "UNKNOWN", 0.0)
    assert h["taxes"] is None


def test_latest_export_supersedes_and_copies_once(spark):
    old = dt.datetime(2023, 3, 2)
    new = dt.datetime(2023, 3, 9)
    rows = [
        order_line("#4", 1, 1, 10.00, subtotal=30, exported=old),
        order_line("#4", 2, 2, 10.00, exported=old),
        # the re-export after a refund has one line only, loaded twice
        order_line("#4", 1, 1, 10.00, subtotal=10, exported=new),
        order_line("#4", 1, 1, 10.00, subtotal=10, exported=new),
    ]
    cur = orders.current_order_lines(lines_df(spark, rows)).collect()
    assert [(r["line_no"], r["exported_at"]) for r in cur] == [(1, new)]


def test_staff_rules_ignore_case_and_spaces(spark):
    # made-up internal accounts
    rows = [
        order_line("#5", 1, 1, 10.00, subtotal=10, email="  Ops@Team.Example.test "),
        order_line("#6", 1, 1, 10.00, subtotal=10, email="someone@example.test", shipping_street=" 1 Depot ROAD"),
        order_line("#7", 1, 1, 10.00, subtotal=10, email="buyer@example.test"),
        order_line("#8", 1, 1, 10.00, subtotal=10, email=None),
    ]
    rules = [(2, "email_fragment", "@team.example.test"), (1, "shipping_street", "1 depot road ")]
    alloc = _allocated(spark, rows, rules)
    staff = {r["order_name"]: r["rule_id"] for r in orders.staff_lines(alloc).collect()}
    assert staff == {"#5": 2, "#6": 1}
    kept = sorted(r["order_name"] for r in orders.transaction_master_from(alloc).collect())
    assert kept == ["#7"]


def test_long_staff_rule_lists(spark):
    # made-up accounts, each with a rule of its own and one shared fragment
    rows = [order_line(f"#{n}", 1, 1, 10.00, subtotal=10, email=f"tester{n}@example.test") for n in range(0, 3000, 500)]
    rules = [(n, "email", f"Tester{n}@example.test") for n in range(2500)] + [(9000, "email_fragment", "tester"), (9001, "unknown kind", "tester0")]
    staff = {r["order_name"]: r["rule_id"] for r in orders.staff_lines(_allocated(spark, rows, rules)).collect()}
    assert staff == {"#0": 0, "#500": 500, "#1000": 1000, "#1500": 1500, "#2000": 2000, "#2500": 9000}
    assert orders.staff_lines(_allocated(spark, rows, [])).count() == 0


def test_shares_add_up_before_customer_filters(spark, tables_dir):
    from pyspark.sql import functions as F

    from shoplytics import jobs

    alloc = orders.line_allocations(jobs.Shop(spark, tables_dir).allocated)
    bad = (
        alloc.where("share IS NOT NULL")
        .groupBy("order_name")
        .agg(F.sum("share").alias("s"))
        .where(F.abs(F.col("s") - 1) > 1e-9)
        .count()
    )
    assert bad == 0


def test_hot_orders_take_the_aggregation_path(spark, small_tables_dir):
    from shoplytics.sources.tables import ShopTables

    lines = ShopTables(spark, small_tables_dir).order_lines
    rules = ShopTables(spark, small_tables_dir).staff_rules
    hot = orders.hot_orders(lines, min_rows=2)
    assert hot is not None and hot.count() > 0
    split = orders.transaction_master(lines, rules, hot_rows=2)
    plain = orders.transaction_master_from(orders.allocate(orders.current_order_lines(lines), rules))
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
