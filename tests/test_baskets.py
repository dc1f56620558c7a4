"""Basket rules, frequent sets and cross-sell gaps against hand-worked and brute-force results."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shoplytics.operators.cooccurrence import association_rules, basket_sets
from shoplytics.operators.itemsets import frequent_itemsets
from shoplytics.plans import baskets, customers, orders
from tests.builders import lines_df, order_line, staff_df


def _shop(spark):
    # ten one-order customers buy LOTION; six of them also buy SCRUB
    rows = []
    for i in range(10):
        rows.append(order_line(f"#{i}", 1, 1, 10.00, sku="LT-1", name="Body Lotion", subtotal=10, email=f"c{i}@example.test"))
        if i < 6:
            rows.append(order_line(f"#{i}", 2, 1, 8.00, sku="SC-1", name="Sea Scrub", email=f"c{i}@example.test"))
    tm = orders.transaction_master(lines_df(spark, rows), staff_df(spark))
    products = spark.createDataFrame(
        [("LT-1", "Body Lotion", "LOTION", "DRYNESS"), ("SC-1", "Sea Scrub", "SCRUB", "CLEANSING")],
        "sku string, name string, h1 string, h0 string",
    )
    return tm, products


def test_rules_and_gaps_hand_worked(spark):
    tm, products = _shop(spark)
    rules = {(r["ind_item"], r["dep_item"]): r for r in baskets.basket_rules(tm, products).collect()}
    assert rules[("LOTION", "SCRUB")]["cross_count"] == 6
    assert rules[("LOTION", "SCRUB")]["confidence"] == pytest.approx(0.6)
    assert rules[("SCRUB", "LOTION")]["confidence"] == pytest.approx(1.0)
    assert rules[("LOTION", "LOTION")]["cross_count"] == rules[("LOTION", "LOTION")]["ind_count"] == 10
    strong = baskets.strong_rules(baskets.basket_rules(tm, products))
    assert {(r["ind_item"], r["dep_item"]) for r in strong.collect()} == {("LOTION", "SCRUB"), ("SCRUB", "LOTION")}
    current = orders.current_order_lines(lines_df(spark, []))
    stats = customers.customer_stats(tm, products)
    master = stats.select("email", F.lit("ON").alias("billing_province"))
    gaps = baskets.cross_sell_gaps(strong, tm, products, stats, master).collect()
    assert len(gaps) == 4 and {r["dep_item"] for r in gaps} == {"SCRUB"}
    del current


def _random_baskets(spark, n_orders=300, items="ABCDEFG", seed=3):
    rng = random.Random(seed)
    rows = []
    for o in range(n_orders):
        k = rng.choice([1, 1, 1, 2, 2, 3, 4, 7])
        for it in rng.sample(items, k):
            rows.append((f"o{o}", it))
            if rng.random() < 0.2:
                rows.append((f"o{o}", it))  # repeated line of the same item
    return rows


def test_pair_counts_match_brute_force(spark):
    rows = _random_baskets(spark)
    df = spark.createDataFrame(rows, "order_name string, item string")
    got = {(r["ind_item"], r["dep_item"]): (r["ind_count"], r["cross_count"]) for r in association_rules(basket_sets(df, "order_name", "item")).collect()}
    sets = {}
    for o, it in rows:
        sets.setdefault(o, set()).add(it)
    want = {}
    for s in sets.values():
        for a, b in itertools.product(s, s):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert {k: v[1] for k, v in got.items()} == want
    assert all(v[0] == want[(a, a)] for (a, _), v in got.items())
    assert all(got[(a, b)][1] == got[(b, a)][1] for a, b in got)


def test_frequent_itemsets_match_brute_force(spark):
    rows = _random_baskets(spark, n_orders=400)
    df = spark.createDataFrame(rows, "order_name string, item string")
    got = {tuple(r["items"]): r["orders"] for r in frequent_itemsets(basket_sets(df, "order_name", "item"), "0.05").collect()}
    sets = {}
    for o, it in rows:
        sets.setdefault(o, set()).add(it)
    n = len(sets)
    want = {}
    universe = sorted({it for _, it in rows})
    for k in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, k):
            c = sum(1 for s in sets.values() if set(combo) <= s)
            if c * 100 >= 5 * n:
                want[combo] = c
    assert got == want


def test_pairs_of_a_very_wide_basket(spark):
    baskets = spark.range(2000).selectExpr("'wide' AS basket", "concat('s', id) AS item").union(spark.sql("SELECT 'small', explode(array('s1', 's1999', 's1'))"))
    rules = association_rules(basket_sets(baskets, "basket", "item"))
    assert rules.count() == 2000 * 2000
    strong = rules.where("cross_count = 2").select("ind_item", "dep_item", "ind_count").collect()
    assert sorted(map(tuple, strong)) == [("s1", "s1", 2), ("s1", "s1999", 2), ("s1999", "s1", 2), ("s1999", "s1999", 2)]
