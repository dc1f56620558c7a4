"""Customer identity: clusters against a brute-force union-find, and name checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplytics.plans import customers, orders, products
from tests.builders import lines_df, order_line, staff_df


def _union_find(emails, links):
    parent = {e: e for e in emails}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for e in emails:
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_identity_clusters_follow_long_chains(spark):
    # made-up people: a chain a0 -> a1 -> ... linked by shared name and street, plus case variants
    rows = []
    n = 12
    for i in range(n):
        rows.append(order_line(f"#{i}", 1, 1, 5.0, subtotal=5, email=f"a{i:02d}@example.test", billing_name=f"N{i}", billing_street=f"S{i}"))
        rows.append(order_line(f"#{i}b", 1, 1, 5.0, subtotal=5, email=f"a{i + 1:02d}@example.test", billing_name=f"N{i}", billing_street=f"S{i}"))
    rows.append(order_line("#x", 1, 1, 5.0, subtotal=5, email=" A00@Example.test"))
    rows.append(order_line("#y", 1, 1, 5.0, subtotal=5, email="lonely@example.test", billing_name="N1", billing_street=None))
    current = orders.current_order_lines(lines_df(spark, rows))
    got = {r["email"]: (r["cluster"], r["cluster_size"]) for r in customers.identity_clusters(current).collect()}
    emails = sorted({r["email"] for r in rows})
    links = []
    for i in range(n):
        links.append((f"a{i:02d}@example.test", f"a{i + 1:02d}@example.test"))
    links.append((" A00@Example.test", "a00@example.test"))
    assert got == _union_find(emails, links)


def test_name_conflicts_count_distinct_names(spark):
    rows = [
        order_line("#1", 1, 1, 5.0, subtotal=5, email="p@example.test", billing_name="Pat"),
        order_line("#2", 1, 1, 5.0, subtotal=5, email="p@example.test", billing_name="Pat"),
        order_line("#3", 1, 1, 5.0, subtotal=5, email="q@example.test", billing_name="Quinn"),
        order_line("#4", 1, 1, 5.0, subtotal=5, email="q@example.test", billing_name="Q. Quinn"),
    ]
    current = orders.current_order_lines(lines_df(spark, rows))
    got = sorted((r["email"], r["billing_name"], r["name_count"], r["row_count"]) for r in customers.identity_conflicts(current).collect())
    assert got == [("q@example.test", "Q. Quinn", 2, 2), ("q@example.test", "Quinn", 2, 2)]


def test_customer_cohorts_match_brute_force(spark, small_tables_dir):
    from shoplytics import jobs

    shop = jobs.Shop(spark, small_tables_dir)
    got = {(r["cohort_month"], r["months_since"]): (r["customers"], r["cohort_size"]) for r in customers.customer_cohorts(shop.tm).collect()}
    first_at = {}
    for r in shop.tm.where("email IS NOT NULL").select("email", "order_name", "created_at").collect():
        key = (r["email"], r["order_name"])
        first_at[key] = min(first_at.get(key, r["created_at"]), r["created_at"])
    months = {}
    for (email, _), at in first_at.items():
        months.setdefault(email, set()).add((at.year, at.month))
    want = {}
    sizes = {}
    for email, ms in months.items():
        c = min(ms)
        sizes[c] = sizes.get(c, 0) + 1
        for y, m in ms:
            k = (c, (y - c[0]) * 12 + (m - c[1]))
            want[k] = want.get(k, 0) + 1
    assert {((k[0].year, k[0].month), k[1]): v for k, v in got.items()} == {k: (v, sizes[k[0]]) for k, v in want.items()}


def test_hot_names_are_split_among_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    rows = spark.range(0, 60_000, numPartitions=8).selectExpr("concat('e', id) AS email", "if(id % 3 = 0, 'hot', concat('n', id div 4)) AS billing_name")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = customers.shared_billing_names(rows)
        assert sum(r.billing_name == "hot" for r in found.collect()) == 20_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_customer_master_worked_by_hand(spark):
    # made-up buyer: two retail orders, a wholesale one, and an older export that no longer counts
    at = lambda day: dt.datetime(2023, 3, day, 9)
    ann = dict(email="ann@example.test")
    rows = [
        order_line("#1", 1, 1, 10.0, sku="A", name="Face Sunscreen", created=at(1), subtotal=15, billing_name=None, billing_city="Rome", **ann),
        order_line("#1", 2, 1, 5.0, sku="B", name="Lip Balm", created=at(1), **ann),
        order_line("#2", 1, 2, 10.0, sku="A", name="Face Sunscreen", created=at(5), subtotal=20, billing_name="Ann", billing_city="Pisa", **ann),
        order_line("#3", 1, 9, 9.0, sku="W", name="Wholesale Sunscreen", created=at(7), subtotal=81, billing_name="Shop", **ann),
        order_line("#2", 1, 7, 10.0, sku="A", name="Face Sunscreen", created=at(5), exported=at(1), subtotal=70, billing_name="Old", **ann),
        order_line("#4", 1, 1, 0.0, sku="A", name="Face Sunscreen", created=at(8), subtotal=1, email="gift@example.test"),
    ]
    fields = orders.order_fields(orders.current_order_lines(lines_df(spark, rows)))
    tm = orders.transaction_master_from(orders.allocate(fields, staff_df(spark)))
    stats = customers.customer_stats(tm, products.product_master(fields))
    found = customers.customer_master(fields, tm, stats, orders.order_headers(fields)).collect()
    assert [(r.email, r.billing_name, r.billing_city, r.orders, r.last_purchase, r.total_spend) for r in found] == [
        ("ann@example.test", "Ann", "Rome", 3, at(7), Decimal("35.00"))
    ]


def test_customer_master_reads_the_export_once(spark, small_tables_dir):
    from shoplytics.jobs import Shop

    shop = Shop(spark, small_tables_dir, store_tm=True, store_lines=True)
    assert not any("order_lines" in f for f in shop.customer_master.inputFiles())
    assert shop.customer_master.exceptAll(Shop(spark, small_tables_dir).customer_master).isEmpty()


def test_stored_lines_keep_order_fields_once(spark, small_tables_dir):
    from shoplytics.jobs import Shop

    stored = Shop(spark, small_tables_dir, store_lines=True).current
    assert not {"notes", "total", "order_id", "discount_code"} & set(stored.columns)
    assert {"order_id", "discount_code"} <= set(stored.select("_h.*").columns)
