"""Merging export batches into a stored transaction master."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shoplytics.plans import orders
from shoplytics.plans.upsert import StoredMaster
from tests.builders import lines_df, order_line, staff_df

MAY, JUNE = dt.datetime(2023, 5, 3), dt.datetime(2023, 6, 3)


def _batches():
    """Three nightly exports; made-up orders and buyers."""
    first = [
        order_line("#1", 1, 1, 10.00, subtotal=20, created=MAY, exported=dt.datetime(2023, 6, 4)),
        order_line("#1", 2, 1, 10.00, created=MAY, exported=dt.datetime(2023, 6, 4)),
        order_line("#2", 1, 1, 5.00, subtotal=5, created=MAY, exported=dt.datetime(2023, 6, 4)),
        order_line("#3", 1, 1, 7.00, subtotal=7, created=JUNE, exported=dt.datetime(2023, 6, 4)),
    ]
    # #1 loses a line, and the newest export of #3 has no line with a price
    second = [
        order_line("#1", 1, 1, 10.00, subtotal=10, created=MAY, exported=dt.datetime(2023, 6, 5)),
        order_line("#4", 1, 2, 4.00, subtotal=8, created=JUNE, exported=dt.datetime(2023, 6, 5)),
    ]
    third = [order_line("#3", 1, 1, -7.00, subtotal=0, created=JUNE, exported=dt.datetime(2023, 6, 6))]
    return [first, second, third]


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_batches_merge_in_any_order(spark):
    batches, rules = _batches(), staff_df(spark)
    full = orders.transaction_master(lines_df(spark, sum(batches, [])), rules)
    for order in ((0, 1, 2), (2, 0, 1), (2, 1, 0)):
        master = StoredMaster(spark, tempfile.mkdtemp(prefix="shoplytics-upsert-"), rules)
        assert master.read().count() == 0
        for n in order:
            master.merge(lines_df(spark, batches[n]))
        assert _same(master.read(), full), order


def test_only_months_with_changes_are_written(spark):
    first, second, third = _batches()
    root = tempfile.mkdtemp(prefix="shoplytics-upsert-")
    master = StoredMaster(spark, root, staff_df(spark))
    assert master.merge(lines_df(spark, first)) == ["2023-05", "2023-06"]
    files = {f for f in master.read().inputFiles() if "2023-05" in f}
    assert master.merge(lines_df(spark, third)) == ["2023-06"]
    assert set(master.read().inputFiles()) == files  # June has no line left
    assert master.merge(lines_df(spark, third)) == master.merge(lines_df(spark, first)) == []
    before = master.read()
    assert master.merge(lines_df(spark, second)) == ["2023-05", "2023-06"]
    # earlier readers keep what they have, and a merge that was not completed has no effect
    assert sorted((r.order_name, r.line_no) for r in before.collect()) == [("#1", 1), ("#1", 2), ("#2", 1)]
    for name in os.listdir(f"{root}/current"):
        if name.lstrip(".").startswith("000000000003"):
            os.remove(f"{root}/current/{name}")
    assert _same(master.read(), before)
    master.merge(lines_df(spark, second))
    assert sorted((r.order_name, r.line_no) for r in master.read().collect()) == [("#1", 1), ("#2", 1), ("#4", 1)]


def test_backfill_equals_a_full_build(spark, small_tables_dir):
    from shoplytics import jobs

    full = jobs.Shop(spark, small_tables_dir).tm
    assert _same(jobs.missed_batch_backfill(spark, small_tables_dir), full)
    assert _same(jobs.transaction_master_upsert(spark, small_tables_dir), full)
