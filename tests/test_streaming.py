"""Streaming jobs over export files: restart on the same checkpoint, late old exports, copies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shoplytics.plans import attribution, orders
from shoplytics.streaming import (
    StreamState,
    compact_state,
    run_campaign_conversions_stream,
    run_daily_orders_stream,
    run_transaction_master_stream,
    stored_transaction_master,
)
from tests.builders import lines_df, order_line, staff_df

D1 = dt.datetime(2023, 3, 2, 2, 0)
D2 = dt.datetime(2023, 3, 9, 2, 0)
D3 = dt.datetime(2023, 3, 16, 2, 0)


def _exports():
    """Three export files; made-up orders and buyers."""
    first = [
        order_line("#1", 1, 2, 10.00, subtotal=30, exported=D1),
        order_line("#1", 2, 1, 10.00, exported=D1),
        order_line("#2", 1, 1, 5.00, subtotal=5, exported=D1),
    ]
    # order #1 refunded: re-exported with one line; #3 is new and loaded twice
    second = [
        order_line("#1", 1, 2, 10.00, subtotal=20, exported=D2),
        order_line("#3", 1, 1, 7.00, subtotal=7, exported=D2),
        order_line("#3", 1, 1, 7.00, subtotal=7, exported=D2),
    ]
    # an old export of #1 arrives late and must change nothing; #2 is updated;
    # order #4's export is split over this file and the next
    third = first[:2] + [
        order_line("#2", 1, 3, 5.00, subtotal=15, exported=D3),
        order_line("#4", 1, 1, 9.00, subtotal=18, exported=D3),
    ]
    # the rest of #4's export, and a second delivery of #2's
    fourth = [order_line("#4", 2, 1, 9.00, exported=D3), order_line("#2", 1, 3, 5.00, subtotal=15, exported=D3)]
    return [first, second, third, fourth]


def _write(spark, rows, folder):
    lines_df(spark, rows).coalesce(1).write.parquet(folder)
    time.sleep(0.05)


def test_transaction_master_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    source = os.path.join(root, "source")
    state = os.path.join(root, "state")
    checkpoint = os.path.join(root, "checkpoint")
    exports = _exports()
    rules = staff_df(spark)
    _write(spark, exports[0], f"{source}/e0")
    _write(spark, exports[1], f"{source}/e1")
    run_transaction_master_stream(spark, f"{source}/*/*.parquet", rules, state, checkpoint)
    # stop, a new file arrives, restart on the same checkpoint and state
    _write(spark, exports[2], f"{source}/e2")
    _write(spark, exports[3], f"{source}/e3")
    got = run_transaction_master_stream(spark, f"{source}/*/*.parquet", rules, state, checkpoint)
    everything = lines_df(spark, [r for e in exports for r in e])
    want = orders.transaction_master(everything, rules)
    assert got.count() == want.count() == 5
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    lines = sorted((r["order_name"], r["line_no"], r["quantity"]) for r in got.collect())
    assert lines == [("#1", 1, 2), ("#2", 1, 3), ("#3", 1, 1), ("#4", 1, 1), ("#4", 2, 1)]


def test_daily_orders_stream_sets_late_rows_aside(spark):
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    source = os.path.join(root, "source")
    created = dt.datetime(2023, 1, 10, 9, 0)
    on_time = [order_line("#9", 1, 1, 40.00, subtotal=40, created=created, exported=dt.datetime(2023, 1, 11))]
    # a re-export 40 days later is late: it must not change the day's figure
    late = [order_line("#9", 1, 1, 99.00, subtotal=99, created=created, exported=dt.datetime(2023, 2, 19))]
    _write(spark, on_time, f"{source}/e0")
    _write(spark, late, f"{source}/e1")
    daily, late_rows = run_daily_orders_stream(
        spark, f"{source}/*/*.parquet", os.path.join(root, "state"), os.path.join(root, "checkpoint")
    )
    rows = daily.collect()
    assert [(r["day"], r["orders"], float(r["subtotal"])) for r in rows] == [(dt.date(2023, 1, 10), 1, 40.0)]
    assert late_rows.where(F.col("order_name") == "#9").count() == 1


def _forget_last_commit(checkpoint):
    """As if the last batch had written its files and stopped before its commit was logged."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in os.listdir(commits):
        if name.strip(".").split(".")[0] == str(last):
            os.remove(os.path.join(commits, name))


def _stream(spark, kind, source, root, compact_every=30):
    places = (os.path.join(root, "state"), os.path.join(root, "checkpoint"))
    if kind == "daily":
        return run_daily_orders_stream(spark, source, *places, compact_every=compact_every)[0]
    if kind == "master":
        return run_transaction_master_stream(spark, source, staff_df(spark), *places, compact_every=compact_every)
    # made-up buyer and campaign
    calendar = spark.createDataFrame([("spring", "SKU-1", dt.date(2023, 3, 1), "S1")], "campaign string, sku string, day date, code string")
    audience = spark.createDataFrame([("spring", f"buyer-{n}@example.test") for n in range(1, 4)], "campaign string, email string")
    return run_campaign_conversions_stream(spark, source, staff_df(spark), calendar, audience, *places, compact_every=compact_every)


@pytest.mark.parametrize("kind", ["master", "conversions", "daily"])
def test_streams_survive_a_stop_before_the_commit_and_compaction(spark, kind):
    folder = tempfile.mkdtemp(prefix="shoplytics-stream-")
    source, stopped, steady = (os.path.join(folder, n) for n in ("in", "stopped", "steady"))
    for n, rows in enumerate(_exports()):
        _write(spark, rows, f"{source}/{n}")
        _stream(spark, kind, f"{source}/*/*.parquet", stopped, compact_every=2)
        # The compaction must leave out the batch that is about to run again.
        _forget_last_commit(os.path.join(stopped, "checkpoint"))
        compact_state(spark, os.path.join(stopped, "state"), os.path.join(stopped, "checkpoint"))
        again = _stream(spark, kind, f"{source}/*/*.parquet", stopped, compact_every=2)
    want = _stream(spark, kind, f"{source}/*/*.parquet", steady).collect()
    assert want and sorted(again.collect()) == sorted(want)


def test_an_export_sent_twice_is_not_stored_again(spark):
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    for n in range(2):
        _write(spark, _exports()[0], f"{root}/in/{n}")
    table = run_transaction_master_stream(spark, f"{root}/in/*/*.parquet", staff_df(spark), f"{root}/state", f"{root}/checkpoint")
    stored = StreamState(spark, f"{root}/state").read("lines")
    assert table.count() == stored.count() == 3


def test_batches_look_up_recipients_of_live_campaigns_only(spark, monkeypatch):
    looked_up = []
    converting = attribution.converting_lines

    def noted(tm, calendar, recipients):
        looked_up.extend(r.campaign for r in recipients.select("campaign").distinct().collect())
        return converting(tm, calendar, recipients)

    monkeypatch.setattr(attribution, "converting_lines", noted)
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    rows = [order_line("#1", 1, 2, 10.00, subtotal=20, email="ann@example.test", created=dt.datetime(2023, 3, 1, 9), exported=D1)]
    _write(spark, rows, f"{root}/in/0")
    # made-up campaigns and recipient
    days = [("spring", "SKU-1", dt.date(2023, 3, 1), "S1"), ("autumn", "SKU-1", dt.date(2023, 10, 1), "A1")]
    calendar = spark.createDataFrame(days, "campaign string, sku string, day date, code string")
    lists = spark.createDataFrame([(c, "ann@example.test") for c in ("spring", "autumn")], "campaign string, email string")
    run_campaign_conversions_stream(spark, f"{root}/in/*/*.parquet", staff_df(spark), calendar, lists, f"{root}/state", f"{root}/checkpoint")
    assert looked_up == ["spring"]


def test_compacted_lines_hold_no_addresses(spark):
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    _write(spark, _exports()[0], f"{root}/in/0")
    run_transaction_master_stream(spark, f"{root}/in/*/*.parquet", staff_df(spark), f"{root}/state", f"{root}/checkpoint")
    compact_state(spark, f"{root}/state", f"{root}/checkpoint")
    lines = StreamState(spark, f"{root}/state").read("lines")
    assert lines.count() == 3 and not [c for c in lines.columns if c.startswith("billing_")]


def test_compaction_changes_no_row_and_batches_read_the_snapshot(spark):
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    source, state, checkpoint = (os.path.join(root, n) for n in ("in", "state", "checkpoint"))
    # The newest export of #1 has no priced line, so that the order has none in the table.
    gone = [order_line("#1", 1, 1, -1.00, subtotal=0, exported=D3)]
    for n, rows in enumerate([_exports()[0], _exports()[1], gone]):
        _write(spark, rows, f"{source}/{n}")
    before = run_transaction_master_stream(spark, f"{source}/*/*.parquet", staff_df(spark), state, checkpoint).collect()
    compact_state(spark, state, checkpoint)
    after = stored_transaction_master(spark, staff_df(spark), state)
    assert sorted(after.collect()) == sorted(before) and {r.order_name for r in before} == {"#2", "#3"}
    assert all("/snapshots/" in f for f in StreamState(spark, state).read("transaction_master").inputFiles())
    compact_state(spark, state, checkpoint)  # nothing new: the snapshot stays
    assert len([n for n in os.listdir(os.path.join(state, "current")) if not n.startswith(".")]) == 1
    _write(spark, _exports()[0] + _exports()[1], f"{source}/old")
    last = run_transaction_master_stream(spark, f"{source}/*/*.parquet", staff_df(spark), state, checkpoint)
    assert sorted(last.collect()) == sorted(before)


def test_compacted_table_is_read_without_a_shuffle_and_without_unfinished_batches(spark):
    root = tempfile.mkdtemp(prefix="shoplytics-stream-")
    source, state, checkpoint = (os.path.join(root, n) for n in ("in", "state", "checkpoint"))
    for n, rows in enumerate(_exports()[:2]):
        _write(spark, rows, f"{source}/{n}")
    table = run_transaction_master_stream(spark, f"{source}/*/*.parquet", staff_df(spark), state, checkpoint)
    before = sorted(table.collect())
    assert [(r.order_name, r.line_no) for r in before] == [("#1", 1), ("#2", 1), ("#3", 1)]
    StreamState(spark, state).write(table, "transaction_master", 7)  # stopped before its versions
    assert sorted(stored_transaction_master(spark, staff_df(spark), state).collect()) == before

    compact_state(spark, state, checkpoint)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a table too large to send to every task
    try:
        compacted = stored_transaction_master(spark, staff_df(spark), state)
        assert "Exchange" not in compacted._jdf.queryExecution().executedPlan().toString()
        assert sorted(compacted.collect()) == before
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
