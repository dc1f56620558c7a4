"""Physical plans: no Python in the batch jobs, pruned scans, one export shuffle."""

from __future__ import annotations

import pytest

from shoplytics import jobs

CHECKED = ["transaction_master", "promo_lift", "customer_master", "cross_sell_gaps", "campaign_conversions"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_and_no_cartesian(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_transaction_master_shuffles_export_once(spark, tables_dir):
    plan = _plan(jobs.Shop(spark, tables_dir).tm)
    assert plan.count("Exchange hashpartitioning(order_name") == 1
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(jobs.sku_net_revenue(spark, tables_dir))
    assert "billing_phone" not in plan and "notes" not in plan
