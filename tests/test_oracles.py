"""Each job against its DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from shoplytics import jobs
from shoplytics.oracle import oracle_queries
from tests.compare import assert_same
from tests.conftest import data_root

ORACLES = oracle_queries()
# Results too large to compare row by row in one Python process at the odd scale.
LARGE = {"campaign_targets"}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql_small(spark, name):
    tables = os.path.join(data_root(), "sf0.001")
    assert_same(getattr(jobs, name)(spark, tables), ORACLES[name], tables)


@pytest.mark.parametrize("name", sorted(set(ORACLES) - LARGE))
def test_job_matches_sql_on_dirty_tables(spark, odd_tables_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_tables_dir), ORACLES[name], odd_tables_dir)
