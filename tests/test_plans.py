"""Physical plans: no nested-loop or cartesian joins, no Python in the hot path, pruned scans."""

from __future__ import annotations

import os

import pytest

from inboxlens.plans import jobs
from tests.conftest import data_root

BATCH_JOBS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
              and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
              and name not in ("load_email_tables", "erase_people", "run_sql")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_nested_loops_or_python(spark, tables_dir, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name} plans {bad}"


def test_funnel_scan_reads_only_needed_columns(spark, tables_dir):
    df = jobs.campaign_funnel(spark, tables_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan, text
    for line in scan:
        assert "email_address" not in line and "list_id" not in line and "timestamp" not in line


def test_cohort_filter_is_pushed_to_scan(spark, tables_dir):
    text = plan_text(jobs.active_cohort(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in text or \
        "GreaterThan(timestamp" in text.split("PushedFilters")[1]
