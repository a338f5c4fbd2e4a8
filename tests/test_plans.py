"""Physical plans stay inside the JVM, push filters to the scan and never form Cartesian products."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from tillroll.plans import jobs

JOBS = ["daily_sales_summary_order_grain", "store_performance_order_grain", "sale_facts", "purchase_facts",
        "latest_order_versions", "orphan_order_ids", "null_checks", "product_attribute_conflicts"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.valid_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(net_amount), GreaterThan(quantity,0)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.orphan_order_ids(spark, sf001))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "order_lines" in ln]
    assert scans and all("ReadSchema: struct<order_id:string,net_amount:decimal(18,2)>" in s for s in scans)


KEYED_JOBS = ["customer_dimension", "surrogate_key_assign", "order_facts", "sale_facts", "purchase_facts"]


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_only_bounded_windows_run_on_one_partition(spark, sf001, name):
    """A window without partition columns may only run over the bucket sizes (at most one row per bucket)."""
    plan = _plan(getattr(jobs, name)(spark, sf001))
    # A window spec that starts with a sort order has no partition columns.
    unpartitioned = [ln for ln in plan.splitlines()
                     if "Window [" in ln and re.search(r"windowspecdefinition\([^,(]* (ASC|DESC)", ln)]
    assert unpartitioned, "expected the bucket-offset window"
    assert all("__n" in ln for ln in unpartitioned), unpartitioned


def test_orders_are_brought_together_before_they_are_repeated_for_each_subtotal(spark, sf001):
    df = jobs.revenue_subtotals(spark, sf001)
    df.collect()
    after = re.split("Generate explode|Expand", _plan(df).split("Initial Plan")[0])[0]
    assert "Exchange hashpartitioning(region" in after and "hashpartitioning(order_id" not in after
