"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import os
import re

import pytest

from saleslake import jobs
from saleslake.operators import analytics, marts, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_null_counts_scan_once(spark, small):
    plan = _plan(quality.null_counts(jobs.bronze(spark, small)))
    assert plan.count("FileScan parquet") == 1


def test_quality_report_scans_once(spark, small):
    assert _plan(jobs.quality_report(spark, small)).count("FileScan parquet") == 1


def test_kpi_summary_reads_and_shuffles_transactions_once(spark, small):
    kpi = jobs.kpi_summary(spark, small)
    kpi.collect()
    ran = _plan(kpi).split("Initial Plan")[0]
    assert ran.count("FileScan parquet") == 1 and "ReusedExchange" in ran


def test_reports_over_transactions_use_no_window(spark, small):
    s = jobs.silver(spark, small)
    for df in [
        analytics.region_tier_segments(s),
        analytics.discount_effectiveness(s),
        analytics.payment_patterns(s),
        analytics.category_loyalty(s),
        analytics.kpi_summary(s),
        analytics.daily_net_sales(s),
        analytics.product_sales(s),
        marts.daily_sales(s),
        marts.category_summary(s),
        marts.salesperson_summary(s),
    ]:
        assert "Window" not in _plan(df)


def test_windows_run_over_gold_rows_only(spark, small):
    # The trend's window sits above the daily aggregate, never below it.
    plan = _plan(jobs.sales_trend_ma7(spark, small))
    assert plan.index("Window") < plan.index("HashAggregate")


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.daily_net_sales(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("product_name", "payment_method", "store_id", "landed_at"):
        assert unused not in scan


def test_distinct_values_are_found_before_they_are_labelled(spark, small):
    # A task that looks for repeats holds its rows, so these have the needed columns only.
    plan = _plan(marts.gold_values(jobs.silver(spark, small)))
    held = set(re.findall(r"HashAggregate\(keys=\[(.*?)\]", re.sub(r"#\d+", "", plan)))
    assert held == {"transaction_date, value", "category, value", "sales_person, region, value"}
