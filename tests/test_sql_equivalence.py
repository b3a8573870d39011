"""Every report agrees with its plain-SQL derivation run in DuckDB.

Runs over the sf0.01 tables and over the odd tables, which carry NULLs,
repeated rows and repeated keys in every column.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from saleslake import jobs
from saleslake.operators import sql_checks
from tests.conftest import assert_same_rows, duck_rows, spark_rows

SOURCES = ["txn_landing", "txn_amendments", "order_feed", "landing_files"]

CASES = {
    "gold_daily_sales": (jobs.gold_daily_sales, sql_checks.GOLD_DAILY_SALES_SQL),
    "gold_category_summary": (jobs.gold_category_summary, sql_checks.GOLD_CATEGORY_SUMMARY_SQL),
    "gold_salesperson_ranking": (jobs.gold_salesperson_ranking, sql_checks.GOLD_SALESPERSON_RANKING_SQL),
    "salesperson_totals": (jobs.salesperson_totals, sql_checks.SALESPERSON_TOTALS_SQL),
    "daily_net_sales": (jobs.daily_net_sales, sql_checks.DAILY_NET_SALES_SQL),
    "product_sales": (jobs.product_sales, sql_checks.PRODUCT_SALES_SQL),
    "sales_trend_ma7": (jobs.sales_trend_ma7, sql_checks.SALES_TREND_MA7_SQL),
    "sales_trend_7_calendar_days": (jobs.sales_trend_7_calendar_days, sql_checks.SALES_TREND_7_CALENDAR_DAYS_SQL),
    "category_share": (jobs.category_share, sql_checks.CATEGORY_SHARE_SQL),
    "salesperson_scorecard": (jobs.salesperson_scorecard, sql_checks.SALESPERSON_SCORECARD_SQL),
    "region_tier_segments": (jobs.region_tier_segments, sql_checks.REGION_TIER_SEGMENTS_SQL),
    "store_performance": (jobs.store_performance, sql_checks.STORE_PERFORMANCE_SQL),
    "discount_effectiveness": (jobs.discount_effectiveness, sql_checks.DISCOUNT_EFFECTIVENESS_SQL),
    "payment_patterns": (jobs.payment_patterns, sql_checks.PAYMENT_PATTERNS_SQL),
    "category_loyalty": (jobs.category_loyalty, sql_checks.CATEGORY_LOYALTY_SQL),
    "kpi_summary": (jobs.kpi_summary, sql_checks.KPI_SUMMARY_SQL),
    "bronze_null_counts": (jobs.bronze_null_counts, sql_checks.BRONZE_NULL_COUNTS_SQL),
    "silver_null_columns": (jobs.silver_null_columns, sql_checks.SILVER_NULL_COLUMNS_SQL),
    "transaction_key_uniqueness": (jobs.transaction_key_uniqueness, sql_checks.TRANSACTION_KEY_UNIQUENESS_SQL),
    "invalid_amount_count": (jobs.invalid_amount_count, sql_checks.INVALID_AMOUNT_COUNT_SQL),
    "missing_date_count": (jobs.missing_date_count, sql_checks.MISSING_DATE_COUNT_SQL),
    "quality_report": (jobs.quality_report, sql_checks.QUALITY_REPORT_SQL),
    "distinct_transactions_by_dimension": (
        jobs.distinct_transactions_by_dimension,
        sql_checks.DISTINCT_TRANSACTIONS_BY_DIMENSION_SQL,
    ),
    "layer_value_counts": (jobs.layer_value_counts, sql_checks.LAYER_VALUE_COUNTS_SQL),
    "gold_grain_violations": (jobs.gold_grain_violations, sql_checks.GOLD_GRAIN_VIOLATIONS_SQL),
    "gold_totals_reconcile": (jobs.gold_totals_reconcile, sql_checks.GOLD_TOTALS_RECONCILE_SQL),
    "drop_incomplete_transactions": (jobs.drop_incomplete_transactions, sql_checks.DROP_INCOMPLETE_TRANSACTIONS_SQL),
    "dedupe_transactions": (jobs.dedupe_transactions, sql_checks.DEDUPE_TRANSACTIONS_SQL),
    "conform_order_feed": (jobs.conform_order_feed, sql_checks.CONFORM_ORDER_FEED_SQL),
    "order_daily_sales": (jobs.order_daily_sales, sql_checks.ORDER_DAILY_SALES_SQL),
    "order_feed_parse_failures": (jobs.order_feed_parse_failures, sql_checks.ORDER_FEED_PARSE_FAILURES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


# Among rows tied on every ordering field any one is a right answer, so only
# the key and the ordering fields are compared for these reports.
COMPARED_COLUMNS = {
    "dedupe_transactions": ["transaction_id", "landed_at", "source_file", "status", "total_amount"],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, source, name):
    folder, con = source
    job, sql = CASES[name]
    df = job(spark, folder)
    expected, cols = duck_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(spark_rows(df), expected, COMPARED_COLUMNS.get(name, cols))
