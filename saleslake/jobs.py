"""Jobs: each reads the source tables under ``source_dir`` and returns a result.

Every job takes ``(spark, source_dir)``; jobs that publish tables also take
an optional ``Lake`` and otherwise write into a fresh namespace below the
session's ``spark.checkpoint.dir``. Results are lazy DataFrames; tables a
job writes are read back, so the returned frame reflects what was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import analytics, approx, baskets, cleansing, customers, forecast, layers, marts, quality
from saleslake.plans import catalog, history, incremental, ingest, merge, refresh
from saleslake.sources import landing_csv
from saleslake.sources.files import read_source
from saleslake.sources.tables import Lake


def landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed transactions, as delivered."""
    return read_source(spark, source_dir, "txn_landing")


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver over every landed row (derived on the fly, nothing stored)."""
    return layers.silver_from_landing(landing(spark, source_dir))


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake if lake is not None else Lake.fresh(spark)


def _publish(lake: Lake, df: DataFrame, name: str) -> DataFrame:
    lake.overwrite(df, name)
    return lake.read(name)


# --- Gold tables -------------------------------------------------------------


def gold_daily_sales(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build and store the daily Gold table; return it by date."""
    out = _publish(_lake(spark, lake), marts.daily_sales(silver(spark, source_dir)), "gold_daily_sales")
    return out.orderBy(F.col("transaction_date").asc_nulls_first())


def gold_category_summary(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build and store the category Gold table; return it by gross descending."""
    out = _publish(_lake(spark, lake), marts.category_summary(silver(spark, source_dir)), "gold_category_summary")
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last())


def gold_salesperson_ranking(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build and store seller-by-region Gold; return it by net descending."""
    out = _publish(
        _lake(spark, lake), marts.salesperson_summary(silver(spark, source_dir)), "gold_salesperson_ranking"
    )
    return out.orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("sales_person").asc_nulls_last(), F.col("region").asc_nulls_last()
    )


def salesperson_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per seller across all regions, with the region count."""
    return marts.salesperson_totals(silver(spark, source_dir)).orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("sales_person").asc_nulls_last()
    )


# --- Analyses ----------------------------------------------------------------


def daily_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and distinct transactions per date."""
    return analytics.daily_net_sales(silver(spark, source_dir))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and units per product, largest first."""
    return analytics.product_sales(silver(spark, source_dir))


def sales_trend_ma7(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily gross and net with 7-sales-day moving averages."""
    return analytics.sales_trend(marts.daily_sales(silver(spark, source_dir)), 7)


def sales_trend_7_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily gross and net with 7-calendar-day averages."""
    return analytics.sales_trend_calendar(marts.daily_sales(silver(spark, source_dir)), 7)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category shares of gross and net sales."""
    return analytics.category_share(marts.category_summary(silver(spark, source_dir)))


def salesperson_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller-by-region scorecard with global rank and grade."""
    return analytics.salesperson_scorecard(marts.salesperson_summary(silver(spark, source_dir)))


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store: sales measures and rank by net within its region."""
    return analytics.store_performance(silver(spark, source_dir))


def region_tier_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and sums per (region, amount tier)."""
    return analytics.region_tier_segments(silver(spark, source_dir))


def discount_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and return on discount per discount bucket."""
    return analytics.discount_effectiveness(silver(spark, source_dir))


def payment_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per payment method."""
    return analytics.payment_patterns(silver(spark, source_dir))


def category_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat buyers per category."""
    return analytics.category_loyalty(silver(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three of the overall and per-region KPI rows by net sales."""
    return analytics.kpi_summary(silver(spark, source_dir))


# --- Quality and profiling ---------------------------------------------------


def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze over every landed row (stamped on the fly, nothing stored)."""
    return layers.to_bronze(landing(spark, source_dir))


def bronze_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every Bronze column, zeros included."""
    return quality.null_counts(bronze(spark, source_dir))


def silver_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver columns holding NULLs, with their counts."""
    return quality.null_counts(silver(spark, source_dir), nonzero_only=True)


def transaction_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct ids and duplicates of Bronze."""
    return quality.key_uniqueness(landing(spark, source_dir))


def invalid_amount_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows with impossible discount or net."""
    return quality.invalid_amounts(silver(spark, source_dir))


def missing_date_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows without a transaction date."""
    return quality.invalid_dates(landing(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed-row checks in one report."""
    return quality.quality_report(landing(spark, source_dir))


def distinct_transactions_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions per category and per seller."""
    return quality.distinct_transactions(landing(spark, source_dir), ["category", "sales_person"])


def layer_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per category and region in Bronze; per tier and region in Silver."""
    return quality.value_counts(bronze(spark, source_dir), "bronze", ["category", "region"]).unionByName(
        quality.value_counts(silver(spark, source_dir), "silver", ["sales_amount_rank", "region"])
    )


def layer_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of the measures of Bronze, Silver and daily Gold."""
    s = silver(spark, source_dir)
    daily = marts.daily_sales(s)
    return (
        quality.summary_stats(bronze(spark, source_dir), "bronze", ["quantity", "unit_price", "total_amount", "discount_rate"])
        .unionByName(quality.summary_stats(s, "silver", ["total_amount", "discount_amount", "net_sales_amount"]))
        .unionByName(quality.summary_stats(daily, "gold_daily"))
    )


def gold_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values repeated within a Gold table, against each table's grain."""
    s = silver(spark, source_dir)
    return quality.grain_violations(
        {
            "gold_daily_sales": (marts.daily_sales(s), "transaction_date"),
            "gold_category_summary": (marts.category_summary(s), "category"),
            "gold_salesperson_ranking": (marts.salesperson_summary(s), "sales_person"),
        }
    )


def gold_totals_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each Gold table sums to Silver's totals."""
    s = silver(spark, source_dir)
    return quality.totals_reconcile(
        s,
        {
            "gold_daily_sales": marts.daily_sales(s),
            "gold_category_summary": marts.category_summary(s),
            "gold_salesperson_ranking": marts.salesperson_summary(s),
        },
    )


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze against Silver: row counts and NULL counts per column."""
    b = bronze(spark, source_dir)
    return quality.reconcile(b, layers.to_silver(b))


# --- Cleansing and the order model -------------------------------------------


def drop_incomplete_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with id, date, customer and gross all present."""
    return cleansing.drop_incomplete(landing(spark, source_dir))


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivery of each transaction id."""
    return cleansing.dedupe_latest_delivery(landing(spark, source_dir))


def order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The all-text order feed as its Bronze layer receives it."""
    return read_source(spark, source_dir, "order_feed")


def conform_order_feed(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed Silver orders, stored as ``silver_orders``."""
    return _publish(_lake(spark, lake), cleansing.conform_orders(order_feed(spark, source_dir)), "silver_orders")


def order_daily_sales(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily order totals, stored as ``gold_sales_daily``."""
    daily = marts.order_daily_sales(cleansing.conform_orders(order_feed(spark, source_dir)))
    return _publish(_lake(spark, lake), daily, "gold_sales_daily").orderBy(F.col("order_date").asc_nulls_first())


def order_feed_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparseable values per order-feed column."""
    return quality.order_parse_failures(order_feed(spark, source_dir))


# --- Refresh plans -----------------------------------------------------------


def load_bronze_sales(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Stamp landed rows and replace ``bronze_sales``; return the stored table."""
    lake = _lake(spark, lake)
    refresh.load_bronze(lake, landing(spark, source_dir))
    return lake.read(refresh.BRONZE)


def build_silver_sales(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load Bronze, then build, check and store ``silver_sales``; return it."""
    lake = _lake(spark, lake)
    refresh.load_bronze(lake, landing(spark, source_dir))
    refresh.build_silver(lake)
    return lake.read(refresh.SILVER)


def build_gold_tables(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build Bronze and Silver, then the three Gold tables; their row counts."""
    lake = _lake(spark, lake)
    refresh.load_bronze(lake, landing(spark, source_dir))
    refresh.build_silver(lake)
    return refresh.report_frame(spark, refresh.build_gold(lake), with_columns=False)


def refresh_all_layers(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild all five layer tables in order; their row and column counts."""
    lake = _lake(spark, lake)
    return refresh.report_frame(spark, refresh.refresh(lake, landing(spark, source_dir)))


def layer_row_counts(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Refresh, then count rows and columns of each stored layer table."""
    lake = _lake(spark, lake)
    refresh.refresh(lake, landing(spark, source_dir))
    return quality.table_counts({name: lake.read(name) for name in refresh.LAYER_TABLES})


def run_sql_analyses(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Refresh, then run and store the ten analyses; their row counts."""
    lake = _lake(spark, lake)
    refresh.refresh(lake, landing(spark, source_dir))
    results = refresh.run_analyses(lake)
    return refresh.report_frame(spark, results, with_columns=False).withColumnRenamed("table_name", "analysis_name")


def order_model_refresh(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Store Bronze, Silver and daily Gold of the order model; their row counts."""
    lake = _lake(spark, lake)
    return refresh.report_frame(spark, refresh.refresh_orders(lake, order_feed(spark, source_dir)), with_columns=False)


# --- Landing CSV exports -----------------------------------------------------


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing exports, one physical line per row."""
    return read_source(spark, source_dir, "landing_files")


def ingest_csv_to_bronze(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Parse the exports by header into Bronze (quarantining bad lines); return Bronze."""
    lake = _lake(spark, lake)
    ingest.ingest_landing(lake, landing_lines(spark, source_dir))
    return lake.read(refresh.BRONZE)


def landing_bad_lines(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Ingest the exports and return the quarantined lines and their problem."""
    lake = _lake(spark, lake)
    ingest.ingest_landing(lake, landing_lines(spark, source_dir))
    return lake.read(ingest.LANDING_QUARANTINE).select("file_name", "line_no", "problem")


def reconcile_files_to_bronze(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Ingest the exports, then compare each file with what Bronze holds of it."""
    lake = _lake(spark, lake)
    lines = landing_lines(spark, source_dir)
    ingest.ingest_landing(lake, lines)
    return ingest.reconcile_files(lake, lines)


def infer_landing_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names and inferred types of the exports."""
    return landing_csv.infer_schema(landing_lines(spark, source_dir))


def csv_to_gold_tables(spark: SparkSession, source_dir: str, schema: str | None = None) -> DataFrame:
    """Go from the exports to catalog tables of every layer; the rows of the three Gold tables.

    The tables are written to ``schema``, by default a new one.
    """
    bronze_rows = landing_csv.parse_exports(landing_lines(spark, source_dir))
    return catalog.publish_layers(spark, bronze_rows, schema or f"sales_{uuid.uuid4().hex}")


# --- Corrections, quarantine, schema evolution --------------------------------


def amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed of corrected transactions."""
    return read_source(spark, source_dir, "txn_amendments")


def upsert_silver_amendments(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge landed rows and amendments into ``silver_sales_current``: latest wins."""
    lake = _lake(spark, lake)
    merge.merge_versions(lake, merge.landed_versions(landing(spark, source_dir)))
    merge.merge_versions(lake, merge.amendment_versions(amendments(spark, source_dir)))
    return merge.read_current(lake)


def transaction_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows and amendments as stamped versions of transactions."""
    return merge.landed_versions(landing(spark, source_dir)).unionByName(
        merge.amendment_versions(amendments(spark, source_dir))
    )


def transaction_version_history(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Store and return every version of each transaction with its period of validity."""
    return _publish(_lake(spark, lake), history.version_history(transaction_versions(spark, source_dir)), history.HISTORY)


def refresh_cleansed_layers(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build cleansed Silver and Gold, corrections applied; the rows of the three Gold tables."""
    return history.refresh_cleansed(_lake(spark, lake), transaction_versions(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """How many customers first seen in a month buy again later, and what they spend."""
    silver_rows = history.store_cleansed_silver(_lake(spark, lake), transaction_versions(spark, source_dir))
    return customers.cohort_retention(silver_rows).orderBy("cohort_month", "months_since")


def cross_sell_pairs(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Products that at least 1% of customers bought together, and their lift."""
    silver_rows = history.store_cleansed_silver(_lake(spark, lake), transaction_versions(spark, source_dir))
    return baskets.cross_sell_pairs(silver_rows)


def customer_value_scores(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Scores of every customer for how recently, how often and for how much they buy."""
    silver_rows = history.store_cleansed_silver(_lake(spark, lake), transaction_versions(spark, source_dir))
    return customers.value_scores(silver_rows)


def overwrite_with_schema_merge(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Store landed rows, then overwrite them with the amendment rows while
    keeping the stored columns; return the table as read back."""
    lake = _lake(spark, lake)
    lake.overwrite(landing(spark, source_dir), "sales_history")
    lake.overwrite_merging_schema(amendments(spark, source_dir), "sales_history")
    return lake.read("sales_history")


def quarantine_invalid_rows(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write valid rows to Silver and failing rows, with reasons, to the quarantine."""
    lake = _lake(spark, lake)
    valid, invalid = cleansing.split_valid_invalid(landing(spark, source_dir))
    refresh.write_observed(lake, invalid, "silver_quarantine")
    refresh.write_observed(lake, layers.silver_from_landing(valid), refresh.SILVER)
    return lake.read("silver_quarantine")


# --- Incremental refreshes -----------------------------------------------------


def gold_daily_incremental(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily Gold from rows landed before 2026-01-01, then the later rows as one
    batch rewriting only the dates they touch; the final table by date."""
    lake = _lake(spark, lake)
    out = incremental.gold_daily_from_batches(lake, landing(spark, source_dir))
    return out.orderBy(F.col("transaction_date").asc_nulls_first())


def daily_incremental_refresh(
    spark: SparkSession, source_dir: str, lake: Lake | None = None, daily_runs: int = 3
) -> DataFrame:
    """One run for each of the last ``daily_runs`` landing days, in order, then the last day
    again, which must change nothing; the five tables' counts.

    Earlier days that are not stored yet are loaded by one run before, as when the
    refresh is first set up. Every run takes the same path.
    """
    lake = _lake(spark, lake)
    rows = landing(spark, source_dir)
    stored = incremental.stored_days(lake)
    days = [d for d in incremental.landing_days(rows) if d not in stored]
    first, daily = days[: max(len(days) - daily_runs, 0)], days[max(len(days) - daily_runs, 0) :]
    for run in (first, *[[d] for d in daily], daily[-1:]):
        if run:
            incremental.refresh_landing_days(lake, rows, run)
    return quality.table_counts(incremental.layer_tables(lake))


# --- Estimates and forecasts ----------------------------------------------------


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per date (within 5%)."""
    return approx.approx_daily_unique_customers(landing(spark, source_dir)).orderBy(
        F.col("transaction_date").asc_nulls_first()
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of gross per category."""
    return approx.approx_amount_quantiles(landing(spark, source_dir))


def daily_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """Gross and net forecast for the days after the daily sales history."""
    return forecast.daily_forecast(marts.daily_sales(silver(spark, source_dir)), horizon)


# --- Operational profiles --------------------------------------------------------


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day (UTC), how late its rows arrive after their sale date."""
    return quality.late_arrival_profile(landing(spark, source_dir), incremental.landing_day("landed_at"))


def amendment_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale date, totals of deduplicated landed rows against the totals
    after the amendment feed is applied (latest version wins)."""
    rows = landing(spark, source_dir)
    before = layers.with_net_sales(cleansing.dedupe_latest_delivery(rows))
    after = merge.latest_versions(
        merge.landed_versions(rows).unionByName(merge.amendment_versions(amendments(spark, source_dir)))
    )
    return analytics.daily_change(before, after)
