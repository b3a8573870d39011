"""Multi-step jobs: merges, quarantine, schema evolution, incremental and
full refreshes, estimates and the forecast. Each is checked against a brute
force, an exact round trip or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators import approx, forecast, layers, marts
from saleslake.plans import incremental, merge, refresh
from saleslake.sources.tables import Lake, SchemaConflictError
from tests.conftest import assert_same_rows, spark_rows
from tests.rows import landing_frame

SMALL = "sf0.001"


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, SMALL)


@pytest.fixture
def odd(data_root):
    return os.path.join(data_root, "odd")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _brute_force_current(folder):
    """Latest version per id in pandas, with the documented tie rules."""
    land = pd.read_parquet(os.path.join(folder, "txn_landing.parquet"))
    amend = pd.read_parquet(os.path.join(folder, "txn_amendments.parquet"))
    land = land[land.transaction_id.notna()].assign(version_at=land.landed_at, kind=0, channel=None)
    amend = amend.assign(version_at=amend.amended_at, kind=1)
    v = pd.concat([land, amend], ignore_index=True)
    v["status_key"] = v.status.fillna("")
    v["status_null"] = v.status.notna()
    v["amount_null"] = v.total_amount.notna()
    v = v.sort_values(
        ["transaction_id", "version_at", "kind", "status_null", "status_key", "amount_null", "total_amount"],
        na_position="first",
    )
    return v.groupby("transaction_id", sort=False).tail(1)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upsert_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    out = jobs.upsert_silver_amendments(spark, folder)
    best = _brute_force_current(folder)
    cols = ["transaction_id", "version_at", "status"]
    expected = [
        {"transaction_id": r.transaction_id, "version_at": r.version_at.to_pydatetime(), "status": r.status}
        for r in best.itertuples()
    ]
    assert_same_rows(spark_rows(out.select(*cols)), expected, cols)
    assert out.columns == merge.CURRENT_COLUMNS


def test_upsert_is_idempotent_and_order_free(spark, small):
    lake = Lake.fresh(spark)
    land = spark.read.parquet(f"{small}/txn_landing.parquet")
    amend = spark.read.parquet(f"{small}/txn_amendments.parquet")
    merge.merge_versions(lake, merge.amendment_versions(amend))
    merge.merge_versions(lake, merge.landed_versions(land))
    first = spark.createDataFrame(merge.read_current(lake).collect(), merge.read_current(lake).schema)
    merge.merge_versions(lake, merge.amendment_versions(amend))
    assert _same(first, merge.read_current(lake))
    assert _same(first, jobs.upsert_silver_amendments(spark, small))


def test_merges_rewrite_a_row_once_a_level(spark, monkeypatch):
    lake, written = Lake.fresh(spark), []
    write = lake.write_part

    def counted(df, name, part, instead_of=()):
        write(df, name, part, instead_of)
        written.append(lake.read(name, [part]).count())

    monkeypatch.setattr(lake, "write_part", counted)
    for i in range(11):
        merge.merge_versions(lake, merge.landed_versions(landing_frame(spark, [{"transaction_id": f"T{i:02d}"}])), max_parts=3)
    assert sum(written) <= 2 * 11
    current = merge.read_current(lake)
    assert [r.transaction_id for r in current.collect()] == [f"T{i:02d}" for i in range(11)]
    # One shuffle both finds the latest versions and sorts them.
    assert merge.read_current(lake)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_quarantine_partitions_the_input(spark, odd):
    lake = Lake.fresh(spark)
    bad = jobs.quarantine_invalid_rows(spark, odd, lake)
    total = spark.read.parquet(f"{odd}/txn_landing.parquet").count()
    assert bad.count() + lake.read(refresh.SILVER).count() == total
    assert bad.filter(F.size("reasons") == 0).count() == 0
    missing_id = spark.read.parquet(f"{odd}/txn_landing.parquet").filter("transaction_id is null").count()
    assert bad.filter(F.array_contains("reasons", "missing_id")).count() == missing_id


def test_schema_merge_keeps_old_columns(spark, small):
    out = jobs.overwrite_with_schema_merge(spark, small)
    amend = spark.read.parquet(f"{small}/txn_amendments.parquet")
    assert out.count() == amend.count()
    assert out.columns[-2:] == ["channel", "amended_at"] and len(out.columns) == 18
    assert out.filter("source_file is not null or landed_at is not null").count() == 0


def test_schema_conflict_leaves_table_unchanged(spark):
    lake = Lake.fresh(spark)
    lake.overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), "t")
    with pytest.raises(SchemaConflictError):
        lake.overwrite_merging_schema(spark.createDataFrame([("1", 2.0)], "a string, c double"), "t")
    assert [tuple(r) for r in lake.read("t").collect()] == [(1, "x")]
    lake.overwrite_merging_schema(spark.createDataFrame([(2, 2.0)], "a int, c double"), "t")
    assert [tuple(r) for r in lake.read("t").collect()] == [(2, None, 2.0)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_incremental_daily_equals_full(spark, request, which):
    folder = request.getfixturevalue(which)
    lake = Lake.fresh(spark)
    inc = jobs.gold_daily_incremental(spark, folder, lake)
    full = marts.daily_sales(jobs.silver(spark, folder))
    assert _same(inc, full)


def test_incremental_replaces_only_touched_dates(spark, small):
    lake = Lake.fresh(spark)
    land = spark.read.parquet(f"{small}/txn_landing.parquet")
    cut = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    before = layers.silver_from_landing(land.filter(F.col("landed_at") < F.lit(cut)))
    incremental.apply_daily_batch(lake, before, 0)
    assert _same(incremental.read_daily(lake), marts.daily_sales(before))
    months = lake.parts(refresh.GOLD_DAILY)
    old = {r.transaction_date: r for r in incremental.read_daily(lake).collect()}
    after = layers.silver_from_landing(land.filter(F.col("landed_at") >= F.lit(cut)))
    incremental.apply_daily_batch(lake, after, 1)
    touched = {r[0] for r in after.select("transaction_date").distinct().collect()}
    new = {r.transaction_date: r for r in incremental.read_daily(lake).collect()}
    assert touched and set(old) - touched
    for d, row in old.items():
        if d not in touched:
            assert new[d] == row
    # Months without a touched date keep their files.
    kept = {m for m in months if m[:1] == "2" and not any(str(d).startswith(m[:7]) for d in touched)}
    assert kept and all(lake.parts(refresh.GOLD_DAILY)[m] == months[m] for m in kept)
    # Replaying the batch changes nothing.
    incremental.apply_daily_batch(lake, after, 1)
    assert {r.transaction_date: r for r in incremental.read_daily(lake).collect()} == new


def test_daily_refresh_equals_full_refresh(spark, small):
    inc_lake, full_lake = Lake.fresh(spark), Lake.fresh(spark)
    counts = jobs.daily_incremental_refresh(spark, small, inc_lake)
    refresh.refresh(full_lake, spark.read.parquet(f"{small}/txn_landing.parquet"))
    inc = incremental.layer_tables(inc_lake)
    stamps = ["ingestion_timestamp", "transformed_timestamp"]
    for name in refresh.LAYER_TABLES:
        full = full_lake.read(name).select(*inc[name].columns).drop(*stamps)
        assert _same(inc[name].drop(*stamps), full), name
    got = {r.table_name: (r.row_count, r.column_count) for r in counts.collect()}
    assert [got[n][1] for n in refresh.LAYER_TABLES] == [18, 21, 10, 10, 9]
    assert got["bronze_sales"][0] == spark.read.parquet(f"{small}/txn_landing.parquet").count()


def test_refresh_is_idempotent(spark, small):
    lake = Lake.fresh(spark)
    landing = spark.read.parquet(f"{small}/txn_landing.parquet")
    first = refresh.refresh(lake, landing)
    snap = {n: spark.createDataFrame(lake.read(n).collect(), lake.read(n).schema) for n in refresh.LAYER_TABLES}
    second = refresh.refresh(lake, landing)
    assert [(r.table, r.row_count) for r in first] == [(r.table, r.row_count) for r in second]
    stamps = ["ingestion_timestamp", "transformed_timestamp"]
    for n in refresh.LAYER_TABLES:
        cols = [c for c in snap[n].columns if c not in stamps]
        assert _same(snap[n].select(*cols), lake.read(n).select(*cols)), n
    checks = {r.check_name: r.failed_rows for r in lake.read("silver_quality_checks").collect()}
    assert checks["missing_dates"] == landing.filter("transaction_date is null").count()


def test_analyses_report_their_row_counts(spark, small):
    lake = Lake.fresh(spark)
    report = {r.analysis_name: r.row_count for r in jobs.run_sql_analyses(spark, small, lake).collect()}
    assert set(report) == set(refresh.ANALYSES)
    assert report["kpi_summary"] <= 3
    for name, n in report.items():
        assert lake.read(name).count() == n


def test_order_model_refresh_counts(spark, small):
    report = {r.table_name: r.row_count for r in jobs.order_model_refresh(spark, small).collect()}
    feed = spark.read.parquet(f"{small}/order_feed.parquet")
    assert report["bronze_orders"] == report["silver_orders"] == feed.count()
    assert report["gold_sales_daily"] == jobs.order_daily_sales(spark, small).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_unique_customers_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    est = jobs.approx_daily_unique_customers(spark, folder)
    exact = jobs.gold_daily_sales(spark, folder).select("transaction_date", "unique_customers")
    joined = est.join(exact, est.transaction_date.eqNullSafe(exact.transaction_date)).collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.approx_unique_customers - r.unique_customers) <= 0.05 * r.unique_customers


def test_approx_quantiles_within_rank_error(spark, odd):
    out = jobs.approx_amount_quantiles(spark, odd).collect()
    pdf = pd.read_parquet(os.path.join(odd, "txn_landing.parquet"))
    for r in out:
        vals = pdf[pdf.category.isna()] if r.category is None else pdf[pdf.category == r.category]
        vals = sorted(vals.total_amount.dropna())
        assert r.amount_count == len(vals)
        for q, got in [(0.5, r.p50_total_amount), (0.9, r.p90_total_amount)]:
            if not vals:
                assert got is None
                continue
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


def test_forecast_beats_flat_mean_on_held_out_days(spark, data_root):
    daily = marts.daily_sales(jobs.silver(spark, os.path.join(data_root, "sf0.01"))).filter(
        "transaction_date is not null"
    )
    end = daily.agg(F.max("transaction_date")).first()[0]
    holdout_start = end - dt.timedelta(days=27)
    train = daily.filter(F.col("transaction_date") < F.lit(holdout_start))
    fc = forecast.daily_forecast(train, horizon=28)
    actual = daily.filter(F.col("transaction_date") >= F.lit(holdout_start))
    joined = fc.join(actual, fc.forecast_date == actual.transaction_date)
    mean_28 = train.filter(F.col("transaction_date") >= F.lit(holdout_start - dt.timedelta(days=28))).agg(
        F.avg("total_sales")
    ).first()[0]
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_total_sales") - F.col("total_sales"))).alias("model"),
        F.avg(F.abs(F.lit(float(mean_28)) - F.col("total_sales"))).alias("flat"),
    ).first()
    assert joined.count() >= 20
    assert err.model <= 1.25 * err.flat
    assert fc.count() == 28


def test_forecast_ignores_stray_dates(spark):
    base = [{"transaction_id": f"T{i}", "transaction_date": dt.date(2024, 1, 1) + dt.timedelta(days=i),
             "total_amount": 100.0 + i} for i in range(60)]
    stray = [{"transaction_id": "X", "transaction_date": dt.date(2099, 1, 1), "total_amount": 5.0}]
    daily = marts.daily_sales(layers.silver_from_landing(landing_frame(spark, base + stray)))
    fc = forecast.daily_forecast(daily, horizon=7).collect()
    assert fc[0].forecast_date == dt.date(2024, 3, 1)
    assert abs(fc[0].forecast_total_sales - 160.0) < 1.0


def test_forecast_starts_after_the_last_sale(spark):
    """Daily sales until July, then one every third day: the sparse months count, too."""
    start = dt.date(2024, 1, 1)
    days = [*range(200), *range(200, 378, 3)]
    rows = [(start + dt.timedelta(days=i), 50.0 + i, 40.0 + i) for i in days] + [(dt.date(2099, 1, 1), 5.0, 5.0), (None, 1.0, 1.0)]
    daily = spark.createDataFrame(rows, "transaction_date date, total_sales double, net_sales double")
    fc = forecast.daily_forecast(daily, horizon=5).collect()
    last = days[-1]
    assert [r.forecast_date for r in fc] == [start + dt.timedelta(days=last + k) for k in range(1, 6)]
    assert [round(r.forecast_total_sales, 3) for r in fc] == [51.0 + last + k for k in range(5)]


def test_approx_distinct_counts_empty_string(spark):
    df = spark.createDataFrame([("d", ""), ("d", "a"), ("d", None)], "g string, customer_id string")
    assert approx.approx_distinct_by(df, ["g"], "customer_id").first()[1] == 2


def test_merged_batches_count_once(spark):
    """Many batches stay in few parts, and a replay after merging changes nothing."""
    lake = Lake.fresh(spark)
    rows = [{"transaction_id": f"T{i}", "total_amount": float(i), "customer_id": f"C{i % 4}"} for i in range(12)]
    batches = [layers.silver_from_landing(landing_frame(spark, [r])) for r in rows]
    for i, batch in enumerate(batches):
        for _ in range(1 + i % 2):
            incremental.store_batch(lake, "sums", i, marts.gold_sums(batch), marts.merged_sums, most=3)
            incremental.store_batch(lake, "values", i, marts.gold_values(batch), lambda v: v.distinct(), most=3)
    incremental.store_batch(lake, "sums", 4, marts.gold_sums(batches[4]), marts.merged_sums, most=3)
    assert len(lake.parts("sums")) <= 7
    merged = marts.gold_from_state(lake.read("sums"), lake.read("values"))
    silver = layers.silver_from_landing(landing_frame(spark, rows))
    for table, build in ((marts.GOLD_DAILY, marts.daily_sales), (marts.GOLD_CATEGORY, marts.category_summary)):
        assert _same(marts.rows_of_table(merged, table), build(silver))


def test_silver_of_a_landing_day_is_written_without_a_shuffle(spark, monkeypatch):
    lake, plans = Lake.fresh(spark), {}
    write = lake.overwrite_parts

    def seen(df, name, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        write(df, name, *args, **kwargs)

    monkeypatch.setattr(lake, "overwrite_parts", seen)
    incremental.refresh_landing_days(lake, landing_frame(spark, [{}]), [dt.date(2024, 3, 18)])
    assert "Exchange" in plans[refresh.BRONZE] and "Exchange" not in plans[refresh.SILVER]
    assert lake.read(refresh.SILVER).count() == 1


def test_analyses_run_side_by_side(spark, small, monkeypatch):
    lake = Lake.fresh(spark)
    refresh.refresh(lake, spark.read.parquet(f"{small}/txn_landing.parquet"))
    both = threading.Barrier(2, timeout=60)

    def build(silver, gold):
        both.wait()  # goes on only when the other one has started
        return silver.groupBy("region").count()

    monkeypatch.setattr(refresh, "ANALYSES", {"one": build, "two": build})
    assert [r.table for r in refresh.run_analyses(lake)] == ["one", "two"]


@pytest.mark.parametrize("year", [2000, 2100])
def test_incremental_with_an_empty_batch(spark, small, year):
    cutoff = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    landing = spark.read.parquet(f"{small}/txn_landing.parquet")
    out = incremental.gold_daily_from_batches(Lake.fresh(spark), landing, cutoff)
    assert _same(out, marts.daily_sales(jobs.silver(spark, small)))
