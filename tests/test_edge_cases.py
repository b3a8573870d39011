"""Hand-worked cases for the Silver rules, Gold measures and analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from saleslake.operators import analytics, cleansing, layers, marts, quality
from tests.rows import landing_frame


def silver_of(spark, rows):
    return layers.silver_from_landing(landing_frame(spark, rows))


def test_discount_uses_rounded_value(spark):
    s = silver_of(spark, [{"total_amount": 10.05, "discount_rate": 0.10}]).first()
    assert s.discount_amount == Decimal("1.01")
    assert s.net_sales_amount == Decimal("9.04")


def test_half_up_rounding_is_away_from_zero(spark):
    s = silver_of(spark, [{"total_amount": -10.05, "discount_rate": 0.10}]).first()
    assert s.discount_amount == Decimal("-1.01")


def test_amount_tiers_and_null_gross(spark):
    amounts = [1000.0, 999.99, 100.0, 99.99, None]
    rows = [{"transaction_id": f"T{i}", "total_amount": a} for i, a in enumerate(amounts)]
    got = {r.transaction_id: r.sales_amount_rank for r in silver_of(spark, rows).collect()}
    assert [got[f"T{i}"] for i in range(5)] == ["High", "Medium", "Medium", "Low", "Low"]


def test_stamps_and_dates(spark):
    at = dt.datetime(2025, 1, 1, 12, 0, 0)
    bronze = layers.to_bronze(landing_frame(spark, [{}]), at)
    s = layers.to_silver(bronze, at=at).first()
    assert s.processing_date == dt.date(2024, 3, 17)
    assert s.transaction_month == dt.date(2024, 3, 17)
    assert len(bronze.columns) == 18
    assert len(layers.to_silver(bronze).columns) == 21


def test_silver_keeps_every_row(spark):
    rows = [
        {"status": "Cancelled"},
        {"transaction_id": "T1"},
        {"transaction_id": None, "customer_id": None, "total_amount": None},
    ]
    assert silver_of(spark, rows).count() == 3


def test_three_meanings_of_transaction_count(spark):
    rows = [{"transaction_id": "a"}, {"transaction_id": "a"}, {"transaction_id": None}]
    s = silver_of(spark, rows)
    assert marts.daily_sales(s).first().transaction_count == 2
    assert analytics.daily_net_sales(s).first().total_transactions == 1
    assert analytics.payment_patterns(s).first().transaction_count == 3
    assert quality.key_uniqueness(s).first().duplicate_count == 2


def test_seller_in_two_regions_has_two_rows(spark):
    s = silver_of(spark, [{"region": "Kanto"}, {"region": "Kansai"}])
    assert marts.salesperson_summary(s).count() == 2
    assert marts.salesperson_totals(s).first().region_count == 2


def test_moving_average_counts_rows_not_days(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(8)]
    rows = [{"transaction_date": d, "total_amount": 10.0 * (i + 1)} for i, d in enumerate(dates)]
    out = analytics.sales_trend(marts.daily_sales(silver_of(spark, rows))).collect()
    assert [r.ma7_total_sales for r in out] == [10, 15, 20, 25, 30, 35, 40, 50]


def test_calendar_average_skips_days_without_sales(spark):
    rows = [
        {"transaction_date": dt.date(2024, 1, 1), "total_amount": 10.0},
        {"transaction_date": dt.date(2024, 1, 7), "total_amount": 20.0},
        {"transaction_date": dt.date(2024, 1, 8), "total_amount": 30.0},
        {"transaction_date": None, "total_amount": 99.0},
    ]
    out = analytics.sales_trend_calendar(marts.daily_sales(silver_of(spark, rows))).collect()
    got = {r.transaction_date: r.ma7cal_total_sales for r in out}
    assert got[None] == 99.0
    assert got[dt.date(2024, 1, 7)] == 15.0
    assert got[dt.date(2024, 1, 8)] == 25.0


def test_scorecard_ranks_with_gaps_and_grades(spark):
    nets = [4000.0, 4000.0, 2000.0, 1000.0, 999.99]
    rows = [{"sales_person": f"s{i}", "total_amount": n} for i, n in enumerate(nets)]
    out = analytics.salesperson_scorecard(marts.salesperson_summary(silver_of(spark, rows))).collect()
    assert [r.sales_rank for r in out] == [1, 1, 3, 4, 5]
    assert [r.performance_grade[0] for r in out] == ["A", "A", "B", "C", "D"]


def test_rate_percent_rounding_order(spark):
    rows = [{"discount_rate": r, "transaction_id": f"T{i}"} for i, r in enumerate([0.0, 0.10, 0.10])]
    s = silver_of(spark, rows)
    assert analytics.category_share(marts.category_summary(s)).first().discount_rate_pct == Decimal("7.00")
    assert analytics.salesperson_scorecard(marts.salesperson_summary(s)).first().discount_rate_pct == Decimal("7.00")
    assert analytics.payment_patterns(s).first().avg_discount_pct == Decimal("6.67")
    assert analytics.kpi_summary(s).first().avg_discount_rate_pct == Decimal("6.67")


def test_zero_discount_bucket_has_null_roi(spark):
    out = analytics.discount_effectiveness(silver_of(spark, [{"discount_rate": 0.0}])).first()
    assert out.discount_bucket == "No Discount" and out.roi_ratio is None


def test_discount_buckets_are_continuous(spark):
    rates = [0.0, 0.001, 0.05, 0.051, 0.10, 0.101, -0.1, None]
    rows = [{"discount_rate": r, "transaction_id": f"T{i}"} for i, r in enumerate(rates)]
    out = analytics.discount_effectiveness(silver_of(spark, rows)).collect()
    assert [(r.discount_bucket, r.transaction_count) for r in out] == [
        ("No Discount", 1),
        ("1-5%", 2),
        ("6-10%", 2),
        ("11%+", 1),
    ]


def test_loyalty_null_customer_counts_only_in_mean(spark):
    customers = ["x", "x", "y", None, None, None]
    rows = [{"customer_id": c, "transaction_id": f"T{i}"} for i, c in enumerate(customers)]
    r = analytics.category_loyalty(silver_of(spark, rows)).first()
    assert (r.total_customers, r.repeat_customers) == (2, 1)
    assert r.repeat_customer_pct == Decimal("50.00")
    assert r.avg_purchases_per_customer == Decimal("2.00")


def test_kpi_ranks_overall_row_with_regions(spark):
    rows = [{"region": reg, "total_amount": n} for reg, n in [("a", 30.0), ("b", 20.0), ("c", 10.0)]]
    out = analytics.kpi_summary(silver_of(spark, rows)).collect()
    assert [r.net_sales for r in out] == [Decimal("60.00"), Decimal("30.00"), Decimal("20.00")]
    assert out[0].metric_category == "Overall KPI"


def test_kpi_counts_customers_of_several_regions_once(spark):
    rows = [
        {"region": region, "customer_id": customer, "total_amount": amount, "discount_rate": rate}
        for region, customer, amount, rate in [
            ("a", "x", 30.0, 0.0), ("a", "x", 30.0, 0.1), ("a", None, 5.0, None), ("b", "x", 20.0, 0.0),
            ("b", "y", None, 0.05), (None, "z", 10.0, 0.0), (None, None, 10.0, 0.0),
        ]
    ]
    out = analytics.kpi_summary(silver_of(spark, rows), limit=9).collect()
    assert [(r.metric_category, r.value_int, r.unique_customers) for r in out] == [
        ("Overall KPI", 7, 3), ("Top Region: a", 3, 1), ("Top Region: b", 2, 2), (None, 2, 1),
    ]
    assert [r.total_sales for r in out] == [Decimal(x) for x in ("105.00", "65.00", "20.00", "20.00")]
    assert [r.avg_transaction for r in out] == [Decimal(x) for x in ("19.40", "28.50", "20.00", "10.00")]
    assert [r.avg_discount_rate_pct for r in out] == [Decimal(x) for x in ("2.50", "5.00", "2.50", "0.00")]


def test_empty_input(spark):
    s = silver_of(spark, [{}]).limit(0)
    kpi = analytics.kpi_summary(s).collect()
    assert len(kpi) == 1 and kpi[0].value_int == 0 and kpi[0].total_sales is None
    nulls = quality.null_counts(layers.to_bronze(landing_frame(spark, [{}]).limit(0))).collect()
    assert len(nulls) == 18 and all(r.null_count == 0 for r in nulls)
    assert quality.key_uniqueness(s).first().asDict() == {"total_rows": 0, "distinct_keys": 0, "duplicate_count": 0}


def test_invalid_amounts_ignore_nulls(spark):
    rows = [
        {"total_amount": 100.0, "discount_rate": 1.5},
        {"total_amount": 100.0, "discount_rate": -0.1},
        {"total_amount": 100.0, "discount_rate": 1.0},
        {"total_amount": None, "discount_rate": 0.1},
    ]
    assert quality.invalid_amounts(silver_of(spark, rows)).first().invalid_rows == 2


def test_order_values_that_do_not_parse_become_null(spark):
    feed = spark.createDataFrame(
        [
            ("o1", "2020-02-30", "c", "p", "1.5", "12.345", "1e12"),
            ("o2", " 2024-05-01 10:15:00 ", "c", "p", " -1 ", "1,200.00", "99999999999.99"),
            ("o3", "2024/05/01", None, None, "one", "¥1200", "-3.005"),
        ],
        "order_id string, order_date string, customer_id string, product_name string, "
        "quantity string, unit_price string, amount string",
    )
    out = {r.order_id: r for r in cleansing.conform_orders(feed).collect()}
    assert out["o1"].order_date is None and out["o1"].quantity is None
    assert out["o1"].unit_price == Decimal("12.35") and out["o1"].amount is None
    assert out["o2"].order_date == dt.date(2024, 5, 1) and out["o2"].quantity == -1
    assert out["o2"].unit_price is None and out["o2"].amount is None
    assert out["o3"].order_date is None and out["o3"].unit_price is None
    assert out["o3"].amount == Decimal("-3.01")
    failures = {r.column_name: r.unparseable for r in quality.order_parse_failures(feed).collect()}
    assert failures["quantity"] == 2 and failures["amount"] == 2 and failures["order_id"] == 0


def test_quality_reasons_in_order(spark):
    rows = [
        {"transaction_id": None, "customer_id": None, "discount_rate": 1.5},
        {"total_amount": None},
        {},
    ]
    valid, invalid = cleansing.split_valid_invalid(landing_frame(spark, rows))
    reasons = sorted(tuple(r.reasons) for r in invalid.collect())
    assert reasons == [("missing_amount",), ("missing_id", "missing_customer", "bad_rate", "bad_amount")]
    assert valid.count() == 1


def test_dedupe_prefers_latest_then_tie_breakers(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        {"transaction_id": "a", "landed_at": t0, "status": "Completed"},
        {"transaction_id": "a", "landed_at": t0 + dt.timedelta(hours=1), "status": "Cancelled"},
        {"transaction_id": "b", "landed_at": t0, "source_file": "f1", "status": "Pending"},
        {"transaction_id": "b", "landed_at": t0, "source_file": "f2", "status": "Completed"},
        {"transaction_id": None},
    ]
    out = {r.transaction_id: r for r in cleansing.dedupe_latest_delivery(landing_frame(spark, rows)).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].status == "Cancelled" and out["b"].source_file == "f2"


def test_no_python_udfs_in_plans(spark):
    s = silver_of(spark, [{}])
    for df in [marts.daily_sales(s), analytics.kpi_summary(s), quality.quality_report(landing_frame(spark, [{}]))]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    rows = [{"transaction_id": f"T{i}", "customer_id": f"C{i % 7}", "total_amount": 1.0 + i} for i in range(50)]
    a = marts.daily_sales(silver_of(spark, rows))
    b = marts.daily_sales(layers.silver_from_landing(landing_frame(spark, rows).repartition(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select(F.sum("total_sales")).first()[0] == Decimal(sum(1.0 + i for i in range(50))).quantize(
        Decimal("0.01")
    )


def test_partial_sums_combine_to_gold(spark):
    rows = [
        {"transaction_id": f"T{i}", "customer_id": [None, "a", "b", "a"][i % 4],
         "transaction_date": dt.date(2024, 1, 1 + i % 3) if i % 5 else None,
         "total_amount": [10.05, None, 99.99, 1000.0][i % 4], "discount_rate": [0.1, None, 0.05, 0.0][i % 3]}
        for i in range(40)
    ]
    s = silver_of(spark, rows)
    first, second = s.filter(F.col("transaction_id") < "T2"), s.filter(F.col("transaction_id") >= "T2")
    sums, values = (build(first).unionByName(build(second)) for build in (marts.gold_sums, marts.gold_values))
    merged = marts.gold_from_state(sums, values)
    builders = (marts.daily_sales, marts.category_summary, marts.salesperson_summary)
    for table, build in zip(marts.GOLD_TABLES, builders):
        combined, direct = marts.rows_of_table(merged, table), build(s)
        assert combined.exceptAll(direct).count() == 0 and direct.exceptAll(combined).count() == 0
