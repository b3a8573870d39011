"""Version history, cleansed layers, catalog tables, and profiles by hand-worked values."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators import baskets, customers, layers, quality
from saleslake.plans import catalog, history, merge
from saleslake.schemas import TRANSACTION_COLUMNS
from saleslake.sources import landing_csv
from saleslake.sources.tables import Lake
from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tests.rows import landing_frame


def at(day):
    return dt.datetime(2024, 5, day)


def test_white_space_goes_from_either_end_whatever_stands_at_the_other(spark):
    spaces = list(history.WHITE_SPACE)
    texts = [t for w in spaces for t in (f"A{w}b{w}", f"{w}A{w}b", f"É{w}b{w}", f"{w}~{w}É")]
    out = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", history._tidy("t").alias("t"))
    expected = [t for w in spaces for t in (f"a{w}b", f"a{w}b", f"é{w}b", f"~{w}é")]
    assert [r.t for r in out.orderBy("i").collect()] == expected


def test_cleansed_gold_tables_are_written_together(spark, tmp_path, monkeypatch):
    together = []
    write = history.write_together
    monkeypatch.setattr(history, "write_together", lambda lake, tables: together.append(set(tables)) or write(lake, tables))
    sale = merge.landed_versions(landing_frame(spark, [{"landed_at": at(1)}]))
    out = history.refresh_cleansed(Lake(spark, str(tmp_path)), sale).collect()
    assert together == [{f"{name}_cleansed" for name in history.GOLD_BUILDERS}]
    assert [r.transaction_count for r in out] == [1, 1, 1]


def test_tidy_text_is_trimmed_at_its_ends(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    texts = [f"{s}A{s}b{s}\n" for s in spaces] + ["".join(spaces), "", None, "\u200bX"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(history._tidy("t").alias("t"))
    assert [r.t for r in out.collect()] == [f"a{s}b" for s in spaces] + [None, None, None, "\u200bx"]
    assert "regexp" not in out._jdf.queryExecution().executedPlan().toString()


def test_versions_have_periods(spark):
    rows = [
        {"landed_at": at(3), "total_amount": 12.0},
        {"landed_at": at(1)},
        {"landed_at": at(1)},
        {"landed_at": at(2)},
        {"landed_at": at(3), "total_amount": 11.0},
        {"landed_at": at(4), "total_amount": None},
        {"transaction_id": None},
    ]
    out = history.version_history(merge.landed_versions(landing_frame(spark, rows))).orderBy("version_no").collect()
    assert [(r.version_no, r.valid_from, r.valid_to, r.is_current) for r in out] == [
        (1, at(1), at(3), False), (2, at(3), at(4), False), (3, at(4), None, True)
    ]
    assert [r.total_amount and float(r.total_amount) for r in out] == [10.0, 12.0, None]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_history_matches_brute_force(spark, data_root, which):
    folder = os.path.join(data_root, which)
    land = pd.read_parquet(f"{folder}/txn_landing.parquet").assign(channel=None, kind=0).rename(columns={"landed_at": "stamp"})
    amend = pd.read_parquet(f"{folder}/txn_amendments.parquet").assign(kind=1).rename(columns={"amended_at": "stamp"})
    content = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"] + ["channel"]
    order = ["kind", "status", "total_amount"] + [c for c in content if c not in ("status", "total_amount")]
    best = {}
    for frame in (land, amend):
        for r in frame[frame.transaction_id.notna()].to_dict("records"):
            key = (r["transaction_id"], r["stamp"])
            rank = tuple((False, 0) if pd.isna(r[c]) else (True, r[c]) for c in order)
            best[key] = max(best.get(key, rank), rank)
    expected, last = [], {}
    for (key, stamp), rank in sorted(best.items()):
        if last.get(key) != rank[1:]:
            expected.append((key, stamp.to_pydatetime().replace(tzinfo=None)))
        last[key] = rank[1:]
    out = jobs.transaction_version_history(spark, folder).select("transaction_id", F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert sorted(tuple(r) for r in out.collect()) == [(k, s.strftime("%Y-%m-%d %H:%M:%S.%f")) for k, s in expected]


def test_cleansed_layers(spark):
    rows = [
        {"transaction_id": "A", "category": "\t Office　", "customer_id": " C1"},
        {"transaction_id": "B", "category": "OFFICE", "customer_id": "c1 "},
        {"transaction_id": "C", "customer_id": " \t"},
        {"transaction_id": "D", "total_amount": None},
    ]
    out = history.refresh_cleansed(Lake.fresh(spark), merge.landed_versions(landing_frame(spark, rows)))
    found = {(r.table_name, r.group_value, r.region): (r.transaction_count, r.unique_customers, float(r.net_sales)) for r in out.collect()}
    assert found == {
        ("gold_daily_sales", "2024-03-17", None): (2, 1, 20.0),
        ("gold_category_summary", "office", None): (2, 1, 20.0),
        ("gold_salesperson_ranking", "sato", "kanto"): (2, 1, 20.0),
    }


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.customer_cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.cross_sell_pairs, baskets.CROSS_SELL_SQL),
    (jobs.customer_value_scores, customers.VALUE_SCORES_SQL),
])
def test_customer_reports_match_sql(spark, data_root, which, job, sql):
    lake = Lake.fresh(spark)
    out = job(spark, os.path.join(data_root, which), lake)
    con = duckdb.connect()
    (files,) = [f.removeprefix("file:") for f in lake.parts(history.CLEANSED_SILVER).values()]
    con.execute(f"CREATE VIEW silver AS SELECT * FROM read_parquet('{files}/*.parquet')")
    expected, columns = duck_rows(con, sql)
    assert expected
    assert_same_rows(spark_rows(out), expected, columns)


def purchases(spark, bought):
    """Silver rows of (customer, product, day) purchases of 1 each."""
    rows = [{"customer_id": c, "product_name": p, "transaction_date": dt.date(2024, 1, d), "total_amount": 1.0} for c, p, d in bought]
    return layers.silver_from_landing(landing_frame(spark, rows))


def test_pairs_at_the_limit_and_few_customers(spark):
    # Of 100 customers one buys both a and b, exactly 1%; c has no name.
    silver = purchases(spark, [(str(i), "a" if i else "b", 1) for i in range(100)] + [("0", "a", 2), ("0", "a", 3), ("0", None, 3)])
    (row,) = baskets.cross_sell_pairs(silver).collect()
    assert tuple(row) == ("a", "b", 100, 1, 1, 1.0)
    assert baskets.cross_sell_pairs(silver, 0.011).count() == 0
    assert baskets.cross_sell_pairs(silver.limit(0)).count() == 0 and customers.value_scores(silver.limit(0)).count() == 0
    scores = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in customers.value_scores(silver).collect()}
    assert scores == {str(i): (1, 1, 1) if i else (5, 5, 5) for i in range(100)}


def test_exports_to_catalog_tables(spark):
    header = ",".join(TRANSACTION_COLUMNS)
    lines = [
        header,
        "T1,2024-01-01,Desk,Office,1,100,100,C1,Kanto,S1,sato,0.1,Cash,Completed",
        'T2,2024-01-02,"Desk, tall",Office,2,50,100,C2,Kanto,S1,sato,0,Cash,Completed',
    ]
    frame = spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no int, line string")
    for _ in range(2):
        out = catalog.publish_layers(spark, landing_csv.parse_exports(frame), "exports_test")
        assert sorted((r.table_name, r.group_value, float(r.net_sales)) for r in out.collect()) == [
            ("gold_category_summary", "Office", 190.0),
            ("gold_daily_sales", "2024-01-01", 90.0),
            ("gold_daily_sales", "2024-01-02", 100.0),
            ("gold_salesperson_ranking", "sato", 190.0),
        ]
    assert spark.table("exports_test.silver_sales").count() == 2
    types = {r.column_name: (r.inferred_type, r.non_empty_values) for r in landing_csv.infer_schema(frame).collect()}
    assert types["transaction_date"] == ("date", 2) and types["quantity"] == ("int", 2)
    assert types["discount_rate"] == ("double", 2) and types["product_name"] == ("string", 2)


def test_summary_and_reconciliation(spark):
    landed = landing_frame(spark, [{"quantity": 1}, {"quantity": 3}, {"quantity": None, "region": None}])
    (row,) = quality.summary_stats(landed, "bronze", ["quantity"]).collect()
    assert tuple(row) == ("bronze", "quantity", 2, 2.0, pytest.approx(2**0.5), 1.0, 3.0)
    bronze = layers.to_bronze(landed)
    found = {r.metric: tuple(r)[1:] for r in quality.reconcile(bronze, layers.to_silver(bronze)).collect()}
    assert found["row_count"] == (3, 3, True)
    assert found["null_count:region"] == (1, 1, True)
    assert found["null_count:source_file"] == (0, None, False)
    assert found["null_count:net_sales_amount"] == (None, 0, False)
