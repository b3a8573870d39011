"""Tables stay whole when a write stops half-way, and parsers on hard values."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from saleslake.functions import csv_fields, parsing
from saleslake.operators import analytics, forecast
from saleslake.plans import incremental
from saleslake.sources.tables import Lake, write_table
from tests.rows import landing_frame


def failing_rows(spark):
    """Rows that fail while they are written."""
    return spark.range(2).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))


def test_a_failed_write_keeps_the_old_table(spark):
    lake = Lake.fresh(spark)
    lake.overwrite(spark.range(3), "t")
    lake.overwrite_parts(spark.range(4).withColumn("p", F.col("id") % 2), "parts", "p")
    for write in (
        lambda: lake.overwrite(failing_rows(spark), "t"),
        lambda: lake.overwrite_merging_schema(failing_rows(spark), "t"),
        lambda: lake.overwrite_parts(failing_rows(spark).withColumn("p", F.lit(1)), "parts", "p"),
    ):
        with pytest.raises(Exception):
            write()
    assert lake.read("t").count() == 3 and lake.read("parts").count() == 4
    with pytest.raises(Exception):
        lake.overwrite(failing_rows(spark), "new")
    assert not lake.exists("new")


@pytest.mark.parametrize("folders", [3, 40])
def test_parts_are_written_without_sorting_their_rows(spark, monkeypatch, folders):
    lake, setting = Lake.fresh(spark), "spark.sql.maxConcurrentOutputFileWriters"
    before, write, seen = spark.conf.get(setting), lake._write_by, []

    def noted(*args):
        seen.append(int(spark.conf.get(setting)))  # at 0 every task sorts all of its rows first
        return write(*args)

    monkeypatch.setattr(lake, "_write_by", noted)
    rows = spark.range(200).coalesce(1).withColumn("p", F.when(F.col("id") > 9, F.col("id") % folders))
    lake.overwrite_parts(rows, "t", "p")
    assert seen[0] > 0 and spark.conf.get(setting) == before
    assert len(lake.parts("t")) == folders + 1
    assert sorted(r.id for r in lake.read("t").collect()) == list(range(200))
    assert {r.id for r in lake.read("t", ["__HIVE_DEFAULT_PARTITION__"]).collect()} == set(range(10))
    assert {r.id % folders for r in lake.read("t", ["1"]).collect()} == {1}


def test_a_reader_sees_one_version_or_the_next(spark, monkeypatch):
    lake, seen = Lake.fresh(spark), []
    lake.overwrite(spark.range(3), "t")
    started = lake.read("t")
    publish = lake._publish

    def read_before_and_after(name, *args, **kwargs):
        seen.append(lake.read("t").count())  # all new rows are written, but not shown yet
        publish(name, *args, **kwargs)
        seen.append(lake.read("t").count())

    monkeypatch.setattr(lake, "_publish", read_before_and_after)
    lake.overwrite(spark.range(10), "t")
    lake.overwrite(lake.read("t").where("id > 0"), "t")
    assert seen == [3, 10, 10, 9] and started.count() == 3


def test_writers_of_different_parts_keep_each_others(spark, monkeypatch):
    lake = Lake.fresh(spark)
    lake.write_part(spark.range(1), "t", "a")
    latest, late = lake._latest, []

    def with_a_rival(name):
        found = latest(name)
        if not late:  # another writer publishes after this one looked
            late.append(True)
            Lake(spark, lake.root).write_part(spark.range(2), "t", "b")
        return found

    monkeypatch.setattr(lake, "_latest", with_a_rival)
    lake.write_part(spark.range(4), "t", "c")
    assert sorted(lake.parts("t")) == ["a", "b", "c"] and lake.read("t").count() == 7


def test_a_failed_catalog_write_keeps_the_old_rows(spark):
    write_table(spark.range(3), "kept_test.t")
    started = spark.table("kept_test.t")
    with pytest.raises(Exception):
        write_table(failing_rows(spark), "kept_test.t")
    assert spark.table("kept_test.t").count() == 3
    write_table(spark.range(5), "kept_test.t")
    assert spark.table("kept_test.t").count() == 5 and started.count() == 3


def sorted_tables(lake):
    return {name: sorted(map(str, table.collect())) for name, table in incremental.layer_tables(lake).items()}


def test_a_rerun_day_with_a_corrected_date_equals_a_full_run(spark):
    def rows(date):
        return landing_frame(spark, [{}, {"transaction_id": "T2", "transaction_date": date, "category": str(date.day)}])

    day, at = [dt.date(2024, 3, 18)], dt.datetime(2024, 4, 1)
    rerun, fresh = Lake.fresh(spark), Lake.fresh(spark)
    for date in (dt.date(2024, 3, 15), dt.date(2024, 3, 16)):
        incremental.refresh_landing_days(rerun, rows(date), day, at)
    incremental.refresh_landing_days(fresh, rows(dt.date(2024, 3, 16)), day, at)
    assert sorted_tables(rerun) == sorted_tables(fresh)


def test_a_day_of_a_first_load_can_be_corrected(spark):
    days, at = [dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 1)], dt.datetime(2024, 5, 1)

    def rows(amount, last):
        landed = [dt.datetime(d.year, d.month, d.day, 5) for d in days[:last]]
        return landing_frame(spark, [{"landed_at": t, "customer_id": str(t.day), "total_amount": amount if t.day == 31 else 1.0} for t in landed])

    rerun, fresh = Lake.fresh(spark), Lake.fresh(spark)
    incremental.refresh_landing_days(rerun, rows(5.0, 3), days, at)
    incremental.refresh_landing_days(rerun, rows(7.0, 3), days[1:2], at)
    incremental.refresh_landing_days(rerun, rows(7.0, 2), days[2:], at)  # the last day lost its rows
    incremental.refresh_landing_days(fresh, rows(7.0, 2), days, at)
    assert sorted_tables(rerun) == sorted_tables(fresh)
    assert incremental.stored_days(rerun) == set(days[:2])


def test_csv_lines_split_as_the_csv_module_does(spark):
    lines = [",2024-01-01,Desk,x", '"' + "a,b" * 30_000 + '",x', '"say ""hi""",,', "a", ",", 'x,"y""z",'] + ['"' + '""' * 50_000 + '"']
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r.f for r in frame.select("i", csv_fields("line").alias("f")).orderBy("i").collect()]
    csv.field_size_limit(10**6)
    assert got == [next(csv.reader([x])) for x in lines]


def test_order_values(spark):
    frame = spark.createDataFrame(
        [("2025-03-14 n/a", "\t5", "\t2.50 "), ("\t2025-03-14T10:20:30", "5\n", "2.505"), ("2025-03-14 10:20", "", "x")],
        "d string, n string, p string",
    )
    got = frame.select(parsing.parse_iso_date("d"), parsing.parse_whole_number("n"), parsing.parse_decimal_text("p").cast("string"))
    day = dt.date(2025, 3, 14)
    assert [tuple(r) for r in got.collect()] == [(None, 5, "2.50"), (day, 5, "2.51"), (day, None, None)]


def test_mean_purchases_are_rounded_once(spark):
    # 20,101 purchases of 20,001 customers: 1.00499 each.
    sales = spark.range(20_101).select(F.lit("a").alias("category"), (F.col("id") % 20_001).cast("string").alias("customer_id"))
    assert str(analytics.category_loyalty(sales).first().avg_purchases_per_customer) == "1.00"


def test_forecast_of_a_short_sparse_history(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=5 * i), 10.0, 9.0) for i in range(10)]
    daily = spark.createDataFrame(days, "transaction_date date, total_sales double, net_sales double")
    for history, value in ((daily, 10.0), (daily.limit(1), 10.0)):
        rows = forecast.daily_forecast(history, horizon=3).collect()
        assert [round(r.forecast_total_sales, 6) for r in rows] == [value] * 3
