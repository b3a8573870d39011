"""Reading CSV files, path tables and catalog tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from saleslake.sources import Lake, SchemaConflictError, read_csv, read_table, write_table


def test_read_csv_keeps_inch_mark_and_nulls_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "sales.csv")
    # Made-up export rows for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("transaction_id,product_name,quantity,total_amount\n")
        fh.write('TXN000000000001,Pipe 3",2,10.50\n')
        fh.write('TXN000000000002,"Desk, ""Oak""",,20\n')
    inferred = read_csv(spark, path)
    rows = {r.transaction_id: r for r in inferred.collect()}
    assert rows["TXN000000000001"].product_name == 'Pipe 3"'
    assert rows["TXN000000000002"].product_name == 'Desk, "Oak"'
    assert rows["TXN000000000002"].quantity is None
    assert dict(inferred.dtypes)["quantity"] == "int"
    typed = read_csv(spark, path, "transaction_id string, product_name string, quantity int, total_amount double")
    assert typed.count() == 2


def test_lake_views_expose_tables_to_sql(spark):
    lake = Lake.fresh(spark)
    lake.overwrite(spark.createDataFrame([(1,), (2,)], "n int"), "numbers_table")
    lake.register_views("numbers_table")
    assert spark.sql("select sum(n) from numbers_table").first()[0] == 3


def test_catalog_tables_overwrite_and_merge_schema(spark):
    write_table(spark.createDataFrame([(1, "x")], "a int, b string"), "sales_test.t")
    write_table(spark.createDataFrame([(2, "y")], "a int, b string"), "sales_test.t")
    assert [tuple(r) for r in read_table(spark, "sales_test.t").collect()] == [(2, "y")]
    write_table(spark.createDataFrame([(3, 1.5)], "a int, c double"), "sales_test.t", merge_schema=True)
    assert read_table(spark, "sales_test.t").columns == ["a", "b", "c"]
    assert [tuple(r) for r in read_table(spark, "sales_test.t").collect()] == [(3, None, 1.5)]
    with pytest.raises(SchemaConflictError):
        write_table(spark.createDataFrame([("4",)], "a string"), "sales_test.t", merge_schema=True)
    assert read_table(spark, "sales_test.t").count() == 1
