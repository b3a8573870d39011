"""One write for Bronze and quarantine, and files compared with what Bronze holds."""

from __future__ import annotations

import csv
import os
import re

import pandas as pd
import pytest

from saleslake import jobs
from saleslake.plans import ingest, refresh
from saleslake.schemas import TRANSACTION_COLUMNS
from saleslake.sources.tables import Lake
from tests.conftest import assert_same_rows, spark_rows

HEADER = ",".join(TRANSACTION_COLUMNS)


def lines_of(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_bronze_and_quarantine_come_from_one_write(spark):
    lake = Lake.fresh(spark)
    good = "T1,2024-01-01,Desk,Office,1,100,100,C1,Kanto,S1,sato,0.1,Cash,Completed"
    first = lines_of(spark, {"a.csv": [HEADER, good, good.replace("2024-01-01", "soon"), "T2,2024-01-02"]})
    bronze, quarantine = ingest.ingest_landing(lake, first)
    assert (bronze.row_count, bronze.column_count, quarantine.row_count) == (3, 18, 2)
    problems = {(r.line_no, r.problem, r.line[:2]) for r in lake.read(ingest.LANDING_QUARANTINE).collect()}
    assert problems == {(3, "bad_value", "T1"), (4, "field_count", "T2")}
    assert lake.read(refresh.BRONZE).where("transaction_date is null").count() == 1
    # The next run replaces both and adds the new column; without bad lines the quarantine is empty.
    second = lines_of(spark, {"b.csv": [HEADER + ",channel", good + ",online"]})
    for _ in range(2):
        ingest.ingest_landing(lake, second)
        assert [r.channel for r in lake.read(refresh.BRONZE).collect()] == ["online"]
        assert lake.read(ingest.LANDING_QUARANTINE).count() == 0


def test_each_line_is_split_once(spark, data_root):
    lines = jobs.landing_lines(spark, os.path.join(data_root, "sf0.001"))
    plan = ingest.parsed_landing(Lake.fresh(spark), lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    physical = ingest.parsed_landing(Lake.fresh(spark), lines)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical


def expected_report(lines: pd.DataFrame):
    """The report from the csv module, apart from what only Bronze knows."""
    for name, own in lines.sort_values("line_no").groupby("file_name"):
        texts = [re.sub("\r$", "", t.removeprefix("﻿")) for t in own.line]
        header = next(csv.reader([texts[0]]))
        data = [t for t in texts if t != texts[0] and t.strip(" ")]
        fields = [next(csv.reader([t])) for t in data]
        yield {
            "file_name": name, "line_count": len(texts), "header_lines": texts.count(texts[0]),
            "blank_lines": sum(not t.strip(" ") for t in texts), "data_lines": len(data), "bronze_rows": len(data), "matches": True,
            "missing_values": sum(i >= len(f) or not f[i] for f in fields for i in range(len(header))),
            "extra_fields": sum(max(len(f) - len(header), 0) for f in fields),
        }


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_files_against_bronze(spark, data_root, which):
    folder, lake = os.path.join(data_root, which), Lake.fresh(spark)
    report = jobs.reconcile_files_to_bronze(spark, folder, lake)
    expected = list(expected_report(pd.read_parquet(f"{folder}/landing_files.parquet")))
    assert_same_rows(spark_rows(report), expected, list(expected[0]))
    rows = report.collect()
    assert all(r.unparsed_values >= 0 for r in rows)
    # Values lost to parsing are those that the quarantine's typed columns or extra rules reject.
    assert sum(r.unparsed_values for r in rows) > 0
    assert all(r.header_lines + r.blank_lines + r.data_lines == r.line_count for r in rows)


def test_lost_and_missing_values_are_told_apart(spark):
    lake = Lake.fresh(spark)
    row = "T1,soon,Desk,,one,100,100,C1,Kanto,S1,sato,0.1,Cash,Completed"
    lines = lines_of(spark, {"a.csv": [HEADER, row, row + ",x,y", "T2", "", HEADER], "empty.csv": [HEADER]})
    ingest.ingest_landing(lake, lines)
    got = {r.file_name: tuple(r)[1:] for r in ingest.reconcile_files(lake, lines).collect()}
    assert got == {"a.csv": (6, 2, 1, 3, 3, True, 1 + 1 + 13, 4, 2), "empty.csv": (1, 1, 0, 0, 0, True, 0, 0, 0)}
