"""The landing CSV parser against a plain-Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from saleslake.sources import landing_csv
from tests.conftest import assert_same_rows, spark_rows

TYPES = {"transaction_date": "date", "quantity": "int", "unit_price": "double", "total_amount": "double",
         "discount_rate": "double"}


def _typed(text, kind):
    if text is None or text == "":
        return None
    if kind == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "int":
        return int(text) if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31 else None
    if kind == "double":
        return float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) else None
    return text


def brute_force(path):
    """(bronze rows, problem rows) parsed with Python's csv module."""
    pdf = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    bronze, problems = [], []
    for fn, g in pdf.groupby("file_name"):
        rows = list(g.itertuples())
        def clean(s):
            return s.lstrip("\ufeff").removesuffix("\r")

        header = [h.strip() for h in next(csv.reader([clean(rows[0].line)]))]
        for r in rows[1:]:
            text = clean(r.line)
            if text.strip() == "" or text == clean(rows[0].line):
                continue
            fields = next(csv.reader([text]))
            values = {}
            for col in landing_csv.LANDING_EXPORT_COLUMNS:
                raw = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                values[col] = _typed(raw, TYPES.get(col, "string"))
            bronze.append({**values, "source_file": fn})
            if len(fields) != len(header):
                problems.append({"file_name": fn, "line_no": r.line_no, "problem": "field_count"})
            elif any(
                col in header and fields[header.index(col)] != ""
                and _typed(fields[header.index(col)], kind) is None
                for col, kind in TYPES.items()
            ):
                problems.append({"file_name": fn, "line_no": r.line_no, "problem": "bad_value"})
    return bronze, problems


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_python_csv(spark, data_root, folder):
    path = os.path.join(data_root, folder, "landing_files.parquet")
    lines = spark.read.parquet(path)
    bronze, problems = brute_force(path)
    cols = landing_csv.LANDING_EXPORT_COLUMNS + ["source_file"]
    assert_same_rows(spark_rows(landing_csv.parse_exports(lines).select(*cols)), bronze, cols)
    assert_same_rows(
        spark_rows(landing_csv.bad_lines(lines).drop("line")), problems, ["file_name", "line_no", "problem"]
    )


def test_quoting_rules(spark):
    # Made-up export lines covering the quoting cases.
    header = "transaction_id,transaction_date,product_name,category,quantity,unit_price,total_amount"
    lines = [
        "\ufeff" + header + "\r",
        'T1,2024-01-02,Display 27",Office,1,2.50,2.50\r',
        'T2,2024-01-02,"Desk, ""Oak""",Office,1,"1,200.00",3',
        "",
        header,
        'T3,2024-01-02,"Open quote, never closed',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    out = {r.transaction_id: r for r in landing_csv.parse_exports(df).collect()}
    assert set(out) == {"T1", "T2", "T3"}
    assert out["T1"].product_name == 'Display 27"' and out["T1"].unit_price == 2.5
    assert out["T2"].product_name == 'Desk, "Oak"' and out["T2"].unit_price is None
    assert out["T3"].product_name == "Open quote, never closed" and out["T3"].channel is None
    bad = {r.line_no: r.problem for r in landing_csv.bad_lines(df).collect()}
    assert bad == {3: "bad_value", 6: "field_count"}
