"""Ingest of landing CSV exports into Bronze, with a quarantine of bad lines.

Bad lines are reported and kept apart with their text; they do not stop the
ingest, and Bronze still gets one row per data line (unparseable values as
NULL), so nothing that arrived is lost. Every line is split once and written once:
Bronze shows all of these rows, the quarantine those with a problem.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from saleslake.plans.refresh import BRONZE, WriteResult
from saleslake.sources import landing_csv
from saleslake.sources.tables import Lake

LANDING_HEADERS = "landing_headers"
LANDING_QUARANTINE = "landing_quarantine"

log = logging.getLogger(__name__)


def parsed_landing(lake: Lake, lines: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows and problems of all data lines; stores the files' headers first."""
    lake.overwrite(landing_csv.file_headers(lines), LANDING_HEADERS)
    data = landing_csv.data_lines(landing_csv.with_headers(lines, lake.read(LANDING_HEADERS)))
    return landing_csv.rows_and_problems(data, at)


def ingest_landing(lake: Lake, lines: DataFrame, at: dt.datetime | None = None) -> tuple[WriteResult, WriteResult]:
    """Parse the exports into Bronze (adding new columns such as ``channel``
    to the stored table) and put the problem lines into the quarantine."""
    parsed = parsed_landing(lake, lines, at)
    bronze_columns = [c for c in parsed.columns if c not in landing_csv.PROBLEM_COLUMNS]
    counts = Observation("ingest")
    observed = parsed.withColumn("bad", F.col("problem").isNotNull()).observe(
        counts, F.count("*").alias("rows"), F.count("problem").alias("problems")
    )
    tables = {BRONZE: (bronze_columns, None), LANDING_QUARANTINE: (landing_csv.PROBLEM_COLUMNS, {"true"})}
    lake.overwrite_views(observed, "bad", tables)
    found = counts.get
    bronze = WriteResult(BRONZE, found["rows"], len(lake.schema(BRONZE)))
    quarantine = WriteResult(LANDING_QUARANTINE, found["problems"], len(landing_csv.PROBLEM_COLUMNS))
    log.info("ingest: %d Bronze rows, %d quarantined lines", bronze.row_count, quarantine.row_count)
    return bronze, quarantine


def reconcile_files(lake: Lake, lines: DataFrame) -> DataFrame:
    """Per file: what its lines hold against what the stored Bronze table holds of them.

    ``header_lines`` are the first line and later copies of it, ``data_lines`` the rest without blank
    ones. Over the columns the header names, ``missing_values`` are fields of data lines that
    are empty or absent; ``unparsed_values`` are the other NULLs of the file's Bronze
    rows, so values lost to parsing. ``extra_fields`` lie beyond the header's last column.
    """
    own = landing_csv.with_headers(lines, lake.read(LANDING_HEADERS)).withColumn("text", landing_csv.clean_line(F.col("line")))
    is_header, is_blank = F.col("text") == F.col("header"), F.trim("text") == ""
    kind = F.when(is_header, "header").when(is_blank, "blank").otherwise("data")
    fields = F.when(F.col("kind") == "data", landing_csv.csv_fields(F.col("text")))
    named = F.size("header_fields")
    held = own.withColumn("kind", kind).withColumn("fields", fields)
    filled = F.size(F.filter(F.slice("fields", F.lit(1), named), lambda f: f != ""))
    files = held.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("header", "blank", "data")],
        F.coalesce(F.sum(F.when(F.col("kind") == "data", named - filled)), F.lit(0)).alias("missing_values"),
        F.coalesce(F.sum(F.when(F.col("kind") == "data", F.greatest(F.size("fields") - named, F.lit(0)))), F.lit(0)).alias("extra_fields"),
    )
    columns = landing_csv.LANDING_EXPORT_COLUMNS
    stored = lake.read(BRONZE).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("bronze_rows"), F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).alias("nulls")
    )
    nulls = sum((F.when(F.col("header_pos")[c] > 0, F.col("nulls")[c]).otherwise(0) for c in columns), F.lit(0))
    return (
        files.join(lake.read(LANDING_HEADERS).select("file_name", "header_pos"), "file_name")
        .join(stored, "file_name", "left")
        .withColumn("bronze_rows", F.coalesce("bronze_rows", F.lit(0)))
        .select(
            "file_name", "line_count", "header_lines", "blank_lines", "data_lines", "bronze_rows",
            (F.col("data_lines") == F.col("bronze_rows")).alias("matches"), "missing_values",
            (F.coalesce(nulls, F.lit(0)) - F.col("missing_values")).alias("unparsed_values"), "extra_fields",
        )
    )
