"""Landing CSV exports, held one physical line per row, parsed into Bronze.

Input rows are ``(file_name, line_no, line)``. Each file's first line is
its header; fields are matched to columns by header name, so files that add
a column (such as ``channel``) or reorder columns parse the same way.

Everything runs as column expressions: lines are split with a quoting-aware
regular expression and typed with strict parsers. The only exchange is the
per-file header lookup (line 1 of each file, one small row per file), which
adaptive execution broadcasts when it is small; otherwise it becomes a join by
file whose skewed partitions adaptive execution splits. A file is never
gathered into one task, so a huge export parallelises like any other input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.parsing import csv_fields, strict_date, strict_decimal, strict_int
from saleslake.schemas import TRANSACTION_COLUMNS, TRANSACTION_TYPES

# Columns a landing export may carry, in Bronze order.
LANDING_EXPORT_COLUMNS = TRANSACTION_COLUMNS + ["channel"]

BYTE_ORDER_MARK = "﻿"


def _typed(value: Column, type_name: str) -> Column:
    """Strictly typed value of one field; empty or unparseable gives NULL."""
    if type_name == "date":
        return strict_date(value)
    if type_name == "int":
        return strict_int(value)
    if type_name == "double":
        return strict_decimal(value, "double")
    return F.when(value != "", value)


def _column_types() -> dict[str, str]:
    return {**TRANSACTION_TYPES, "channel": "string"}


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", ""), "\r$", "")


def header_facts(headers: DataFrame) -> DataFrame:
    """Facts of each file's header (file_name, line), computed once per file rather than per line:
    its text, its field names, and the 1-based position of each known column (0 where it lacks it)."""
    header = clean_line(F.col("line"))
    names = F.transform(csv_fields(header), lambda h: F.trim(h))
    position = F.struct(*[F.array_position(names, F.lit(c)).cast("int").alias(c) for c in LANDING_EXPORT_COLUMNS])
    return headers.select("file_name", header.alias("header"), names.alias("header_fields"), position.alias("header_pos"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Header facts of every file. Line numbers are 1-based, so a file's header is its line 1:
    a filter the Parquet scan applies, with no aggregation over the lines."""
    return header_facts(lines.filter(F.col("line_no") == 1))


def with_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Each line with its file's header facts.

    Stored ``headers`` have a known size, so that Spark sends them to the lines instead
    of shuffling the lines.
    """
    return lines.join(file_headers(lines) if headers is None else headers, "file_name")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only: not the header, not blank, not a repeated header.

    ``lines`` carries the header facts (see ``with_headers``). Adds ``text``
    (the cleaned line) and ``fields``.
    """
    text = lines.withColumn("text", clean_line(F.col("line")))
    data = text.filter((F.trim(F.col("text")) != "") & (F.col("text") != F.col("header")))
    return data.withColumn("fields", csv_fields(F.col("text")))


def _field(name: str) -> Column:
    """The raw text of column ``name`` on a line, NULL if absent or missing."""
    pos = F.col("header_pos")[name]
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def parse_exports(lines: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows from landing lines: the 14 transaction columns typed as
    landed transactions are, ``channel`` (NULL where the header lacks it),
    ``source_file``, ``ingestion_timestamp`` (one value per run) and
    ``processing_date``. Missing trailing fields are NULL; extra fields are
    ignored; repeated data lines are kept."""
    return bronze_rows(data_lines(with_headers(lines)), at)


def bronze_rows(data: DataFrame, at: dt.datetime | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """Typed Bronze rows of data lines (as ``data_lines`` returns them), with the columns ``also`` at the end."""
    types = _column_types()
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return data.select(
        *[_typed(_field(c), types[c]).cast(types[c]).alias(c) for c in LANDING_EXPORT_COLUMNS],
        F.col("file_name").alias("source_file"),
        stamp.alias("ingestion_timestamp"),
        _typed(_field("transaction_date"), "date").alias("processing_date"),
        *also,
    )


# Columns whose non-empty text must parse as their type.
TYPED_EXPORT_COLUMNS = ("transaction_date", "quantity", "unit_price", "total_amount", "discount_rate")


def bad_lines(lines: DataFrame, typed_columns: Sequence[str] = TYPED_EXPORT_COLUMNS) -> DataFrame:
    """Data lines with a problem: ``field_count`` when the number of fields
    differs from the header's, else ``bad_value`` when a non-empty field
    fails its column's type. Carries the line text for quarantine."""
    return problem_lines(data_lines(with_headers(lines)), typed_columns)


def _problem(typed_columns: Sequence[str]) -> Column:
    types = _column_types()
    failed = [
        (_field(c) != "") & _typed(_field(c), types[c]).isNull() for c in typed_columns
    ]
    any_failed = F.coalesce(F.greatest(*[F.coalesce(f, F.lit(False)) for f in failed]), F.lit(False))
    return F.when(F.size("fields") != F.size("header_fields"), "field_count").when(any_failed, "bad_value")


PROBLEM_COLUMNS = ["file_name", "line_no", "problem", "line"]


def problem_lines(data: DataFrame, typed_columns: Sequence[str] = TYPED_EXPORT_COLUMNS) -> DataFrame:
    """Problem lines among data lines (as ``data_lines`` returns them)."""
    report = F.struct("file_name", F.col("line_no").cast("int").alias("line_no"), _problem(typed_columns).alias("problem"), "line")
    # Keeping only problem lines inside the generator, rather than with a
    # filter, stops the optimizer from pushing the predicate below the split
    # and evaluating the split once per referenced field.
    return data.select(
        F.explode(F.filter(F.array(report), lambda r: r["problem"].isNotNull())).alias("r")
    ).select("r.*")


def rows_and_problems(data: DataFrame, at: dt.datetime | None = None, typed_columns: Sequence[str] = TYPED_EXPORT_COLUMNS) -> DataFrame:
    """Bronze rows of data lines with PROBLEM_COLUMNS beside them, from one split of each line.

    ``problem`` and ``line`` are NULL for lines without a problem.
    """
    problem = data.withColumn("problem", _problem(typed_columns))
    text = F.when(F.col("problem").isNotNull(), F.col("line"))
    return bronze_rows(problem, at, [F.col("file_name"), F.col("line_no").cast("int").alias("line_no"), F.col("problem"), text.alias("line")])


# Candidate types in the order an inferring reader tries them.
INFERENCE_ORDER = ("int", "bigint", "double", "date", "timestamp", "boolean")


def _parses_as(value: Column, type_name: str) -> Column:
    if type_name == "int":
        return strict_int(value).isNotNull()
    if type_name == "bigint":
        return F.when(value.rlike(r"^[+-]?\d+$"), value.try_cast("bigint")).isNotNull()
    if type_name == "double":
        return strict_decimal(value, "double").isNotNull()
    if type_name == "date":
        return strict_date(value).isNotNull()
    if type_name == "timestamp":
        return F.when(
            value.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"), F.try_to_timestamp(value)
        ).isNotNull()
    return F.lower(value).isin("true", "false")


def infer_schema(lines: DataFrame) -> DataFrame:
    """Column names from the headers and a type inferred from all values.

    One row per header name (in first-seen header position): how many files
    carry it, how many non-empty values it has, and the first type of
    int, bigint, double, date, timestamp, boolean that every non-empty value
    parses as (else string). ``best_type_share`` is the share of non-empty
    values that parse as the most specific type most of them fit, which tells
    a dirty column from a text column.
    """
    data = data_lines(with_headers(lines))
    cells = data.select(
        "file_name",
        F.posexplode("fields").alias("pos", "value"),
        "header_fields",
    ).select(
        "file_name",
        (F.col("pos") + 1).alias("ordinal"),
        F.try_element_at("header_fields", (F.col("pos") + 1).cast("int")).alias("column_name"),
        "value",
    ).filter(F.col("column_name").isNotNull())
    non_empty = F.col("value") != ""
    stats = cells.groupBy("column_name").agg(
        F.min("ordinal").alias("ordinal"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(non_empty).alias("non_empty_values"),
        *[F.count_if(non_empty & _parses_as(F.col("value"), t)).alias(f"n_{t}") for t in INFERENCE_ORDER],
    )
    n = F.col("non_empty_values")
    inferred = F.lit("string")
    for t in reversed(INFERENCE_ORDER):
        inferred = F.when((n > 0) & (F.col(f"n_{t}") == n), F.lit(t)).otherwise(inferred)
    best = F.greatest(*[F.col(f"n_{t}") for t in INFERENCE_ORDER])
    return stats.select(
        "column_name",
        "ordinal",
        "files",
        "non_empty_values",
        inferred.alias("inferred_type"),
        F.round(F.try_divide(best.cast("double"), n), 4).alias("best_type_share"),
    ).orderBy("ordinal", "column_name")
