"""Scans of source data: Parquet extracts and headered CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``source_dir``.

    Column pruning and predicate pushdown reach the Parquet reader because
    callers only select and filter on the returned frame.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read headered CSV files; infer types unless a schema is given.

    Inference costs an extra pass over the files, so production refreshes
    pass the known schema. Doubled quotes escape quotes inside quoted fields.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
