"""Publish every layer as a named catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators.layers import to_silver
from saleslake.plans.history import GOLD_BUILDERS, gold_rows
from saleslake.sources.tables import read_table, write_table


def publish_layers(spark: SparkSession, bronze: DataFrame, schema: str) -> DataFrame:
    """Replace Bronze, Silver and the three Gold tables of ``schema``; the Gold rows.

    Each table is built from the stored one before it, so a step that fails stops
    the later ones.
    """
    write_table(bronze, f"{schema}.bronze_sales")
    write_table(to_silver(read_table(spark, f"{schema}.bronze_sales")), f"{schema}.silver_sales")
    for name, build in GOLD_BUILDERS.items():
        write_table(build(read_table(spark, f"{schema}.silver_sales")), f"{schema}.{name}")
    return gold_rows({name: read_table(spark, f"{schema}.{name}") for name in GOLD_BUILDERS})
