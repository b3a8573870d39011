"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node in ``links`` (a, b); the label is the component's least node.

    Each round hooks larger neighbours, then smaller ones, to the least
    neighbour. The number of rounds grows with the logarithm of the component
    size, also for chains, and no component is gathered in one task.
    """

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = both.where("v > u").join(least(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = least(edges)
        edges = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            low.select("u", F.col("m").alias("v"))
        )
        edges = stage(edges.where("u <> v").distinct(), "links")
        if (now := state(edges)) == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )
