"""Count tokens per document in flat token files.

A file is a bare run of 16-bit token ids with an end-of-document id after each
document and no index. Tasks search blocks of all files at once; documents that
cross block boundaries are stitched with a running scan over one small row per
block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.common import stage

WIDTH = 2


def count_document_tokens(spark: SparkSession, path: str, separator: int, block_tokens: int = 1 << 22) -> DataFrame:
    """(file, position, start, n_tokens, ended): one row per document of the files below ``path``.

    ``position`` counts documents in a file from 0, ``start`` is the first
    token's offset. Tokens after a file's last separator are a document that
    has not ``ended``. Empty documents count; an empty file has none. Files are
    opened with Arrow, so ``path`` must lie on a file system that it supports.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, block in batch.itertuples(index=False):
                store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                with store.open_input_file(name) as f:
                    data = f.read_at(block_tokens * WIDTH, block * block_tokens * WIDTH)
                ends = np.flatnonzero(np.frombuffer(data, dtype="<u2") == separator) + block * block_tokens
                yield pd.DataFrame({"file": [file], "block": [block], "ends": [ends.astype(np.int64)]})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(
        F.col("path").alias("file"), (F.col("length") / WIDTH).cast("long").alias("n")
    ).where(F.col("n") > 0)
    blocks = files.select("file", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block_tokens))).alias("block"))
    found = stage(
        blocks.repartition("file", "block").mapInPandas(search, "file string, block long, ends array<long>"), "separators"
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    edges = found.select("file", "block", F.size("ends").alias("n_ends"), F.array_max("ends").alias("last"))
    carried = edges.select(
        "file", "block",
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("seen"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
    )
    # Each end is paired with the place after the end before it.
    starts = F.slice(F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)), F.lit(1), F.size("ends"))
    ended = found.join(carried, ["file", "block"]).select(
        "file", "seen", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "d")
    ).select(
        "file", (F.col("seen") + F.col("i")).alias("position"), "d.start",
        (F.col("d.end") - F.col("d.start")).alias("n_tokens"), F.lit(True).alias("ended"),
    )
    tails = edges.groupBy("file").agg(F.sum("n_ends").alias("position"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    tails = tails.join(files, "file").where(F.col("n") > F.col("start")).select(
        "file", "position", "start", (F.col("n") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended")
    )
    return ended.unionByName(tails)
