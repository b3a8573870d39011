"""Remove boilerplate lines: lines that many documents share.

Line keys are counted in levelled sorted runs. Each batch of documents leaves
one run of (key, documents); when a level holds ``fanout`` runs they are merged
into one run of the next level, so every count is rewritten only
logarithmically often. A new batch is anti-joined with the keys that the runs
already hold often enough, so a line known to be boilerplate is never stored
again. It is counted before that, so a very common line moves as one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import SPACES, digest, let, stage, text_or_empty

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key_text(line: Column) -> Column:
    """A line without surrounding white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


class LineRuns:
    """Documents per line key, in levelled runs sorted by key.

    ``levels`` maps a level to its runs, each a DataFrame of stored rows
    (key binary, n_docs long).
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: dict[int, list[DataFrame]] = {}

    def add(self, keys: DataFrame) -> None:
        """Count a batch: one row of ``keys`` for each document and distinct key."""
        counts = keys.groupBy("key").agg(F.count("*").alias("n_docs"))
        if self.levels:
            counts = counts.join(self.frequent(), "key", "left_anti")
        self._store(0, counts)

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents so far."""
        return self._merged([run for runs in self.levels.values() for run in runs]).where(
            F.col("n_docs") >= self.min_docs
        ).select("key")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def _store(self, level: int, counts: DataFrame) -> None:
        runs = self.levels.setdefault(level, [])
        runs.append(stage(counts.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(runs) == self.fanout:
            self.levels[level] = []
            self._store(level + 1, self._merged(runs))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 2) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    Returns the rows of ``docs`` with ``text`` rebuilt from the other lines and
    the new columns ``n_lines`` (before dropping) and ``n_dropped``. Keys under
    ``min_chars`` characters are always kept. A NULL or empty text is one empty
    line and stays as it is; a text that loses all lines becomes empty. Each
    row counts as a document, repeated rows and repeated ids included. The
    documents enter the runs in ``batches`` parts; results do not depend on it.
    """
    text = text_or_empty()
    keyed = stage(
        docs.select(
            digest(text).alias("text_key"),
            F.transform(
                F.transform(split_lines(text), line_key_text),
                lambda line: F.when(F.length(line) >= min_chars, digest(line)),
            ).alias("keys"),
        ),
        "line-keys",
    )
    batch = F.pmod(F.xxhash64("text_key"), F.lit(batches))
    runs = LineRuns(docs.sparkSession, min_docs)
    for number in range(batches):
        part = keyed.where(batch == number).select(F.explode(F.array_distinct("keys")).alias("key"))
        runs.add(part.where(F.col("key").isNotNull()))
    # Joined from storage, so that adaptive execution can broadcast few keys or split a frequent one.
    common = stage(runs.frequent(), "common-lines")
    dropped = (
        keyed.select("text_key", F.posexplode("keys").alias("pos", "key"))
        .join(common, "key", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    rest = let(
        split_lines(text),
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_lines.dropped")),
                lambda i: F.get(all_lines, i),
            ),
            "\n",
        ),
    )
    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (
        docs.select(F.struct(*own).alias("_row"), "text", digest(text).alias("text_key"))
        .join(dropped.select("text_key", F.struct("dropped").alias("_lines")), "text_key", "left")
        .select(
            "_row.*",
            F.when(F.col("_lines").isNull(), F.col("text")).otherwise(rest).alias("text"),
            F.size(split_lines(text)).cast("long").alias("n_lines"),
            F.coalesce(F.size("_lines.dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def common_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty().cast("binary"), 256).alias("kept_sha256")
    )
