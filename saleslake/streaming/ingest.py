"""Continuous ingest of landing CSV exports into Bronze.

Arriving files are read as lines, so a large file is parsed in many tasks; its
header comes from its first line and is joined to the others. Each micro-batch is a part
of the Bronze table under its batch id: a batch replayed after a failure replaces its
part, so after any number of stops and restarts every line is in Bronze exactly once.
Files that add a column (``channel``) parse by header name like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.plans.incremental import store_batch
from saleslake.sources import landing_csv
from saleslake.sources.tables import Lake


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()


def landing_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of arriving files: (file_name, line, block). ``file_name`` is the path relative to
    ``landing_dir``, ``block`` where in the file the line's split begins."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = _qualified(spark, landing_dir).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 20)).otherwise(path)
    return reader.load(landing_dir).select(
        relative.alias("file_name"), F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("block")
    )


def parse_files(lines: DataFrame) -> DataFrame:
    """Bronze rows of whole files given as lines (see ``landing_line_stream``)."""
    # Within a task, lines keep the order of their file.
    numbered = lines.withColumn("at", F.monotonically_increasing_id())
    first = numbered.where("block = 0").groupBy("file_name").agg(F.min_by("line", "at").alias("line"))
    headers = landing_csv.header_facts(first)
    return landing_csv.bronze_rows(landing_csv.data_lines(landing_csv.with_headers(lines, headers)))


def start_bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    lake: Lake,
    checkpoint_dir: str,
    table: str = "bronze_sales",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start adding parsed export lines to ``table`` as files arrive.

    ``ingestion_timestamp`` is the processing time of each line's batch. The table belongs to
    one checkpoint: a stream that starts over needs a new table.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        store_batch(lake, table, batch_id, parse_files(batch))

    lines = landing_line_stream(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
