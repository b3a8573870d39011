"""Keep daily Gold current while landed transactions stream in.

Each micro-batch stores its Silver rows and their state (partial sums and distinct
customers for each date) under its batch id. The daily Gold rows of the dates it
touched are then merged from the state of all batches, so late rows update their date
and distinct customers stay exact without reading Silver again. A batch replayed after
a failure replaces what it stored, and older batches are merged into larger parts. The
tables belong to one checkpoint: a stream that starts over needs a new lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from saleslake.operators import layers
from saleslake.plans import incremental
from saleslake.sources.tables import Lake

SILVER_STREAM = "silver_sales_stream"


def apply_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Fold one batch of landed rows into Silver, the state and daily Gold."""
    incremental.apply_daily_batch(lake, layers.silver_from_landing(batch), batch_id, SILVER_STREAM)


def start_daily_sales(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    lake: Lake,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet files of landed transactions into current daily Gold."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_batch(lake, batch, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(lake: Lake) -> DataFrame:
    return incremental.read_daily(lake)
