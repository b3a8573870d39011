"""Apply landed transactions and amendments as they stream in.

Both streams become versions of transactions; each micro-batch is merged
into ``silver_sales_current`` with the latest-version-wins rule. That rule
does not depend on arrival order or batch boundaries and is idempotent, so
an amendment may arrive before the row it amends, and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from saleslake.plans import merge
from saleslake.sources.tables import Lake


def start_amendments_upsert(
    spark: SparkSession,
    landing_dir: str,
    landing_schema: StructType | str,
    amendments_dir: str,
    amendments_schema: StructType | str,
    lake: Lake,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream both feeds into the current Silver table."""

    def read(path: str, schema: StructType | str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    versions = merge.landed_versions(read(landing_dir, landing_schema)).unionByName(
        merge.amendment_versions(read(amendments_dir, amendments_schema))
    )
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge.merge_versions(lake, batch)

    writer = versions.writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
