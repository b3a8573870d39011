"""Latest-version-wins merge of corrections into a current Silver table.

Landed rows and amendments are versions of a transaction. The current
table holds, per transaction id, the version with the latest stamp; on equal
stamps an amendment beats a landed row, then the greater status, then the
greater gross. Choosing "the greatest version" is associative, commutative
and idempotent, so batches can arrive in any order, be split anywhere and
be replayed after a failure without changing the result.

A merge stores its batch as one more part of the table; several parts of about one
size are rewritten as one, so what is written grows little faster than the input. A
batch's rows never gather by id in one task because the choice is a ``max`` aggregate
that combines map-side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import AMOUNT_TYPE, RATE_TYPE, discount_amount, net_amount
from saleslake.operators.cleansing import latest_per_key
from saleslake.schemas import TRANSACTION_COLUMNS
from saleslake.sources.tables import Lake

CURRENT = "silver_sales_current"

# Output columns of the current table, in order.
CURRENT_COLUMNS = TRANSACTION_COLUMNS + ["channel", "discount_amount", "net_sales_amount", "version_at"]


def landed_versions(landing: DataFrame) -> DataFrame:
    """Landed rows with an id as versions stamped by ``landed_at``."""
    return landing.filter(F.col("transaction_id").isNotNull()).select(
        *TRANSACTION_COLUMNS,
        F.lit(None).cast("string").alias("channel"),
        F.col("landed_at").alias("version_at"),
        F.lit(False).alias("from_amendment"),
    )


def amendment_versions(amendments: DataFrame) -> DataFrame:
    """Amendments as versions stamped by ``amended_at``."""
    return amendments.filter(F.col("transaction_id").isNotNull()).select(
        *TRANSACTION_COLUMNS,
        F.col("channel"),
        F.col("amended_at").alias("version_at"),
        F.lit(True).alias("from_amendment"),
    )


VERSION_ORDER = ["version_at", "from_amendment", "status", "total_amount"]


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: the winning version, with exact gross, rate, discount, net."""
    best = latest_per_key(versions, "transaction_id", VERSION_ORDER)
    gross = F.col("total_amount").try_cast(AMOUNT_TYPE)
    rate_ = F.col("discount_rate").try_cast(RATE_TYPE)
    return best.withColumns({"total_amount": gross, "discount_rate": rate_}).withColumn(
        "discount_amount", discount_amount("total_amount", "discount_rate")
    ).withColumn("net_sales_amount", net_amount("total_amount", "discount_amount")).select(
        *CURRENT_COLUMNS, "from_amendment"
    )


def merge_versions(lake: Lake, versions: DataFrame, name: str = CURRENT, max_parts: int = 8) -> None:
    """Merge a batch of versions into the current table, newest wins.

    The batch is stored as one more part of the table, so a merge writes in
    proportion to the batch; readers pick the latest version of each id. More than
    ``max_parts`` parts of one level become one part of the next, so a row is rewritten
    as often as there are levels, not with every few batches. A batch stored twice
    changes nothing.
    """
    lake.write_part(latest_versions(versions), name, f"0-{uuid.uuid4().hex}")
    level = 0
    while len(parts := [p for p in lake.parts(name) if p.startswith(f"{level}-")]) > max_parts:
        level += 1
        merged = latest_per_key(lake.read(name, parts), "transaction_id", VERSION_ORDER)
        lake.write_part(merged, name, f"{level}-{uuid.uuid4().hex}", parts)


def read_current(lake: Lake, name: str = CURRENT) -> DataFrame:
    """The current table in its published columns, by transaction id.

    Each part holds an id once at most, so rows can go straight to their place in
    the order: finding the latest versions and sorting them takes one shuffle.
    """
    placed = lake.read(name).repartitionByRange("transaction_id")
    return latest_per_key(placed, "transaction_id", VERSION_ORDER).select(*CURRENT_COLUMNS).orderBy("transaction_id")
