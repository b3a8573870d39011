"""Bronze and Silver: stamping, typing and deriving per-row measures.

These are narrow projections: no shuffle, no row dropped, one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import AMOUNT_TYPE, RATE_TYPE, discount_amount, net_amount
from saleslake.schemas import SILVER_COLUMNS

# Default gross cut-offs of the amount tiers: High at or above the first,
# Medium at or above the second, Low below (a NULL gross is Low).
DEFAULT_TIER_CUTS = (1000, 100)


def _run_time(at: dt.datetime | None) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def to_bronze(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Keep every row and column as received; add the ingestion stamps.

    ``ingestion_timestamp`` is the run time (one value for the whole run) and
    ``processing_date`` is the transaction date, not the run date.
    """
    return raw.withColumns(
        {
            "ingestion_timestamp": _run_time(at),
            "processing_date": F.col("transaction_date"),
        }
    )


def with_net_sales(df: DataFrame) -> DataFrame:
    """Exact gross, rate, discount and net.

    gross = total_amount to cents, rate = discount_rate to 4 places,
    discount = gross × rate rounded half up to cents, net = gross − discount.
    """
    gross = F.col("total_amount").try_cast(AMOUNT_TYPE)
    rate_ = F.col("discount_rate").try_cast(RATE_TYPE)
    return (
        df.withColumns({"total_amount": gross, "discount_rate": rate_})
        .withColumn("discount_amount", discount_amount("total_amount", "discount_rate"))
        .withColumn("net_sales_amount", net_amount("total_amount", "discount_amount"))
    )


def amount_tier(gross: Column | str = "total_amount", cuts: Sequence[float] = DEFAULT_TIER_CUTS) -> Column:
    """High / Medium / Low by gross; a NULL gross falls through to Low."""
    g = F.col(gross) if isinstance(gross, str) else gross
    high, medium = cuts
    return F.when(g >= F.lit(high), "High").when(g >= F.lit(medium), "Medium").otherwise("Low")


def to_silver(
    bronze: DataFrame,
    cuts: Sequence[float] = DEFAULT_TIER_CUTS,
    at: dt.datetime | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Derive Silver from Bronze: 21 ordered columns, one row per Bronze row.

    No row is dropped, merged or filtered by status; text is copied as is.
    ``transaction_month`` is the full transaction date (not truncated).
    ``unit_price``, ``source_file`` and ``landed_at`` are not kept; columns
    named in ``carry`` (such as a storage partition key) follow at the end.
    """
    enriched = with_net_sales(bronze).withColumns(
        {
            "unit_price_decimal": F.col("unit_price").try_cast("decimal(10,2)"),
            "transaction_month": F.col("transaction_date"),
            "sales_amount_rank": amount_tier("total_amount", cuts),
            "transformed_timestamp": _run_time(at),
        }
    )
    return enriched.select(*SILVER_COLUMNS, *carry)


def silver_from_landing(landing: DataFrame, cuts: Sequence[float] = DEFAULT_TIER_CUTS) -> DataFrame:
    """Silver derived straight from landed rows (Bronze stamps included)."""
    return to_silver(to_bronze(landing), cuts)
