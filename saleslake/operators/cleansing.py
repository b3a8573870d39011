"""Opt-in cleansing: completeness, de-duplication, quarantine, typing.

None of these run inside the default Silver build; callers choose them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import AMOUNT_TYPE, RATE_TYPE, discount_amount, net_amount
from saleslake.functions.parsing import parse_decimal_text, parse_iso_date, parse_whole_number
from saleslake.schemas import ORDER_COLUMNS

REQUIRED_COLUMNS = ("transaction_id", "transaction_date", "customer_id", "total_amount")


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Remove rows missing any required value; blank text counts as present."""
    return df.dropna(how="any", subset=list(required))


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Keep one row per non-NULL ``key``: the greatest by the columns ``order_by``.

    Implemented as ``max(struct(order_by..., other columns))`` per key, an aggregate
    that combines map-side, so a key with many versions never gathers its
    rows in one task. Struct comparison puts NULL lowest, field by field.
    Rows still tied on every ordering field and value are identical.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    best = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*order_by, *rest)).alias("_best"))
    )
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}") for c in df.columns])


def dedupe_latest_delivery(landing: DataFrame) -> DataFrame:
    """One row per transaction id: the latest landed delivery.

    Ties on ``landed_at`` go to the greatest ``source_file``, then ``status``,
    then ``total_amount``. Rows with a NULL id are left out.
    """
    return latest_per_key(
        landing,
        "transaction_id",
        ["landed_at", "source_file", "status", "total_amount"],
    )


def quality_reasons(df: DataFrame) -> Column:
    """The failed checks of a landed row, in a fixed order (empty if valid)."""
    gross = F.col("total_amount").try_cast(AMOUNT_TYPE)
    rate_ = F.col("discount_rate").try_cast(RATE_TYPE)
    disc = discount_amount(gross, rate_)
    net = net_amount(gross, disc)
    checks = [
        ("missing_id", F.col("transaction_id").isNull()),
        ("missing_date", F.col("transaction_date").isNull()),
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_amount", F.col("total_amount").isNull()),
        ("bad_rate", rate_.isNull() | (rate_ < 0) | (rate_ > 1)),
        ("bad_amount", F.coalesce((net < 0) | (disc < 0) | (net > gross), F.lit(False))),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )


def split_valid_invalid(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with a ``reasons`` array); one shared pass."""
    tagged = landing.withColumn("reasons", quality_reasons(landing))
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    invalid = tagged.filter(F.size("reasons") > 0)
    return valid, invalid


def _copy(c: Column) -> Column:
    return c


# How each order-feed column is typed; ids and names are copied as stored.
ORDER_PARSERS = {
    "order_id": _copy,
    "order_date": parse_iso_date,
    "customer_id": _copy,
    "product_name": _copy,
    "quantity": parse_whole_number,
    "unit_price": parse_decimal_text,
    "amount": parse_decimal_text,
}


def conform_orders(bronze_orders: DataFrame) -> DataFrame:
    """Type the all-text order feed; unparseable values become NULL.

    Ids and names are copied as stored. Other values are trimmed first.
    Dates must be real yyyy-mm-dd days (a trailing time is ignored);
    quantities are whole 32-bit numbers; prices and amounts are plain
    decimals rounded half up to cents with at most 10 integer digits.
    No row is dropped.
    """
    return bronze_orders.select(
        *[ORDER_PARSERS[c](F.col(c)).alias(c) for c in ORDER_COLUMNS]
    )
