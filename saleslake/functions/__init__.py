"""Column-level building blocks: exact money arithmetic and strict text parsers.

Every function here returns a ``pyspark.sql.Column`` made of built-in Spark
expressions, so the work stays inside whole-stage code generation.
"""

from saleslake.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    discount_amount,
    half_up_mean,
    money,
    net_amount,
    rate,
    rounded_money,
    safe_pct,
)
from saleslake.functions.parsing import (
    csv_fields,
    parse_decimal_text,
    parse_iso_date,
    parse_whole_number,
    strict_date,
    strict_decimal,
    strict_int,
)

__all__ = [
    "AMOUNT_TYPE",
    "RATE_TYPE",
    "csv_fields",
    "discount_amount",
    "half_up_mean",
    "money",
    "net_amount",
    "parse_decimal_text",
    "parse_iso_date",
    "parse_whole_number",
    "rate",
    "rounded_money",
    "safe_pct",
    "strict_date",
    "strict_decimal",
    "strict_int",
]
