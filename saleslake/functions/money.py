"""Exact decimal arithmetic for money.

Amounts arrive as doubles. From Silver on they are held as ``decimal(18,2)``
and rates as ``decimal(9,4)``, so sums are exact and every rounding is a
single half-up step (halves away from zero), whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage types of the money model.
AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(9,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """An amount to cents, rounded half up."""
    return _col(c).cast(AMOUNT_TYPE)


def rate(c: Column | str) -> Column:
    """A rate (0.10 = 10%) to four places, rounded half up."""
    return _col(c).cast(RATE_TYPE)


def discount_amount(gross: Column | str, rate_: Column | str) -> Column:
    """gross × rate, rounded half up to cents; NULL if either side is NULL."""
    return F.round(_col(gross) * _col(rate_), 2).cast(AMOUNT_TYPE)


def net_amount(gross: Column | str, discount: Column | str) -> Column:
    """gross − the already rounded discount; exact."""
    return (_col(gross) - _col(discount)).cast(AMOUNT_TYPE)


def rounded_money(c: Column | str) -> Column:
    """Round an exact decimal expression half up to cents and narrow it."""
    return F.round(_col(c), 2).cast(AMOUNT_TYPE)


def half_up_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded once, half up.

    Dividing decimals keeps at least 12 fractional digits here, so the single
    rounding step decides ties exactly. NULL when the count is 0.
    """
    quotient = F.try_divide(_col(total), _col(count).cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(AMOUNT_TYPE)


def safe_pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """part × 100 ÷ whole, rounded half up; NULL for a NULL or zero whole.

    Both sides are taken as decimals (counts and cent amounts fit), so the
    quotient keeps 14 fractional digits before the single rounding step.
    """
    part_d = _col(part).cast("decimal(20,2)")
    whole_d = _col(whole).cast("decimal(20,2)")
    pct = F.try_divide(part_d * F.lit(100), F.when(whole_d != 0, whole_d))
    return F.round(pct, scale).cast(AMOUNT_TYPE)
