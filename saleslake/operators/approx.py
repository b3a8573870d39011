"""Approximate aggregates with stated error bounds.

Both are mergeable sketches: each task builds a small fixed-size summary per
group and only summaries cross the shuffle, so cost stays flat however many
rows or distinct values a group (or one hot customer) holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers give a relative
# standard error near 0.8%, so a 5% bound is about six standard errors.
DEFAULT_LG_K = 14

# percentile_approx accuracy: rank error at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, by: Sequence[str], value: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group (HyperLogLog sketch).

    Values are hashed to 64 bits before sketching, so every non-NULL value,
    the empty string included, counts; NULLs are skipped.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(*by).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)), F.lit(0)).alias(f"approx_unique_{value}")
    )


def approx_daily_unique_customers(silver: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct customers per transaction date (NULL date is one row)."""
    return approx_distinct_by(silver, ["transaction_date"], "customer_id", lg_k).withColumnRenamed(
        "approx_unique_customer_id", "approx_unique_customers"
    )


def approx_quantiles_by(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact non-NULL count and approximate quantiles of ``value`` per group."""
    qs = F.percentile_approx(F.col(value).cast("double"), list(quantiles), accuracy)
    agg = df.groupBy(*by).agg(F.count(value).alias(f"{value}_count"), qs.alias("_qs"))
    return agg.select(
        *by,
        f"{value}_count",
        *[F.col("_qs")[i].alias(f"p{int(round(q * 100))}_{value}") for i, q in enumerate(quantiles)],
    )


def approx_amount_quantiles(landing: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Median and 90th percentile of gross per category (NULL is one row)."""
    out = approx_quantiles_by(landing, ["category"], "total_amount", (0.5, 0.9), accuracy)
    return out.select(
        "category",
        F.col("total_amount_count").alias("amount_count"),
        "p50_total_amount",
        "p90_total_amount",
    ).orderBy(F.col("category").asc_nulls_first())
