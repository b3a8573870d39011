"""The reporting analyses over Silver and Gold.

Analyses that read Gold (trend, share, scorecard) use windows without a
partition key; they are safe because Gold has one row per date, category or
seller, not per transaction. Everything that reads Silver aggregates first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import AMOUNT_TYPE, half_up_mean, safe_pct

# Net-sales cut-offs of the seller grades A, B and C; below the last is D.
DEFAULT_GRADE_CUTS = (4000, 2000, 1000)
GRADE_LABELS = ("A (Outstanding)", "B (Good)", "C (Average)", "D (Needs Improvement)")

# Discount buckets in report order, with their inclusive upper rate bounds.
DISCOUNT_BUCKETS = ("No Discount", "1-5%", "6-10%", "11%+")


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(AMOUNT_TYPE)


def _mean(c: str) -> Column:
    return half_up_mean(F.sum(c), F.count(c))


def _rate_pct_mean(c: str = "discount_rate") -> Column:
    """Mean of rate × 100, rounded only at the end."""
    return half_up_mean(F.sum(c) * F.lit(100), F.count(c))


def daily_net_sales(silver: DataFrame) -> DataFrame:
    """Net sales and distinct transactions per date, date ascending."""
    return (
        silver.groupBy("transaction_date")
        .agg(
            _sum_money("net_sales_amount").alias("total_net_sales"),
            F.count_distinct("transaction_id").alias("total_transactions"),
        )
        .orderBy(F.col("transaction_date").asc_nulls_first())
    )


def product_sales(silver: DataFrame) -> DataFrame:
    """Net sales and units per product, largest net first."""
    return (
        silver.groupBy("product_name")
        .agg(
            _sum_money("net_sales_amount").alias("total_net_sales"),
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        )
        .orderBy(F.col("total_net_sales").desc_nulls_last(), F.col("product_name").asc_nulls_last())
    )


def sales_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Gross and net with their means over this and the previous days-1 rows.

    The frame counts rows (sales days), not calendar days. Means are exact
    sums divided in double and are not rounded.
    """
    w = Window.orderBy(F.col("transaction_date").asc_nulls_first()).rowsBetween(-(days - 1), 0)
    return daily.select(
        "transaction_date",
        "total_sales",
        "net_sales",
        F.try_divide(F.sum("total_sales").over(w).cast("double"), F.count("total_sales").over(w)).alias(
            f"ma{days}_total_sales"
        ),
        F.try_divide(F.sum("net_sales").over(w).cast("double"), F.count("net_sales").over(w)).alias(f"ma{days}_net_sales"),
    ).orderBy(F.col("transaction_date").asc_nulls_first())


def sales_trend_calendar(daily: DataFrame, days: int = 7) -> DataFrame:
    """Gross and net with their means over the calendar days ending on each date.

    Days without sales add nothing to the mean; the NULL-date row averages
    only itself.
    """
    day_no = F.unix_date("transaction_date")
    w = Window.orderBy(day_no.asc_nulls_first()).rangeBetween(-(days - 1), 0)
    return daily.select(
        "transaction_date",
        "total_sales",
        "net_sales",
        F.try_divide(F.sum("total_sales").over(w).cast("double"), F.count("total_sales").over(w)).alias(
            f"ma{days}cal_total_sales"
        ),
        F.try_divide(F.sum("net_sales").over(w).cast("double"), F.count("net_sales").over(w)).alias(
            f"ma{days}cal_net_sales"
        ),
    ).orderBy(F.col("transaction_date").asc_nulls_first())


def category_share(categories: DataFrame) -> DataFrame:
    """Each category's share of all gross and net sales, in percent.

    ``discount_rate_pct`` multiplies the already rounded mean rate by 100.
    """
    everything = Window.partitionBy()
    return categories.select(
        "category",
        "transaction_count",
        "total_sales",
        "net_sales",
        safe_pct("total_sales", F.sum("total_sales").over(everything)).alias("sales_share_pct"),
        safe_pct("net_sales", F.sum("net_sales").over(everything)).alias("net_sales_share_pct"),
        (F.col("avg_discount_rate") * 100).cast(AMOUNT_TYPE).alias("discount_rate_pct"),
        "unique_products",
        "unique_customers",
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last())


def performance_grade(net: Column, cuts: Sequence[float] = DEFAULT_GRADE_CUTS) -> Column:
    """Grade by net sales; a NULL net falls through to D."""
    a, b, c = cuts
    return (
        F.when(net >= F.lit(a), GRADE_LABELS[0])
        .when(net >= F.lit(b), GRADE_LABELS[1])
        .when(net >= F.lit(c), GRADE_LABELS[2])
        .otherwise(GRADE_LABELS[3])
    )


def salesperson_scorecard(sellers: DataFrame, cuts: Sequence[float] = DEFAULT_GRADE_CUTS) -> DataFrame:
    """Seller-by-region Gold with a global rank by net (gaps after ties) and a grade."""
    w = Window.orderBy(F.col("net_sales").desc_nulls_last())
    return sellers.select(
        "sales_person",
        "region",
        "transaction_count",
        "unique_customers",
        "total_sales",
        "net_sales",
        F.col("avg_transaction_amount").alias("avg_transaction"),
        (F.col("avg_discount_rate") * 100).cast(AMOUNT_TYPE).alias("discount_rate_pct"),
        F.rank().over(w).cast("int").alias("sales_rank"),
        performance_grade(F.col("net_sales"), cuts).alias("performance_grade"),
    ).orderBy(
        F.col("net_sales").desc_nulls_last(),
        F.col("sales_person").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    )


def _tier_order(c: str) -> Column:
    return F.when(F.col(c) == "High", 1).when(F.col(c) == "Medium", 2).otherwise(3)


def region_tier_segments(silver: DataFrame) -> DataFrame:
    """Per (region, amount tier): counts, gross, net and mean net."""
    return (
        silver.groupBy("region", "sales_amount_rank")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            _sum_money("total_amount").alias("total_sales"),
            _sum_money("net_sales_amount").alias("net_sales"),
            _mean("net_sales_amount").alias("avg_transaction"),
        )
        .orderBy(F.col("region").asc_nulls_first(), _tier_order("sales_amount_rank"))
    )


def discount_bucket(rate_: Column) -> Column:
    """Bucket label of a non-negative rate; rates above 10% (even > 1) are 11%+."""
    return (
        F.when(rate_ == 0, DISCOUNT_BUCKETS[0])
        .when(rate_ <= F.lit(0.05).cast("decimal(9,4)"), DISCOUNT_BUCKETS[1])
        .when(rate_ <= F.lit(0.10).cast("decimal(9,4)"), DISCOUNT_BUCKETS[2])
        .otherwise(DISCOUNT_BUCKETS[3])
    )


def discount_effectiveness(silver: DataFrame) -> DataFrame:
    """Per discount bucket: counts, sums, mean net and net per unit of discount.

    Rows with a NULL or negative rate are left out; ``roi_ratio`` is NULL
    unless the bucket gave some discount.
    """
    order = F.array_position(F.array(*[F.lit(b) for b in DISCOUNT_BUCKETS]), F.col("discount_bucket"))
    disc_sum = F.sum("discount_amount")
    return (
        silver.filter(F.col("discount_rate") >= 0)
        .groupBy(discount_bucket(F.col("discount_rate")).alias("discount_bucket"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            _sum_money("total_amount").alias("total_sales"),
            _sum_money("net_sales_amount").alias("net_sales"),
            disc_sum.cast(AMOUNT_TYPE).alias("discount_given"),
            _mean("net_sales_amount").alias("avg_net_sales"),
            F.round(
                F.try_divide(F.sum("net_sales_amount"), F.when(disc_sum > 0, disc_sum)), 2
            ).cast(AMOUNT_TYPE).alias("roi_ratio"),
        )
        .orderBy(order)
    )


def payment_patterns(silver: DataFrame) -> DataFrame:
    """Per payment method: counts, gross, mean net, discount and mean rate %."""
    return (
        silver.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            _sum_money("total_amount").alias("total_sales"),
            _mean("net_sales_amount").alias("avg_transaction"),
            _sum_money("discount_amount").alias("total_discount"),
            _rate_pct_mean().alias("avg_discount_pct"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("payment_method").asc_nulls_last())
    )


def category_loyalty(silver: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Per category: buyers, repeat buyers (≥ min_purchases rows) and their share.

    Rows are counted per (category, customer) first; the NULL customer is
    left out of both customer counts but is one pair in the mean.
    """
    pairs = silver.groupBy("category", "customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    known = F.col("customer_id").isNotNull()
    return (
        pairs.groupBy("category")
        .agg(
            F.count("customer_id").alias("total_customers"),
            F.count(F.when(known & (F.col("purchases") >= min_purchases), 1)).alias("repeat_customers"),
            F.sum("purchases").alias("_rows"),
            F.count(F.lit(1)).alias("_pairs"),
        )
        .select(
            "category",
            "total_customers",
            "repeat_customers",
            safe_pct("repeat_customers", "total_customers").alias("repeat_customer_pct"),
            half_up_mean(F.col("_rows").cast("decimal(20,0)"), "_pairs").alias("avg_purchases_per_customer"),
        )
        .orderBy(F.col("repeat_customer_pct").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def _kpi_measures(unique_customers: Column) -> list[Column]:
    """KPIs from the rows of ``_buyers``, with the types that sums of single sales have."""

    def total(c: str, kind: str) -> Column:
        return F.sum(c).cast(kind)

    return [
        F.coalesce(F.sum("sales"), F.lit(0)).alias("value_int"),
        total("gross", AMOUNT_TYPE).alias("total_sales"),
        total("net", AMOUNT_TYPE).alias("net_sales"),
        half_up_mean(total("net", "decimal(28,2)"), F.sum("net_count")).alias("avg_transaction"),
        unique_customers.alias("unique_customers"),
        total("discount", AMOUNT_TYPE).alias("total_discount"),
        half_up_mean(total("rate", "decimal(19,4)") * F.lit(100), F.sum("rate_count")).alias("avg_discount_rate_pct"),
    ]


def _buyers(silver: DataFrame) -> DataFrame:
    """Counts and sums of each customer in each region; the NULL customer is one of them."""
    return silver.groupBy("region", "customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("total_amount").alias("gross"),
        F.sum("net_sales_amount").alias("net"),
        F.count("net_sales_amount").alias("net_count"),
        F.sum("discount_amount").alias("discount"),
        F.sum("discount_rate").alias("rate"),
        F.count("discount_rate").alias("rate_count"),
    )


def kpi_summary(silver: DataFrame, limit: int = 3) -> DataFrame:
    """Overall and per-region KPI rows ranked together by net; the top ``limit``.

    The overall row competes with the regions rather than being pinned. Ties
    go to ``metric_category`` ascending; a NULL region has a NULL label.
    Both kinds of rows come from the same sums by region and customer, so Silver is
    read and shuffled once.
    """
    buyers = _buyers(silver)
    overall = buyers.agg(*_kpi_measures(F.count_distinct("customer_id"))).select(
        F.lit("Overall KPI").alias("metric_category"), "*"
    )
    regions = buyers.groupBy("region").agg(*_kpi_measures(F.count("customer_id"))).select(
        F.concat(F.lit("Top Region: "), F.col("region")).alias("metric_category"),
        *[c for c in overall.columns if c != "metric_category"],
    )
    return (
        overall.unionByName(regions)
        .orderBy(F.col("net_sales").desc_nulls_last(), F.col("metric_category").asc_nulls_last())
        .limit(limit)
    )


def daily_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily gross, net and transaction totals of two versions of Silver side
    by side, with the change; dates present in either version appear.

    Both inputs need ``transaction_date``, ``transaction_id``, ``total_amount``
    and ``net_sales_amount``; each is aggregated to one row per date before
    the join, so the join is between two small daily tables.
    """

    def daily(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(F.col("transaction_date").alias("d")).agg(
            F.count("transaction_id").alias(f"transactions_{tag}"),
            _sum_money("total_amount").alias(f"total_sales_{tag}"),
            _sum_money("net_sales_amount").alias(f"net_sales_{tag}"),
        )

    b, a = daily(before, "before"), daily(after, "after")
    joined = b.join(a, b["d"].eqNullSafe(a["d"]), "full_outer")
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return joined.select(
        F.coalesce(b["d"], a["d"]).alias("transaction_date"),
        F.coalesce("transactions_before", F.lit(0)).alias("transactions_before"),
        F.coalesce("transactions_after", F.lit(0)).alias("transactions_after"),
        "total_sales_before",
        "total_sales_after",
        (F.coalesce("total_sales_after", zero) - F.coalesce("total_sales_before", zero)).cast(AMOUNT_TYPE).alias(
            "total_sales_change"
        ),
        "net_sales_before",
        "net_sales_after",
        (F.coalesce("net_sales_after", zero) - F.coalesce("net_sales_before", zero)).cast(AMOUNT_TYPE).alias(
            "net_sales_change"
        ),
    ).orderBy(F.col("transaction_date").asc_nulls_first())


def store_performance(silver: DataFrame) -> DataFrame:
    """Per (region, store): counts, gross, net and mean net, with the store's
    rank by net sales within its region (ties share a rank, gaps follow).

    The window is partitioned by region over one row per store, never over
    transactions.
    """
    stores = silver.groupBy("region", "store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        _sum_money("total_amount").alias("total_sales"),
        _sum_money("net_sales_amount").alias("net_sales"),
        _mean("net_sales_amount").alias("avg_transaction"),
    )
    in_region = Window.partitionBy("region").orderBy(F.col("net_sales").desc_nulls_last())
    return stores.withColumn("region_rank", F.rank().over(in_region).cast("int")).orderBy(
        F.col("region").asc_nulls_first(), "region_rank", F.col("store_id").asc_nulls_last()
    )
