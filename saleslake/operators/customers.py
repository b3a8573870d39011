"""Reports on customers over cleansed Silver rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import AMOUNT_TYPE, safe_pct
from saleslake.operators.numbering import number_rows
from saleslake.sources.tables import Lake


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who bought again, and their net.

    Rows are first summed per customer and month, so a customer with very many
    rows costs no more than any other.
    """
    monthly = silver.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum("net_sales_amount").alias("net")
    )
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    active = (
        monthly.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("net").cast(AMOUNT_TYPE).alias("net_sales"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        safe_pct("active_customers", "cohort_customers").alias("retention_pct"), "net_sales",
    )


#: DuckDB statement of the same report over a view ``silver``.
COHORT_RETENTION_SQL = """
WITH first AS (
    SELECT customer_id, date_trunc('month', min(transaction_date))::date AS cohort_month FROM silver GROUP BY 1
), sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY 1)
SELECT cohort_month,
       datediff('month', cohort_month, transaction_date)::int AS months_since,
       any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       round(count(DISTINCT customer_id)::decimal(18, 4) * 100 / any_value(cohort_customers), 2) AS retention_pct,
       sum(net_sales_amount) AS net_sales
FROM silver JOIN first USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
"""


def value_scores(silver: DataFrame, levels: int = 5) -> DataFrame:
    """Every customer with scores from 1 to ``levels`` (best) for how recently, how often and for how much they buy.

    A score is 1 plus the whole part of levels × w ÷ n, where w of n customers have a strictly
    worse value, so equal values score alike. A score is reached by every value above that of one
    certain customer in the order from worst to best: these few are looked up by their
    place, and no rank is worked out for each customer. Refunds count as transactions
    and lower net; rows without a customer are left out.
    """
    lake = Lake.fresh(silver.sparkSession, "customer-scores")
    customers = silver.where("customer_id is not null").groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count("*").alias("transaction_count"),
        F.coalesce(F.sum("net_sales_amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("net_sales"),
    )
    lake.overwrite(customers, "customers")
    customers = lake.read("customers")
    n, latest = customers.agg(F.count("*"), F.max("last_purchase")).first()
    places = [-(-level * n // levels) - 1 for level in range(1, levels)]

    def score(measure: str) -> Column:
        ordered = number_rows(customers.select(measure, "customer_id"), [F.col(measure).asc_nulls_first(), F.col("customer_id")])
        at = {r.place: r[measure] for r in ordered.where(F.col("place").isin(places)).collect()}
        better = [
            F.when(F.col(measure).isNotNull() if at.get(p) is None else F.col(measure) > F.lit(at[p]), 1).otherwise(0) for p in places
        ]
        return sum(better, F.lit(1))

    return customers.select(
        "customer_id", "first_purchase", "last_purchase",
        F.date_diff(F.lit(latest).cast("date"), "last_purchase").alias("recency_days"), "transaction_count", "net_sales",
        score("last_purchase").alias("recency_score"), score("transaction_count").alias("frequency_score"),
        score("net_sales").alias("monetary_score"),
    )


#: DuckDB statement of ``value_scores`` over a view ``silver``.
VALUE_SCORES_SQL = """
WITH customers AS (
    SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
           count(*) AS transaction_count, coalesce(sum(net_sales_amount), 0) AS net_sales
    FROM silver GROUP BY 1)
SELECT *, datediff('day', last_purchase, max(last_purchase) OVER ()) AS recency_days,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER () AS monetary_score
FROM customers
"""
