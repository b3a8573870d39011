"""Products that the same customers buy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROSS_SELL_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_name FROM silver WHERE product_name IS NOT NULL),
     n AS (SELECT count(DISTINCT customer_id) AS n FROM silver),
     sold AS (SELECT product_name, count(*) AS customers FROM bought GROUP BY product_name),
     both_bought AS (
       SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS customers_both
       FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
       GROUP BY ALL)
SELECT product_a, product_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       customers_both * n / (a.customers * b.customers) AS lift
FROM both_bought JOIN sold a ON a.product_name = product_a JOIN sold b ON b.product_name = product_b CROSS JOIN n
WHERE customers_both * 100 >= n
"""


def cross_sell_pairs(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all customers both bought, with their lift.

    ``lift`` is how much more often customers buy both than if the purchases were independent. A
    customer counts once per product, however often they bought it; rows without a product
    name no purchase. Rows without a customer do not count.

    A pair cannot have more customers than either product, so products below the share go
    before anything is paired. If customers buy k products on average, at most
    ``k / min_share`` products are left, however many rows there are: no basket holds more, and
    pairs are counted within tasks before they are shuffled.
    """
    known = silver.where("customer_id is not null")
    least = F.ceil(known.agg(F.count_distinct("customer_id")).scalar() * F.lit(Decimal(str(min_share))))
    bought = known.where("product_name is not null").select("customer_id", F.col("product_name").alias("product")).distinct()
    sold = bought.groupBy("product").agg(F.count("*").alias("customers")).where(F.col("customers") >= least)
    baskets = bought.join(sold, "product", "left_semi").groupBy("customer_id").agg(F.sort_array(F.collect_list("product")).alias("basket"))
    after = F.expr("slice(basket, at + 2, size(basket))")
    pairs = baskets.select("basket", F.posexplode("basket").alias("at", "product_a")).select("product_a", F.explode(after).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both")).where(F.col("customers_both") >= least)
    n = known.agg(F.count_distinct("customer_id")).scalar()
    return (
        both.join(sold.toDF("product_a", "customers_a"), "product_a")
        .join(sold.toDF("product_b", "customers_b"), "product_b")
        .select(
            "product_a", "product_b", "customers_a", "customers_b", "customers_both",
            (F.col("customers_both") * n / (F.col("customers_a") * F.col("customers_b"))).alias("lift"),
        )
    )
