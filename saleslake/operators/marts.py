"""Gold aggregates of Silver, and daily totals of the order model.

Each table is one ``groupBy().agg()``: Spark computes partial aggregates on
the map side, so only one small row per key and task crosses the shuffle,
and a hot key (one walk-in customer can own a tenth of all rows) costs no
more than any other. Distinct counts stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import AMOUNT_TYPE, half_up_mean
from saleslake.schemas import GOLD_CATEGORY_COLUMNS, GOLD_DAILY_COLUMNS, GOLD_SALESPERSON_COLUMNS


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(AMOUNT_TYPE)


def _mean(c: str) -> Column:
    return half_up_mean(F.sum(c), F.count(c))


def common_measures() -> list[Column]:
    """The seven measures every seller, category and daily row carries.

    transaction_count counts non-NULL ids (repeats count); unique_customers
    counts distinct non-NULL customers; sums are exact; means are of net and
    of the rate, rounded half up to 2 places.
    """
    return [
        F.count("transaction_id").alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        _sum_money("total_amount").alias("total_sales"),
        _sum_money("net_sales_amount").alias("net_sales"),
        _sum_money("discount_amount").alias("total_discount"),
        _mean("net_sales_amount").alias("avg_transaction_amount"),
        _mean("discount_rate").alias("avg_discount_rate"),
    ]


def daily_sales(silver: DataFrame) -> DataFrame:
    """Gold by transaction date (NULL date is one row), with max and min gross."""
    return (
        silver.groupBy("transaction_date")
        .agg(
            *common_measures(),
            F.max("total_amount").cast(AMOUNT_TYPE).alias("max_transaction_amount"),
            F.min("total_amount").cast(AMOUNT_TYPE).alias("min_transaction_amount"),
        )
        .select(*GOLD_DAILY_COLUMNS)
    )


def category_summary(silver: DataFrame) -> DataFrame:
    """Gold by category, with distinct products and the mean quantity."""
    return (
        silver.groupBy("category")
        .agg(
            *common_measures(),
            F.count_distinct("product_name").alias("unique_products"),
            half_up_mean(F.sum("quantity"), F.count("quantity")).alias("avg_quantity"),
        )
        .select(*GOLD_CATEGORY_COLUMNS)
    )


def salesperson_summary(silver: DataFrame) -> DataFrame:
    """Gold by (sales_person, region): a seller in three regions has three rows."""
    return silver.groupBy("sales_person", "region").agg(*common_measures()).select(*GOLD_SALESPERSON_COLUMNS)


def salesperson_totals(silver: DataFrame) -> DataFrame:
    """One row per seller across regions, with the number of regions worked."""
    return silver.groupBy("sales_person").agg(
        F.count_distinct("region").alias("region_count"), *common_measures()
    ).select(
        "sales_person",
        "region_count",
        *[c for c in GOLD_SALESPERSON_COLUMNS if c not in ("sales_person", "region")],
    )


def order_daily_sales(silver_orders: DataFrame) -> DataFrame:
    """Per conformed order date: summed amount and distinct orders.

    A repeated order counts once in ``total_orders`` while all its amounts
    are summed.
    """
    return silver_orders.groupBy("order_date").agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
    )


# --- Mergeable state ----------------------------------------------------------------

GOLD_DAILY = "gold_daily_sales"
GOLD_CATEGORY = "gold_category_summary"
GOLD_SALESPERSON = "gold_salesperson_ranking"

#: Each Gold table's keys, columns, and the column that each distinct count is over.
GOLD_TABLES = {
    GOLD_DAILY: (["transaction_date"], GOLD_DAILY_COLUMNS, {"unique_customers": "customer_id"}),
    GOLD_CATEGORY: (["category"], GOLD_CATEGORY_COLUMNS, {"unique_customers": "customer_id", "unique_products": "product_name"}),
    GOLD_SALESPERSON: (["sales_person", "region"], GOLD_SALESPERSON_COLUMNS, {"unique_customers": "customer_id"}),
}


def _gold_key(table: str) -> Column:
    """A Gold row's table and keys in one value that equals itself also where keys are NULL."""
    keys = GOLD_TABLES[table][0]
    types = {"transaction_date": "date", "category": "string", "sales_person": "string", "region": "string"}
    return F.struct(
        F.lit(table).alias("gold"), *[F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in types.items()]
    )


def gold_sums(silver: DataFrame, tables: Sequence[str] = tuple(GOLD_TABLES), also: Sequence[str] = ()) -> DataFrame:
    """Partial sums of some Silver rows for each Gold row (``key``) they belong to.

    Sums of disjoint sets of rows merge into Gold with ``gold_from_state``. ``also`` names
    columns that keep sets apart.
    """
    keyed = silver.withColumn("key", F.explode(F.array(*[_gold_key(t) for t in tables])))
    return keyed.groupBy(*also, "key").agg(
        F.count("transaction_id").alias("id_count"),
        *[F.sum(c).cast("decimal(28,2)").alias(n) for c, n in (("total_amount", "gross"), ("net_sales_amount", "net"), ("discount_amount", "discount"))],
        F.count("net_sales_amount").alias("net_count"),
        F.sum("discount_rate").cast("decimal(19,4)").alias("rate"),
        F.count("discount_rate").alias("rate_count"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("quantity_count"),
        F.max("total_amount").alias("gross_max"),
        F.min("total_amount").alias("gross_min"),
    )


def merged_sums(sums: DataFrame) -> DataFrame:
    """One row of partial sums for each key."""
    extremes = {"gross_max": F.max, "gross_min": F.min}
    return sums.groupBy("key").agg(
        *[extremes.get(c, F.sum)(c).cast(sums.schema[c].dataType).alias(c) for c in sums.columns if c != "key"]
    )


def gold_values(silver: DataFrame, tables: Sequence[str] = tuple(GOLD_TABLES), also: Sequence[str] = ()) -> DataFrame:
    """Distinct values behind the distinct counts of each Gold row: (key, measure, value).

    However often a customer buys, it is one row, so a hot customer costs no more than any other.
    Each measure finds its values in a narrow scan of its own and is labelled afterwards, so a
    task holds only the columns that tell the values of one measure apart.
    """
    held = [
        silver.select(*also, *GOLD_TABLES[t][0], F.col(c).alias("value")).where("value is not null").distinct()
        .select(*also, _gold_key(t).alias("key"), F.lit(m).alias("measure"), "value")
        for t in tables for m, c in GOLD_TABLES[t][2].items()
    ]
    return reduce(DataFrame.unionByName, held)


def gold_from_state(sums: DataFrame, values: DataFrame) -> DataFrame:
    """Gold rows (``key`` and the measures of all tables) from the state of any number of row sets.

    Equal to the tables built from all those rows at once: sums and counts add, extremes
    combine, means are rounded once at the end, and distinct values are counted over all sets.
    """
    totals = sums.groupBy("key").agg(
        F.sum("id_count").alias("transaction_count"),
        *[F.sum(c).cast(AMOUNT_TYPE).alias(n) for c, n in (("gross", "total_sales"), ("net", "net_sales"), ("discount", "total_discount"))],
        half_up_mean(F.sum("net"), F.sum("net_count")).alias("avg_transaction_amount"),
        half_up_mean(F.sum("rate"), F.sum("rate_count")).alias("avg_discount_rate"),
        half_up_mean(F.sum("quantity"), F.sum("quantity_count")).alias("avg_quantity"),
        F.max("gross_max").cast(AMOUNT_TYPE).alias("max_transaction_amount"),
        F.min("gross_min").cast(AMOUNT_TYPE).alias("min_transaction_amount"),
    )
    counted = ("unique_customers", "unique_products")
    distinct = values.select("key", "measure", "value").distinct()
    counts = distinct.groupBy("key").agg(*[F.count_if(F.col("measure") == m).alias(m) for m in counted])
    return totals.join(counts, "key", "left").withColumns({m: F.coalesce(m, F.lit(0).cast("bigint")) for m in counted})


def rows_of_table(rows: DataFrame, table: str) -> DataFrame:
    """Those rows of ``gold_from_state`` that belong to one Gold table, in its columns."""
    keys, columns, _ = GOLD_TABLES[table]
    return rows.where(F.col("key.gold") == table).select(*[F.col(f"key.{c}") if c in keys else F.col(c) for c in columns])
