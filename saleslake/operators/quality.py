"""Profiling and data-quality checks that return DataFrames.

Each check is a single aggregate over all the columns it needs, so a table
is scanned once per check rather than once per column. Checks report; they
never stop a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from saleslake.functions.money import AMOUNT_TYPE, RATE_TYPE, discount_amount, net_amount
from saleslake.schemas import ORDER_COLUMNS


def _stack(values: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs; exploding it unpivots one agg row."""
    return F.array(
        *[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in values]
    )


def _unpivot_one_row(row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into (name, count) rows, in ``names`` order."""
    return (
        row.select(F.posexplode(_stack([(n, F.col(f"`{n}`")) for n in names], name_col, value_col)))
        .orderBy("pos")
        .select(f"col.{name_col}", f"col.{value_col}")
    )


def null_counts(df: DataFrame, nonzero_only: bool = False) -> DataFrame:
    """NULL count of every column, in table order, from one aggregate.

    Empty strings and white space are values, not NULLs. With
    ``nonzero_only`` only columns that hold a NULL are listed.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    out = _unpivot_one_row(counts, df.columns, "column_name", "null_count")
    return out.filter(F.col("null_count") > 0) if nonzero_only else out


def key_uniqueness(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows, distinct non-NULL keys and the difference (every extra copy
    and every NULL key counts as a duplicate)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("distinct_keys")
    ).select("total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_count"))


def invalid_amount_condition(gross: Column, discount: Column, net: Column) -> Column:
    """Negative net, negative discount or net above gross; NULL is no hit."""
    return F.coalesce((net < 0) | (discount < 0) | (net > gross), F.lit(False))


def invalid_amounts(silver: DataFrame) -> DataFrame:
    """Rows of Silver whose discount or net amount is impossible."""
    cond = invalid_amount_condition(F.col("total_amount"), F.col("discount_amount"), F.col("net_sales_amount"))
    return silver.agg(F.count_if(cond).alias("invalid_rows"))


def invalid_dates(df: DataFrame) -> DataFrame:
    """Rows without a transaction date; there is no range check."""
    return df.agg(F.count_if(F.col("transaction_date").isNull()).alias("missing_dates"))


def quality_report(landing: DataFrame) -> DataFrame:
    """All checks over landed rows in one pass: NULLs per column, duplicate
    ids, invalid amounts, missing dates and the row count."""
    gross = F.col("total_amount").try_cast(AMOUNT_TYPE)
    disc = discount_amount(gross, F.col("discount_rate").try_cast(RATE_TYPE))
    net = net_amount(gross, disc)
    checks: list[tuple[str, Column]] = [
        (f"null:{c}", F.count_if(F.col(c).isNull())) for c in landing.columns
    ]
    checks += [
        ("duplicate_keys", F.count(F.lit(1)) - F.count_distinct("transaction_id")),
        ("invalid_amounts", F.count_if(invalid_amount_condition(gross, disc, net))),
        ("missing_dates", F.count_if(F.col("transaction_date").isNull())),
        ("total_rows", F.count(F.lit(1))),
    ]
    row = landing.agg(*[v.alias(n) for n, v in checks])
    return _unpivot_one_row(row, [n for n, _ in checks], "check_name", "failed_rows")


def table_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("_pos"),
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for i, (name, df) in enumerate(frames.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def summary_stats(df: DataFrame, layer: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column, as numbers.

    One aggregate computes every statistic of every column.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("value_count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__sd").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in cols
        ]
    )
    return row.select(F.posexplode(stats)).orderBy("pos").select(
        F.lit(layer).alias("layer"), "col.*"
    )


def value_counts(df: DataFrame, layer: str, by: Sequence[str]) -> DataFrame:
    """Rows per value of each column in ``by`` (NULL is one value)."""
    parts = [
        df.groupBy(c)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(layer).alias("layer"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            "row_count",
        )
        for c in by
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_transactions(df: DataFrame, by: Sequence[str], key: str = "transaction_id") -> DataFrame:
    """Distinct non-NULL ids per value of each dimension in ``by``."""
    parts = [
        df.groupBy(c)
        .agg(F.count_distinct(key).alias("transaction_count"))
        .select(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value"), "transaction_count")
        for c in by
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grain_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that occur in more than one row of each table.

    ``tables`` maps a table name to (frame, expected key column).
    """
    parts = [
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts and per-column NULL counts of two layers side by side.

    A metric is NULL on the side that lacks the column; ``matches`` is true
    when both sides have the metric and agree.
    """

    def metrics(df: DataFrame) -> DataFrame:
        names = ["row_count"] + [f"null_count:{c}" for c in df.columns]
        row = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count:{c}") for c in df.columns],
        )
        return _unpivot_one_row(row, names, "metric", "value")

    order = ["row_count"] + [f"null_count:{c}" for c in source.columns] + [
        f"null_count:{c}" for c in target.columns if c not in source.columns
    ]
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric"))
    src = metrics(source).withColumnRenamed("value", "source_value")
    tgt = metrics(target).withColumnRenamed("value", "target_value")
    return (
        src.join(tgt, "metric", "full_outer")
        .select(
            "metric",
            "source_value",
            "target_value",
            F.coalesce(F.col("source_value") == F.col("target_value"), F.lit(False)).alias("matches"),
        )
        .orderBy(pos)
    )


def totals_reconcile(silver: DataFrame, golds: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each Gold table adds up to Silver's totals.

    Measures: total_sales, net_sales, total_discount (sums of gross, net and
    discount) and transaction_count (non-NULL ids).
    """
    measures = ["total_sales", "net_sales", "total_discount", "transaction_count"]
    wide = "decimal(38,2)"
    silver_row = silver.agg(
        F.sum("total_amount").cast(wide).alias("total_sales"),
        F.sum("net_sales_amount").cast(wide).alias("net_sales"),
        F.sum("discount_amount").cast(wide).alias("total_discount"),
        F.count("transaction_id").cast(wide).alias("transaction_count"),
    )
    silver_long = silver_row.select(
        F.explode(_stack([(m, F.col(m)) for m in measures], "measure", "silver_value"))
    ).select("col.*")
    parts = []
    for i, (name, gold) in enumerate(golds.items()):
        row = gold.agg(*[F.sum(m).cast(wide).alias(m) for m in measures])
        parts.append(
            row.select(F.posexplode(_stack([(m, F.col(m)) for m in measures], "measure", "gold_value"))).select(
                F.lit(i * len(measures)).alias("_base"), F.lit(name).alias("table_name"), "pos", "col.*"
            )
        )
    gold_long = parts[0]
    for p in parts[1:]:
        gold_long = gold_long.unionByName(p)
    return (
        gold_long.join(silver_long, "measure")
        .select(
            "table_name",
            "measure",
            "gold_value",
            "silver_value",
            F.col("gold_value").eqNullSafe(F.col("silver_value")).alias("matches"),
            (F.col("_base") + F.col("pos")).alias("_pos"),
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def order_parse_failures(bronze_orders: DataFrame) -> DataFrame:
    """Per order column: stored NULLs, and values present but not parseable.

    A value is unparseable when it is stored but ``conform_orders`` types it
    as NULL (empty and blank text included); copied columns never fail.
    """
    from saleslake.operators.cleansing import ORDER_PARSERS

    aggs = []
    for c in ORDER_COLUMNS:
        raw = F.col(c)
        aggs += [
            F.count_if(raw.isNull()).alias(f"{c}__null"),
            F.count_if(raw.isNotNull() & ORDER_PARSERS[c](raw).isNull()).alias(f"{c}__bad"),
        ]
    row = bronze_orders.agg(*aggs)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_values"),
                F.col(f"{c}__bad").alias("unparseable"),
            )
            for c in ORDER_COLUMNS
        ]
    )
    return row.select(F.posexplode(stats)).orderBy("pos").select("col.*")


# Lateness buckets: (label, smallest lag in days, largest lag in days or None).
LATENESS_BUCKETS = (
    ("same_day", 0, 0),
    ("next_day", 1, 1),
    ("days_2_7", 2, 7),
    ("days_8_30", 8, 30),
    ("over_30", 31, None),
)


def late_arrival_profile(landing: DataFrame, landed_day: Column) -> DataFrame:
    """Per landing day: rows, rows by how many days after the sale they
    arrived, rows without a sale date, rows dated after their arrival, and the
    largest lag. ``landed_day`` is the arrival day expression.

    Sizes the window of sale dates an incremental or streaming refresh of one
    landing day has to revisit.
    """
    lag = F.datediff(landed_day, F.col("transaction_date"))
    counts = []
    for label, low, high in LATENESS_BUCKETS:
        cond = lag >= low if high is None else lag.between(low, high)
        counts.append(F.count_if(cond).alias(label))
    return (
        landing.groupBy(landed_day.alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *counts,
            F.count_if(F.col("transaction_date").isNull()).alias("no_sale_date"),
            F.count_if(lag < 0).alias("dated_after_arrival"),
            F.max(lag).alias("max_lag_days"),
        )
        .orderBy("landing_day")
    )
