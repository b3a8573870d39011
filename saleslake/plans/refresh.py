"""The layer refresh: Bronze → Silver → Gold, in dependency order.

Each step reads what the previous step wrote, so a failed step stops the
later ones and the tables always hold one consistent generation. Writes
replace a table's rows, so a rerun leaves equal tables (audit stamps aside).

Row counts and the post-write Silver checks are collected with
``DataFrame.observe`` while the rows are written, so they cost no extra
pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import analytics, cleansing, layers, marts, quality
from saleslake.operators.marts import GOLD_CATEGORY, GOLD_DAILY, GOLD_SALESPERSON
from saleslake.sources.tables import Lake

log = logging.getLogger(__name__)

BRONZE = "bronze_sales"
SILVER = "silver_sales"
LAYER_TABLES = (BRONZE, SILVER, GOLD_DAILY, GOLD_CATEGORY, GOLD_SALESPERSON)


@dataclass
class WriteResult:
    """What a write reports: the table, its row and column counts, metrics."""

    table: str
    row_count: int
    column_count: int
    metrics: dict = field(default_factory=dict)


def write_observed(
    lake: Lake,
    df: DataFrame,
    name: str,
    metrics: Mapping[str, Column] | None = None,
    merge_schema: bool = False,
) -> WriteResult:
    """Overwrite ``name`` with ``df`` and return counts observed during the write."""
    obs = Observation(f"write_{name}")
    exprs = [F.count(F.lit(1)).alias("__rows")] + [c.alias(k) for k, c in (metrics or {}).items()]
    observed = df.observe(obs, *exprs)
    if merge_schema:
        lake.overwrite_merging_schema(observed, name)
    else:
        lake.overwrite(observed, name)
    got = dict(obs.get)
    rows = int(got.pop("__rows"))
    # A schema-merging write may keep stored columns the new rows lack.
    columns = len(lake.read(name).columns) if merge_schema else len(df.columns)
    return WriteResult(name, rows, columns, got)


def write_together(lake: Lake, tables: Mapping[str, Callable[[], DataFrame]], at_once: int = 4) -> list[WriteResult]:
    """Write tables that do not depend on each other, some at once; results in the given order.

    While the last tasks of one table run, those of the next use the free cores.
    """
    in_thread = inheritable_thread_target(lake.spark)
    with ThreadPoolExecutor(at_once) as pool:
        running = [
            pool.submit(in_thread(lambda name=name, build=build: write_observed(lake, build(), name)))
            for name, build in tables.items()
        ]
        return [r.result() for r in running]


def report_frame(spark: SparkSession, results: Sequence[WriteResult], with_columns: bool = True) -> DataFrame:
    """(table_name, row_count[, column_count]) rows for written tables."""
    if with_columns:
        return spark.createDataFrame(
            [(r.table, r.row_count, r.column_count) for r in results],
            "table_name string, row_count bigint, column_count int",
        )
    return spark.createDataFrame([(r.table, r.row_count) for r in results], "table_name string, row_count bigint")


def _null_metrics(columns: Sequence[str], prefix: str = "null:") -> dict[str, Column]:
    return {f"{prefix}{c}": F.count_if(F.col(f"`{c}`").isNull()) for c in columns}


def load_bronze(lake: Lake, landing: DataFrame, at: dt.datetime | None = None) -> WriteResult:
    """Stamp landed rows and replace Bronze, keeping columns it already has."""
    bronze = layers.to_bronze(landing, at)
    result = write_observed(lake, bronze, BRONZE, _null_metrics(bronze.columns), merge_schema=True)
    log.info("bronze: %d rows written", result.row_count)
    return result


def build_silver(
    lake: Lake, cuts: Sequence[float] = layers.DEFAULT_TIER_CUTS, at: dt.datetime | None = None
) -> WriteResult:
    """Derive Silver from the stored Bronze, run the checks, replace Silver.

    Before writing: NULLs per Bronze column and duplicate ids (one aggregate).
    While writing: NULLs per Silver column, invalid amounts, missing dates.
    The checks are stored in ``silver_quality_checks``; they never stop the job.
    """
    bronze = lake.read(BRONZE)
    pre = bronze.agg(
        *[v.alias(k) for k, v in _null_metrics(bronze.columns, "bronze_null:").items()],
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("duplicate_keys"),
    ).first().asDict()
    silver = layers.to_silver(bronze, cuts, at)
    post = {
        **_null_metrics(silver.columns, "silver_null:"),
        "invalid_amounts": F.count_if(
            quality.invalid_amount_condition(
                F.col("total_amount"), F.col("discount_amount"), F.col("net_sales_amount")
            )
        ),
        "missing_dates": F.count_if(F.col("transaction_date").isNull()),
    }
    result = write_observed(lake, silver, SILVER, post)
    checks = {**pre, **result.metrics}
    findings = {k: v for k, v in checks.items() if v}
    log.info("silver checks: %s", findings)
    lake.overwrite(
        lake.spark.createDataFrame(
            [(k, int(v)) for k, v in checks.items()], "check_name string, failed_rows bigint"
        ).coalesce(1),
        "silver_quality_checks",
    )
    return result


def build_gold(lake: Lake) -> list[WriteResult]:
    """Aggregate the stored Silver into the three Gold tables."""
    silver = lake.read(SILVER)
    builders = {GOLD_DAILY: marts.daily_sales, GOLD_CATEGORY: marts.category_summary, GOLD_SALESPERSON: marts.salesperson_summary}
    return write_together(lake, {name: lambda build=build: build(silver) for name, build in builders.items()})


def refresh(
    lake: Lake,
    landing: DataFrame,
    cuts: Sequence[float] = layers.DEFAULT_TIER_CUTS,
    at: dt.datetime | None = None,
) -> list[WriteResult]:
    """Rebuild all five layer tables in order; one entry point for the refresh."""
    return [load_bronze(lake, landing, at), build_silver(lake, cuts, at), *build_gold(lake)]


# The ten reporting analyses, each over Silver or one Gold table.
ANALYSES = {
    "daily_net_sales": lambda s, g: analytics.daily_net_sales(s),
    "product_sales": lambda s, g: analytics.product_sales(s),
    "sales_trend_ma7": lambda s, g: analytics.sales_trend(g[GOLD_DAILY], 7),
    "category_share": lambda s, g: analytics.category_share(g[GOLD_CATEGORY]),
    "salesperson_scorecard": lambda s, g: analytics.salesperson_scorecard(g[GOLD_SALESPERSON]),
    "region_tier_segments": lambda s, g: analytics.region_tier_segments(s),
    "discount_effectiveness": lambda s, g: analytics.discount_effectiveness(s),
    "payment_patterns": lambda s, g: analytics.payment_patterns(s),
    "category_loyalty": lambda s, g: analytics.category_loyalty(s),
    "kpi_summary": lambda s, g: analytics.kpi_summary(s),
}


def run_analyses(lake: Lake) -> list[WriteResult]:
    """Run every analysis over one snapshot of Silver and Gold; save each result.

    The stored tables are read once into frames that all analyses share, so
    every result comes from the same generation of Silver and Gold.
    """
    silver = lake.read(SILVER)
    gold = {name: lake.read(name) for name in (GOLD_DAILY, GOLD_CATEGORY, GOLD_SALESPERSON)}
    return write_together(lake, {name: lambda build=build: build(silver, gold) for name, build in ANALYSES.items()})


BRONZE_ORDERS = "bronze_orders"
SILVER_ORDERS = "silver_orders"
GOLD_ORDERS_DAILY = "gold_sales_daily"


def refresh_orders(lake: Lake, order_feed: DataFrame, at: dt.datetime | None = None) -> list[WriteResult]:
    """The order model: text Bronze, typed Silver, daily totals; kept apart
    from the transaction tables by their own names."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    bronze = write_observed(lake, order_feed.withColumn("ingestion_timestamp", stamp), BRONZE_ORDERS)
    silver = write_observed(lake, cleansing.conform_orders(lake.read(BRONZE_ORDERS).drop("ingestion_timestamp")), SILVER_ORDERS)
    gold = write_observed(lake, marts.order_daily_sales(lake.read(SILVER_ORDERS)), GOLD_ORDERS_DAILY)
    return [bronze, silver, gold]
