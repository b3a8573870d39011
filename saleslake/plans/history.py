"""Version history of transactions, and cleansed layers built from its current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from saleslake.operators import marts
from saleslake.operators.layers import with_net_sales
from saleslake.plans.refresh import write_together
from saleslake.schemas import TRANSACTION_COLUMNS
from saleslake.sources.tables import Lake

HISTORY = "transaction_history"
CLEANSED_SILVER = "silver_sales_cleansed"

GOLD_BUILDERS = {
    "gold_daily_sales": marts.daily_sales,
    "gold_category_summary": marts.category_summary,
    "gold_salesperson_ranking": marts.salesperson_summary,
}
GOLD_MEASURES = [
    "transaction_count", "unique_customers", "total_sales", "net_sales",
    "total_discount", "avg_transaction_amount", "avg_discount_rate",
]


def version_history(versions: DataFrame) -> DataFrame:
    """Every distinct state of each transaction with its period of validity.

    Of versions with equal id and stamp one counts: an amendment before a landed
    row, then the greatest status, gross and other columns. This choice combines
    map-side, so repeats of one version never gather in one task. A version that
    changes nothing is skipped.
    """
    content = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"] + ["channel"]
    rest = [c for c in content if c not in ("status", "total_amount")]
    one = versions.groupBy("transaction_id", "version_at").agg(
        F.max(F.struct("from_amendment", "status", "total_amount", *rest)).alias("v")
    )
    in_order = Window.partitionBy("transaction_id").orderBy("version_at")
    state = F.struct(*[F.col(f"v.{c}") for c in content])
    changed = one.withColumn("state", state).withColumn("before", F.lag("state").over(in_order)).where(
        F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))
    )
    following = F.lead("version_at").over(in_order)
    periods = changed.select(
        "transaction_id",
        F.row_number().over(in_order).alias("version_no"),
        F.col("version_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        "state.*",
    )
    return with_net_sales(periods)


# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _tidy(c: str) -> Column:
    """Lower case without white space of any kind at the ends; NULL if nothing is left.

    Trimming characters from a list is slow, so text that begins and ends with a
    printable ASCII character is left as it is.
    """
    last = F.substring(c, -1, 1)
    bare = (F.col(c) >= "!") & (F.col(c) < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.nullif(F.lower(F.when(bare, F.col(c)).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))), F.lit(""))


def cleansed_silver(history: DataFrame) -> DataFrame:
    """Current versions in one spelling, without those lacking date, customer or gross."""
    text = [f.name for f in history.schema if isinstance(f.dataType, StringType) and f.name != "transaction_id"]
    return (
        history.where("is_current")
        .drop("version_no", "valid_from", "valid_to", "is_current")
        .withColumns({c: _tidy(c) for c in text})
        .dropna(subset=["transaction_date", "customer_id", "total_amount"])
    )


def gold_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the three Gold tables in one shape: table, group, region and measures."""
    groups = {"gold_daily_sales": "transaction_date", "gold_category_summary": "category", "gold_salesperson_ranking": "sales_person"}
    out = None
    for name, df in tables.items():
        region = F.col("region") if "region" in df.columns else F.lit(None).cast("string")
        part = df.select(
            F.lit(name).alias("table_name"), F.col(groups[name]).cast("string").alias("group_value"), region.alias("region"), *GOLD_MEASURES
        )
        out = part if out is None else out.unionByName(part)
    return out


def store_cleansed_silver(lake: Lake, versions: DataFrame) -> DataFrame:
    """Store the history and the cleansed Silver table; return the latter."""
    lake.overwrite(version_history(versions), HISTORY)
    lake.overwrite(cleansed_silver(lake.read(HISTORY)), CLEANSED_SILVER)
    return lake.read(CLEANSED_SILVER)


def refresh_cleansed(lake: Lake, versions: DataFrame) -> DataFrame:
    """Store cleansed Silver and its Gold tables beside the uncleansed ones; the Gold rows."""
    silver = store_cleansed_silver(lake, versions)
    write_together(lake, {f"{name}_cleansed": lambda build=build: build(silver) for name, build in GOLD_BUILDERS.items()})
    return gold_rows({name: lake.read(f"{name}_cleansed") for name in GOLD_BUILDERS})
