"""Places of rows in a global order, found without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.sources.tables import Lake


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """``df`` with ``name``: how many rows come before each row in ``order``.

    Rows are dealt out by ranges of the order and sorted within their task, where
    ``monotonically_increasing_id`` gives the task and the place in it. The rows of
    all earlier tasks are then added, from one small row for each task. The rows are
    stored first, so both steps see the same ranges. Rows that are equal in
    ``order`` get different places; give columns that tell them apart where the
    result must not depend on chance. Equal rows meet in one task.
    """
    lake = Lake.fresh(df.sparkSession, "numbered")
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    lake.overwrite(dealt.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "rows")
    rows = lake.read("rows")
    task = F.shiftright("at", 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    return rows.join(F.broadcast(starts), task == starts["task"]).select("row.*", (F.col("start") + F.col("at")).alias(name))
