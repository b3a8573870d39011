"""Daily sales forecast from the daily Gold history.

A linear trend plus a day-of-week effect is fitted per measure over the
whole history, and projected over the coming days with a normal band from
the fit's residual spread. All fitting is window aggregation over the daily
table (one row per sales day, however many transactions), using Spark's
regression aggregates; nothing is collected to the driver.

A stray far-future or far-past date must not move the horizon or tilt the
trend. A sales day is stray if fewer than ``min_near`` others lie within
``near_days`` of it, before or after; a history of such days alone counts in
full. Sparse months, down to one sales day each, are history like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("total_sales", "net_sales")


def daily_forecast(
    daily: DataFrame,
    horizon: int = 28,
    z: float = 1.96,
    near_days: int = 100,
    min_near: int = 3,
) -> DataFrame:
    """Forecast gross and net for the ``horizon`` days after the history.

    Columns: forecast_date, days_ahead, and per measure the point forecast
    and the lower and upper bound of the ``z`` band. The fit runs as window
    aggregates over the daily rows, which number one per sales day.
    """
    everything = Window.partitionBy()
    day = F.unix_date("transaction_date")
    dated = daily.filter(F.col("transaction_date").isNotNull()).select(
        day.alias("t"),
        F.dayofweek("transaction_date").alias("dow"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )
    around = Window.orderBy("t").rangeBetween(-near_days, near_days)
    hist = (
        dated.withColumn("usual", F.count("*").over(around) > min_near)
        .withColumn("any_usual", F.max("usual").over(everything))
        .filter(F.col("usual") | ~F.col("any_usual"))
        .withColumn("end_day", F.max("t").over(everything))
    )
    for m in MEASURES:
        hist = hist.withColumns(
            {f"{m}_b": F.regr_slope(m, "t").over(everything), f"{m}_a": F.regr_intercept(m, "t").over(everything), f"{m}_mean": F.avg(m).over(everything)}
        )
    for m in MEASURES:
        hist = hist.withColumn(f"{m}_r", F.col(m) - F.col(f"{m}_a") - F.col(f"{m}_b") * F.col("t"))
    by_dow = Window.partitionBy("dow")
    for m in MEASURES:
        hist = hist.withColumn(f"{m}_s", F.avg(f"{m}_r").over(by_dow))
    for m in MEASURES:
        hist = hist.withColumn(f"{m}_sd", F.stddev_samp(F.col(f"{m}_r") - F.col(f"{m}_s")).over(everything))
    season = hist.groupBy("dow").agg(*[F.first(f"{m}_s").alias(f"{m}_s") for m in MEASURES])
    model = [c for m in MEASURES for c in (f"{m}_a", f"{m}_b", f"{m}_sd", f"{m}_mean")]
    last = hist.filter(F.col("t") == F.col("end_day")).select("end_day", *model)
    future = (
        last.select("*", F.explode(F.sequence(F.col("end_day") + 1, F.col("end_day") + horizon)).alias("t"))
        .withColumn("forecast_date", F.date_from_unix_date("t"))
        .withColumn("dow", F.dayofweek("forecast_date"))
        .join(season, "dow", "left")
    )
    cols = [F.col("forecast_date"), (F.col("t") - F.col("end_day")).cast("int").alias("days_ahead")]
    for m in MEASURES:
        trend = F.coalesce(F.col(f"{m}_a") + F.col(f"{m}_b") * F.col("t"), F.col(f"{m}_mean"))
        point = trend + F.coalesce(F.col(f"{m}_s"), F.lit(0.0))
        band = F.lit(z) * F.coalesce(F.col(f"{m}_sd"), F.lit(0.0))
        cols += [point.alias(f"forecast_{m}"), (point - band).alias(f"{m}_lower"), (point + band).alias(f"{m}_upper")]
    return future.select(*cols).orderBy("forecast_date")
