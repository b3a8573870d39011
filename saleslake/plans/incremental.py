"""Incremental refreshes that touch only the Gold rows new data belongs to.

Each batch of Silver rows leaves its share of Gold as state: partial sums, and the
distinct values behind the distinct counts. The Gold rows that a batch touches are
merged again from the state of all batches, so they stay exact without reading
older Silver rows. Two kinds of batches are kept:

* numbered ones (a stream's micro-batches), each counted once however often it is
  replayed, and merged into larger parts as they grow old;
* landing days, any of which can be run again with corrected rows.

Daily Gold is stored in one part for each sale month, so only months that a batch touches
are rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators import layers, marts
from saleslake.operators.marts import GOLD_TABLES
from saleslake.plans.refresh import BRONZE, GOLD_DAILY, LAYER_TABLES, SILVER
from saleslake.sources.tables import Lake

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

SUMS = "gold_state_sums"
VALUES = "gold_state_values"
TOUCHED_KEYS = "gold_touched_keys"
TOUCHED_ROWS = "gold_touched_rows"


def landing_day(ts: Column | str = "landed_at") -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def update_gold(lake: Lake, touched: DataFrame, tables: Iterable[str] = GOLD_TABLES) -> None:
    """Merge the Gold rows named in ``touched`` (key) again from the stored state.

    Other rows stay as stored; a row whose key has no state left goes.
    """
    lake.overwrite(touched.select("key").distinct().withColumn("number", F.monotonically_increasing_id()), TOUCHED_KEYS)
    touched = lake.read(TOUCHED_KEYS)
    # State is grouped by the key's number, which takes a fraction of the memory of the key itself.
    state = [lake.read(name).join(touched, "key").drop("key").withColumnRenamed("number", "key") for name in (SUMS, VALUES)]
    merged = marts.gold_from_state(*state).withColumnRenamed("key", "number")
    lake.overwrite(merged.join(touched, "number").drop("number"), TOUCHED_ROWS)
    for table in tables:
        keys, columns, _ = GOLD_TABLES[table]
        rows = marts.rows_of_table(lake.read(TOUCHED_ROWS), table)
        own = touched.where(F.col("key.gold") == table).select(*[F.col(f"key.{c}").alias(f"_{c}") for c in keys])
        if lake.exists(table):
            old = lake.read(table).select(*columns)
            same = [old[c].eqNullSafe(own[f"_{c}"]) for c in keys]
            rows = old.join(own, same, "left_anti").unionByName(rows)
        if table != GOLD_DAILY:
            lake.overwrite(rows, table)
            continue
        month = F.trunc("transaction_date", "month")
        months = [r.m for r in own.select(F.trunc("_transaction_date", "month").alias("m")).distinct().collect()]
        in_months = month.isin([m for m in months if m]) | (month.isNull() if None in months else F.lit(False))
        names = [str(m or "__HIVE_DEFAULT_PARTITION__") for m in months]
        lake.overwrite_parts(rows.where(in_months).withColumn("month", month).coalesce(1), table, "month", names)


def read_daily(lake: Lake) -> DataFrame:
    return lake.read(GOLD_DAILY).select(*GOLD_TABLES[GOLD_DAILY][1])


# --- Numbered batches ---------------------------------------------------------------


def store_batch(
    lake: Lake, name: str, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, most: int = 8
) -> None:
    """Add a numbered batch to a table of parts; storing it again replaces it.

    Once ``most`` parts of a level are older than the newest batch, ``merge`` turns them into one
    part of the next level. So the number of parts grows with the logarithm of the number of
    batches, and a row is rewritten as rarely. Batches come in order, and only
    the newest may come again, as a stream replays them; a replay of a merged one changes nothing.
    """
    def last(part: str) -> int:
        return int(part.split("-")[1])

    if any(last(p) >= batch_id for p in lake.parts(name) if not p.startswith("0-")):
        return
    newest = f"0-{batch_id:012d}"
    lake.write_part(rows, name, newest)
    level = 0
    while len(old := [p for p in lake.parts(name) if p.startswith(f"{level}-") and p != newest]) >= most:
        lake.write_part(merge(lake.read(name, old)), name, f"{level + 1}-{max(map(last, old)):012d}", old)
        level += 1


def apply_daily_batch(lake: Lake, silver: DataFrame, batch_id: int, silver_table: str = SILVER) -> None:
    """Store a numbered batch of Silver rows with its state, and update daily Gold."""
    store_batch(lake, silver_table, batch_id, silver)
    stored = lake.read(silver_table, [f"0-{batch_id:012d}"])
    store_batch(lake, SUMS, batch_id, marts.gold_sums(stored, [GOLD_DAILY]), marts.merged_sums)
    store_batch(lake, VALUES, batch_id, marts.gold_values(stored, [GOLD_DAILY]), lambda rows: rows.distinct())
    update_gold(lake, lake.read(SUMS, [f"0-{batch_id:012d}"]), [GOLD_DAILY])


def gold_daily_from_batches(lake: Lake, landing: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Daily Gold from rows landed before ``cutoff``, then from the later ones as a second
    batch, which replaces only the Gold rows of the dates it touches."""
    cut = F.lit(cutoff).cast("timestamp")
    for batch_id, landed in enumerate((F.col("landed_at") < cut, F.col("landed_at") >= cut)):
        apply_daily_batch(lake, layers.silver_from_landing(landing.where(landed)), batch_id)
    return read_daily(lake)


# --- One landing day at a time -------------------------------------------------


def _on(days: Iterable[dt.date]) -> Column:
    """Whether ``landed_day`` is one of the days."""
    return F.expr(f"landed_day IN ({', '.join(f"DATE '{d}'" for d in days)})")


def _landed_on(landing: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The rows of the days with their ``landed_day``; the scan skips files and row groups outside their range."""
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (min(days), max(days) + dt.timedelta(days=1)))
    near = (F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end))
    return landing.where(near).withColumn("landed_day", landing_day()).where(_on(days))


def _parts_with(lake: Lake, name: str, days: Iterable[dt.date]) -> set[str]:
    """Parts that may hold rows of the days: their own or their month's."""
    return {p for d in days for p in (str(d), str(d)[:7])} & set(lake.parts(name))


def _stored_with_days(lake: Lake, name: str, parts: Iterable[str]) -> DataFrame:
    return lake.read(name, parts, hidden="landed_day date")


def _replace_days(lake: Lake, name: str, rows: DataFrame, days: Sequence[dt.date], gathered: bool = False) -> None:
    """Replace the rows of some landing days (column ``landed_day``, not shown to readers).

    A day is a part of its own. A run over several months stores a part for each month
    instead, which keeps folders few; a day in one is replaced by rewriting that month.
    Rows that come from such parts are ``gathered`` and are written without a shuffle.
    """
    held = _parts_with(lake, name, days)
    months = {p for p in held if len(p) == 7}
    if len({str(d)[:7] for d in days}) > 1:
        months |= {str(d)[:7] for d in days}
    if held & months:
        rest = _stored_with_days(lake, name, held & months).where(~_on(days))
        rows = rows.unionByName(rest)
    month = F.date_format("landed_day", "yyyy-MM")
    part = F.when(month.isin(sorted(months)), month).otherwise(F.col("landed_day").cast("string"))
    rows = rows.withColumn("part", part)
    lake.overwrite_parts(rows if gathered else rows.hint("rebalance", "part"), name, "part", held, hidden="landed_day")


def refresh_landing_days(
    lake: Lake, landing: DataFrame, days: Sequence[dt.date], at: dt.datetime | None = None
) -> None:
    """One incremental run for the landing days ``days``.

    Bronze and Silver get (or, on a rerun, replace) those days' rows, both stamped with
    the run's one time. Gold rows whose keys the days' rows carry, or carried before, are
    merged from the state; no other Silver rows are read. State is stored in one part
    for each landing month, which a run rewrites.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    _replace_days(lake, BRONZE, layers.to_bronze(_landed_on(landing, days), at), days)
    bronze = _stored_with_days(lake, BRONZE, _parts_with(lake, BRONZE, days)).where(_on(days))
    _replace_days(lake, SILVER, layers.to_silver(bronze, at=at, carry=["landed_day"]), days, gathered=True)

    silver = _stored_with_days(lake, SILVER, _parts_with(lake, SILVER, days)).where(_on(days))
    months = sorted({str(d)[:7] for d in days})
    touched = None
    for name, build in ((SUMS, marts.gold_sums), (VALUES, marts.gold_values)):
        state = build(silver, also=["landed_day"])
        if lake.exists(name):
            old = lake.read(name, months)
            again = _on(days)
            if name == SUMS:
                touched = old.where(again).select("key")
            state = old.where(~again).unionByName(state)
        lake.overwrite_parts(state.withColumn("month", F.date_format("landed_day", "yyyy-MM")).hint("rebalance", "month"), name, "month", months)
    new = lake.read(SUMS, months).where(_on(days)).select("key")
    update_gold(lake, new if touched is None else new.unionByName(touched))


def landing_days(landing: DataFrame) -> list[dt.date]:
    """The distinct landing days, ascending (one small row per day)."""
    return [r.d for r in landing.select(landing_day().alias("d")).distinct().orderBy("d").collect()]


def stored_days(lake: Lake) -> set[dt.date]:
    """Landing days that Silver holds."""
    if not lake.exists(SILVER):
        return set()
    return {r.landed_day for r in _stored_with_days(lake, SILVER, lake.parts(SILVER)).select("landed_day").distinct().collect()}


def layer_tables(lake: Lake) -> dict[str, DataFrame]:
    """The five layer tables as a landing-day refresh stores them."""
    return {name: lake.read(name) for name in LAYER_TABLES}
