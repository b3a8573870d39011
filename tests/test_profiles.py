"""Late-arrival profile and amendment impact against pandas brute force."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslake import jobs


@pytest.fixture
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_late_arrival_profile_matches_pandas(spark, odd):
    out = {r.landing_day: r for r in jobs.late_arrival_profile(spark, odd).collect()}
    pdf = pd.read_parquet(os.path.join(odd, "txn_landing.parquet"))
    pdf["day"] = pdf.landed_at.dt.tz_convert("UTC").dt.date
    pdf["lag"] = (pd.to_datetime(pdf.day) - pd.to_datetime(pdf.transaction_date)).dt.days
    assert len(out) == pdf.day.nunique()
    for day, g in pdf.groupby("day"):
        r = out[day]
        assert r.rows == len(g)
        assert r.same_day == int((g.lag == 0).sum())
        assert r.next_day == int((g.lag == 1).sum())
        assert r.days_2_7 == int(g.lag.between(2, 7).sum())
        assert r.days_8_30 == int(g.lag.between(8, 30).sum())
        assert r.over_30 == int((g.lag >= 31).sum())
        assert r.no_sale_date == int(g.transaction_date.isna().sum())
        assert r.dated_after_arrival == int((g.lag < 0).sum())


def test_amendment_impact_totals(spark, odd):
    out = jobs.amendment_impact(spark, odd)
    after = jobs.upsert_silver_amendments(spark, odd)
    before = jobs.dedupe_transactions(spark, odd)
    got = out.agg(F.sum("total_sales_after"), F.sum("transactions_before"), F.sum("transactions_after")).first()
    assert got[0] == after.agg(F.sum("total_amount")).first()[0]
    assert got[1] == before.count()
    assert got[2] == after.count()
    assert out.filter(
        F.col("total_sales_change")
        != F.coalesce("total_sales_after", F.lit(Decimal(0))) - F.coalesce("total_sales_before", F.lit(Decimal(0)))
    ).count() == 0
