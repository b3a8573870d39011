"""A hot key holding a third of all rows changes neither results nor plans."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from saleslake.operators import analytics, layers, marts
from tests.rows import landing_frame


def _skewed_rows(n: int = 1500) -> list[dict]:
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(
            {
                "transaction_id": f"TXN{i:012d}",
                "transaction_date": dt.date(2024, 1, 1) if hot else dt.date(2024, 1, 2 + i % 20),
                "customer_id": "CUST0000000000" if hot else f"CUST{i % 97:010d}",
                "category": "Office" if hot else ["Software", "Furniture"][i % 2],
                "sales_person": "hot.seller" if hot else f"seller.{i % 11}",
                "total_amount": round(10 + (i * 7919) % 100000 / 100, 2),
                "discount_rate": [0.0, 0.05, 0.1, 0.15][i % 4],
            }
        )
    return rows


def _cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_hot_key_results_match_brute_force(spark):
    rows = _skewed_rows()
    silver = layers.silver_from_landing(landing_frame(spark, rows).repartition(8))
    daily = {r.transaction_date: r for r in marts.daily_sales(silver).collect()}
    hot = [r for r in rows if r["transaction_date"] == dt.date(2024, 1, 1)]
    gross = sum(_cents(r["total_amount"]) for r in hot)
    discount = sum(
        (_cents(r["total_amount"]) * Decimal(str(r["discount_rate"]))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for r in hot
    )
    got = daily[dt.date(2024, 1, 1)]
    assert got.transaction_count == len(hot) == 500
    assert got.unique_customers == 1
    assert got.total_sales == gross and got.total_discount == discount
    assert got.net_sales == gross - discount
    loyalty = {r.category: r for r in analytics.category_loyalty(silver).collect()}
    assert loyalty["Office"].total_customers == 1 and loyalty["Office"].avg_purchases_per_customer == Decimal("500.00")


def test_hot_key_is_combined_before_the_exchange(spark):
    silver = layers.silver_from_landing(landing_frame(spark, _skewed_rows()))
    for df in [marts.daily_sales(silver), analytics.category_loyalty(silver), marts.salesperson_summary(silver)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rfind("Exchange hashpartitioning")
        # Printed plans list parents first: the partial aggregate feeding the
        # first exchange appears after it in the text.
        assert "HashAggregate" in plan[first_exchange:]
