"""Builders of small landed-transaction frames for unit tests."""

from __future__ import annotations

import datetime as dt

from saleslake.schemas import LANDING_COLUMNS, LANDING_DDL

BASE_ROW = {
    "transaction_id": "T1",
    "transaction_date": dt.date(2024, 3, 17),
    "product_name": "Pipe",
    "category": "Office",
    "quantity": 1,
    "unit_price": 10.0,
    "total_amount": 10.0,
    "customer_id": "C1",
    "region": "Kanto",
    "store_id": "ST0001",
    "sales_person": "sato",
    "discount_rate": 0.0,
    "payment_method": "Cash",
    "status": "Completed",
    "source_file": "f1.csv",
    "landed_at": dt.datetime(2024, 3, 18, 1, 0, 0),
}


def landing_frame(spark, rows: list[dict]):
    """A frame with the landed-transaction schema; unspecified values default."""
    data = [tuple({**BASE_ROW, **r}[c] for c in LANDING_COLUMNS) for r in rows]
    return spark.createDataFrame(data, LANDING_DDL)
