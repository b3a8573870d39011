"""Column lists and types of the sales layers and the order model."""

from __future__ import annotations

# The 14-column transaction model, in export order.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "customer_id",
    "region",
    "store_id",
    "sales_person",
    "discount_rate",
    "payment_method",
    "status",
]

TRANSACTION_TYPES = {
    "transaction_id": "string",
    "transaction_date": "date",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "total_amount": "double",
    "customer_id": "string",
    "region": "string",
    "store_id": "string",
    "sales_person": "string",
    "discount_rate": "double",
    "payment_method": "string",
    "status": "string",
}

# Landed transactions: the model plus where and when each record arrived.
LANDING_COLUMNS = TRANSACTION_COLUMNS + ["source_file", "landed_at"]
LANDING_DDL = ", ".join(
    [f"{c} {TRANSACTION_TYPES[c]}" for c in TRANSACTION_COLUMNS]
    + ["source_file string", "landed_at timestamp"]
)

AMENDMENT_COLUMNS = TRANSACTION_COLUMNS + ["channel", "amended_at"]

BRONZE_AUDIT_COLUMNS = ["ingestion_timestamp", "processing_date"]

SILVER_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_month",
    "customer_id",
    "region",
    "product_name",
    "category",
    "quantity",
    "unit_price_decimal",
    "total_amount",
    "discount_rate",
    "discount_amount",
    "net_sales_amount",
    "sales_amount_rank",
    "store_id",
    "sales_person",
    "payment_method",
    "status",
    "ingestion_timestamp",
    "processing_date",
    "transformed_timestamp",
]

# Columns of the three Gold tables, in order.
GOLD_DAILY_COLUMNS = [
    "transaction_date",
    "transaction_count",
    "unique_customers",
    "total_sales",
    "net_sales",
    "total_discount",
    "avg_transaction_amount",
    "avg_discount_rate",
    "max_transaction_amount",
    "min_transaction_amount",
]
GOLD_CATEGORY_COLUMNS = [
    "category",
    "transaction_count",
    "unique_products",
    "unique_customers",
    "total_sales",
    "net_sales",
    "total_discount",
    "avg_transaction_amount",
    "avg_quantity",
    "avg_discount_rate",
]
GOLD_SALESPERSON_COLUMNS = [
    "sales_person",
    "region",
    "transaction_count",
    "unique_customers",
    "total_sales",
    "net_sales",
    "total_discount",
    "avg_transaction_amount",
    "avg_discount_rate",
]

# The seven-column order model, all text in Bronze.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_name",
    "quantity",
    "unit_price",
    "amount",
]
ORDER_TYPES = {
    "order_id": "string",
    "order_date": "date",
    "customer_id": "string",
    "product_name": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "amount": "decimal(12,2)",
}
