"""The reports written once more as plain SQL over the source tables.

Each constant is a self-contained DuckDB statement over views named after
the source tables (``txn_landing``, ``txn_amendments``, ``order_feed``).
The test-suite runs them next to the DataFrame implementations and compares
the results, so every report has two independent derivations.

DuckDB divides decimals in floating point, so rounded means, shares and
ratios are computed in integer hundredths and rounded half away from zero.
"""

from __future__ import annotations


def _ratio_hundredths(num: str, den: str) -> str:
    """round(num / den, 2) half away from zero, for integer num and den."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(SIGN({num}) * SIGN({den}) * ((2 * ABS({num}) + ABS({den})) // (2 * ABS({den}))) AS DOUBLE) / 100 END)"
    )


def _to_dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


def _mean(expr: str, scale: int = 2) -> str:
    """Exact mean of a decimal (or integer) column of the given scale, to 2 places."""
    units = f"CAST(SUM({expr}) * {10 ** scale} AS HUGEINT)"
    n = f"CAST(COUNT({expr}) AS HUGEINT)"
    if scale <= 2:
        num, den = f"({units} * {10 ** (2 - scale)})", n
    else:
        num, den = units, f"({n} * {10 ** (scale - 2)})"
    return _to_dec(_ratio_hundredths(num, den))


def _pct(part: str, whole: str) -> str:
    """round(part × 100 / whole, 2) for cent amounts; NULL for a zero whole."""
    return _to_dec(
        _ratio_hundredths(f"(CAST(({part}) * 100 AS HUGEINT) * 10000)", f"CAST(({whole}) * 100 AS HUGEINT)")
    )


_SILVER = """
silver AS (
    SELECT *,
           ROUND(total_amount * discount_rate, 2) AS discount_amount,
           total_amount - ROUND(total_amount * discount_rate, 2) AS net_sales_amount,
           CASE WHEN total_amount >= 1000 THEN 'High'
                WHEN total_amount >= 100 THEN 'Medium' ELSE 'Low' END AS sales_amount_rank
    FROM (
        SELECT * REPLACE (CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
                          CAST(discount_rate AS DECIMAL(9,4)) AS discount_rate)
        FROM txn_landing
    )
)"""

_COMMON = f"""
    COUNT(transaction_id) AS transaction_count,
    COUNT(DISTINCT customer_id) AS unique_customers,
    {_to_dec('SUM(total_amount)')} AS total_sales,
    {_to_dec('SUM(net_sales_amount)')} AS net_sales,
    {_to_dec('SUM(discount_amount)')} AS total_discount,
    {_mean('net_sales_amount')} AS avg_transaction_amount,
    {_mean('discount_rate', 4)} AS avg_discount_rate"""

_DAILY = f"""
daily AS (
    SELECT transaction_date, {_COMMON},
           {_to_dec('MAX(total_amount)')} AS max_transaction_amount,
           {_to_dec('MIN(total_amount)')} AS min_transaction_amount
    FROM silver GROUP BY transaction_date
)"""

_CATEGORY = f"""
categories AS (
    SELECT category, COUNT(transaction_id) AS transaction_count,
           COUNT(DISTINCT product_name) AS unique_products,
           COUNT(DISTINCT customer_id) AS unique_customers,
           {_to_dec('SUM(total_amount)')} AS total_sales,
           {_to_dec('SUM(net_sales_amount)')} AS net_sales,
           {_to_dec('SUM(discount_amount)')} AS total_discount,
           {_mean('net_sales_amount')} AS avg_transaction_amount,
           {_mean('quantity', 0)} AS avg_quantity,
           {_mean('discount_rate', 4)} AS avg_discount_rate
    FROM silver GROUP BY category
)"""

_SELLERS = f"""
sellers AS (
    SELECT sales_person, region, {_COMMON}
    FROM silver GROUP BY sales_person, region
)"""

GOLD_DAILY_SALES_SQL = f"WITH {_SILVER}, {_DAILY} SELECT * FROM daily ORDER BY transaction_date NULLS FIRST"

GOLD_CATEGORY_SUMMARY_SQL = f"WITH {_SILVER}, {_CATEGORY} SELECT * FROM categories ORDER BY total_sales DESC NULLS LAST"

GOLD_SALESPERSON_RANKING_SQL = f"WITH {_SILVER}, {_SELLERS} SELECT * FROM sellers ORDER BY net_sales DESC NULLS LAST"

SALESPERSON_TOTALS_SQL = f"""WITH {_SILVER}
SELECT sales_person, COUNT(DISTINCT region) AS region_count, {_COMMON}
FROM silver GROUP BY sales_person ORDER BY net_sales DESC NULLS LAST"""

DAILY_NET_SALES_SQL = f"""WITH {_SILVER}
SELECT transaction_date, {_to_dec('SUM(net_sales_amount)')} AS total_net_sales,
       COUNT(DISTINCT transaction_id) AS total_transactions
FROM silver GROUP BY transaction_date ORDER BY transaction_date NULLS FIRST"""

PRODUCT_SALES_SQL = f"""WITH {_SILVER}
SELECT product_name, {_to_dec('SUM(net_sales_amount)')} AS total_net_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM silver GROUP BY product_name ORDER BY total_net_sales DESC NULLS LAST"""

SALES_TREND_MA7_SQL = f"""WITH {_SILVER}, {_DAILY}
SELECT transaction_date, total_sales, net_sales,
       CAST(SUM(total_sales) OVER w AS DOUBLE) / NULLIF(COUNT(total_sales) OVER w, 0) AS ma7_total_sales,
       CAST(SUM(net_sales) OVER w AS DOUBLE) / NULLIF(COUNT(net_sales) OVER w, 0) AS ma7_net_sales
FROM daily
WINDOW w AS (ORDER BY transaction_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY transaction_date NULLS FIRST"""

SALES_TREND_7_CALENDAR_DAYS_SQL = f"""WITH {_SILVER}, {_DAILY}
SELECT transaction_date, total_sales, net_sales,
       CAST(SUM(total_sales) OVER w AS DOUBLE) / NULLIF(COUNT(total_sales) OVER w, 0) AS ma7cal_total_sales,
       CAST(SUM(net_sales) OVER w AS DOUBLE) / NULLIF(COUNT(net_sales) OVER w, 0) AS ma7cal_net_sales
FROM daily
WINDOW w AS (ORDER BY transaction_date ASC NULLS FIRST
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
ORDER BY transaction_date NULLS FIRST"""

CATEGORY_SHARE_SQL = f"""WITH {_SILVER}, {_CATEGORY},
totals AS (SELECT SUM(total_sales) AS all_sales, SUM(net_sales) AS all_net FROM categories)
SELECT category, transaction_count, total_sales, net_sales,
       {_pct('total_sales', 'all_sales')} AS sales_share_pct,
       {_pct('net_sales', 'all_net')} AS net_sales_share_pct,
       CAST(avg_discount_rate * 100 AS DECIMAL(18,2)) AS discount_rate_pct,
       unique_products, unique_customers
FROM categories, totals ORDER BY total_sales DESC NULLS LAST"""

SALESPERSON_SCORECARD_SQL = f"""WITH {_SILVER}, {_SELLERS}
SELECT sales_person, region, transaction_count, unique_customers, total_sales, net_sales,
       avg_transaction_amount AS avg_transaction,
       CAST(avg_discount_rate * 100 AS DECIMAL(18,2)) AS discount_rate_pct,
       CAST(RANK() OVER (ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS sales_rank,
       CASE WHEN net_sales >= 4000 THEN 'A (Outstanding)'
            WHEN net_sales >= 2000 THEN 'B (Good)'
            WHEN net_sales >= 1000 THEN 'C (Average)'
            ELSE 'D (Needs Improvement)' END AS performance_grade
FROM sellers ORDER BY net_sales DESC NULLS LAST"""

REGION_TIER_SEGMENTS_SQL = f"""WITH {_SILVER}
SELECT region, sales_amount_rank, COUNT(*) AS transaction_count,
       COUNT(DISTINCT customer_id) AS unique_customers,
       {_to_dec('SUM(total_amount)')} AS total_sales,
       {_to_dec('SUM(net_sales_amount)')} AS net_sales,
       {_mean('net_sales_amount')} AS avg_transaction
FROM silver GROUP BY region, sales_amount_rank
ORDER BY region NULLS FIRST,
         CASE sales_amount_rank WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END"""

DISCOUNT_EFFECTIVENESS_SQL = f"""WITH {_SILVER},
bucketed AS (
    SELECT *, CASE WHEN discount_rate = 0 THEN 'No Discount'
                   WHEN discount_rate <= 0.05 THEN '1-5%'
                   WHEN discount_rate <= 0.10 THEN '6-10%'
                   ELSE '11%+' END AS discount_bucket
    FROM silver WHERE discount_rate >= 0
)
SELECT discount_bucket, COUNT(*) AS transaction_count,
       COUNT(DISTINCT customer_id) AS unique_customers,
       {_to_dec('SUM(total_amount)')} AS total_sales,
       {_to_dec('SUM(net_sales_amount)')} AS net_sales,
       {_to_dec('SUM(discount_amount)')} AS discount_given,
       {_mean('net_sales_amount')} AS avg_net_sales,
       CASE WHEN SUM(discount_amount) > 0 THEN {_to_dec(_ratio_hundredths(
           'CAST(SUM(net_sales_amount) * 100 AS HUGEINT) * 100', 'CAST(SUM(discount_amount) * 100 AS HUGEINT)'))}
       END AS roi_ratio
FROM bucketed GROUP BY discount_bucket
ORDER BY CASE discount_bucket WHEN 'No Discount' THEN 1 WHEN '1-5%' THEN 2 WHEN '6-10%' THEN 3 ELSE 4 END"""

PAYMENT_PATTERNS_SQL = f"""WITH {_SILVER}
SELECT payment_method, COUNT(*) AS transaction_count,
       COUNT(DISTINCT customer_id) AS unique_customers,
       {_to_dec('SUM(total_amount)')} AS total_sales,
       {_mean('net_sales_amount')} AS avg_transaction,
       {_to_dec('SUM(discount_amount)')} AS total_discount,
       {_mean('discount_rate * 100', 4)} AS avg_discount_pct
FROM silver GROUP BY payment_method ORDER BY total_sales DESC NULLS LAST"""

CATEGORY_LOYALTY_SQL = f"""WITH pairs AS (
    SELECT category, customer_id, COUNT(*) AS purchases FROM txn_landing GROUP BY category, customer_id
)
SELECT category,
       COUNT(customer_id) AS total_customers,
       COUNT(CASE WHEN customer_id IS NOT NULL AND purchases >= 2 THEN 1 END) AS repeat_customers,
       {_to_dec(_ratio_hundredths(
           'CAST(COUNT(CASE WHEN customer_id IS NOT NULL AND purchases >= 2 THEN 1 END) AS HUGEINT) * 10000',
           'CAST(COUNT(customer_id) AS HUGEINT)'))} AS repeat_customer_pct,
       {_to_dec(_ratio_hundredths('CAST(SUM(purchases) AS HUGEINT) * 100', 'CAST(COUNT(*) AS HUGEINT)'))}
           AS avg_purchases_per_customer
FROM pairs GROUP BY category ORDER BY repeat_customer_pct DESC NULLS LAST"""

_KPI = f"""
    COUNT(*) AS value_int,
    {_to_dec('SUM(total_amount)')} AS total_sales,
    {_to_dec('SUM(net_sales_amount)')} AS net_sales,
    {_mean('net_sales_amount')} AS avg_transaction,
    COUNT(DISTINCT customer_id) AS unique_customers,
    {_to_dec('SUM(discount_amount)')} AS total_discount,
    {_mean('discount_rate * 100', 4)} AS avg_discount_rate_pct"""

KPI_SUMMARY_SQL = f"""WITH {_SILVER},
candidates AS (
    SELECT 'Overall KPI' AS metric_category, {_KPI} FROM silver
    UNION ALL
    SELECT 'Top Region: ' || region AS metric_category, {_KPI} FROM silver GROUP BY region
)
SELECT * FROM candidates ORDER BY net_sales DESC NULLS LAST, metric_category ASC NULLS LAST LIMIT 3"""

_LANDING_COLS = [
    "transaction_id", "transaction_date", "product_name", "category", "quantity", "unit_price",
    "total_amount", "customer_id", "region", "store_id", "sales_person", "discount_rate",
    "payment_method", "status", "source_file", "landed_at",
]


def _null_rows(
    table: str, cols: list[str], extra: dict[str, str], name_col: str, value_col: str, prefix: str = ""
) -> str:
    parts = [
        f"SELECT {i} AS pos, '{prefix}{c}' AS {name_col}, COUNT(*) FILTER (WHERE {c} IS NULL) AS {value_col} "
        f"FROM {table}"
        for i, c in enumerate(cols)
    ]
    parts += [
        f"SELECT {len(cols) + i} AS pos, '{n}' AS {name_col}, ({expr}) AS {value_col} FROM {table}"
        for i, (n, expr) in enumerate(extra.items())
    ]
    return " UNION ALL ".join(parts)


BRONZE_NULL_COUNTS_SQL = (
    "SELECT column_name, null_count FROM ("
    + _null_rows(
        "txn_landing",
        _LANDING_COLS,
        {"ingestion_timestamp": "COUNT(*) FILTER (WHERE FALSE)", "processing_date": "COUNT(*) FILTER (WHERE transaction_date IS NULL)"},
        "column_name",
        "null_count",
    )
    + ") ORDER BY pos"
)

_SILVER_NULLABLE = [
    "transaction_id", "transaction_date", "customer_id", "region", "product_name", "category",
    "quantity", "total_amount", "discount_rate", "discount_amount", "net_sales_amount",
    "store_id", "sales_person", "payment_method", "status",
]

SILVER_NULL_COLUMNS_SQL = f"""WITH {_SILVER},
silver2 AS (SELECT *, transaction_date AS transaction_month, transaction_date AS processing_date,
                   CAST(unit_price AS DECIMAL(10,2)) AS unit_price_decimal FROM silver),
counts AS ({_null_rows('silver2', ['transaction_id', 'transaction_date', 'transaction_month', 'customer_id',
    'region', 'product_name', 'category', 'quantity', 'unit_price_decimal', 'total_amount', 'discount_rate',
    'discount_amount', 'net_sales_amount', 'sales_amount_rank', 'store_id', 'sales_person', 'payment_method',
    'status', 'processing_date'], {}, 'column_name', 'null_count')})
SELECT column_name, null_count FROM counts WHERE null_count > 0 ORDER BY pos"""

TRANSACTION_KEY_UNIQUENESS_SQL = """
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT transaction_id) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT transaction_id) AS duplicate_count
FROM txn_landing"""

_INVALID = "(net_sales_amount < 0 OR discount_amount < 0 OR net_sales_amount > total_amount)"

INVALID_AMOUNT_COUNT_SQL = f"""WITH {_SILVER}
SELECT COUNT(*) FILTER (WHERE {_INVALID}) AS invalid_rows FROM silver"""

MISSING_DATE_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE transaction_date IS NULL) AS missing_dates FROM txn_landing"""

QUALITY_REPORT_SQL = f"""WITH {_SILVER}
SELECT check_name, failed_rows FROM (
{_null_rows('silver', _LANDING_COLS, {
    'duplicate_keys': 'COUNT(*) - COUNT(DISTINCT transaction_id)',
    'invalid_amounts': f'COUNT(*) FILTER (WHERE {_INVALID})',
    'missing_dates': 'COUNT(*) FILTER (WHERE transaction_date IS NULL)',
    'total_rows': 'COUNT(*)',
}, 'check_name', 'failed_rows', prefix='null:')}
) ORDER BY pos"""

DISTINCT_TRANSACTIONS_BY_DIMENSION_SQL = """
SELECT 'category' AS dimension, category AS value, COUNT(DISTINCT transaction_id) AS transaction_count
FROM txn_landing GROUP BY category
UNION ALL
SELECT 'sales_person', sales_person, COUNT(DISTINCT transaction_id) FROM txn_landing GROUP BY sales_person"""

LAYER_VALUE_COUNTS_SQL = f"""WITH {_SILVER}
SELECT 'bronze' AS layer, 'category' AS column_name, category AS value, COUNT(*) AS row_count
FROM txn_landing GROUP BY category
UNION ALL SELECT 'bronze', 'region', region, COUNT(*) FROM txn_landing GROUP BY region
UNION ALL SELECT 'silver', 'sales_amount_rank', sales_amount_rank, COUNT(*) FROM silver GROUP BY sales_amount_rank
UNION ALL SELECT 'silver', 'region', region, COUNT(*) FROM silver GROUP BY region"""

GOLD_GRAIN_VIOLATIONS_SQL = f"""WITH {_SILVER}, {_DAILY}, {_CATEGORY}, {_SELLERS}
SELECT 'gold_daily_sales' AS table_name, CAST(transaction_date AS VARCHAR) AS key_value, COUNT(*) AS row_count
FROM daily GROUP BY transaction_date HAVING COUNT(*) > 1
UNION ALL SELECT 'gold_category_summary', category, COUNT(*) FROM categories GROUP BY category HAVING COUNT(*) > 1
UNION ALL SELECT 'gold_salesperson_ranking', sales_person, COUNT(*) FROM sellers
          GROUP BY sales_person HAVING COUNT(*) > 1"""

GOLD_TOTALS_RECONCILE_SQL = f"""WITH {_SILVER}, {_DAILY}, {_CATEGORY}, {_SELLERS},
s AS (SELECT CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales,
             CAST(SUM(net_sales_amount) AS DECIMAL(38,2)) AS net_sales,
             CAST(SUM(discount_amount) AS DECIMAL(38,2)) AS total_discount,
             CAST(COUNT(transaction_id) AS DECIMAL(38,2)) AS transaction_count FROM silver),
g AS (
    SELECT 'gold_daily_sales' AS table_name, SUM(total_sales) AS total_sales, SUM(net_sales) AS net_sales,
           SUM(total_discount) AS total_discount, SUM(transaction_count) AS transaction_count FROM daily
    UNION ALL SELECT 'gold_category_summary', SUM(total_sales), SUM(net_sales), SUM(total_discount),
           SUM(transaction_count) FROM categories
    UNION ALL SELECT 'gold_salesperson_ranking', SUM(total_sales), SUM(net_sales), SUM(total_discount),
           SUM(transaction_count) FROM sellers
),
long AS (
    SELECT table_name, 'total_sales' AS measure, CAST(g.total_sales AS DECIMAL(38,2)) AS gold_value,
           s.total_sales AS silver_value FROM g, s
    UNION ALL SELECT table_name, 'net_sales', CAST(g.net_sales AS DECIMAL(38,2)), s.net_sales FROM g, s
    UNION ALL SELECT table_name, 'total_discount', CAST(g.total_discount AS DECIMAL(38,2)), s.total_discount FROM g, s
    UNION ALL SELECT table_name, 'transaction_count', CAST(g.transaction_count AS DECIMAL(38,2)),
           s.transaction_count FROM g, s
)
SELECT table_name, measure, gold_value, silver_value, gold_value IS NOT DISTINCT FROM silver_value AS matches
FROM long"""

DROP_INCOMPLETE_TRANSACTIONS_SQL = """
SELECT * FROM txn_landing
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
  AND customer_id IS NOT NULL AND total_amount IS NOT NULL"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY transaction_id
        ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
                 status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM txn_landing WHERE transaction_id IS NOT NULL
) WHERE rn = 1"""

_DECIMAL_TEXT = r"[+-]?(\d+(\.\d*)?|\.\d+)"

# How each order-feed column is typed, as a DuckDB expression of the stored text.
_ORDER_PARSE = {
    "order_id": "order_id",
    "order_date": r"""TRY_STRPTIME(NULLIF(regexp_extract(trim(order_date), '^(\d{4}-\d{2}-\d{2})([ T].*)?$', 1), ''),
                  '%Y-%m-%d')::DATE""",
    "customer_id": "customer_id",
    "product_name": "product_name",
    "quantity": r"CASE WHEN regexp_full_match(trim(quantity), '[+-]?\d+') THEN TRY_CAST(trim(quantity) AS INTEGER) END",
    "unit_price": f"CASE WHEN regexp_full_match(trim(unit_price), '{_DECIMAL_TEXT}') "
    "THEN TRY_CAST(trim(unit_price) AS DECIMAL(12,2)) END",
    "amount": f"CASE WHEN regexp_full_match(trim(amount), '{_DECIMAL_TEXT}') "
    "THEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) END",
}

_ORDERS = "orders AS (SELECT " + ", ".join(f"{e} AS {c}" for c, e in _ORDER_PARSE.items()) + " FROM order_feed)"

CONFORM_ORDER_FEED_SQL = f"WITH {_ORDERS} SELECT * FROM orders"

ORDER_DAILY_SALES_SQL = f"""WITH {_ORDERS}
SELECT order_date, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_sales, COUNT(DISTINCT order_id) AS total_orders
FROM orders GROUP BY order_date ORDER BY order_date NULLS FIRST"""

ORDER_FEED_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({e}) IS NULL) AS unparseable FROM order_feed"
    for c, e in _ORDER_PARSE.items()
)

STORE_PERFORMANCE_SQL = f"""WITH {_SILVER},
stores AS (
    SELECT region, store_id, COUNT(*) AS transaction_count,
           COUNT(DISTINCT customer_id) AS unique_customers,
           {_to_dec('SUM(total_amount)')} AS total_sales,
           {_to_dec('SUM(net_sales_amount)')} AS net_sales,
           {_mean('net_sales_amount')} AS avg_transaction
    FROM silver GROUP BY region, store_id
)
SELECT *, CAST(RANK() OVER (PARTITION BY region ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS region_rank
FROM stores ORDER BY region NULLS FIRST, region_rank"""
