"""Reference SQL (DuckDB dialect) for the data-quality rules and audits.

The rule report is one ``SELECT`` per rule, unioned; each counts failures the
plain way (a NULL count, a grouped count of repeated values, a distinct count of
values outside the list, or a row count of the custom predicate).
"""

from bazaar.operators.audits import TYPED_COLUMNS
from bazaar.operators.customers_sql import INT_CUSTOMERS_ORDERS, MART_CUSTOMERS
from bazaar.operators.orders_sql import INT_ORDERS_ENRICHED, MART_ORDERS
from bazaar.operators.products_sql import MART_PRODUCTS
from bazaar.operators.quality import ALL_RULES, INTERMEDIATE_RULES, MART_RULES, SOURCE_RULES, STAGING_RULES, Rule
from bazaar.operators.sales_sql import MART_MONTHLY_SALES
from bazaar.operators.staging_sql import (
    STG_CUSTOMERS,
    STG_ORDER_ITEMS,
    STG_ORDER_PAYMENTS,
    STG_ORDERS,
    STG_PRODUCTS,
    STG_SELLERS,
)

_MODEL_SQL = {
    "stg_orders": STG_ORDERS,
    "stg_customers": STG_CUSTOMERS,
    "stg_order_items": STG_ORDER_ITEMS,
    "stg_order_payments": STG_ORDER_PAYMENTS,
    "stg_products": STG_PRODUCTS,
    "stg_sellers": STG_SELLERS,
    "int_orders_enriched": INT_ORDERS_ENRICHED,
    "int_customers_orders": INT_CUSTOMERS_ORDERS,
    "mart_orders": MART_ORDERS,
    "mart_customers": MART_CUSTOMERS,
    "mart_products": MART_PRODUCTS,
    "mart_monthly_sales": MART_MONTHLY_SALES,
}


def _source(table: str) -> str:
    return f"({_MODEL_SQL[table]})" if table in _MODEL_SQL else table


def _failures(rule: Rule) -> str:
    src, col = _source(rule.table), rule.column
    if rule.kind == "not_null":
        return f"SELECT count(*) FROM {src} WHERE {col} IS NULL"
    if rule.kind == "unique":
        return (
            f"SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)"
        )
    if rule.kind == "accepted_values":
        listed = ", ".join(f"'{v}'" for v in rule.values)
        return f"SELECT count(DISTINCT {col}) FROM {src} WHERE {col} IS NOT NULL AND {col} NOT IN ({listed})"
    if rule.kind == "positive_order_value":
        return f"SELECT count(*) FROM {src} WHERE total_payment_value <= 0"
    if rule.kind == "delivery_days_range":
        return f"SELECT count(*) FROM {src} WHERE delivery_days < 0 OR delivery_days > 365"
    raise ValueError(rule.kind)


def rules_report_sql(rules: list[Rule]) -> str:
    selects = []
    for rule in rules:
        column = f"'{rule.column}'" if rule.column else "CAST(NULL AS VARCHAR)"
        selects.append(
            f"SELECT '{rule.layer}' AS layer, '{rule.table}' AS table_name, {column} AS column_name, "
            f"'{rule.kind}' AS rule, CAST(({_failures(rule)}) AS BIGINT) AS failures"
        )
    return "\nUNION ALL\n".join(selects)


DQ_SOURCE_RULES = rules_report_sql(SOURCE_RULES)
DQ_STAGING_RULES = rules_report_sql(STAGING_RULES)
DQ_INTERMEDIATE_RULES = rules_report_sql(INTERMEDIATE_RULES)
DQ_MART_RULES = rules_report_sql(MART_RULES)
DQ_SUITE = rules_report_sql(ALL_RULES)

DQ_NOT_NULL = f"SELECT order_id, order_status, purchased_at FROM ({STG_ORDERS}) WHERE customer_id IS NULL"

DQ_UNIQUE = f"""
    SELECT order_id, count(*)::BIGINT AS occurrences FROM ({STG_ORDERS})
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

DQ_ACCEPTED_VALUES = f"""
    SELECT order_status, count(*)::BIGINT AS occurrences FROM ({STG_ORDERS})
    WHERE order_status IS NOT NULL AND order_status NOT IN
        ('delivered', 'shipped', 'processing', 'canceled', 'invoiced', 'approved', 'created', 'unavailable')
    GROUP BY order_status
"""

DQ_POSITIVE_ORDER_VALUE = f"SELECT order_id, total_payment_value FROM ({MART_ORDERS}) WHERE total_payment_value <= 0"

DQ_DELIVERY_DAYS_RANGE = f"""
    SELECT order_id, delivery_days FROM ({MART_ORDERS}) WHERE delivery_days < 0 OR delivery_days > 365
"""

ORPHAN_ORDER_LINES = f"""
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
           NOT EXISTS (SELECT 1 FROM ({STG_ORDERS}) o WHERE o.order_id = i.order_id) AS missing_order,
           NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) AS missing_product,
           NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id) AS missing_seller
    FROM ({STG_ORDER_ITEMS}) i
    WHERE NOT EXISTS (SELECT 1 FROM ({STG_ORDERS}) o WHERE o.order_id = i.order_id)
       OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
       OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
"""

ORPHAN_PAYMENTS = f"""
    SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_value
    FROM ({STG_ORDER_PAYMENTS}) p
    WHERE NOT EXISTS (SELECT 1 FROM ({STG_ORDERS}) o WHERE o.order_id = p.order_id)
"""

ORDERS_WITHOUT_BUYER = f"""
    SELECT o.order_id, o.customer_id, o.order_status, o.purchased_at
    FROM ({STG_ORDERS}) o
    WHERE NOT EXISTS (SELECT 1 FROM ({STG_CUSTOMERS}) c WHERE c.customer_id = o.customer_id)
"""


def _duplicates(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table})::BIGINT AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT AS distinct_rows,
           (SELECT count(*) FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL HAVING count(*) > 1))::BIGINT
               AS duplicate_groups,
           ((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT
               AS extra_rows
    """


EXACT_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    _duplicates(t)
    for t in (
        "order_headers",
        "buyers",
        "order_lines",
        "order_payments",
        "products",
        "sellers",
        "category_translation",
        "order_reviews",
        "geolocation",
    )
)

# Raw values that would not parse as their column's type. An empty result on
# clean data; written column by column.
_PARSE_CHECKS = {
    "timestamp": "NOT (regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "AND coalesce(try_strptime(trim({c}, ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(trim({c}, ' '), '%Y-%m-%d')) IS NOT NULL)",
    "integer": "NOT (regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim({c}, ' ') AS INTEGER) IS NOT NULL)",
    "money": "NOT (regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
    "AND TRY_CAST(trim({c}, ' ') AS DECIMAL(10,2)) IS NOT NULL)",
    "measure": "NOT (regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
    "AND TRY_CAST(trim({c}, ' ') AS DECIMAL(18,6)) IS NOT NULL)",
}


def _cast_failures_sql() -> str:
    parts = []
    for table, columns in TYPED_COLUMNS.items():
        for column, kind in columns.items():
            check = _PARSE_CHECKS[kind].format(c=column)
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value "
                f"FROM {table} WHERE {column} IS NOT NULL AND {check}"
            )
    union = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, column_name, bad_value, count(*)::BIGINT AS occurrences "
        f"FROM ({union}) GROUP BY table_name, column_name, bad_value"
    )


RAW_CAST_FAILURES = _cast_failures_sql()
