"""Reference SQL (DuckDB dialect) for the order-level models; see ``staging_sql``."""

from bazaar.operators.staging_sql import STG_ORDER_ITEMS, STG_ORDER_PAYMENTS, STG_ORDERS

ORDER_PAYMENT_TOTALS = f"""
    SELECT order_id,
           CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
           CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_types_count,
           max(installments) AS max_installments
    FROM ({STG_ORDER_PAYMENTS}) GROUP BY order_id
"""

ORDER_ITEM_TOTALS = f"""
    SELECT order_id,
           CAST(count(order_item_id) AS BIGINT) AS total_items,
           CAST(sum(total_item_value) AS DECIMAL(20,2)) AS total_items_value,
           CAST(sum(price) AS DOUBLE) / count(price) AS avg_item_price
    FROM ({STG_ORDER_ITEMS}) GROUP BY order_id
"""

# Whole 24-hour periods, truncated toward zero, from the exact difference in seconds.
_DELIVERY_DAYS = """
    CASE WHEN o.delivered_to_customer_at IS NOT NULL
         THEN CAST(trunc((epoch(o.delivered_to_customer_at) - epoch(o.purchased_at)) / 86400) AS INTEGER)
    END
"""

_IS_LATE = "coalesce(o.delivered_to_customer_at > o.estimated_delivery_at, false)"

ORDER_DELIVERY_METRICS = f"""
    SELECT o.order_id, {_DELIVERY_DAYS} AS delivery_days, {_IS_LATE} AS is_late_delivery
    FROM ({STG_ORDERS}) o
"""

ORDER_CALENDAR_BUCKETS = f"""
    SELECT order_id, purchased_at,
           strftime(purchased_at, '%Y-%m') AS order_month,
           CAST(date_trunc('week', purchased_at) AS DATE) AS order_week
    FROM ({STG_ORDERS})
"""

INT_ORDERS_ENRICHED = f"""
    SELECT o.*,
           coalesce(p.total_payment_value, 0)::DECIMAL(20,2) AS total_payment_value,
           coalesce(p.payment_types_count, 0)::BIGINT AS payment_types_count,
           coalesce(p.max_installments, 1)::INTEGER AS max_installments,
           coalesce(i.total_items, 0)::BIGINT AS total_items,
           coalesce(i.total_items_value, 0)::DECIMAL(20,2) AS total_items_value,
           coalesce(i.avg_item_price, 0)::DOUBLE AS avg_item_price,
           {_DELIVERY_DAYS} AS delivery_days,
           {_IS_LATE} AS is_late_delivery,
           strftime(o.purchased_at, '%Y-%m') AS order_month,
           CAST(date_trunc('week', o.purchased_at) AS DATE) AS order_week
    FROM ({STG_ORDERS}) o
    LEFT JOIN ({ORDER_PAYMENT_TOTALS}) p ON o.order_id = p.order_id
    LEFT JOIN ({ORDER_ITEM_TOTALS}) i ON o.order_id = i.order_id
"""

MART_ORDERS = f"""
    SELECT order_id, customer_id, order_status, order_month, order_week, total_payment_value,
           total_items, total_items_value, avg_item_price, delivery_days, is_late_delivery,
           max_installments, payment_types_count, purchased_at, delivered_to_customer_at,
           estimated_delivery_at
    FROM ({INT_ORDERS_ENRICHED}) WHERE order_status = 'delivered'
"""
