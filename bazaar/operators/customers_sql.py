"""Reference SQL (DuckDB dialect) for the customer models; see ``staging_sql``."""

from bazaar.operators.orders_sql import INT_ORDERS_ENRICHED
from bazaar.operators.staging_sql import STG_CUSTOMERS

_SEGMENT = """
    CASE WHEN coalesce({spent}, 0) > 500 THEN 'high_value'
         WHEN coalesce({spent}, 0) > 100 THEN 'medium_value'
         ELSE 'low_value' END
"""

CUSTOMER_ORDER_HISTORY = f"""
    SELECT customer_id,
           count(*)::BIGINT AS total_orders,
           sum(total_payment_value)::DECIMAL(30,2) AS total_spent,
           min(purchased_at) AS first_order_at,
           max(purchased_at) AS last_order_at,
           sum(total_payment_value)::DOUBLE / count(total_payment_value) AS avg_order_value,
           count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_orders
    FROM ({INT_ORDERS_ENRICHED}) GROUP BY customer_id
"""

_CUSTOMERS_WITH_HISTORY = f"""
    SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
           coalesce(h.total_orders, 0)::BIGINT AS total_orders,
           coalesce(h.total_spent, 0)::DECIMAL(30,2) AS total_spent,
           h.first_order_at, h.last_order_at,
           coalesce(h.avg_order_value, 0)::DOUBLE AS avg_order_value,
           coalesce(h.delivered_orders, 0)::BIGINT AS delivered_orders,
           {_SEGMENT.format(spent='h.total_spent')} AS customer_segment
    FROM ({STG_CUSTOMERS}) c
    LEFT JOIN ({CUSTOMER_ORDER_HISTORY}) h ON c.customer_id = h.customer_id
"""

INT_CUSTOMERS_ORDERS = f"""
    SELECT customer_unique_id, customer_city, customer_state, total_orders, total_spent,
           first_order_at, last_order_at, avg_order_value, delivered_orders, customer_segment
    FROM ({_CUSTOMERS_WITH_HISTORY})
"""

MART_CUSTOMERS = f"""
    SELECT customer_unique_id, customer_city, customer_state, total_orders, total_spent,
           avg_order_value, customer_segment, first_order_at, last_order_at, delivered_orders
    FROM ({_CUSTOMERS_WITH_HISTORY})
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY total_spent DESC, last_order_at DESC NULLS LAST, customer_id ASC) = 1
"""

_PERSON_ORDERS = f"""
    SELECT e.*, p.customer_unique_id
    FROM ({INT_ORDERS_ENRICHED}) e
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM ({STG_CUSTOMERS})) p
      ON e.customer_id = p.customer_id
"""

CUSTOMER_LIFETIME_VALUE = f"""
    WITH totals AS (
        SELECT customer_unique_id,
               count(*) AS total_orders,
               sum(total_payment_value) AS total_spent,
               min(purchased_at) AS first_order_at,
               max(purchased_at) AS last_order_at,
               count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
        FROM ({_PERSON_ORDERS}) GROUP BY customer_unique_id
    ),
    people AS (SELECT DISTINCT customer_unique_id FROM ({STG_CUSTOMERS})),
    place AS (SELECT customer_unique_id, customer_city, customer_state FROM ({MART_CUSTOMERS}))
    SELECT p.customer_unique_id, m.customer_city, m.customer_state,
           coalesce(t.total_orders, 0)::BIGINT AS total_orders,
           coalesce(t.total_spent, 0)::DECIMAL(30,2) AS total_spent,
           coalesce(t.total_spent::DOUBLE / t.total_orders, 0)::DOUBLE AS avg_order_value,
           {_SEGMENT.format(spent='t.total_spent')} AS customer_segment,
           t.first_order_at, t.last_order_at,
           coalesce(t.delivered_orders, 0)::BIGINT AS delivered_orders
    FROM people p
    LEFT JOIN totals t ON p.customer_unique_id = t.customer_unique_id
    LEFT JOIN place m ON p.customer_unique_id = m.customer_unique_id
"""

REPEAT_BUYERS = f"""
    WITH persons AS (SELECT DISTINCT customer_id, customer_unique_id FROM ({STG_CUSTOMERS})),
    repeaters AS (
        SELECT customer_unique_id, count(customer_id) AS customer_ids
        FROM persons GROUP BY customer_unique_id HAVING count(customer_id) >= 2
    ),
    tagged AS (
        SELECT p.customer_unique_id, count(*) AS orders, sum(e.total_payment_value) AS total_spent,
               count(*) FILTER (WHERE e.order_status = 'delivered') AS delivered_orders
        FROM ({INT_ORDERS_ENRICHED}) e JOIN persons p ON e.customer_id = p.customer_id
        GROUP BY p.customer_unique_id
    )
    SELECT r.customer_unique_id, r.customer_ids::BIGINT AS customer_ids,
           coalesce(t.orders, 0)::BIGINT AS orders,
           coalesce(t.total_spent, 0)::DECIMAL(30,2) AS total_spent,
           coalesce(t.delivered_orders, 0)::BIGINT AS delivered_orders
    FROM repeaters r LEFT JOIN tagged t ON r.customer_unique_id = t.customer_unique_id
"""

CUSTOMER_SEGMENT_SUMMARY = f"""
    SELECT customer_segment,
           count(*)::BIGINT AS persons,
           sum(total_spent)::DECIMAL(38,2) AS total_spent,
           sum(total_spent)::DOUBLE / count(*) AS avg_spent,
           count(*) FILTER (WHERE total_orders = 0)::BIGINT AS persons_without_orders
    FROM ({MART_CUSTOMERS}) GROUP BY customer_segment
"""
