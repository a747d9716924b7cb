"""Reference SQL (DuckDB dialect) for the sales reports; see ``staging_sql``."""

from bazaar.operators.orders_sql import MART_ORDERS
from bazaar.operators.staging_sql import (
    STG_CUSTOMERS,
    STG_ORDER_ITEMS,
    STG_ORDER_PAYMENTS,
    STG_ORDERS,
    STG_SELLERS,
)

# Late-delivery measures over a group of mart rows: the percentage is rounded half
# away from zero with integer arithmetic, floor((20000 * late + n) / (2 * n)) / 100.
_LATE = """
    count(*) FILTER (WHERE is_late_delivery)::BIGINT AS late_deliveries,
    (((20000 * count(*) FILTER (WHERE is_late_delivery) + count(*)) // (2 * count(*)))::DOUBLE / 100)
        ::DECIMAL(5,2) AS late_delivery_pct,
    CASE WHEN count(delivery_days) > 0
         THEN sum(delivery_days)::DOUBLE / count(delivery_days) END AS avg_delivery_days
"""


def _kpis(key: str) -> str:
    return f"""
    SELECT {key},
           count(DISTINCT order_id)::BIGINT AS total_orders,
           count(DISTINCT customer_id)::BIGINT AS unique_customers,
           sum(total_payment_value)::DECIMAL(30,2) AS total_revenue,
           sum(total_payment_value)::DOUBLE / count(*) AS avg_order_value,
           sum(total_items)::BIGINT AS total_items_sold,
           {_LATE}
    FROM ({MART_ORDERS}) GROUP BY {key}
    """


MART_MONTHLY_SALES = _kpis("order_month") + " ORDER BY order_month"

WEEKLY_SALES = _kpis("order_week")

MONTHLY_SALES_BY_STATE = f"""
    SELECT m.order_month, s.customer_state,
           count(DISTINCT m.order_id)::BIGINT AS total_orders,
           sum(m.total_payment_value)::DECIMAL(30,2) AS total_revenue,
           {_LATE}
    FROM ({MART_ORDERS}) m
    LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM ({STG_CUSTOMERS})) s
      ON m.customer_id = s.customer_id
    GROUP BY m.order_month, s.customer_state
"""

PAYMENT_TYPE_MONTHLY = f"""
    SELECT om.order_month, p.payment_type,
           count(*)::BIGINT AS payments,
           count(DISTINCT p.order_id)::BIGINT AS orders,
           sum(p.payment_value)::DECIMAL(30,2) AS total_value,
           sum(p.installments)::DOUBLE / count(p.installments) AS avg_installments
    FROM ({STG_ORDER_PAYMENTS}) p
    JOIN (SELECT DISTINCT order_id, order_month FROM ({MART_ORDERS})) om ON p.order_id = om.order_id
    GROUP BY om.order_month, p.payment_type
"""

INSTALLMENT_PROFILE = f"""
    SELECT max_installments,
           count(*)::BIGINT AS order_rows,
           sum(total_payment_value)::DECIMAL(30,2) AS total_revenue,
           sum(total_payment_value)::DOUBLE / count(*) AS avg_order_value,
           count(*) FILTER (WHERE is_late_delivery)::BIGINT AS late_deliveries
    FROM ({MART_ORDERS}) GROUP BY max_installments
"""

_PAIRINGS = f"""
    SELECT i.*, o.order_month, o.is_late_delivery
    FROM ({STG_ORDER_ITEMS}) i JOIN ({MART_ORDERS}) o ON i.order_id = o.order_id
"""

SELLER_PERFORMANCE = f"""
    WITH sales AS (
        SELECT seller_id,
               count(DISTINCT order_id) AS orders,
               count(order_item_id) AS items_sold,
               sum(total_item_value) AS revenue,
               count(*) FILTER (WHERE is_late_delivery) AS late_items
        FROM ({_PAIRINGS}) GROUP BY seller_id
    )
    SELECT coalesce(s.seller_id, x.seller_id) AS seller_id, s.seller_city, s.seller_state,
           coalesce(x.orders, 0)::BIGINT AS orders,
           coalesce(x.items_sold, 0)::BIGINT AS items_sold,
           coalesce(x.revenue, 0)::DECIMAL(20,2) AS revenue,
           coalesce(x.late_items, 0)::BIGINT AS late_items
    FROM ({STG_SELLERS}) s FULL OUTER JOIN sales x ON s.seller_id = x.seller_id
"""

SELLER_MONTHLY_SALES = f"""
    SELECT seller_id, order_month,
           count(DISTINCT order_id)::BIGINT AS orders,
           count(order_item_id)::BIGINT AS items_sold,
           sum(total_item_value)::DECIMAL(20,2) AS revenue
    FROM ({_PAIRINGS}) GROUP BY seller_id, order_month
"""

TOP_PRODUCTS_BY_MONTH = f"""
    WITH per_product AS (
        SELECT order_month, product_id,
               sum(total_item_value)::DECIMAL(20,2) AS revenue,
               count(order_item_id)::BIGINT AS items_sold
        FROM ({_PAIRINGS}) GROUP BY order_month, product_id
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id ASC) AS rank
        FROM per_product
    )
    SELECT order_month, rank::INTEGER AS rank, product_id, revenue, items_sold FROM ranked WHERE rank <= 10
"""

TOP_SELLERS_BY_STATE = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id ASC) AS rank
        FROM ({SELLER_PERFORMANCE}) WHERE revenue > 0 AND seller_state IS NOT NULL
    )
    SELECT seller_state, rank::INTEGER AS rank, seller_id, revenue, items_sold FROM ranked WHERE rank <= 5
"""

# The order status lookup: status, Portuguese label, final flag.
_STATUS_LABELS = """(VALUES
        ('delivered', 'Entregue', true), ('shipped', 'Em transporte', false),
        ('processing', 'Em processamento', false), ('canceled', 'Cancelado', true),
        ('invoiced', 'Faturado', false), ('approved', 'Aprovado', false),
        ('created', 'Criado', false), ('unavailable', 'Indisponível', true)
    ) AS l(order_status, status_label, is_final)"""

ORDERS_WITH_STATUS_LABELS = f"""
    SELECT o.order_id, o.order_status, l.status_label, l.is_final
    FROM ({STG_ORDERS}) o LEFT JOIN {_STATUS_LABELS} ON o.order_status = l.order_status
"""

ORDER_STATUS_SUMMARY = f"""
    WITH counts AS (
        SELECT strftime(purchased_at, '%Y-%m') AS order_month, order_status,
               count(*)::BIGINT AS order_rows, count(DISTINCT order_id)::BIGINT AS distinct_orders
        FROM ({STG_ORDERS}) GROUP BY 1, 2
    )
    SELECT c.order_month, c.order_status, c.order_rows, c.distinct_orders, l.status_label, l.is_final
    FROM counts c LEFT JOIN {_STATUS_LABELS} ON c.order_status = l.order_status
"""

OPEN_ORDERS = f"""
    WITH o AS ({STG_ORDERS}),
    as_of AS (SELECT max(purchased_at) AS t FROM o)
    SELECT DISTINCT o.order_id, o.order_status, o.purchased_at,
           CAST(trunc((epoch((SELECT t FROM as_of)) - epoch(o.purchased_at)) / 86400) AS INTEGER) AS days_open
    FROM o
    WHERE o.order_status IN ('shipped', 'processing', 'invoiced', 'approved', 'created')
      AND NOT EXISTS (SELECT 1 FROM o f WHERE f.order_id = o.order_id
                      AND f.order_status IN ('delivered', 'canceled', 'unavailable'))
"""

PAYMENT_ITEM_RECONCILIATION = f"""
    SELECT DISTINCT order_id, total_payment_value, total_items_value,
           (total_payment_value - total_items_value)::DECIMAL(21,2) AS difference
    FROM ({MART_ORDERS}) WHERE total_payment_value <> total_items_value
"""

CENTS_TO_UNITS = """
    SELECT order_id, payment_sequential,
           (CAST(payment_value AS DECIMAL(28,8)) * 100)::DECIMAL(20,3) AS amount_cents,
           round(CAST(payment_value AS DECIMAL(28,8)), 2)::DECIMAL(20,2) AS amount_units
    FROM order_payments WHERE order_id IS NOT NULL
"""
