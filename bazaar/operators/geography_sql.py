"""Reference SQL (DuckDB dialect) for the reports on places; see ``staging_sql``."""

from bazaar.operators.orders_sql import INT_ORDERS_ENRICHED
from bazaar.operators.staging_sql import STG_CUSTOMERS, STG_ORDER_ITEMS, STG_SELLERS

_PREFIX = "CASE WHEN length({0}) < 5 THEN lpad({0}, 5, '0') ELSE {0} END"

_POINTS = f"""
    SELECT prefix, avg(lat) AS latitude, avg(lng) AS longitude
    FROM (SELECT DISTINCT {_PREFIX.format('geolocation_zip_code_prefix')} AS prefix,
                 geolocation_lat::DOUBLE AS lat, geolocation_lng::DOUBLE AS lng FROM geolocation)
    GROUP BY prefix
"""

_PLACES = f"""
    SELECT DISTINCT customer_id, customer_state, {_PREFIX.format('customer_zip_code_prefix')} AS prefix
    FROM ({STG_CUSTOMERS})
"""

CUSTOMER_GEOGRAPHY = f"""
    SELECT t.*, p.latitude, p.longitude
    FROM (SELECT c.customer_state, c.prefix AS zip_code_prefix,
                 count(DISTINCT o.order_id)::BIGINT AS total_orders,
                 sum(o.total_payment_value)::DECIMAL(30,2) AS total_revenue
          FROM ({INT_ORDERS_ENRICHED}) o LEFT JOIN ({_PLACES}) c ON o.customer_id = c.customer_id
          WHERE o.order_status = 'delivered' GROUP BY 1, 2) t
    LEFT JOIN ({_POINTS}) p ON t.zip_code_prefix = p.prefix
"""

SHIPPING_LANES = f"""
    SELECT seller_state, customer_state, count(*)::BIGINT AS items,
           sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight,
           sum(delivery_days)::DOUBLE / nullif(count(delivery_days), 0) AS avg_delivery_days,
           count(*) FILTER (WHERE is_late_delivery)::BIGINT AS late_items,
           (((20000 * count(*) FILTER (WHERE is_late_delivery) + count(*)) // (2 * count(*)))::DOUBLE / 100)
               ::DECIMAL(5,2) AS late_pct,
           avg(2 * 6371 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS avg_distance_km
    FROM ({STG_ORDER_ITEMS}) i
    JOIN ({INT_ORDERS_ENRICHED}) o ON i.order_id = o.order_id AND o.order_status = 'delivered'
    LEFT JOIN (SELECT *, {_PREFIX.format('seller_zip_code_prefix')} AS prefix FROM ({STG_SELLERS})) s
      ON i.seller_id = s.seller_id
    LEFT JOIN ({_PLACES}) c ON o.customer_id = c.customer_id
    LEFT JOIN ({_POINTS}) a ON s.prefix = a.prefix
    LEFT JOIN ({_POINTS}) b ON c.prefix = b.prefix
    GROUP BY seller_state, customer_state
"""
