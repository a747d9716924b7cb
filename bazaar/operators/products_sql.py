"""Reference SQL (DuckDB dialect) for the product models; see ``staging_sql``."""

from bazaar.operators.orders_sql import MART_ORDERS
from bazaar.operators.staging_sql import STG_ORDER_ITEMS, STG_PRODUCTS

PRODUCT_SALES = f"""
    SELECT i.product_id,
           count(i.order_item_id)::BIGINT AS total_sold,
           sum(i.total_item_value)::DECIMAL(20,2) AS total_revenue,
           sum(i.price)::DOUBLE / count(i.price) AS avg_price,
           sum(i.freight_value)::DOUBLE / count(i.freight_value) AS avg_freight
    FROM ({STG_ORDER_ITEMS}) i JOIN ({MART_ORDERS}) o ON i.order_id = o.order_id
    GROUP BY i.product_id
"""

MART_PRODUCTS = f"""
    SELECT p.product_id, p.category_english, p.category_portuguese, p.photos_qty, p.weight_g,
           coalesce(s.total_sold, 0)::BIGINT AS total_sold,
           coalesce(s.total_revenue, 0)::DECIMAL(20,2) AS total_revenue,
           coalesce(s.avg_price, 0)::DOUBLE AS avg_price,
           coalesce(s.avg_freight, 0)::DOUBLE AS avg_freight
    FROM ({STG_PRODUCTS}) p LEFT JOIN ({PRODUCT_SALES}) s ON p.product_id = s.product_id
"""

CATEGORY_SALES = f"""
    SELECT category_english,
           count(*)::BIGINT AS product_rows,
           count(*) FILTER (WHERE total_sold > 0)::BIGINT AS sold_products,
           sum(total_sold)::BIGINT AS total_sold,
           sum(total_revenue)::DECIMAL(30,2) AS total_revenue
    FROM ({MART_PRODUCTS}) GROUP BY category_english
"""

UNTRANSLATED_CATEGORIES = """
    SELECT product_category_name, count(*)::BIGINT AS products
    FROM products p
    WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM category_translation t
                      WHERE t.product_category_name = p.product_category_name)
    GROUP BY product_category_name
"""
