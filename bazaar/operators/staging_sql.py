"""Reference SQL (DuckDB dialect) for the staging and order-level models.

Each constant is a complete query over the raw tables registered as views under
their own names (order_headers, buyers, order_lines, ...). The tests run these
in DuckDB and compare them with the Spark models; they state what each model
returns independently of how Spark computes it.
"""

STG_ORDERS = """
    SELECT order_id, customer_id, order_status,
           CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
           CAST(order_approved_at AS TIMESTAMP) AS approved_at,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_to_carrier_at,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_to_customer_at,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
    FROM order_headers WHERE order_id IS NOT NULL
"""

STG_CUSTOMERS = """
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           lower(trim(customer_city, ' ')) AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state
    FROM buyers WHERE customer_id IS NOT NULL
"""

STG_ORDER_ITEMS = """
    SELECT order_id, order_item_id, product_id, seller_id,
           CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_at,
           CAST(price AS DECIMAL(10,2)) AS price,
           CAST(freight_value AS DECIMAL(10,2)) AS freight_value,
           CAST(CAST(price AS DECIMAL(28,18)) + CAST(freight_value AS DECIMAL(28,18)) AS DECIMAL(10,2))
               AS total_item_value
    FROM order_lines WHERE order_id IS NOT NULL
"""

STG_ORDER_PAYMENTS = """
    SELECT order_id,
           CAST(payment_sequential AS INTEGER) AS payment_sequential,
           payment_type,
           CAST(payment_installments AS INTEGER) AS installments,
           CAST(payment_value AS DECIMAL(10,2)) AS payment_value
    FROM order_payments WHERE order_id IS NOT NULL
"""

STG_PRODUCTS = """
    SELECT p.product_id,
           coalesce(t.product_category_name_english, 'unknown') AS category_english,
           coalesce(p.product_category_name, 'unknown') AS category_portuguese,
           CAST(p.product_photos_qty AS INTEGER) AS photos_qty,
           CAST(p.product_weight_g AS DECIMAL(18,6)) AS weight_g,
           CAST(p.product_length_cm AS DECIMAL(18,6)) AS length_cm,
           CAST(p.product_height_cm AS DECIMAL(18,6)) AS height_cm,
           CAST(p.product_width_cm AS DECIMAL(18,6)) AS width_cm
    FROM products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    WHERE p.product_id IS NOT NULL
"""

STG_SELLERS = """
    SELECT seller_id, seller_zip_code_prefix,
           lower(trim(seller_city, ' ')) AS seller_city,
           upper(trim(seller_state, ' ')) AS seller_state
    FROM sellers WHERE seller_id IS NOT NULL
"""
