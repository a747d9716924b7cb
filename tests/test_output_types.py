"""The columns and types that every model and report promises its readers."""

from __future__ import annotations

import pytest

from bazaar import jobs

RULE_REPORT = "layer string, table_name string, column_name string, rule string, failures bigint"

COLUMNS = {
    "stg_orders": (
        "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, approved_at "
        "timestamp_ntz, delivered_to_carrier_at timestamp_ntz, delivered_to_customer_at timestamp_ntz, "
        "estimated_delivery_at timestamp_ntz"
    ),
    "stg_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city "
        "string, customer_state string"
    ),
    "stg_order_items": (
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_at "
        "timestamp_ntz, price decimal(10,2), freight_value decimal(10,2), total_item_value decimal(10,2)"
    ),
    "stg_order_payments": (
        "order_id string, payment_sequential int, payment_type string, installments int, payment_value "
        "decimal(10,2)"
    ),
    "stg_products": (
        "product_id string, category_english string, category_portuguese string, photos_qty int, weight_g "
        "decimal(18,6), length_cm decimal(18,6), height_cm decimal(18,6), width_cm decimal(18,6)"
    ),
    "stg_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "order_payment_totals": (
        "order_id string, total_payment_value decimal(20,2), payment_types_count bigint, max_installments int"
    ),
    "order_item_totals": (
        "order_id string, total_items bigint, total_items_value decimal(20,2), avg_item_price double"
    ),
    "order_delivery_metrics": "order_id string, delivery_days int, is_late_delivery boolean",
    "order_calendar_buckets": "order_id string, purchased_at timestamp_ntz, order_month string, order_week date",
    "int_orders_enriched": (
        "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, approved_at "
        "timestamp_ntz, delivered_to_carrier_at timestamp_ntz, delivered_to_customer_at timestamp_ntz, "
        "estimated_delivery_at timestamp_ntz, total_payment_value decimal(20,2), payment_types_count bigint, "
        "max_installments int, total_items bigint, total_items_value decimal(20,2), avg_item_price double, "
        "delivery_days int, is_late_delivery boolean, order_month string, order_week date"
    ),
    "mart_orders": (
        "order_id string, customer_id string, order_status string, order_month string, order_week date, "
        "total_payment_value decimal(20,2), total_items bigint, total_items_value decimal(20,2), "
        "avg_item_price double, delivery_days int, is_late_delivery boolean, max_installments int, "
        "payment_types_count bigint, purchased_at timestamp_ntz, delivered_to_customer_at timestamp_ntz, "
        "estimated_delivery_at timestamp_ntz"
    ),
    "customer_order_history": (
        "customer_id string, total_orders bigint, total_spent decimal(30,2), first_order_at timestamp_ntz, "
        "last_order_at timestamp_ntz, avg_order_value double, delivered_orders bigint"
    ),
    "int_customers_orders": (
        "customer_unique_id string, customer_city string, customer_state string, total_orders bigint, "
        "total_spent decimal(30,2), first_order_at timestamp_ntz, last_order_at timestamp_ntz, "
        "avg_order_value double, delivered_orders bigint, customer_segment string"
    ),
    "mart_customers": (
        "customer_unique_id string, customer_city string, customer_state string, total_orders bigint, "
        "total_spent decimal(30,2), avg_order_value double, customer_segment string, first_order_at "
        "timestamp_ntz, last_order_at timestamp_ntz, delivered_orders bigint"
    ),
    "customer_lifetime_value": (
        "customer_unique_id string, customer_city string, customer_state string, total_orders bigint, "
        "total_spent decimal(30,2), avg_order_value double, customer_segment string, first_order_at "
        "timestamp_ntz, last_order_at timestamp_ntz, delivered_orders bigint"
    ),
    "repeat_buyers": (
        "customer_unique_id string, customer_ids bigint, orders bigint, total_spent decimal(30,2), "
        "delivered_orders bigint"
    ),
    "customer_segment_summary": (
        "customer_segment string, persons bigint, total_spent decimal(38,2), avg_spent double, "
        "persons_without_orders bigint"
    ),
    "product_sales": (
        "product_id string, total_sold bigint, total_revenue decimal(20,2), avg_price double, avg_freight "
        "double"
    ),
    "mart_products": (
        "product_id string, category_english string, category_portuguese string, photos_qty int, weight_g "
        "decimal(18,6), total_sold bigint, total_revenue decimal(20,2), avg_price double, avg_freight double"
    ),
    "category_sales": (
        "category_english string, product_rows bigint, sold_products bigint, total_sold bigint, total_revenue "
        "decimal(30,2)"
    ),
    "untranslated_categories": "product_category_name string, products bigint",
    "mart_monthly_sales": (
        "order_month string, total_orders bigint, unique_customers bigint, total_revenue decimal(30,2), "
        "avg_order_value double, total_items_sold bigint, late_deliveries bigint, late_delivery_pct "
        "decimal(5,2), avg_delivery_days double"
    ),
    "weekly_sales": (
        "order_week date, total_orders bigint, unique_customers bigint, total_revenue decimal(30,2), "
        "avg_order_value double, total_items_sold bigint, late_deliveries bigint, late_delivery_pct "
        "decimal(5,2), avg_delivery_days double"
    ),
    "monthly_sales_by_state": (
        "order_month string, customer_state string, total_orders bigint, total_revenue decimal(30,2), "
        "late_deliveries bigint, late_delivery_pct decimal(5,2), avg_delivery_days double"
    ),
    "payment_type_monthly": (
        "order_month string, payment_type string, payments bigint, orders bigint, total_value decimal(30,2), "
        "avg_installments double"
    ),
    "installment_profile": (
        "max_installments int, order_rows bigint, total_revenue decimal(30,2), avg_order_value double, "
        "late_deliveries bigint"
    ),
    "seller_performance": (
        "seller_id string, seller_city string, seller_state string, orders bigint, items_sold bigint, revenue "
        "decimal(20,2), late_items bigint"
    ),
    "seller_monthly_sales": (
        "seller_id string, order_month string, orders bigint, items_sold bigint, revenue decimal(20,2)"
    ),
    "top_products_by_month": (
        "order_month string, rank int, product_id string, revenue decimal(20,2), items_sold bigint"
    ),
    "top_sellers_by_state": (
        "seller_state string, rank int, seller_id string, revenue decimal(20,2), items_sold bigint"
    ),
    "orders_with_status_labels": "order_id string, order_status string, status_label string, is_final boolean",
    "order_status_summary": (
        "order_month string, order_status string, order_rows bigint, distinct_orders bigint, status_label "
        "string, is_final boolean"
    ),
    "open_orders": "order_id string, order_status string, purchased_at timestamp_ntz, days_open int",
    "payment_item_reconciliation": (
        "order_id string, total_payment_value decimal(20,2), total_items_value decimal(20,2), difference "
        "decimal(21,2)"
    ),
    "cents_to_units": (
        "order_id string, payment_sequential string, amount_cents decimal(20,3), amount_units decimal(20,2)"
    ),
    "dq_source_rules": RULE_REPORT,
    "dq_staging_rules": RULE_REPORT,
    "dq_intermediate_rules": RULE_REPORT,
    "dq_mart_rules": RULE_REPORT,
    "dq_suite": RULE_REPORT,
    "dq_not_null": "order_id string, order_status string, purchased_at timestamp_ntz",
    "dq_unique": "order_id string, occurrences bigint",
    "dq_accepted_values": "order_status string, occurrences bigint",
    "dq_positive_order_value": "order_id string, total_payment_value decimal(20,2)",
    "dq_delivery_days_range": "order_id string, delivery_days int",
    "orphan_order_lines": (
        "order_id string, order_item_id string, product_id string, seller_id string, missing_order boolean, "
        "missing_product boolean, missing_seller boolean"
    ),
    "orphan_payments": "order_id string, payment_sequential int, payment_type string, payment_value decimal(10,2)",
    "orders_without_buyer": "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz",
    "exact_duplicate_rows": (
        "table_name string, row_count bigint, distinct_rows bigint, duplicate_groups bigint, extra_rows "
        "bigint"
    ),
    "customer_geography": (
        "customer_state string, zip_code_prefix string, total_orders bigint, total_revenue decimal(30,2), "
        "latitude double, longitude double"
    ),
    "shipping_lanes": (
        "seller_state string, customer_state string, items bigint, avg_freight double, avg_delivery_days "
        "double, late_items bigint, late_pct decimal(5,2), avg_distance_km double"
    ),
    "review_delivery_scores": (
        "order_month string, is_late_delivery boolean, reviews bigint, avg_review_score double, low_scores "
        "bigint, low_score_pct decimal(5,2)"
    ),
    "complaint_words": "category_portuguese string, word string, reviews bigint, low_reviews bigint, lift double",
    "customer_retention": (
        "cohort_month string, months_since_first int, cohort_persons bigint, active_persons bigint, "
        "retention_pct decimal(5,2)"
    ),
    "products_bought_together": (
        "product_a string, product_b string, orders_together bigint, orders_a bigint, orders_b bigint, lift double"
    ),
    "delivery_time_quantiles": (
        "customer_state string, order_month string, deliveries bigint, median_days int, p90_days int, p95_days int"
    ),
    "demand_forecast": "order_week date, category_portuguese string, expected_units double",
    "late_delivery_risk": "order_id string, late_probability double",
    "refresh_with_quarantine": "table_name string, reason string, row_key string, rows bigint",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_and_types(spark, sf_tiny, name):
    schema = getattr(jobs, name)(spark, sf_tiny).schema
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) == COLUMNS[name]
