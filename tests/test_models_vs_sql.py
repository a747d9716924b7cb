"""Every model and report against its reference SQL, run in DuckDB over the same
raw tables. Both the regular data (sf0.01) and the odd copy (NULLs, repeated rows
and repeated keys) are checked."""

from __future__ import annotations

import pytest

from bazaar import jobs
from bazaar.operators import behaviour_sql, customers_sql, geography_sql, orders_sql, products_sql, quality_sql, sales_sql, staging_sql
from tests.conftest import assert_same_rows, duck_with_views, rows_of_duck, rows_of_spark

CASES = {
    "stg_orders": (jobs.stg_orders, staging_sql.STG_ORDERS),
    "stg_customers": (jobs.stg_customers, staging_sql.STG_CUSTOMERS),
    "stg_order_items": (jobs.stg_order_items, staging_sql.STG_ORDER_ITEMS),
    "stg_order_payments": (jobs.stg_order_payments, staging_sql.STG_ORDER_PAYMENTS),
    "stg_products": (jobs.stg_products, staging_sql.STG_PRODUCTS),
    "stg_sellers": (jobs.stg_sellers, staging_sql.STG_SELLERS),
    "order_payment_totals": (jobs.order_payment_totals, orders_sql.ORDER_PAYMENT_TOTALS),
    "order_item_totals": (jobs.order_item_totals, orders_sql.ORDER_ITEM_TOTALS),
    "order_delivery_metrics": (jobs.order_delivery_metrics, orders_sql.ORDER_DELIVERY_METRICS),
    "order_calendar_buckets": (jobs.order_calendar_buckets, orders_sql.ORDER_CALENDAR_BUCKETS),
    "int_orders_enriched": (jobs.int_orders_enriched, orders_sql.INT_ORDERS_ENRICHED),
    "mart_orders": (jobs.mart_orders, orders_sql.MART_ORDERS),
    "customer_order_history": (jobs.customer_order_history, customers_sql.CUSTOMER_ORDER_HISTORY),
    "int_customers_orders": (jobs.int_customers_orders, customers_sql.INT_CUSTOMERS_ORDERS),
    "mart_customers": (jobs.mart_customers, customers_sql.MART_CUSTOMERS),
    "customer_lifetime_value": (jobs.customer_lifetime_value, customers_sql.CUSTOMER_LIFETIME_VALUE),
    "repeat_buyers": (jobs.repeat_buyers, customers_sql.REPEAT_BUYERS),
    "customer_segment_summary": (jobs.customer_segment_summary, customers_sql.CUSTOMER_SEGMENT_SUMMARY),
    "product_sales": (jobs.product_sales, products_sql.PRODUCT_SALES),
    "mart_products": (jobs.mart_products, products_sql.MART_PRODUCTS),
    "category_sales": (jobs.category_sales, products_sql.CATEGORY_SALES),
    "untranslated_categories": (jobs.untranslated_categories, products_sql.UNTRANSLATED_CATEGORIES),
    "mart_monthly_sales": (jobs.mart_monthly_sales, sales_sql.MART_MONTHLY_SALES),
    "weekly_sales": (jobs.weekly_sales, sales_sql.WEEKLY_SALES),
    "monthly_sales_by_state": (jobs.monthly_sales_by_state, sales_sql.MONTHLY_SALES_BY_STATE),
    "payment_type_monthly": (jobs.payment_type_monthly, sales_sql.PAYMENT_TYPE_MONTHLY),
    "installment_profile": (jobs.installment_profile, sales_sql.INSTALLMENT_PROFILE),
    "seller_performance": (jobs.seller_performance, sales_sql.SELLER_PERFORMANCE),
    "seller_monthly_sales": (jobs.seller_monthly_sales, sales_sql.SELLER_MONTHLY_SALES),
    "top_products_by_month": (jobs.top_products_by_month, sales_sql.TOP_PRODUCTS_BY_MONTH),
    "top_sellers_by_state": (jobs.top_sellers_by_state, sales_sql.TOP_SELLERS_BY_STATE),
    "orders_with_status_labels": (jobs.orders_with_status_labels, sales_sql.ORDERS_WITH_STATUS_LABELS),
    "order_status_summary": (jobs.order_status_summary, sales_sql.ORDER_STATUS_SUMMARY),
    "open_orders": (jobs.open_orders, sales_sql.OPEN_ORDERS),
    "payment_item_reconciliation": (jobs.payment_item_reconciliation, sales_sql.PAYMENT_ITEM_RECONCILIATION),
    "cents_to_units": (jobs.cents_to_units, sales_sql.CENTS_TO_UNITS),
    "customer_geography": (jobs.customer_geography, geography_sql.CUSTOMER_GEOGRAPHY),
    "shipping_lanes": (jobs.shipping_lanes, geography_sql.SHIPPING_LANES),
    "review_delivery_scores": (jobs.review_delivery_scores, behaviour_sql.REVIEW_DELIVERY_SCORES),
    "complaint_words": (jobs.complaint_words, behaviour_sql.COMPLAINT_WORDS),
    "customer_retention": (jobs.customer_retention, behaviour_sql.CUSTOMER_RETENTION),
    "products_bought_together": (jobs.products_bought_together, behaviour_sql.PRODUCTS_BOUGHT_TOGETHER),
    "dq_source_rules": (jobs.dq_source_rules, quality_sql.DQ_SOURCE_RULES),
    "dq_staging_rules": (jobs.dq_staging_rules, quality_sql.DQ_STAGING_RULES),
    "dq_intermediate_rules": (jobs.dq_intermediate_rules, quality_sql.DQ_INTERMEDIATE_RULES),
    "dq_mart_rules": (jobs.dq_mart_rules, quality_sql.DQ_MART_RULES),
    "dq_suite": (jobs.dq_suite, quality_sql.DQ_SUITE),
    "dq_not_null": (jobs.dq_not_null, quality_sql.DQ_NOT_NULL),
    "dq_unique": (jobs.dq_unique, quality_sql.DQ_UNIQUE),
    "dq_accepted_values": (jobs.dq_accepted_values, quality_sql.DQ_ACCEPTED_VALUES),
    "dq_positive_order_value": (jobs.dq_positive_order_value, quality_sql.DQ_POSITIVE_ORDER_VALUE),
    "dq_delivery_days_range": (jobs.dq_delivery_days_range, quality_sql.DQ_DELIVERY_DAYS_RANGE),
    "orphan_order_lines": (jobs.orphan_order_lines, quality_sql.ORPHAN_ORDER_LINES),
    "orphan_payments": (jobs.orphan_payments, quality_sql.ORPHAN_PAYMENTS),
    "orders_without_buyer": (jobs.orders_without_buyer, quality_sql.ORDERS_WITHOUT_BUYER),
    "exact_duplicate_rows": (jobs.exact_duplicate_rows, quality_sql.EXACT_DUPLICATE_ROWS),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_with_views(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = duck.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert df.columns == [c[0] for c in expected], name
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql), name)
