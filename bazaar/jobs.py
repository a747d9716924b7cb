"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
(one ``<table>.parquet`` dataset per raw table) and returns its result DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that publish a
mart replace it in the warehouse under the session's shared checkpoint folder and
return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import cents_to_units as cents_to_units_expr
from bazaar.operators import audits, customers, delivery_times, demand, geography, late_risk, orders, products, quality, retention, reviews, sales
from bazaar.operators.baskets import products_bought_together as bought_together
from bazaar.operators.staging import Staging
from bazaar.plans import quarantine, refresh, validation
from bazaar.plans.models import Warehouse
from bazaar.session import configure, warehouse_dir, work_dir
from bazaar.sources import ingest
from bazaar.sources.seeds import accepted_statuses
from bazaar.sources.sinks import read_table, write_month_folders
from bazaar.tables import RawTables


def _warehouse(spark: SparkSession, root: str) -> Warehouse:
    configure(spark)
    return Warehouse.from_folder(spark, root)


def _staging(spark: SparkSession, root: str) -> Staging:
    configure(spark)
    return Staging(RawTables.lazy_folder(spark, root))


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return refresh.replace_mart(df, warehouse_dir(spark), name)


# Staging ----------------------------------------------------------------------


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders: rows without an order id dropped, the five lifecycle times parsed."""
    return _staging(spark, root).orders


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with city lower-cased and state upper-cased after trimming spaces."""
    return _staging(spark, root).customers


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with two-decimal money and a line total of price plus freight."""
    return _staging(spark, root).order_items


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with integer sequence and installments and a two-decimal value."""
    return _staging(spark, root).order_payments


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with the English category looked up; missing names become 'unknown'."""
    return _staging(spark, root).products


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with city lower-cased and state upper-cased after trimming spaces."""
    return _staging(spark, root).sellers


# Order-level measures ---------------------------------------------------------


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: exact total paid, distinct payment types, most installments."""
    return orders.order_payment_totals(_staging(spark, root).order_payments)


def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: line count, exact value including freight, mean line price."""
    return orders.order_item_totals(_staging(spark, root).order_items)


def order_delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per staged order: whole days from purchase to delivery and the late flag."""
    return orders.order_delivery_metrics(_staging(spark, root).orders)


def order_calendar_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per staged order: purchase month label and the Monday of the purchase week."""
    return orders.order_calendar_buckets(_staging(spark, root).orders)


def int_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every staged order of any status with payment, item, delivery and calendar measures."""
    return _warehouse(spark, root).orders_enriched


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase-level customer id: orders of every status, spend, first and last purchase."""
    return customers.customer_order_history(_warehouse(spark, root).orders_enriched)


def int_customers_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every staged customer row with its order history and spend segment."""
    return _warehouse(spark, root).customers_orders


# Marts ------------------------------------------------------------------------


def mart_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivered-orders fact table, rebuilt in full and read back."""
    return _published(spark, _warehouse(spark, root).mart_orders, "mart_orders")


def mart_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per person, rebuilt in full and read back."""
    return _published(spark, _warehouse(spark, root).mart_customers, "mart_customers")


def mart_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with delivered sales, rebuilt in full and read back."""
    return _published(spark, _warehouse(spark, root).mart_products, "mart_products")


def mart_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs, rebuilt in full in month order and read back in month order."""
    stored = _published(spark, _warehouse(spark, root).mart_monthly_sales, "mart_monthly_sales")
    return stored.orderBy("order_month")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs without storing them (the flagship report)."""
    return _warehouse(spark, root).mart_monthly_sales


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per product: delivered units, revenue including freight, mean price and mean freight."""
    return _warehouse(spark, root).product_sales


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per person: totals and segment over all orders of all their customer ids."""
    return _warehouse(spark, root).customer_lifetime_value()


# Reports ----------------------------------------------------------------------


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Delivered-order KPIs per purchase week (keyed by its Monday)."""
    return sales.weekly_sales(_warehouse(spark, root).mart_orders)


def monthly_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered revenue and late-delivery rate per customer state."""
    wh = _warehouse(spark, root)
    return sales.monthly_sales_by_state(wh.mart_orders, wh.staging.customers)


def payment_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment mix of delivered orders per payment type."""
    wh = _warehouse(spark, root)
    return sales.payment_type_monthly(wh.mart_orders, wh.staging.order_payments)


def installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, revenue and mean order value by the most installments used."""
    return sales.installment_profile(_warehouse(spark, root).mart_orders)


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: delivered orders, units, revenue and late lines; zeros without sales."""
    return _warehouse(spark, root).seller_performance


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Delivered units, orders and revenue per seller and purchase month."""
    wh = _warehouse(spark, root)
    return sales.seller_monthly_sales(wh.staging.order_items, wh.mart_orders)


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most delivered revenue in each purchase month."""
    wh = _warehouse(spark, root)
    return sales.top_products_by_month(wh.staging.order_items, wh.mart_orders)


def top_sellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The five sellers with the most delivered revenue in each seller state."""
    return sales.top_sellers_by_state(_warehouse(spark, root).seller_performance)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Delivered units and revenue per English category, from the product mart."""
    return products.category_sales(_warehouse(spark, root).mart_products)


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    """Catalog categories with no English translation, with their product counts."""
    raw = RawTables.lazy_folder(configure(spark), root)
    return products.untranslated_categories(raw["products"], raw["category_translation"])


def customer_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Persons and spend per customer value segment of the customer mart."""
    return customers.customer_segment_summary(_warehouse(spark, root).mart_customers)


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Persons who bought under more than one customer id, with their orders and spend."""
    wh = _warehouse(spark, root)
    return customers.repeat_buyers(wh.staging.customers, wh.orders_enriched)


def monthly_unique_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per month, approximate distinct customer ids and persons among delivered orders."""
    wh = _warehouse(spark, root)
    return sales.monthly_unique_buyers_approx(wh.mart_orders, wh.staging.customers)


def orders_with_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with the status label and final flag from the status lookup."""
    return sales.orders_with_status_labels(spark, _staging(spark, root).orders)


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders per purchase month and exact status, labelled from the status lookup."""
    return sales.order_status_summary(spark, _staging(spark, root).orders)


def open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders still in a non-final status, with days open as of the latest purchase."""
    return sales.open_orders(_staging(spark, root).orders)


def payment_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders whose payments differ from their line value with freight."""
    return sales.payment_item_reconciliation(_warehouse(spark, root).mart_orders)


def cents_to_units(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts converted to cents and back to units, rounding halves away from zero."""
    raw = RawTables.lazy_folder(configure(spark), root)
    payments = raw["order_payments"].where(F.col("order_id").isNotNull())
    cents = (payments["payment_value"].cast("decimal(28,8)") * F.lit(100)).cast("decimal(20,3)")
    return payments.select(
        "order_id",
        "payment_sequential",
        cents.alias("amount_cents"),
        cents_to_units_expr(cents).alias("amount_units"),
    )


# Data quality -----------------------------------------------------------------


def _rules_report(spark: SparkSession, root: str, rules) -> DataFrame:
    """Rule report. Enriched orders and marts are written once, and their rules read what was written."""
    wh = _warehouse(spark, root)
    layers, marts = {r.layer for r in rules}, None
    if layers & {"intermediate", "mart"}:
        folder = work_dir(spark, "checks")
        wh.store_orders(folder)
        if "mart" in layers:
            marts = refresh.write_marts(spark, wh, folder)
    names = list(dict.fromkeys(r.table for r in rules))
    return quality.evaluate_rules(rules, wh.checked_tables(names, marts))


def dq_source_rules(spark: SparkSession, root: str) -> DataFrame:
    """The 15 declared rules on the raw source tables."""
    return _rules_report(spark, root, quality.SOURCE_RULES)


def dq_staging_rules(spark: SparkSession, root: str) -> DataFrame:
    """The 25 declared rules on the six staging models."""
    return _rules_report(spark, root, quality.STAGING_RULES)


def dq_intermediate_rules(spark: SparkSession, root: str) -> DataFrame:
    """The 15 declared rules on the two intermediate models."""
    return _rules_report(spark, root, quality.INTERMEDIATE_RULES)


def dq_mart_rules(spark: SparkSession, root: str) -> DataFrame:
    """The 26 declared rules on the four marts."""
    return _rules_report(spark, root, quality.MART_RULES)


def dq_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 81 rules across the source, staging, intermediate and mart layers."""
    return _rules_report(spark, root, quality.ALL_RULES)


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with no customer id."""
    return quality.not_null_failures(_staging(spark, root).orders, "customer_id", "order_id", "order_status", "purchased_at")


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """Staged order ids occurring more than once, with their row counts."""
    return quality.unique_failures(_staging(spark, root).orders, "order_id")


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged order statuses outside the accepted eight, with their row counts."""
    return quality.accepted_values_failures(_staging(spark, root).orders, "order_status", accepted_statuses())


def dq_positive_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders paid zero or less (including unpaid ones)."""
    return quality.positive_order_value_failures(_warehouse(spark, root).mart_orders)


def dq_delivery_days_range(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders whose delivery days fall below 0 or above 365."""
    return quality.delivery_days_range_failures(_warehouse(spark, root).mart_orders)


# Audits -----------------------------------------------------------------------


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines whose order, product or seller is missing."""
    s = _staging(spark, root)
    return audits.orphan_order_lines(s.order_items, s.orders, s.raw["products"], s.raw["sellers"])


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments whose order id matches no staged order."""
    s = _staging(spark, root)
    return audits.orphan_payments(s.order_payments, s.orders)


def orders_without_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders whose customer id is missing or unknown; customer models drop them."""
    s = _staging(spark, root)
    return audits.orders_without_buyer(s.orders, s.customers)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows, duplicated groups and extra copies."""
    raw = RawTables.lazy_folder(configure(spark), root)
    return audits.exact_duplicate_rows({t: raw[t] for t in raw})


# Ingest and checked runs ------------------------------------------------------


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw table; fails naming every empty or missing table after reporting."""
    configure(spark)
    return ingest.check_row_counts(ingest.row_counts(spark, root))


def transform_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Staging views, the staging gate, then the marts and their rules, as one run.

    The raw tables are read from ``root``; marts go to a new warehouse folder
    under the shared checkpoint folder. Returns the rule report.
    """
    return refresh.transform(spark, root, warehouse_dir(spark)).report


def raw_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw values in typed columns that would not parse, per table, column and value.

    Rows holding a bad value are quarantined first (written apart, with the list
    of their problems, under the shared checkpoint folder) and staging reads only
    the rows that parse; the summary is computed from the quarantine.
    """
    raw = RawTables.lazy_folder(configure(spark), root)
    return validation.quarantine_unparsable(spark, raw, work_dir(spark, "quarantine")).summary()


def mart_orders_month_folders(spark: SparkSession, root: str) -> DataFrame:
    """The delivered-orders mart written as one folder per purchase month, read back.

    A later write of some months replaces only those months' folders
    (see :func:`bazaar.sources.sinks.write_month_folders`).
    """
    mart = _warehouse(spark, root).mart_orders
    path = write_month_folders(mart, f"{work_dir(spark, 'marts')}/mart_orders_by_month")
    return read_table(spark, path, schema=mart.schema).select(*orders.MART_ORDERS_COLUMNS)


# Buyers, places and deliveries ----------------------------------------------------


def customer_geography(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and revenue per customer state and zip prefix, with a map point."""
    wh = _warehouse(spark, root)
    return geography.customer_geography(wh.orders_enriched, wh.staging.customers, wh.raw["geolocation"])


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Freight, distance, delivery time and lateness per route between states."""
    s = _staging(spark, root)
    return geography.shipping_lanes(s.order_items, s.orders, s.customers, s.sellers, s.raw["geolocation"])


def review_delivery_scores(spark: SparkSession, root: str) -> DataFrame:
    """Review scores per purchase month, late and on-time deliveries apart."""
    s = _staging(spark, root)
    return reviews.review_delivery_scores(s.raw["order_reviews"], s.orders)


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """The words that mark bad reviews, per product category."""
    s = _staging(spark, root)
    return reviews.complaint_words(s.raw["order_reviews"], s.order_items, s.products)


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """The chance of a late delivery for every order of the latest 90 days."""
    s = _staging(spark, root)
    facts = _published(spark, late_risk.purchase_facts(s.orders, s.order_items, s.customers, s.sellers), "purchase_facts")
    return late_risk.late_delivery_risk(facts)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected units per category in each of the latest eight weeks, from the weeks before them."""
    s = _staging(spark, root)
    return demand.demand_forecast(demand.weekly_units(s.orders, s.order_items, s.products), s.orders)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase, how many persons buy again in each later month."""
    s = _staging(spark, root)
    return retention.customer_retention(s.orders, s.customers)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products delivered in one order, with its lift over chance."""
    s = _staging(spark, root)
    return bought_together(s.order_items, s.orders)


def delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90% and 95% delivery days of the past year per state and month, from stored summaries."""
    s = _staging(spark, root)
    summaries = _published(spark, delivery_times.monthly_delivery_summaries(s.orders, s.customers), "delivery_summaries")
    return delivery_times.delivery_time_quantiles(summaries)


def refresh_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts from the rows that keep the rules; returns what was set aside and why."""
    configure(spark)
    run = quarantine.refresh_with_quarantine(spark, RawTables.lazy_folder(spark, root), warehouse_dir(spark))
    return run.summary()
