"""Warehouse invariants on the regular and odd test tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaar.plans.models import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark, data_root):
    return Warehouse.from_folder(spark, os.path.join(data_root, request.param))


def test_enriched_has_one_row_per_staged_order(wh):
    assert wh.orders_enriched.count() == wh.staging.orders.count()


def test_monthly_revenue_equals_delivered_payments(wh):
    monthly = wh.mart_monthly_sales.agg(F.sum("total_revenue")).first()[0]
    orders = wh.mart_orders.agg(F.sum("total_payment_value")).first()[0]
    assert monthly == orders


def test_one_customer_mart_row_per_person(wh):
    persons = wh.staging.customers.select("customer_unique_id").distinct().count()
    assert wh.mart_customers.count() == persons
    assert wh.mart_customers.select("customer_unique_id").distinct().count() == persons


def test_product_mart_keeps_every_catalog_row(wh):
    assert wh.mart_products.count() == wh.staging.products.count()


def test_results_do_not_depend_on_partitioning(spark, wh):
    before = Counter(map(tuple, wh.mart_customers.collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        again = Warehouse(spark, wh.raw)
        after = Counter(map(tuple, again.mart_customers.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after
