"""Hand-worked values of the marts and rules on the small golden warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from bazaar.operators import quality
from bazaar.plans.models import Warehouse
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, golden_tables(spark))


def test_mart_orders(wh):
    rows = {
        r["order_id"]: (
            r["order_month"],
            r["order_week"],
            r["total_payment_value"],
            r["total_items"],
            r["total_items_value"],
            r["avg_item_price"],
            r["delivery_days"],
            r["is_late_delivery"],
            r["max_installments"],
            r["payment_types_count"],
        )
        for r in wh.mart_orders.collect()
    }
    assert rows == {
        "o1": ("2018-01", dt.date(2018, 1, 1), D("100.00"), 2, D("100.00"), 45.0, 1, False, 3, 2),
        "o2": ("2018-01", dt.date(2018, 1, 1), D("500.00"), 1, D("500.00"), 480.0, 8, True, 0, 1),
        "o4": ("2018-01", dt.date(2018, 1, 29), D("0.00"), 0, D("0.00"), 0.0, None, False, 1, 0),
        "o5": ("2018-02", dt.date(2018, 2, 5), D("10.01"), 1, D("2.01"), 1.01, -1, False, 1, 1),
    }


def test_mart_customers(wh):
    rows = {
        r["customer_unique_id"]: (
            r["customer_city"],
            r["customer_state"],
            r["total_orders"],
            r["total_spent"],
            r["avg_order_value"],
            r["customer_segment"],
            r["delivered_orders"],
        )
        for r in wh.mart_customers.collect()
    }
    assert rows == {
        "u1": ("rio", "RJ", 1, D("500.00"), 500.0, "medium_value", 1),
        "u2": ("belo", "MG", 1, D("500.01"), 500.01, "high_value", 0),
        "u3": ("salvador", "BA", 1, D("0.00"), 0.0, "low_value", 1),
        "u4": ("curitiba", "PR", 0, D("0.00"), 0.0, "low_value", 0),
        "u5": ("recife", "PE", 1, D("10.01"), 10.01, "low_value", 1),
    }


def test_customers_history_and_lifetime_value(wh):
    c1 = [r for r in wh.customers_history.collect() if r["customer_id"] == "c1"][0]
    assert (c1["customer_city"], c1["customer_state"], c1["total_spent"], c1["customer_segment"]) == (
        "são paulo",
        "SP",
        D("100.00"),
        "low_value",
    )
    clv = {r["customer_unique_id"]: r for r in wh.customer_lifetime_value().collect()}
    u1 = clv["u1"]
    assert (u1["total_orders"], u1["total_spent"], u1["avg_order_value"], u1["customer_segment"]) == (
        2,
        D("600.00"),
        300.0,
        "high_value",
    )
    assert u1["delivered_orders"] == 2 and u1["customer_city"] == "rio"
    assert clv["u4"]["total_orders"] == 0 and clv["u4"]["first_order_at"] is None


def test_mart_products(wh):
    rows = {
        r["product_id"]: tuple(r)[1:]
        for r in wh.mart_products.collect()
    }
    assert rows == {
        "p1": ("beauty", "beleza", 2, D("250.500000"), 2, D("545.00"), 260.0, 12.5),
        "p2": ("unknown", "jogos", 1, D("900.000000"), 2, D("57.01"), 25.505, 3.005),
        "p3": ("unknown", "unknown", None, None, 0, D("0.00"), 0.0, 0.0),
    }


def test_mart_monthly_sales_in_month_order(wh):
    rows = [tuple(r) for r in wh.mart_monthly_sales.collect()]
    assert rows == [
        ("2018-01", 3, 3, D("600.00"), 200.0, 3, 1, D("33.33"), 4.5),
        ("2018-02", 1, 1, D("10.01"), 10.01, 1, 0, D("0.00"), -1.0),
    ]


def test_exactly_four_rules_fail(wh):
    names = list(dict.fromkeys(r.table for r in quality.ALL_RULES))
    report = quality.evaluate_rules(quality.ALL_RULES, wh.checked_tables(names)).collect()
    assert len(report) == 81
    failing = sorted((r["table_name"], r["column_name"], r["rule"], r["failures"]) for r in report if r["failures"])
    assert failing == [
        ("buyers", "customer_id", "not_null", 1),
        ("mart_orders", None, "delivery_days_range", 1),
        ("mart_orders", None, "positive_order_value", 1),
        ("order_headers", "order_id", "not_null", 1),
    ]
