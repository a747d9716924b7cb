"""Hand-worked values of the sales, customer, product and audit reports on the small golden warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from bazaar.operators import audits, customers, products, sales
from bazaar.operators.staging import Staging
from bazaar.plans.models import Warehouse
from bazaar.tables import raw_schema
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, golden_tables(spark))


@pytest.fixture(scope="module")
def loose_ends(spark):
    """The golden tables with made-up rows that are unfinished or refer to nothing."""
    raw = golden_tables(spark)
    more = {
        "order_headers": [
            ("o6", None, "shipped", "2018-02-01 12:00:01", None, None, None, None),
            ("o7", "c9", "created", "2018-02-01 12:00:00", None, None, None, None),
            ("o8", "c1", "shipped", "2018-01-02 00:00:00", None, None, None, None),
            ("o8", "c1", "delivered", "2018-01-02 00:00:00", None, None, None, None),
        ],
        "order_lines": [
            ("o9", "1", "p1", "s1", None, "1.00", "0.00"),
            ("o1", "3", None, "s2", None, "1.00", "0.00"),
        ],
        "order_payments": [("o9", "1", "voucher", "1", "7.00")],
    }
    return Staging(raw.replace(**{t: raw[t].union(spark.createDataFrame(r, raw_schema(t))) for t, r in more.items()}))


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_weekly_sales(wh):
    assert rows(sales.weekly_sales(wh.mart_orders)) == {
        (dt.date(2018, 1, 1), 2, 2, D("600.00"), 300.0, 3, 1, D("50.00"), 4.5),
        (dt.date(2018, 1, 29), 1, 1, D("0.00"), 0.0, 0, 0, D("0.00"), None),
        (dt.date(2018, 2, 5), 1, 1, D("10.01"), 10.01, 1, 0, D("0.00"), -1.0),
    }


def test_monthly_sales_by_state(wh):
    assert rows(sales.monthly_sales_by_state(wh.mart_orders, wh.staging.customers)) == {
        ("2018-01", "SP", 1, D("100.00"), 0, D("0.00"), 1.0),
        ("2018-01", "RJ", 1, D("500.00"), 1, D("100.00"), 8.0),
        ("2018-01", "BA", 1, D("0.00"), 0, D("0.00"), None),
        ("2018-02", "PE", 1, D("10.01"), 0, D("0.00"), -1.0),
    }


def test_payment_types_and_installments(wh):
    assert rows(sales.payment_type_monthly(wh.mart_orders, wh.staging.order_payments)) == {
        ("2018-01", "credit_card", 1, 1, D("60.00"), 3.0),
        ("2018-01", "voucher", 2, 1, D("40.00"), 1.0),
        ("2018-01", "boleto", 1, 1, D("500.00"), 0.0),
        ("2018-02", "debit_card", 1, 1, D("10.01"), 1.0),
    }
    assert rows(sales.installment_profile(wh.mart_orders)) == {
        (3, 1, D("100.00"), 100.0, 0),
        (0, 1, D("500.00"), 500.0, 1),
        (1, 2, D("10.01"), 5.005, 0),
    }


def test_sellers(wh):
    assert rows(wh.seller_performance) == {("s1", "campinas", "SP", 3, 4, D("602.01"), 1)}
    assert rows(sales.seller_monthly_sales(wh.staging.order_items, wh.mart_orders)) == {
        ("s1", "2018-01", 2, 3, D("600.00")),
        ("s1", "2018-02", 1, 1, D("2.01")),
    }
    assert rows(sales.top_sellers_by_state(wh.seller_performance)) == {("SP", 1, "s1", D("602.01"), 4)}


def test_top_products_by_month(wh):
    best = {("2018-01", 1, "p1", D("545.00"), 2), ("2018-02", 1, "p2", D("2.01"), 1)}
    assert rows(sales.top_products_by_month(wh.staging.order_items, wh.mart_orders, k=1)) == best
    second = ("2018-01", 2, "p2", D("55.00"), 1)
    assert rows(sales.top_products_by_month(wh.staging.order_items, wh.mart_orders)) == best | {second}


def test_ranking_breaks_ties_by_id(spark):
    scores = spark.createDataFrame([("a", 5, "y"), ("a", 5, "x"), ("a", 4, "w"), ("b", 1, "z")], "g string, v int, id string")
    assert rows(sales.top_k(scores, "g", "v", "id", 2)) == {("a", 5, "x", 1), ("a", 5, "y", 2), ("b", 1, "z", 1)}


def test_categories(wh):
    assert rows(products.category_sales(wh.mart_products)) == {
        ("beauty", 1, 1, 2, D("545.00")),
        ("unknown", 2, 1, 2, D("57.01")),
    }
    assert rows(products.untranslated_categories(wh.raw["products"], wh.raw["category_translation"])) == {("jogos", 1)}


def test_customer_segments_and_repeat_buyers(wh):
    found = {r["customer_segment"]: tuple(r)[1:] for r in customers.customer_segment_summary(wh.mart_customers).collect()}
    assert found["high_value"] == (1, D("500.01"), 500.01, 0)
    assert found["medium_value"] == (1, D("500.00"), 500.0, 0)
    assert found["low_value"] == (3, D("10.01"), pytest.approx(10.01 / 3), 1)
    assert rows(customers.repeat_buyers(wh.staging.customers, wh.orders_enriched)) == {
        ("u1", 2, 2, D("600.00"), 2),
        ("u4", 2, 0, D("0.00"), 0),
    }


def test_order_status_summary(spark, wh):
    assert rows(sales.order_status_summary(spark, wh.staging.orders)) == {
        ("2018-01", "delivered", 3, 3, "Entregue", True),
        ("2018-01", "canceled", 1, 1, "Cancelado", True),
        ("2018-02", "delivered", 1, 1, "Entregue", True),
    }


def test_open_orders_count_whole_days_up_to_the_latest_purchase(loose_ends):
    found = {(r["order_id"], r["order_status"], r["days_open"]) for r in sales.open_orders(loose_ends.orders).collect()}
    assert found == {("o6", "shipped", 3), ("o7", "created", 4)}


def test_payments_that_differ_from_lines(wh):
    assert rows(sales.payment_item_reconciliation(wh.mart_orders)) == {("o5", D("10.01"), D("2.01"), D("8.00"))}


def test_references_to_nothing(loose_ends):
    s = loose_ends
    assert rows(audits.orphan_order_lines(s.order_items, s.orders, s.raw["products"], s.raw["sellers"])) == {
        ("o9", "1", "p1", "s1", True, False, False),
        ("o1", "3", None, "s2", False, True, True),
    }
    assert rows(audits.orphan_payments(s.order_payments, s.orders)) == {("o9", 1, "voucher", D("7.00"))}
    assert {r["order_id"] for r in audits.orders_without_buyer(s.orders, s.customers).collect()} == {"o6", "o7"}
