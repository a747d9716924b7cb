"""Order-level models: payment and item totals, delivery and calendar measures,
the enriched order model and the delivered-orders mart.

Payments and lines are aggregated to one row per order *before* they are joined
to orders. That is what keeps an order with three payments and two lines from
being counted six times, so it is written out here rather than left to the
optimizer. All three inputs meet on ``order_id``: the two aggregates are
hash-partitioned on it by their own shuffles and the joins reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import (
    delivery_days,
    exact_mean,
    is_late_delivery,
    month_label,
    week_start,
)

DELIVERED = "delivered"

MART_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_month",
    "order_week",
    "total_payment_value",
    "total_items",
    "total_items_value",
    "avg_item_price",
    "delivery_days",
    "is_late_delivery",
    "max_installments",
    "payment_types_count",
    "purchased_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
)


def order_payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Per order: exact total paid, distinct payment types, most installments.

    Payments are dealt by order first. Counting distinct types would otherwise
    shuffle them by order and type, and then by order again.
    """
    return stg_payments.repartition("order_id").groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count_distinct("payment_type").alias("payment_types_count"),
        F.max("installments").alias("max_installments"),
    )


def order_item_totals(stg_items: DataFrame) -> DataFrame:
    """Per order: line count, exact total including freight, mean line price."""
    return stg_items.groupBy("order_id").agg(
        F.count("order_item_id").alias("total_items"),
        F.sum("total_item_value").alias("total_items_value"),
        exact_mean(F.sum("price"), F.count("price")).alias("avg_item_price"),
    )


def order_delivery_metrics(stg_orders: DataFrame) -> DataFrame:
    """Per staged order row: whole days to delivery and the late flag."""
    return stg_orders.select(
        "order_id",
        delivery_days("purchased_at", "delivered_to_customer_at").alias("delivery_days"),
        is_late_delivery("delivered_to_customer_at", "estimated_delivery_at").alias("is_late_delivery"),
    )


def order_calendar_buckets(stg_orders: DataFrame) -> DataFrame:
    """Per staged order row: purchase month label and the Monday of the purchase week."""
    return stg_orders.select(
        "order_id",
        "purchased_at",
        month_label("purchased_at").alias("order_month"),
        week_start("purchased_at").alias("order_week"),
    )


def int_orders_enriched(stg_orders: DataFrame, stg_payments: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Every staged order row with payment, item, delivery and calendar measures.

    Orders without payments get 0 paid, 0 types and 1 installment; orders without
    lines get zero item measures. Payments or lines of unknown orders drop out.
    """
    payments = order_payment_totals(stg_payments)
    items = order_item_totals(stg_items)
    joined = stg_orders.join(payments, "order_id", "left").join(items, "order_id", "left")
    return joined.select(
        *[F.col(c) for c in stg_orders.columns],
        F.coalesce("total_payment_value", F.lit(0).cast("decimal(20,2)")).alias("total_payment_value"),
        F.coalesce("payment_types_count", F.lit(0).cast("long")).alias("payment_types_count"),
        F.coalesce("max_installments", F.lit(1)).alias("max_installments"),
        F.coalesce("total_items", F.lit(0).cast("long")).alias("total_items"),
        F.coalesce("total_items_value", F.lit(0).cast("decimal(20,2)")).alias("total_items_value"),
        F.coalesce("avg_item_price", F.lit(0.0)).alias("avg_item_price"),
        delivery_days("purchased_at", "delivered_to_customer_at").alias("delivery_days"),
        is_late_delivery("delivered_to_customer_at", "estimated_delivery_at").alias("is_late_delivery"),
        month_label("purchased_at").alias("order_month"),
        week_start("purchased_at").alias("order_week"),
    )


def mart_orders(enriched: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Fact table of orders whose status is exactly ``status`` (default 'delivered').

    The status filter is pushed below both joins by Catalyst and reaches the
    Parquet scan of the order headers.
    """
    return enriched.where(F.col("order_status") == F.lit(status)).select(*MART_ORDERS_COLUMNS)
