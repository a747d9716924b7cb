"""Sales reports over the delivered-orders mart: monthly and weekly KPIs, breakdowns
by state, payment type, installments and seller, top-k rankings, and order status
reports.

Rankings use ``row_number() <= k`` per group, which Spark plans as a
WindowGroupLimit before and after the shuffle, so only k rows per group and map
task cross the network whatever the size of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import exact_mean, month_label, rounded_pct, whole_days_between
from bazaar.operators.products import delivered_lines
from bazaar.sources.seeds import final_statuses, open_statuses, order_status_labels

# Relative standard deviation of the approximate distinct counts (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01


def _late_measures() -> list[Column]:
    rows = F.count(F.lit(1))
    late = F.count_if(F.col("is_late_delivery"))
    return [
        late.alias("late_deliveries"),
        rounded_pct(late, rows).alias("late_delivery_pct"),
        exact_mean(F.sum("delivery_days"), F.count("delivery_days")).alias("avg_delivery_days"),
    ]


def sales_kpis(mart_orders: DataFrame, key: str) -> DataFrame:
    """Delivered-order KPIs per value of ``key`` (a month label or a week start)."""
    revenue = F.sum("total_payment_value")
    return mart_orders.groupBy(key).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        revenue.cast("decimal(30,2)").alias("total_revenue"),
        exact_mean(revenue, F.count(F.lit(1))).alias("avg_order_value"),
        F.sum("total_items").alias("total_items_sold"),
        *_late_measures(),
    )


def mart_monthly_sales(mart_orders: DataFrame) -> DataFrame:
    """Monthly KPIs, one row per purchase month present, in month order."""
    return sales_kpis(mart_orders, "order_month").orderBy("order_month")


def weekly_sales(mart_orders: DataFrame) -> DataFrame:
    """Weekly KPIs keyed by the Monday of the purchase week."""
    return sales_kpis(mart_orders, "order_week")


def monthly_sales_by_state(mart_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Monthly revenue and late-delivery rate per customer state (NULL when unknown)."""
    states = stg_customers.select("customer_id", "customer_state").distinct()
    rows = mart_orders.join(states, "customer_id", "left")
    return rows.groupBy("order_month", "customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_payment_value").cast("decimal(30,2)").alias("total_revenue"),
        *_late_measures(),
    )


def payment_type_monthly(mart_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Payment mix of delivered orders per purchase month and payment type."""
    order_months = mart_orders.select("order_id", "order_month").distinct()
    return (
        stg_payments.join(order_months, "order_id", "inner")
        .groupBy("order_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").cast("decimal(30,2)").alias("total_value"),
            exact_mean(F.sum("installments"), F.count("installments")).alias("avg_installments"),
        )
    )


def installment_profile(mart_orders: DataFrame) -> DataFrame:
    """Delivered orders, revenue and mean order value by most installments used."""
    revenue = F.sum("total_payment_value")
    return mart_orders.groupBy("max_installments").agg(
        F.count(F.lit(1)).alias("order_rows"),
        revenue.cast("decimal(30,2)").alias("total_revenue"),
        exact_mean(revenue, F.count(F.lit(1))).alias("avg_order_value"),
        F.count_if(F.col("is_late_delivery")).alias("late_deliveries"),
    )


def seller_performance(stg_sellers: DataFrame, stg_items: DataFrame, mart_orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders, units, revenue and late lines; zeros for sellers without sales."""
    sales = (
        delivered_lines(stg_items, mart_orders, "is_late_delivery")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count("order_item_id").alias("items_sold"),
            F.sum("total_item_value").alias("revenue"),
            F.count_if(F.col("is_late_delivery")).alias("late_items"),
        )
    )
    return stg_sellers.join(sales, "seller_id", "full_outer").select(
        "seller_id",
        "seller_city",
        "seller_state",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("items_sold", F.lit(0).cast("long")).alias("items_sold"),
        F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        F.coalesce("late_items", F.lit(0).cast("long")).alias("late_items"),
    )


def seller_monthly_sales(stg_items: DataFrame, mart_orders: DataFrame) -> DataFrame:
    """Delivered units, orders and revenue per seller and purchase month."""
    return (
        delivered_lines(stg_items, mart_orders, "order_month")
        .groupBy("seller_id", "order_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count("order_item_id").alias("items_sold"),
            F.sum("total_item_value").alias("revenue"),
        )
    )


def top_k(rows: DataFrame, group: str, value: str, tiebreak: str, k: int) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``value`` descending, ties by ``tiebreak`` ascending."""
    order = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products_by_month(stg_items: DataFrame, mart_orders: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most delivered revenue in each purchase month."""
    per_product = (
        delivered_lines(stg_items, mart_orders, "order_month")
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("total_item_value").alias("revenue"),
            F.count("order_item_id").alias("items_sold"),
        )
    )
    return top_k(per_product, "order_month", "revenue", "product_id", k).select(
        "order_month", "rank", "product_id", "revenue", "items_sold"
    )


def top_sellers_by_state(performance: DataFrame, k: int = 5) -> DataFrame:
    """The k sellers with the most delivered revenue in each seller state."""
    selling = performance.where((F.col("revenue") > 0) & F.col("seller_state").isNotNull())
    return top_k(selling, "seller_state", "revenue", "seller_id", k).select(
        "seller_state", "rank", "seller_id", "revenue", "items_sold"
    )


def monthly_unique_buyers_approx(
    mart_orders: DataFrame, stg_customers: DataFrame, rsd: float = APPROX_DISTINCT_RSD
) -> DataFrame:
    """Per month, HyperLogLog estimates of distinct customer ids and persons.

    Each estimate is a fixed-size sketch merged across tasks, so the cost does
    not grow with the number of distinct buyers in a month. Orders are counted
    exactly in an aggregation of their own: together, every order would carry
    sketches through the shuffle.
    """
    persons = stg_customers.select("customer_id", "customer_unique_id").distinct()
    rows = mart_orders.select("order_month", "order_id", "customer_id").join(persons, "customer_id", "left")
    estimates = rows.groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customer_ids"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_persons"),
    )
    exact = mart_orders.groupBy(F.col("order_month").alias("_month")).agg(
        F.count_distinct("order_id").alias("exact_orders")
    )
    return estimates.join(exact, F.col("order_month").eqNullSafe(F.col("_month"))).drop("_month")


def orders_with_status_labels(spark: SparkSession, stg_orders: DataFrame) -> DataFrame:
    """Staged orders with the lookup's label and final flag (NULL for unknown spellings)."""
    labels = F.broadcast(order_status_labels(spark))
    return stg_orders.join(labels, "order_status", "left").select(
        "order_id", "order_status", "status_label", "is_final"
    )


def order_status_summary(spark: SparkSession, stg_orders: DataFrame) -> DataFrame:
    """Orders per purchase month and exact status, labelled from the status lookup."""
    counts = (
        stg_orders.groupBy(month_label("purchased_at").alias("order_month"), "order_status")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
        )
    )
    labels = F.broadcast(order_status_labels(spark))
    return counts.join(labels, "order_status", "left").select(
        "order_month", "order_status", "order_rows", "distinct_orders", "status_label", "is_final"
    )


def open_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders in a non-final status with no final row, and days open as of the latest purchase.

    The as-of time is a scalar subquery over all staged orders, evaluated
    once by Spark; no cross join or driver round trip is involved.
    """
    as_of = stg_orders.agg(F.max("purchased_at")).scalar()
    closed = stg_orders.where(F.col("order_status").isin(final_statuses())).select("order_id")
    return (
        stg_orders.where(F.col("order_status").isin(open_statuses()))
        .join(closed, "order_id", "left_anti")
        .select("order_id", "order_status", "purchased_at")
        .distinct()
        .withColumn("days_open", whole_days_between(F.col("purchased_at"), as_of).cast("int"))
    )


def payment_item_reconciliation(mart_orders: DataFrame) -> DataFrame:
    """Delivered orders whose payments differ from their line value including freight."""
    return (
        mart_orders.where(F.col("total_payment_value") != F.col("total_items_value"))
        .select("order_id", "total_payment_value", "total_items_value")
        .distinct()
        .withColumn("difference", F.col("total_payment_value") - F.col("total_items_value"))
    )
