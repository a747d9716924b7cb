"""Customer models: order history per purchase-level id, the customer mart (one row
per person) and person-level summaries.

Two keys identify customers. ``customer_id`` is issued per purchase and
``customer_unique_id`` is the person. One person may hold a large share of all
customer ids, so person-level work is written as aggregations (partial
aggregation before the shuffle) or as a top-1 window that Spark limits on both
sides of the shuffle, never as a collect of a person's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import exact_mean, spend_segment
from bazaar.operators.orders import DELIVERED

MART_CUSTOMERS_COLUMNS = (
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "customer_segment",
    "first_order_at",
    "last_order_at",
    "delivered_orders",
)


def _history_measures(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_payment_value").alias("total_spent"),
        F.min("purchased_at").alias("first_order_at"),
        F.max("purchased_at").alias("last_order_at"),
        exact_mean(F.sum("total_payment_value"), F.count("total_payment_value")).alias("avg_order_value"),
        F.count_if(F.col("order_status") == F.lit(DELIVERED)).alias("delivered_orders"),
    )


def customer_order_history(enriched: DataFrame) -> DataFrame:
    """Per customer_id (NULL ids form one group): orders of every status and their spend."""
    return _history_measures(enriched, "customer_id").select(
        "customer_id",
        "total_orders",
        "total_spent",
        "first_order_at",
        "last_order_at",
        "avg_order_value",
        "delivered_orders",
    )


def customers_with_history(stg_customers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every staged customer row with its history, zeros where it has no orders.

    Keeps ``customer_id`` so later steps can break ties on it.
    """
    history = customer_order_history(enriched).where(F.col("customer_id").isNotNull())
    joined = stg_customers.join(history, "customer_id", "left")
    spent = F.coalesce("total_spent", F.lit(0).cast("decimal(30,2)"))
    return joined.select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
        spent.alias("total_spent"),
        "first_order_at",
        "last_order_at",
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("delivered_orders", F.lit(0).cast("long")).alias("delivered_orders"),
        spend_segment(spent).alias("customer_segment"),
    )


def int_customers_orders(stg_customers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every staged customer row with order history and spend segment (no customer_id)."""
    return customers_with_history(stg_customers, enriched).drop("customer_id")


def mart_customers(customers_history: DataFrame) -> DataFrame:
    """One row per person: the history row of their highest-spending customer id.

    Ties go to the later last order (NULL last), then the smaller customer_id.
    The ``row_number() == 1`` filter becomes a WindowGroupLimit that keeps one row
    per person inside each map task before the shuffle, so a person holding a
    large share of customer ids moves one row per task, not all of them.
    """
    order = Window.partitionBy("customer_unique_id").orderBy(
        F.col("total_spent").desc(),
        F.col("last_order_at").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    )
    return (
        customers_history.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(*MART_CUSTOMERS_COLUMNS)
    )


def person_pairs(stg_customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, person) pairs: repeated customer rows never count twice."""
    return stg_customers.select("customer_id", "customer_unique_id").distinct()


def person_totals(stg_customers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per person: orders, spend, first and last purchase and delivered orders over all their ids.

    The per-customer-id history (one row per id) is rolled up to persons, so the
    join to persons happens on ids rather than on every order row. Sums of
    per-id sums are exact; the mean is taken from the exact total.
    """
    history = customer_order_history(enriched).where(F.col("customer_id").isNotNull())
    rolled = person_pairs(stg_customers).join(history, "customer_id", "inner").groupBy("customer_unique_id")
    return rolled.agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spent").cast("decimal(30,2)").alias("total_spent"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        exact_mean(F.sum("total_spent"), F.sum("total_orders")).alias("avg_order_value"),
        F.sum("delivered_orders").alias("delivered_orders"),
    )


def customer_lifetime_value(stg_customers: DataFrame, enriched: DataFrame, mart: DataFrame) -> DataFrame:
    """One row per person with totals over all orders of all their customer ids.

    City and state come from the person's row in the customer mart.
    """
    totals = person_totals(stg_customers, enriched)
    people = stg_customers.select("customer_unique_id").distinct()
    place = mart.select("customer_unique_id", "customer_city", "customer_state")
    spent = F.coalesce("total_spent", F.lit(0).cast("decimal(30,2)"))
    return (
        people.join(totals, "customer_unique_id", "left")
        .join(place, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            "customer_city",
            "customer_state",
            F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
            spent.alias("total_spent"),
            F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
            spend_segment(spent).alias("customer_segment"),
            "first_order_at",
            "last_order_at",
            F.coalesce("delivered_orders", F.lit(0).cast("long")).alias("delivered_orders"),
        )
    )


def repeat_buyers(stg_customers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Persons with two or more distinct customer ids, with their orders and spend."""
    repeaters = (
        person_pairs(stg_customers)
        .groupBy("customer_unique_id")
        .agg(F.count("customer_id").alias("customer_ids"))
        .where(F.col("customer_ids") >= 2)
    )
    totals = person_totals(stg_customers, enriched)
    return repeaters.join(totals, "customer_unique_id", "left").select(
        "customer_unique_id",
        "customer_ids",
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(30,2)")).alias("total_spent"),
        F.coalesce("delivered_orders", F.lit(0).cast("long")).alias("delivered_orders"),
    )


def customer_segment_summary(mart: DataFrame) -> DataFrame:
    """Persons and spend per customer value segment of the customer mart."""
    return mart.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("total_spent").cast("decimal(38,2)").alias("total_spent"),
        exact_mean(F.sum("total_spent"), F.count(F.lit(1))).alias("avg_spent"),
        F.count_if(F.col("total_orders") == 0).alias("persons_without_orders"),
    )
