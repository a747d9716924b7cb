"""Products that are bought together, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import DELIVERED

# Tasks that share the pairs of one product when its basket count is looked up.
PRODUCT_SHARES = 32


def baskets(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """The distinct products of each delivered order: (order_id, product_id)."""
    delivered = stg_orders.where(F.col("order_status") == DELIVERED).select("order_id")
    return stg_items.select("order_id", "product_id").join(delivered, "order_id", "left_semi").distinct()


def products_bought_together(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every pair of products that shares a delivered order, with its lift.

    A lift above 1 means that the two meet more often than chance would have it. Baskets
    are joined with themselves by order, and pairs are counted with partial sums, so a
    product that is in a tenth of all orders gathers in no task. Looking up how many
    baskets hold a product deals its pairs over ``PRODUCT_SHARES`` tasks.
    """
    held = baskets(stg_items, stg_orders)
    left = held.withColumnRenamed("product_id", "product_a")
    right = held.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    holding = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SHARES - 1))).alias("share")

    def with_count(found: DataFrame, product: str, partner: str, name: str) -> DataFrame:
        counts = holding.select(F.col("product_id").alias(product), F.col("orders").alias(name), shares)
        share = F.pmod(F.hash(partner), F.lit(PRODUCT_SHARES))
        return found.withColumn("share", share).join(counts, [product, "share"]).drop("share")

    counted = with_count(with_count(pairs, "product_a", "product_b", "orders_a"), "product_b", "product_a", "orders_b")
    every = held.select(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * every / chance).alias("lift"),
    )
