"""Product models: delivered sales per product, the product mart and catalog audits.

One product may carry a large share of all lines. Sales are therefore summed per
product with partial aggregation in every map task before the shuffle; the join
of lines to delivered orders is keyed on ``order_id``, which is not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exact_mean


def delivered_lines(stg_items: DataFrame, mart_orders: DataFrame, *order_columns: str) -> DataFrame:
    """Every staged line paired with every delivered-order row of the same order_id.

    An inner join, not a semi join: an order repeated in the mart pairs again.
    ``order_columns`` are carried over from the mart row.
    """
    return stg_items.join(mart_orders.select("order_id", *order_columns), "order_id", "inner")


def product_sales(stg_items: DataFrame, mart_orders: DataFrame) -> DataFrame:
    """Per product: delivered units, revenue with freight, mean price, mean freight."""
    return delivered_lines(stg_items, mart_orders).groupBy("product_id").agg(
        F.count("order_item_id").alias("total_sold"),
        F.sum("total_item_value").alias("total_revenue"),
        exact_mean(F.sum("price"), F.count("price")).alias("avg_price"),
        exact_mean(F.sum("freight_value"), F.count("freight_value")).alias("avg_freight"),
    )


def mart_products(stg_products: DataFrame, sales: DataFrame) -> DataFrame:
    """The whole staged catalog with delivered sales; zeros for unsold products."""
    return stg_products.join(sales, "product_id", "left").select(
        "product_id",
        "category_english",
        "category_portuguese",
        "photos_qty",
        "weight_g",
        F.coalesce("total_sold", F.lit(0).cast("long")).alias("total_sold"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")).alias("total_revenue"),
        F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"),
        F.coalesce("avg_freight", F.lit(0.0)).alias("avg_freight"),
    )


def category_sales(mart: DataFrame) -> DataFrame:
    """Delivered units and revenue per English category, rolled up from the product mart."""
    return mart.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_if(F.col("total_sold") > 0).alias("sold_products"),
        F.sum("total_sold").alias("total_sold"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def untranslated_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Catalog categories with no English translation, with their product counts."""
    known = category_translation.select("product_category_name")
    return (
        products.where(F.col("product_id").isNotNull() & F.col("product_category_name").isNotNull())
        .join(known, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )
