"""Staging models: typed, cleaned views over the raw tables.

Staging only drops rows whose key is NULL; it never deduplicates, trims IDs or
case-folds statuses. Columns are selected by name, so extra raw columns are
ignored and a missing one is an analysis error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import (
    clean_city,
    clean_state,
    line_total,
    parse_decimal,
    parse_int,
    parse_money,
    parse_timestamp,
)
from bazaar.tables import RawTables


def stg_orders(order_headers: DataFrame) -> DataFrame:
    """Orders with the five lifecycle times parsed; rows without an order id dropped."""
    return order_headers.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        parse_timestamp("order_purchase_timestamp").alias("purchased_at"),
        parse_timestamp("order_approved_at").alias("approved_at"),
        parse_timestamp("order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_to_customer_at"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stg_customers(buyers: DataFrame) -> DataFrame:
    """Customers with city lower-cased and state upper-cased after trimming spaces."""
    return buyers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        clean_city("customer_city").alias("customer_city"),
        clean_state("customer_state").alias("customer_state"),
    )


def stg_order_items(order_lines: DataFrame) -> DataFrame:
    """Order lines with money as numeric(10,2) and a line total rounded once."""
    return order_lines.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_at"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
        line_total("price", "freight_value").alias("total_item_value"),
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """Payments with integer sequence and installments and a numeric(10,2) value."""
    return order_payments.where(F.col("order_id").isNotNull()).select(
        "order_id",
        parse_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_int("payment_installments").alias("installments"),
        parse_money("payment_value").alias("payment_value"),
    )


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Catalog with the English category looked up; names default to 'unknown'.

    No broadcast hint: the translation lookup is small, and Spark broadcasts it
    from its measured size (falling back to a shuffle join if it ever grows). A
    repeated translation key repeats the product, as an ordinary left join does.
    """
    translation = category_translation.select(
        F.col("product_category_name").alias("_category"),
        "product_category_name_english",
    )
    joined = products.where(F.col("product_id").isNotNull()).join(
        translation, F.col("product_category_name") == F.col("_category"), "left"
    )
    return joined.select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit("unknown")).alias("category_english"),
        F.coalesce("product_category_name", F.lit("unknown")).alias("category_portuguese"),
        parse_int("product_photos_qty").alias("photos_qty"),
        parse_decimal("product_weight_g").alias("weight_g"),
        parse_decimal("product_length_cm").alias("length_cm"),
        parse_decimal("product_height_cm").alias("height_cm"),
        parse_decimal("product_width_cm").alias("width_cm"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with city lower-cased and state upper-cased after trimming spaces."""
    return sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id",
        "seller_zip_code_prefix",
        clean_city("seller_city").alias("seller_city"),
        clean_state("seller_state").alias("seller_state"),
    )


class Staging:
    """The six staging models over one set of raw tables, built lazily."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @property
    def orders(self) -> DataFrame:
        return stg_orders(self.raw["order_headers"])

    @property
    def customers(self) -> DataFrame:
        return stg_customers(self.raw["buyers"])

    @property
    def order_items(self) -> DataFrame:
        return stg_order_items(self.raw["order_lines"])

    @property
    def order_payments(self) -> DataFrame:
        return stg_order_payments(self.raw["order_payments"])

    @property
    def products(self) -> DataFrame:
        return stg_products(self.raw["products"], self.raw["category_translation"])

    @property
    def sellers(self) -> DataFrame:
        return stg_sellers(self.raw["sellers"])

    def models(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": self.orders,
            "stg_customers": self.customers,
            "stg_order_items": self.order_items,
            "stg_order_payments": self.order_payments,
            "stg_products": self.products,
            "stg_sellers": self.sellers,
        }
