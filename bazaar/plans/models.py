"""The warehouse model graph over one set of raw tables.

``Warehouse`` wires the staging, intermediate and mart functions together. Every
attribute is a lazy DataFrame: nothing runs until a caller writes or collects a
result, and the models a caller touches compose into one Catalyst plan, so
column pruning and filter pushdown reach the raw Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import customers, orders, products, sales
from bazaar.operators.staging import Staging
from bazaar.sources.sinks import read_table, write_table
from bazaar.tables import RawTables


class Warehouse:
    """Lazy model graph over one set of raw tables.

    With ``materialize`` the enriched orders, which feed every other model, are
    computed once and kept (memory, spilling to disk) until :meth:`release`.
    Checked runs, which read many models and collect their reports before they
    return, use it: each consumer prunes different columns, so Spark could not
    share the joins between them otherwise. A lost executor's blocks are
    recomputed from the lineage.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, materialize: bool = False):
        self.spark = spark
        self.raw = raw
        self.staging = Staging(raw)
        self.materialize = materialize

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, materialize: bool = False) -> Warehouse:
        return cls(spark, RawTables.lazy_folder(spark, root), materialize)

    # Intermediate models ------------------------------------------------------

    @cached_property
    def orders_enriched(self) -> DataFrame:
        s = self.staging
        enriched = orders.int_orders_enriched(s.orders, s.order_payments, s.order_items)
        if self.materialize:
            enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
        return enriched

    def store_orders(self, folder: str) -> None:
        """Write the enriched orders under ``folder``; models built later read them from there."""
        path = write_table(self.orders_enriched, f"{folder}/orders_enriched")
        self.orders_enriched = read_table(self.spark, path)

    def release(self) -> None:
        """Drop the kept enriched orders (no-op when nothing was kept)."""
        if self.materialize and "orders_enriched" in self.__dict__:
            self.__dict__["orders_enriched"].unpersist()

    @cached_property
    def customers_history(self) -> DataFrame:
        """int_customers_orders with customer_id kept for tie-breaking."""
        return customers.customers_with_history(self.staging.customers, self.orders_enriched)

    @property
    def customers_orders(self) -> DataFrame:
        return self.customers_history.drop("customer_id")

    # Marts --------------------------------------------------------------------

    @cached_property
    def mart_orders(self) -> DataFrame:
        return orders.mart_orders(self.orders_enriched)

    @cached_property
    def mart_customers(self) -> DataFrame:
        return customers.mart_customers(self.customers_history)

    @cached_property
    def product_sales(self) -> DataFrame:
        return products.product_sales(self.staging.order_items, self.mart_orders)

    @cached_property
    def mart_products(self) -> DataFrame:
        return products.mart_products(self.staging.products, self.product_sales)

    @cached_property
    def mart_monthly_sales(self) -> DataFrame:
        return sales.mart_monthly_sales(self.mart_orders)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "mart_orders": self.mart_orders,
            "mart_customers": self.mart_customers,
            "mart_products": self.mart_products,
            "mart_monthly_sales": self.mart_monthly_sales,
        }

    def checked_tables(self, names, marts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """The tables named by data-quality rules, by rule table name.

        ``marts`` replaces the lazily built marts, e.g. with marts already written.
        """
        stored = marts or {}
        builders = {
            "int_orders_enriched": lambda: self.orders_enriched,
            "int_customers_orders": lambda: self.customers_orders,
            "mart_orders": lambda: stored.get("mart_orders", self.mart_orders),
            "mart_customers": lambda: stored.get("mart_customers", self.mart_customers),
            "mart_products": lambda: stored.get("mart_products", self.mart_products),
            "mart_monthly_sales": lambda: stored.get("mart_monthly_sales", self.mart_monthly_sales),
        }
        staged = {
            "stg_orders": lambda: self.staging.orders,
            "stg_customers": lambda: self.staging.customers,
            "stg_order_items": lambda: self.staging.order_items,
            "stg_order_payments": lambda: self.staging.order_payments,
            "stg_products": lambda: self.staging.products,
            "stg_sellers": lambda: self.staging.sellers,
        }
        builders.update(staged)
        return {name: (builders[name]() if name in builders else self.raw[name]) for name in names}

    # Reports ------------------------------------------------------------------

    @cached_property
    def seller_performance(self) -> DataFrame:
        return sales.seller_performance(self.staging.sellers, self.staging.order_items, self.mart_orders)

    def customer_lifetime_value(self) -> DataFrame:
        return customers.customer_lifetime_value(self.staging.customers, self.orders_enriched, self.mart_customers)
