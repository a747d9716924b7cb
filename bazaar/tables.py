"""Raw table layout and loading.

The nine raw tables hold marketplace exports exactly as received: every column is
nullable text, and the jobs do all typing. A raw "store" is any folder holding one
Parquet dataset per table, named after the table. Tables that the ingest jobs loaded
into a store lie in the folder of their load, and the latest published load counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.versions import current_versions

# The nine raw tables and the columns each export carries, in export order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "buyers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_lines": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "category_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """The all-text schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_folder(root: str, version: str | None) -> str:
    """Where a load keeps its tables; tables that no load replaced lie in the store itself."""
    return f"{root.rstrip('/')}/loads/{version}" if version else root


def read_raw(spark: SparkSession, root: str, table: str, versions: Mapping[str, str] | None = None) -> DataFrame:
    """Read one raw table of a store folder, as of ``versions`` or of its latest load."""
    versions = current_versions(spark, root) if versions is None else versions
    return spark.read.parquet(raw_path(load_folder(root, versions.get(table)), table))


class RawTables(Mapping):
    """Lazy mapping from raw table name to DataFrame.

    Built either from a store folder or from DataFrames already in hand, so every
    model function can take its inputs from files, catalog tables or streams.
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, tables: tuple[str, ...] = RAW_TABLES) -> RawTables:
        versions = current_versions(spark, root)
        return cls({t: read_raw(spark, root, t, versions) for t in tables})

    @classmethod
    def lazy_folder(cls, spark: SparkSession, root: str) -> RawTables:
        return _LazyRawTables(spark, root)

    def __getitem__(self, table: str) -> DataFrame:
        return self._frames[table]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame) -> RawTables:
        merged = {t: self[t] for t in self}
        merged.update(frames)
        return RawTables(merged)


class _LazyRawTables(RawTables):
    """Opens each table only when a job first asks for it, all as of the same moment."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__({})
        self._spark = spark
        self._root = root
        self._versions = current_versions(spark, root)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in RAW_COLUMNS:
                raise KeyError(table)
            self._frames[table] = read_raw(self._spark, self._root, table, self._versions)
        return self._frames[table]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)
