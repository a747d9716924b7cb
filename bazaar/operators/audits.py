"""Audits of the raw and staged data: dangling references, exact duplicates and
values that would not parse.

These find the rows the models silently drop or would fail on, so they can be
repaired or quarantined before a refresh.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.frames import union_all
from bazaar.functions import TIMESTAMP_TEXT, trim_spaces


def _unknown_ids(lines: DataFrame, key: str, known: DataFrame, flag: str) -> DataFrame:
    """The distinct ids in ``lines`` that ``known`` lacks, each with ``flag`` true.

    Both sides meet in one grouping instead of a join: an id of many lines is combined
    before the shuffle, and the known ids are never gathered in one place.
    """
    ids = lines.select(key, F.lit(False).alias("_known")).unionByName(known.select(key, F.lit(True).alias("_known")))
    found = ids.where(F.col(key).isNotNull()).groupBy(key).agg(F.bool_or("_known").alias("_known"))
    return found.where(~F.col("_known")).select(key, F.lit(True).alias(flag))


def orphan_order_lines(stg_items: DataFrame, stg_orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Staged lines whose order, product or seller is missing (NULL ids count as missing).

    Lines are joined to the unknown ids only. These are few unless the tables hardly match,
    so Spark broadcasts them by measured size, and a product or seller with a large share
    of all lines needs no task of its own.
    """
    flagged = stg_items.select("order_id", "order_item_id", "product_id", "seller_id")
    lookups = {"order": stg_orders, "product": products, "seller": sellers}
    for name, known in lookups.items():
        flagged = flagged.join(_unknown_ids(stg_items, f"{name}_id", known, f"missing_{name}"), f"{name}_id", "left")
    missing = {f"missing_{name}": F.col(f"{name}_id").isNull() | F.col(f"missing_{name}").isNotNull() for name in lookups}
    return flagged.withColumns(missing).where(" OR ".join(missing)).select(
        "order_id", "order_item_id", "product_id", "seller_id", *missing
    )


def orphan_payments(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Staged payments whose order id matches no staged order."""
    return stg_payments.join(stg_orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "payment_sequential", "payment_type", "payment_value"
    )


def orders_without_buyer(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Staged orders whose customer id is NULL or unknown to the staged customers."""
    return stg_orders.join(stg_customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_status", "purchased_at"
    )


def duplicate_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, duplicated row groups and extra copies of one table.

    One grouped count over all columns (NULL equals NULL). Copies are combined
    before the shuffle, so a row repeated many times meets in one task as a few counts.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows, distinct = F.coalesce(F.sum("_copies"), F.lit(0)).cast("long"), F.count(F.lit(1))
    return counted.agg(
        rows.alias("row_count"),
        distinct.alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("duplicate_groups"),
        (rows - distinct).alias("extra_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate profile of every table in ``tables``, one row each."""
    return union_all([duplicate_profile(name, df) for name, df in tables.items()])


# Parse checks ------------------------------------------------------------------

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Typed raw columns by table, with the type each must parse as.
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "order_headers": {
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "order_lines": {
        "shipping_limit_date": "timestamp",
        "price": "money",
        "freight_value": "money",
    },
    "order_payments": {
        "payment_sequential": "integer",
        "payment_installments": "integer",
        "payment_value": "money",
    },
    "products": {
        "product_photos_qty": "integer",
        "product_weight_g": "measure",
        "product_length_cm": "measure",
        "product_height_cm": "measure",
        "product_width_cm": "measure",
    },
}


def parses(value: Column, kind: str) -> Column:
    """True when the text parses as ``kind`` after trimming spaces (NULL passes)."""
    text = trim_spaces(value)
    if kind == "timestamp":
        as_time = F.coalesce(
            F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
            F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
        )
        ok = text.rlike(TIMESTAMP_TEXT) & as_time.isNotNull()
    elif kind == "integer":
        ok = text.rlike(_INTEGER_TEXT) & text.try_cast("int").isNotNull()
    elif kind == "money":
        ok = text.rlike(_DECIMAL_TEXT) & text.try_cast("decimal(10,2)").isNotNull()
    elif kind == "measure":
        ok = text.rlike(_DECIMAL_TEXT) & text.try_cast("decimal(18,6)").isNotNull()
    else:
        raise ValueError(kind)
    return value.isNull() | F.coalesce(ok, F.lit(False))


def cast_problems(table: str, df: DataFrame) -> DataFrame:
    """The rows of ``df`` with at least one unparsable value, with a ``problems`` array
    of (column_name, bad_value) structs."""
    checks = [
        F.when(~parses(F.col(c), kind), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
        for c, kind in TYPED_COLUMNS[table].items()
    ]
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return df.withColumn("problems", problems).where(F.size("problems") > 0)


def split_parseable(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that parse, rows with a bad value) of one raw table."""
    clean = F.forall(
        F.array(*[parses(F.col(c), kind) for c, kind in TYPED_COLUMNS[table].items()]), lambda ok: ok
    )
    return df.where(clean), df.where(~clean)


def cast_failure_summary(quarantined: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column, bad value): rows holding it, from quarantined rows."""
    parts = [
        df.select(F.lit(table).alias("table_name"), F.inline("problems"))
        for table, df in quarantined.items()
    ]
    return union_all(parts).groupBy("table_name", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("occurrences"))
