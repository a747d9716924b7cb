"""Refresh from dirty exports: rows that break the declared rules are set aside, the rest is published.

A checked refresh publishes nothing while any source or staging rule fails. Exports with
a few bad rows would then block the marts for good. This run sets such rows aside first,
each with the first reason that applies:

* ``missing_value`` - NULL in a column that the source rules want filled;
* ``unknown_status`` - an order status outside the accepted ones, as exact text;
* ``repeated_key`` - all but one of the remaining rows of a key.

The staging rules then judge the rest, and the marts are built from it and published all
together. Set-aside rows are stored whole in the folder of the run, so they can be
repaired and loaded again; a rerun has a folder of its own and repeats nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.frames import union_all
from bazaar.operators import quality
from bazaar.operators.orders import DELIVERED
from bazaar.plans.models import Warehouse
from bazaar.plans.refresh import MART_NAMES, log, run_folder, write_marts
from bazaar.session import configure
from bazaar.sources.seeds import accepted_statuses
from bazaar.sources.sinks import read_table, write_table
from bazaar.tables import RawTables
from bazaar.versions import current_versions, new_version, publish

# The column that names a row in reports, and whether it must be unique.
ROW_KEYS: dict[str, tuple[str, bool]] = {
    "order_headers": ("order_id", True),
    "buyers": ("customer_id", True),
    "order_lines": ("order_id", False),
    "order_payments": ("order_id", False),
    "products": ("product_id", True),
    "sellers": ("seller_id", True),
    "category_translation": ("product_category_name", True),
}


def row_reason(table: str) -> Column:
    """The first reason that a row gives by itself, or NULL."""
    wanted = [r.column for r in quality.SOURCE_RULES if r.table == table and r.kind == "not_null"]
    missing = F.exists(F.array(*wanted), lambda value: value.isNull())
    reason = F.when(missing, "missing_value")
    if table == "order_headers":
        known = F.coalesce(F.col("order_status").isin(accepted_statuses()), F.lit(False))
        reason = reason.when(~known, "unknown_status")
    return reason


def mark_rows(table: str, rows: DataFrame) -> DataFrame:
    """All rows of a raw table with a ``reason`` to set them aside, NULL for those to keep.

    Of an order's rows a delivered one stays if there is any. Rows without a key never
    meet in one task: only rows that are fine by themselves are compared by key.
    """
    key, unique = ROW_KEYS[table]
    marked = rows.withColumn("reason", row_reason(table))
    if not unique:
        return marked
    preferred = [F.desc(F.col("order_status") == DELIVERED)] if table == "order_headers" else []
    place = F.row_number().over(Window.partitionBy(key).orderBy(*preferred, *rows.columns))
    fine = marked.where("reason IS NULL").withColumn("reason", F.when(place > 1, "repeated_key"))
    return marked.where("reason IS NOT NULL").unionByName(fine)


@dataclass
class QuarantineRun:
    run_id: str
    published: bool
    report: list
    set_aside: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Rows set aside per table, reason and key."""
        parts = [
            df.select(F.lit(table).alias("table_name"), "reason", F.col(ROW_KEYS[table][0]).alias("row_key"))
            for table, df in self.set_aside.items()
        ]
        return union_all(parts).groupBy("table_name", "reason", "row_key").agg(F.count(F.lit(1)).alias("rows"))


def _set_aside_folder(root: str, run_id: str) -> str:
    return f"{run_folder(root, run_id)}/set_aside"


def split_rows(spark: SparkSession, raw: RawTables, root: str, run_id: str) -> tuple[RawTables, dict[str, DataFrame]]:
    """(tables to build from, rows set aside), both stored in the folder of the run.

    Tables with a unique key are marked and written once, kept rows and others apart, since
    the models read them several times. Of order lines and payments, the largest tables, only
    the rows set aside are written; the rest is filtered as it is read.
    """
    kept: dict[str, DataFrame] = {}
    aside: dict[str, DataFrame] = {}

    def split(table: str) -> None:
        marked = mark_rows(table, raw[table])
        path = f"{_set_aside_folder(root, run_id)}/{table}"
        if ROW_KEYS[table][1]:
            schema = marked.withColumn("kept", F.lit(True)).schema
            write_table(marked.withColumn("kept", F.col("reason").isNull()), path, partition_by="kept")
            stored = read_table(spark, path, schema)
            kept[table] = stored.where("kept").drop("kept", "reason")
            aside[table] = stored.where("NOT kept").drop("kept")
        else:
            write_table(marked.where("reason IS NOT NULL"), path)
            kept[table] = marked.where("reason IS NULL").drop("reason")
            aside[table] = read_table(spark, path, marked.schema)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(split, ROW_KEYS))
    return raw.replace(**kept), aside


def refresh_with_quarantine(spark: SparkSession, raw: RawTables, root: str) -> QuarantineRun:
    """Set bad rows aside, check the rest by the staging rules, and publish the marts built from it.

    The marts replace those published before only once all four are written. If a staging
    rule still fails, nothing is published and the report says which.
    """
    configure(spark)
    run_id = new_version()
    kept, aside = split_rows(spark, raw, root, run_id)
    warehouse = Warehouse(spark, kept, materialize=True)
    tables = list(dict.fromkeys(rule.table for rule in quality.STAGING_RULES))
    report = quality.evaluate_rules(quality.STAGING_RULES, warehouse.checked_tables(tables)).collect()
    failed = quality.failed_rules(report)
    if failed:
        log.error("staging rules failed on the kept rows, marts left unchanged: %s", failed)
        return QuarantineRun(run_id, False, report, aside)
    try:
        write_marts(spark, warehouse, run_folder(root, run_id))
    finally:
        warehouse.release()
    publish(spark, root, run_id, [*MART_NAMES, "set_aside"])
    log.info("published %s from the kept rows of run %s", ", ".join(MART_NAMES), run_id)
    return QuarantineRun(run_id, True, report, aside)


def published_set_aside(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The rows that the latest published run of this kind set aside, by table (empty before the first)."""
    run_id = current_versions(spark, root).get("set_aside")
    if run_id is None:
        return {}
    stored = {table: read_table(spark, f"{_set_aside_folder(root, run_id)}/{table}") for table in ROW_KEYS}
    return {t: df.where("NOT kept").drop("kept") if ROW_KEYS[t][1] else df for t, df in stored.items()}
