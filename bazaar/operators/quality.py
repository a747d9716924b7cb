"""Data-quality rules and their evaluation.

A rule names a table, a column and a check. Four kinds exist:

* ``not_null`` - failures are rows where the column is NULL;
* ``unique`` - failures are distinct non-NULL values that occur more than once;
* ``accepted_values`` - failures are distinct non-NULL values outside a list;
* custom row predicates on the delivered-orders mart (``positive_order_value``,
  ``delivery_days_range``) - failures are the offending rows.

A table is scanned once for its ``unique`` rule and all rules that count rows
(not_null and the custom predicates): rows are counted per value of the unique
column, with partial aggregation before the shuffle, so a very frequent value costs
no more than any other, and the counts are then summed. Other rules of the table share
one more scan of their columns. The result has one row per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.frames import union_all
from bazaar.sources.seeds import accepted_statuses

SEGMENTS = ("high_value", "medium_value", "low_value")

# Days from purchase to delivery outside this closed range fail the range check.
DELIVERY_DAYS_MIN = 0
DELIVERY_DAYS_MAX = 365

REPORT_SCHEMA = "layer string, table_name string, column_name string, rule string, failures bigint"


@dataclass(frozen=True)
class Rule:
    layer: str
    table: str
    column: str | None
    kind: str
    values: tuple[str, ...] = field(default=())


def _not_null(layer: str, table: str, *columns: str) -> list[Rule]:
    return [Rule(layer, table, c, "not_null") for c in columns]


def _unique(layer: str, table: str, column: str) -> Rule:
    return Rule(layer, table, column, "unique")


def _accepted(layer: str, table: str, column: str, values: Iterable[str]) -> Rule:
    return Rule(layer, table, column, "accepted_values", tuple(values))


SOURCE_RULES: list[Rule] = [
    *_not_null("source", "order_headers", "order_id", "customer_id"),
    _unique("source", "order_headers", "order_id"),
    *_not_null("source", "buyers", "customer_id", "customer_unique_id"),
    _unique("source", "buyers", "customer_id"),
    *_not_null("source", "order_lines", "order_id", "order_item_id"),
    *_not_null("source", "products", "product_id"),
    _unique("source", "products", "product_id"),
    *_not_null("source", "sellers", "seller_id"),
    _unique("source", "sellers", "seller_id"),
    *_not_null("source", "order_payments", "order_id"),
    *_not_null("source", "order_reviews", "order_id"),
    *_not_null("source", "category_translation", "product_category_name"),
]

STAGING_RULES: list[Rule] = [
    *_not_null("staging", "stg_orders", "order_id", "customer_id", "order_status"),
    _unique("staging", "stg_orders", "order_id"),
    _accepted("staging", "stg_orders", "order_status", accepted_statuses()),
    *_not_null("staging", "stg_customers", "customer_id", "customer_unique_id"),
    _unique("staging", "stg_customers", "customer_id"),
    *_not_null(
        "staging",
        "stg_order_items",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "total_item_value",
    ),
    *_not_null("staging", "stg_products", "product_id", "category_english", "category_portuguese"),
    _unique("staging", "stg_products", "product_id"),
    *_not_null("staging", "stg_order_payments", "order_id", "payment_sequential", "payment_type", "payment_value"),
    *_not_null("staging", "stg_sellers", "seller_id"),
    _unique("staging", "stg_sellers", "seller_id"),
]

INTERMEDIATE_RULES: list[Rule] = [
    *_not_null(
        "intermediate",
        "int_orders_enriched",
        "order_id",
        "customer_id",
        "total_payment_value",
        "total_items",
        "total_items_value",
        "is_late_delivery",
        "order_month",
    ),
    _unique("intermediate", "int_orders_enriched", "order_id"),
    *_not_null(
        "intermediate",
        "int_customers_orders",
        "customer_unique_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "delivered_orders",
        "customer_segment",
    ),
    _accepted("intermediate", "int_customers_orders", "customer_segment", SEGMENTS),
]

MART_RULES: list[Rule] = [
    *_not_null(
        "mart",
        "mart_orders",
        "order_id",
        "customer_id",
        "order_status",
        "total_payment_value",
        "is_late_delivery",
        "order_month",
    ),
    _unique("mart", "mart_orders", "order_id"),
    _accepted("mart", "mart_orders", "order_status", ("delivered",)),
    Rule("mart", "mart_orders", None, "positive_order_value"),
    Rule("mart", "mart_orders", None, "delivery_days_range"),
    *_not_null("mart", "mart_customers", "customer_unique_id", "total_orders", "total_spent", "customer_segment"),
    _unique("mart", "mart_customers", "customer_unique_id"),
    _accepted("mart", "mart_customers", "customer_segment", SEGMENTS),
    *_not_null("mart", "mart_products", "product_id", "category_english", "total_sold", "total_revenue"),
    _unique("mart", "mart_products", "product_id"),
    *_not_null("mart", "mart_monthly_sales", "order_month", "total_orders", "total_revenue", "late_delivery_pct"),
    _unique("mart", "mart_monthly_sales", "order_month"),
]

ALL_RULES: list[Rule] = SOURCE_RULES + STAGING_RULES + INTERMEDIATE_RULES + MART_RULES

RULES_BY_LAYER: dict[str, list[Rule]] = {
    "source": SOURCE_RULES,
    "staging": STAGING_RULES,
    "intermediate": INTERMEDIATE_RULES,
    "mart": MART_RULES,
}


# Failing rows of the custom mart checks --------------------------------------


def non_positive_order_value(mart_orders: DataFrame) -> Column:
    return F.col("total_payment_value") <= 0


def delivery_days_out_of_range(mart_orders: DataFrame) -> Column:
    days = F.col("delivery_days")
    return (days < DELIVERY_DAYS_MIN) | (days > DELIVERY_DAYS_MAX)


CUSTOM_CHECKS = {
    "positive_order_value": non_positive_order_value,
    "delivery_days_range": delivery_days_out_of_range,
}


def positive_order_value_failures(mart_orders: DataFrame) -> DataFrame:
    """Delivered orders paid zero or less, including orders with no payment rows."""
    return mart_orders.where(non_positive_order_value(mart_orders)).select("order_id", "total_payment_value")


def delivery_days_range_failures(mart_orders: DataFrame) -> DataFrame:
    """Delivered orders whose delivery days fall below 0 or above 365 (NULL passes)."""
    return mart_orders.where(delivery_days_out_of_range(mart_orders)).select("order_id", "delivery_days")


# Failing rows of the generic checks ---------------------------------------------


def not_null_failures(df: DataFrame, column: str, *keep: str) -> DataFrame:
    """Rows whose ``column`` is NULL, with the columns in ``keep``."""
    return df.where(F.col(column).isNull()).select(*keep)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring in two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_failures(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values``, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# Evaluation ---------------------------------------------------------------------


def _failures(rule: Rule, df: DataFrame) -> Column:
    if rule.kind == "not_null":
        return F.count_if(F.col(rule.column).isNull())
    if rule.kind == "accepted_values":
        c = F.col(rule.column)
        return F.count_distinct(F.when(~c.isin(list(rule.values)), c))
    if rule.kind in CUSTOM_CHECKS:
        return F.count_if(F.coalesce(CUSTOM_CHECKS[rule.kind](df), F.lit(False)))
    raise ValueError(f"not a rule on single rows: {rule.kind}")


def _report_rows(rules_and_columns: list[tuple[Rule, str]]) -> str:
    """A ``stack`` expression turning one row of failure counts into one row per rule."""
    rows = []
    for rule, counted in rules_and_columns:
        column = f"'{rule.column}'" if rule.column else "CAST(NULL AS STRING)"
        rows.append(f"'{rule.layer}', '{rule.table}', {column}, '{rule.kind}', CAST({counted} AS BIGINT)")
    return f"stack({len(rows)}, {', '.join(rows)}) AS (layer, table_name, column_name, rule, failures)"


def evaluate_rules(rules: Iterable[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One report row per rule: layer, table_name, column_name, rule, failures.

    ``tables`` maps each rule's table name to the DataFrame to check.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        others = [(r, f"r{i}") for i, r in enumerate(table_rules) if r.kind != "unique"]
        for rule in (r for r in table_rules if r.kind == "unique"):
            # Distinct values cannot be summed over groups; all other counts can.
            summed = [(r, name) for r, name in others if r.kind != "accepted_values"]
            others = [(r, name) for r, name in others if r.kind == "accepted_values"]
            per_value = df.groupBy(F.col(rule.column).alias("_value")).agg(
                F.count(F.lit(1)).alias("_rows"), *[_failures(r, df).alias(name) for r, name in summed]
            )
            totals = per_value.agg(
                F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1)).alias("repeated"),
                *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for _, name in summed],
            )
            parts.append(totals.selectExpr(_report_rows([(rule, "repeated"), *summed])))
        if others:
            counts = df.agg(*[_failures(r, df).alias(name) for r, name in others])
            parts.append(counts.selectExpr(_report_rows(others)))
    return union_all(parts)


def failed_rules(report_rows: Iterable) -> list[str]:
    """Human-readable names of the failing rules in collected report rows."""
    return [
        f"{r['layer']}.{r['table_name']}.{r['column_name'] or '-'}.{r['rule']}={r['failures']}"
        for r in report_rows
        if r["failures"]
    ]
