"""Refresh from dirty exports: what is set aside, what is published, and reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bazaar.operators import quality
from bazaar.plans.models import Warehouse
from bazaar.plans.quarantine import ROW_KEYS, mark_rows, published_set_aside, refresh_with_quarantine
from bazaar.plans.refresh import published_marts
from bazaar.tables import RawTables, raw_schema
from tests.conftest import assert_same_rows, rows_of_spark


def test_first_reason_wins_and_one_row_per_key_stays(spark):
    def row(order, customer, status):
        return (order, customer, status, "2021-01-01 00:00:00", None, None, None, "2021-01-09 00:00:00")

    rows = [row("a", "c", "shipped"), row("a", "c", "delivered"), row("a", "c", "delivered"), row("b", None, "odd"),
            row("b", "c", "Delivered"), row("b", "c", "created"), row(None, "c", "created"), row(None, "c", "created")]
    marked = mark_rows("order_headers", spark.createDataFrame(rows, raw_schema("order_headers")))
    found = sorted((r["order_id"] or "", r["order_status"], r["reason"] or "") for r in marked.collect())
    assert found == [
        ("", "created", "missing_value"), ("", "created", "missing_value"),
        ("a", "delivered", ""), ("a", "delivered", "repeated_key"), ("a", "shipped", "repeated_key"),
        ("b", "Delivered", "unknown_status"), ("b", "created", ""), ("b", "odd", "missing_value"),
    ]


def test_marts_are_published_from_the_kept_rows(spark, odd_dir):
    raw = RawTables.lazy_folder(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="bazaar-quarantine-")
    first = refresh_with_quarantine(spark, raw, root)
    assert first.published and not quality.failed_rules(first.report) and len(first.report) == 25
    summary = rows_of_spark(first.summary())
    aside = published_set_aside(spark, root)
    assert sum(df.count() for df in aside.values()) == sum(r[3] for r in summary) > 0
    for table, (key, unique) in ROW_KEYS.items():
        assert aside[table].columns == [*raw[table].columns, "reason"]
        if unique:
            keys = raw[table].where(F.col(key).isNotNull()).select(key).distinct().count()
            assert aside[table].count() >= raw[table].count() - keys
    marts = {name: rows_of_spark(df) for name, df in published_marts(spark, root).items()}
    assert len(marts) == 4 and all(marts.values())

    second = refresh_with_quarantine(spark, raw, root)
    assert second.run_id != first.run_id
    assert_same_rows(rows_of_spark(second.summary()), summary, "set aside again")
    assert {t: df.count() for t, df in published_set_aside(spark, root).items()} == {t: df.count() for t, df in aside.items()}
    for name, df in published_marts(spark, root).items():
        assert_same_rows(rows_of_spark(df), marts[name], name)


def test_clean_tables_lose_nothing(spark, sf_tiny):
    raw = RawTables.lazy_folder(spark, sf_tiny)
    clean = {t: mark_rows(t, raw[t]).where("reason IS NULL").drop("reason") for t in ROW_KEYS}
    again = {t: mark_rows(t, df).where("reason IS NOT NULL").count() for t, df in clean.items()}
    assert set(again.values()) == {0}
    assert Warehouse(spark, raw.replace(**clean)).mart_orders.count() > 0
