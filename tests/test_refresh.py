"""Checked runs: the gate, all-or-nothing publication and repeatable reruns."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from bazaar import jobs
from bazaar.plans import refresh
from bazaar.session import warehouse_dir
from bazaar.sources.csv import write_export_csv
from bazaar.sources.ingest import write_raw
from tests.golden import golden_frames


def _landing(spark, drop_null_keys: bool) -> str:
    landing = tempfile.mkdtemp(prefix="bazaar-landing-")
    for table, df in golden_frames(spark, drop_null_keys).items():
        write_export_csv(df, os.path.join(landing, f"{table}.csv"))
    return landing


def _contents(marts):
    return {name: Counter(tuple(r) for r in df.collect()) for name, df in marts.items()}


def test_clean_refresh_publishes_and_rerun_is_identical(spark):
    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    landing = _landing(spark, drop_null_keys=True)
    first = refresh.refresh(spark, landing, root)
    assert first.published
    report = first.report.collect()
    assert len(report) == 81
    assert {r["rule"] for r in report if r["failures"]} == {"positive_order_value", "delivery_days_range"}
    published = _contents(refresh.published_marts(spark, root))
    assert sum(published["mart_monthly_sales"].values()) == 2
    second = refresh.refresh(spark, landing, root)
    assert second.published and second.run_id > first.run_id
    assert _contents(refresh.published_marts(spark, root)) == published


def test_failed_gate_keeps_previous_marts(spark):
    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    assert refresh.refresh(spark, _landing(spark, drop_null_keys=True), root).published
    before = _contents(refresh.published_marts(spark, root))
    previous = refresh.current_run(spark, root)
    dirty = refresh.refresh(spark, _landing(spark, drop_null_keys=False), root)
    assert not dirty.published
    failing = {(r["layer"], r["table_name"], r["rule"]) for r in dirty.report.collect() if r["failures"]}
    assert ("source", "order_headers", "not_null") in failing
    assert refresh.current_run(spark, root) == previous
    assert _contents(refresh.published_marts(spark, root)) == before


def test_empty_export_stops_before_any_write(spark):
    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    landing = _landing(spark, drop_null_keys=True)
    empty = golden_frames(spark)["sellers"].limit(0)
    write_export_csv(empty, os.path.join(landing, "sellers.csv"))
    try:
        refresh.refresh(spark, landing, root)
        raise AssertionError("expected the run to stop")
    except refresh.EmptyTablesError as error:
        assert error.tables == ["sellers"]
    assert os.listdir(root) == []


def test_transform_stops_at_failed_staging_gate(spark):
    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    store = os.path.join(root, "raw")
    for table, df in golden_frames(spark).items():
        # A second row for o1 breaks the unique staging rule on order_id.
        if table == "order_headers":
            df = df.unionByName(df.where("order_id = 'o1'"))
        write_raw(df, store, table)
    result = refresh.transform(spark, store, root)
    rows = result.report.collect()
    assert not result.published and len(rows) == 25
    assert {r["layer"] for r in rows} == {"staging"}
    assert refresh.current_run(spark, root) is None
    assert spark.table("stg_orders").count() == 6


def test_transform_publishes_when_staging_passes(spark):
    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    store = os.path.join(root, "raw")
    for table, df in golden_frames(spark, drop_null_keys=True).items():
        write_raw(df, store, table)
    result = refresh.transform(spark, store, root)
    rows = result.report.collect()
    assert result.published and len(rows) == 25 + 26
    assert set(refresh.published_marts(spark, root)) == set(refresh.MART_NAMES)


def test_a_mart_job_replaces_its_mart(spark, sf_tiny, odd_dir):
    first = jobs.mart_products(spark, sf_tiny)
    rows = first.count()
    second = jobs.mart_products(spark, odd_dir)
    published = refresh.published_marts(spark, warehouse_dir(spark))["mart_products"]
    assert published.inputFiles() == second.inputFiles()
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, second.collect()))
    assert first.count() == rows


def test_validated_refresh_quarantines_bad_values(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    landing = tempfile.mkdtemp(prefix="bazaar-landing-")
    frames = golden_frames(spark, drop_null_keys=True)
    # A made-up malformed price on the second line of o1.
    bad_price = F.when((F.col("order_id") == "o1") & (F.col("order_item_id") == "2"), F.lit("50,00"))
    frames["order_lines"] = frames["order_lines"].withColumn("price", F.coalesce(bad_price, F.col("price")))
    for table, df in frames.items():
        write_export_csv(df, os.path.join(landing, f"{table}.csv"))
    result = refresh.refresh(spark, landing, root, validate=True)
    assert [tuple(r) for r in result.quarantine.collect()] == [("order_lines", "price", "50,00", 1)]
    assert result.published
    mart = refresh.published_marts(spark, root)["mart_orders"]
    o1 = mart.where(F.col("order_id") == "o1").first()
    assert o1["total_items"] == 1 and str(o1["total_items_value"]) == "45.00"


def test_validated_transform_quarantines_bad_values(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="bazaar-wh-")
    store = os.path.join(root, "raw")
    frames = golden_frames(spark, drop_null_keys=True)
    # A made-up malformed installment count on o2's payment.
    bad = F.when(F.col("order_id") == "o2", F.lit("three"))
    frames["order_payments"] = frames["order_payments"].withColumn(
        "payment_installments", F.coalesce(bad, F.col("payment_installments"))
    )
    for table, df in frames.items():
        write_raw(df, store, table)
    result = refresh.transform(spark, store, root, validate=True)
    assert result.published
    assert [tuple(r) for r in result.quarantine.collect()] == [("order_payments", "payment_installments", "three", 1)]
    o2 = refresh.published_marts(spark, root)["mart_orders"].where(F.col("order_id") == "o2").first()
    assert str(o2["total_payment_value"]) == "0.00" and o2["max_installments"] == 1
