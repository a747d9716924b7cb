"""Incremental and stream-fed marts equal a one-pass build, on small batches built
here: late payments and lines of earlier orders, a repeated order row, a new
customer id for an existing person, and a batch merged twice."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaar.plans.incremental import IncrementalCustomersMart, IncrementalOrdersMart
from bazaar.plans.models import Warehouse
from bazaar.streaming.export_ingest import start_export_ingest
from bazaar.streaming.order_marts import STREAM_TABLES, OrderMartsStream
from bazaar.sources.csv import write_export_csv
from bazaar.tables import RawTables, raw_schema
from tests.golden import golden_frames

# Rows (made up) that arrive in the second batch.
LATE = {
    "order_headers": [
        ("o6", "c5", "delivered", "2018-02-10 09:00:00", None, None, "2018-02-12 09:00:00", "2018-02-11 00:00:00"),
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-03 01:00:00", "2018-01-10 00:00:00"),
    ],
    "order_payments": [("o4", "1", "voucher", "1", "30.00"), ("o6", "1", "boleto", "1", "99.99")],
    "order_lines": [("o4", "1", "p1", "s1", None, "25.00", "5.00")],
    "buyers": [("c8", "u5", "50020", "Olinda", "PE")],
}


def _batches(spark):
    old = golden_frames(spark)
    new = {}
    for table, df in old.items():
        rows = LATE.get(table, [])
        new[table] = spark.createDataFrame(rows, df.schema)
    whole = {t: old[t].unionByName(new[t]) for t in old}
    return old, new, whole


def _same(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_incremental_orders_equal_full_build(spark):
    old, new, whole = _batches(spark)
    store = IncrementalOrdersMart(spark, tempfile.mkdtemp(prefix="bazaar-inc-"))
    store.load("b1", old)
    months = set(store.load("b2", new))
    assert months == {"2018-01", "2018-02"}
    expected = Warehouse(spark, RawTables(whole)).mart_orders
    assert _same(store.mart(), expected)
    store.load("b2", new)
    assert _same(store.mart(), expected)
    o4 = store.mart().where(F.col("order_id") == "o4").collect()[0]
    assert (str(o4["total_payment_value"]), o4["total_items"]) == ("30.00", 1)


def test_incremental_customers_equal_full_build(spark):
    old, new, whole = _batches(spark)
    store = IncrementalCustomersMart(spark, tempfile.mkdtemp(prefix="bazaar-inc-"), buckets=4)
    store.load("b1", old)
    store.load("b2", new)
    store.load("b2", new)
    expected = Warehouse(spark, RawTables(whole)).mart_customers
    assert _same(store.mart(), expected)


def _land(frames, landing, step):
    for table in STREAM_TABLES:
        frames[table].coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, table, f"step={step}"))


def test_stream_marts_equal_batch_after_restart(spark):
    old, new, whole = _batches(spark)
    root = tempfile.mkdtemp(prefix="bazaar-stream-")
    landing = os.path.join(root, "landing")
    sources = {t: os.path.join(landing, t, "*") for t in STREAM_TABLES}
    stream = OrderMartsStream(spark, os.path.join(root, "marts"))
    checkpoint = os.path.join(root, "checkpoint")
    _land(old, landing, 1)
    stream.start(sources, checkpoint).awaitTermination()
    _land(new, landing, 2)
    stream.start(sources, checkpoint).awaitTermination()
    wh = Warehouse(spark, RawTables(whole))
    assert _same(stream.mart_orders(), wh.mart_orders)
    assert [tuple(r) for r in stream.mart_monthly_sales().collect()] == [tuple(r) for r in wh.mart_monthly_sales.collect()]


def test_export_stream_loads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="bazaar-export-")
    lines = golden_frames(spark)["order_lines"]
    landing, table, checkpoint = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    write_export_csv(lines.coalesce(1), os.path.join(landing, "first"))
    start_export_ingest(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    write_export_csv(lines.coalesce(1), os.path.join(landing, "second"))
    start_export_ingest(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    start_export_ingest(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    assert Counter(map(tuple, spark.read.parquet(table).collect())) == Counter(
        map(tuple, lines.unionByName(lines).collect())
    )


def test_incremental_monthly_sales_equal_full_build(spark):
    from bazaar.plans.incremental import IncrementalMonthlySales

    old, new, whole = _batches(spark)
    orders = IncrementalOrdersMart(spark, tempfile.mkdtemp(prefix="bazaar-inc-"), mart_buckets=4)
    monthly = IncrementalMonthlySales(orders, customer_buckets=3)
    for batch_id, frames in (("b1", old), ("b2", new), ("b2", new)):
        monthly.update(orders.load(batch_id, frames))
    expected = Warehouse(spark, RawTables(whole)).mart_monthly_sales
    assert [tuple(r) for r in monthly.mart().collect()] == [tuple(r) for r in expected.collect()]


def test_stream_marts_read_csv_exports(spark):
    old, new, whole = _batches(spark)
    root = tempfile.mkdtemp(prefix="bazaar-stream-csv-")
    landing = os.path.join(root, "landing")
    for step, frames in ((1, old), (2, new)):
        for table in STREAM_TABLES:
            write_export_csv(frames[table].coalesce(1), os.path.join(landing, table, f"step={step}"))
    sources = {t: os.path.join(landing, t, "*") for t in STREAM_TABLES}
    stream = OrderMartsStream(spark, os.path.join(root, "marts"), raw_buckets=4, mart_buckets=4)
    stream.start(sources, os.path.join(root, "checkpoint"), source_format="csv").awaitTermination()
    wh = Warehouse(spark, RawTables(whole))
    assert _same(stream.mart_orders(), wh.mart_orders)
    assert [tuple(r) for r in stream.mart_monthly_sales().collect()] == [tuple(r) for r in wh.mart_monthly_sales.collect()]


def test_store_refuses_other_bucket_counts_and_changed_batches(spark):
    old, new, _ = _batches(spark)
    root = tempfile.mkdtemp(prefix="bazaar-inc-")
    IncrementalOrdersMart(spark, root, raw_buckets=4, mart_buckets=4).load("b1", old)
    for counts in ({"raw_buckets": 64, "mart_buckets": 4}, {"raw_buckets": 4, "mart_buckets": 8}):
        with pytest.raises(ValueError, match="buckets"):
            IncrementalOrdersMart(spark, root, **counts)
    with pytest.raises(ValueError, match="b1"):
        IncrementalOrdersMart(spark, root, raw_buckets=4, mart_buckets=4).load("b1", new)


def test_interrupted_merge_is_finished_by_the_next_use(spark, monkeypatch):
    from bazaar.plans import incremental

    old, new, whole = _batches(spark)
    root = tempfile.mkdtemp(prefix="bazaar-inc-")
    store = IncrementalOrdersMart(spark, root, raw_buckets=2, mart_buckets=2)
    store.load("b1", old)
    expected = Warehouse(spark, RawTables(whole)).mart_orders

    def damage(df, path, columns):
        df.limit(0).write.mode("overwrite").parquet(path)  # all folders gone, nothing written
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_month_folders", damage)
        with pytest.raises(OSError):
            store.load("b2", old | {t: whole[t] for t in STREAM_TABLES})
    assert _same(IncrementalOrdersMart(spark, root, raw_buckets=2, mart_buckets=2).mart().distinct(),
                 store.mart().distinct())
    assert {r[0] for r in store.mart().select("order_id").collect()} == {r[0] for r in expected.select("order_id").collect()}


def test_streams_take_old_files_and_new_checkpoints_keep_earlier_orders(spark):
    old, new, whole = _batches(spark)
    root = tempfile.mkdtemp(prefix="bazaar-stream-")
    stream = OrderMartsStream(spark, os.path.join(root, "marts"), monthly=False, raw_buckets=1, mart_buckets=1)
    for step, frames in ((1, old), (2, new)):
        landing = os.path.join(root, f"landing{step}")
        _land(frames, landing, step)
        sources = {t: os.path.join(landing, t, "*") for t in STREAM_TABLES}
        stream.start(sources, os.path.join(root, f"checkpoint{step}")).awaitTermination()
    assert _same(stream.mart_orders(), Warehouse(spark, RawTables(whole)).mart_orders)

    lines = old["order_lines"]
    landing, table, checkpoint = (os.path.join(root, p) for p in ("exports", "table", "checkpoint"))
    for name in ("first", "second"):
        folder = write_export_csv(lines.coalesce(1), os.path.join(landing, name))
        past = time.time() - (864_000 if name == "second" else 0)
        for file in os.listdir(folder):
            os.utime(os.path.join(folder, file), (past, past))
        start_export_ingest(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    assert spark.read.parquet(table).count() == 2 * lines.count()


def test_a_lookup_holds_its_keys_for_the_lookups_that_follow(spark):
    store = IncrementalCustomersMart(spark, tempfile.mkdtemp(prefix="bazaar-lookups-"), buckets=2, raw_buckets=2)
    row = ("c1", "p1", "01000", "town", "SP")
    store.append_batch("first", {"buyers": spark.createDataFrame([row, ("c2", "p2", *row[2:])], raw_schema("buyers"))})
    found = store.rows_for("buyers", spark.createDataFrame([("p1",), ("p1",), (None,)], "customer_unique_id string"))
    assert [r["customer_id"] for r in found.collect()] == ["c1"]
    assert "InMemoryRelation" in found._jdf.queryExecution().optimizedPlan().toString()


def test_replaced_rows_leave_other_folders_alone(spark):
    store = IncrementalOrdersMart(spark, tempfile.mkdtemp(prefix="bazaar-rows-"), raw_buckets=2, mart_buckets=2)
    path, schema = f"{store.root}/counts", "id int, n int, month string"
    store.replace_rows(spark.createDataFrame([(1, 10, "a"), (2, 20, "a"), (3, 30, "b")], schema), path, ["month"])
    before = {r[0] for r in spark.read.parquet(f"{path}/month=b").select("_metadata.file_path").collect()}
    gone = spark.createDataFrame([(1,)], "id int")
    folders = store.replace_rows(spark.createDataFrame([(1, 11, "a"), (1, 12, "a")], schema), path, ["month"], gone)
    assert [tuple(r) for r in folders] == [("a",)]
    rows = store.read_folders(path, schema).select("id", "n", "month").collect()
    assert sorted(map(tuple, rows)) == [(1, 11, "a"), (1, 12, "a"), (2, 20, "a"), (3, 30, "b")]
    assert {r[0] for r in spark.read.parquet(f"{path}/month=b").select("_metadata.file_path").collect()} == before
