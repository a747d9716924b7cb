"""The list of unpaid orders, fed by small made-up files that land one after another."""

from __future__ import annotations

import tempfile

from bazaar.streaming import unpaid_orders
from bazaar.streaming.unpaid_orders import UnpaidOrders
from bazaar.tables import raw_schema


def test_orders_come_and_go_across_a_restart(spark, monkeypatch):
    monkeypatch.setattr(unpaid_orders, "FOLD_EVERY", 2)
    base = tempfile.mkdtemp(prefix="bazaar-unpaid-")

    def land(table, rows):
        width = len(raw_schema(table))
        full = [(*r, *[None] * (width - len(r))) for r in rows]
        spark.createDataFrame(full, raw_schema(table)).coalesce(1).write.mode("append").parquet(f"{base}/{table}")

    def run():
        # A new object each time: everything is read back from what is stored.
        unpaid = UnpaidOrders(spark, f"{base}/list")
        unpaid.start(f"{base}/order_headers", f"{base}/order_payments", f"{base}/checkpoint", max_files_per_trigger=1).awaitTermination()
        return {r["order_id"]: str(r["purchased_at"]) for r in unpaid.unpaid().collect()}

    day = "2021-01-{:02} 12:00:00".format
    land("order_headers", [("a", "c", "created", day(1)), ("b", "c", "created", day(2)), (None, "c", "created", day(1))])
    land("order_payments", [("early", "1", "voucher", "1", "0.00"), (None, "1")])
    assert run() == {}
    land("order_headers", [("new", "c", "created", day(8)), ("early", "c", "created", day(1))])
    assert run() == {"a": day(1)}
    land("order_payments", [("a", "1", "boleto", "1", "5.00"), ("unknown", "1")])
    land("order_headers", [("b", "c", "shipped", day(1)), ("new", "c", "created", day(8))])
    assert run() == {"b": day(1)}
    assert run() == {"b": day(1)}
