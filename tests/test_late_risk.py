"""Late-delivery chances: quality on the sample tables, and nothing learned from later events."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from bazaar.operators.late_risk import late_delivery_risk, purchase_facts
from bazaar.operators.staging import Staging
from bazaar.tables import RawTables


def _chances(staging, orders):
    facts = purchase_facts(orders, staging.order_items, staging.customers, staging.sellers).cache()
    return {r["order_id"]: r["late_probability"] for r in late_delivery_risk(facts).collect()}


def test_late_orders_rank_high_and_later_events_change_nothing(spark, sf_small):
    staging = Staging(RawTables.lazy_folder(spark, sf_small))
    orders = staging.orders
    chances = _chances(staging, orders)
    arrived = orders.where("order_status = 'delivered' AND delivered_to_customer_at IS NOT NULL").groupBy("order_id").agg(
        F.max((F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).cast("int")).alias("late")
    )
    outcome = {r["order_id"]: r["late"] for r in arrived.collect()}
    late = [p for o, p in chances.items() if outcome.get(o) == 1]
    good = [p for o, p in chances.items() if outcome.get(o) == 0]
    wins = sum((a > b) + (a == b) / 2 for a in late for b in good)
    assert len(late) >= 30 and wins >= 0.8 * len(late) * len(good)
    usual = sum(v for o, v in outcome.items() if o not in chances) / sum(o not in chances for o in outcome)
    judged = [(chances[o], v) for o, v in outcome.items() if o in chances]
    assert sum((p - v) ** 2 for p, v in judged) <= 0.8 * sum((usual - v) ** 2 for _, v in judged)

    # Scored orders are cancelled or arrive at another time; everything else stays.
    recent = F.col("order_id").isin(list(chances))
    later = orders.withColumns({
        "order_status": F.when(recent, F.lit("canceled")).otherwise(F.col("order_status")),
        "delivered_to_customer_at": F.when(recent, F.col("estimated_delivery_at") + F.expr("interval 9 days")).otherwise(
            F.col("delivered_to_customer_at")),
    })
    assert _chances(staging, later) == chances


def test_without_past_deliveries_all_chances_are_alike(spark, sf_tiny):
    staging = Staging(RawTables.lazy_folder(spark, sf_tiny))
    assert set(_chances(staging, staging.orders.where("order_status = 'created'")).values()) == {0.5}
    assert _chances(staging, staging.orders.where("false")) == {}


def test_orders_are_scored_after_the_session_observed_a_count(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    late = F.col("id") % 5 == 0
    facts = spark.range(400).select(
        F.col("id").cast("string").alias("order_id"),
        (F.lit("2020-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.col("id").cast("int"))).alias("purchased_at"),
        late.alias("was_late"),
        F.lit("SP").alias("buyer"),
        F.lit("RJ").alias("seller"),
        F.when(late, 5.0).otherwise(25.0).alias("promised"),
        F.lit(3.0).alias("slack"),
        F.lit(0.7).alias("lines"),
        F.lit(2.0).alias("freight"),
    )
    chances = {int(r["order_id"]): r["late_probability"] for r in late_delivery_risk(facts).collect()}
    assert sorted(chances) == list(range(309, 400))
    assert all((chance > 0.9) == (order % 5 == 0) and (chance < 0.1) == (order % 5 != 0) for order, chance in chances.items())
