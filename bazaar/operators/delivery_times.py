"""How long deliveries take, from stored monthly summaries.

Quantiles cannot be added up, so the plain way reads all deliveries of a year again for
every month. Here each state and month has a quantile sketch of bounded size. Sketches
merge: any range of months is answered from the stored ones, with the same rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import delivery_days, month_label
from bazaar.operators.orders import DELIVERED

# Sketch size: keeps the rank error well below 0.01, also after merging.
SKETCH_SIZE = 2048
MONTHS = 12
SHARES = {"median_days": 0.5, "p90_days": 0.9, "p95_days": 0.95}


def monthly_delivery_summaries(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One sketch of delivery days per customer state and purchase month.

    A delivery counts once under each distinct state of its customer id, or under NULL.
    """
    delivered = stg_orders.where(F.col("order_status") == DELIVERED).select(
        "customer_id",
        F.trunc("purchased_at", "month").alias("month"),
        delivery_days("purchased_at", "delivered_to_customer_at").cast("long").alias("days"),
    )
    states = stg_customers.select("customer_id", "customer_state").distinct()
    return (
        delivered.where("days IS NOT NULL")
        .join(states, "customer_id", "left")
        .groupBy("customer_state", "month")
        .agg(F.count("days").alias("deliveries"), F.kll_sketch_agg_bigint("days", F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def delivery_time_quantiles(summaries: DataFrame, months: int = MONTHS) -> DataFrame:
    """Delivery days by share of deliveries, over the ``months`` ending with each month of each state.

    Reads summaries only. A summary is sent to every month whose range it lies in.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spread = summaries.select("customer_state", "month", "deliveries", "sketch", ahead.alias("ahead")).select(
        "customer_state",
        F.add_months("month", F.col("ahead")).alias("last"),
        "deliveries",
        "sketch",
        (F.col("ahead") == 0).alias("own"),
    )
    merged = spread.groupBy("customer_state", "last").agg(
        F.sum("deliveries").alias("deliveries"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"),
        F.max("own").alias("own"),
    )
    # Months without a delivery of their own have no row.
    return merged.where("own").select(
        "customer_state",
        month_label("last").alias("order_month"),
        "deliveries",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name) for name, q in SHARES.items()],
    )
