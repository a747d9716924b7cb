"""Whether buyers come back: cohorts by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import month_label, rounded_pct


def customer_retention(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per cohort and month since its first: persons who ordered, and their share of the cohort.

    Orders of any status count, for every person that the customer id belongs to. Orders
    shrink to one row per person and month before anything looks at a whole person, so a
    person with very many orders is as light as any other.
    """
    persons = stg_customers.select("customer_id", "customer_unique_id").distinct()
    active = (
        stg_orders.select("customer_id", F.trunc("purchased_at", "month").alias("month"))
        .distinct()
        .join(persons, "customer_id")
        .select("customer_unique_id", "month")
        .distinct()
    )
    first = F.first("month").over(Window.partitionBy("customer_unique_id").orderBy("month"))
    counts = active.withColumn("first", first).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_persons"))
    # In its first month the whole cohort is active.
    cohort = F.first("active_persons").over(Window.partitionBy("first").orderBy("month"))
    return counts.withColumn("cohort_persons", cohort).select(
        month_label("first").alias("cohort_month"),
        F.months_between("month", "first").cast("int").alias("months_since_first"),
        "cohort_persons",
        "active_persons",
        rounded_pct(F.col("active_persons"), F.col("cohort_persons")).alias("retention_pct"),
    )
