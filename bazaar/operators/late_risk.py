"""The chance that an order arrives late, known at purchase.

A logistic model learns from orders bought before a cut-off how lateness depends on the
time promised, the time that the seller has to ship, the size of the order and the route.
Hinges let the chance fall quickly for short promises and level off for long ones. It
then scores every later order from the same facts, none of which changes after purchase.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import DELIVERED

SCORED_DAYS = 90
PROMISED_DAYS = (9, 12, 15, 19, 24, 30, 40)
SLACK_DAYS = (0, 4, 8, 14, 22)
# Deliveries of the usual kind that a route's own are mixed with.
ROUTE_PRIOR = 100


def _days(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / 86_400e6


def purchase_facts(stg_orders: DataFrame, stg_items: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """One row per order with what is known at purchase, and whether it ``was_late`` (NULL if not delivered)."""
    arrived = (F.col("order_status") == DELIVERED) & F.col("delivered_to_customer_at").isNotNull()
    late = F.max(F.when(arrived, F.coalesce(F.col("delivered_to_customer_at") > F.col("estimated_delivery_at"), F.lit(False))))
    orders = stg_orders.groupBy("order_id").agg(
        F.min("purchased_at").alias("purchased_at"),
        F.min("estimated_delivery_at").alias("promised_at"),
        F.min("customer_id").alias("customer_id"),
        late.alias("was_late"),
    )
    buyers = stg_customers.groupBy("customer_id").agg(F.min("customer_state").alias("buyer"))
    lines = stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.max("shipping_limit_at").alias("ship_by"),
        F.min("seller_id").alias("seller_id"),
    )
    sellers = stg_sellers.select("seller_id", F.col("seller_state").alias("seller"))
    return (
        orders.join(lines, "order_id", "left")
        .join(buyers, "customer_id", "left")
        .join(sellers, "seller_id", "left")
        .select(
            "order_id", "purchased_at", "was_late",
            F.coalesce("buyer", F.lit("")).alias("buyer"),
            F.coalesce("seller", F.lit("")).alias("seller"),
            F.coalesce(_days("purchased_at", "promised_at"), F.lit(0.0)).alias("promised"),
            F.coalesce(_days("ship_by", "promised_at"), _days("purchased_at", "promised_at"), F.lit(0.0)).alias("slack"),
            F.log1p(F.coalesce("lines", F.lit(0))).alias("lines"),
            F.log1p(F.coalesce("freight", F.lit(0.0))).alias("freight"),
        )
    )


def _with_hinges(facts: DataFrame, routes: DataFrame, usual: float) -> tuple[DataFrame, list[str]]:
    """``facts`` with the columns that the model weighs, and their names."""
    hinges = {f"promised_{d}": F.greatest(d - F.col("promised"), F.lit(0.0)) for d in PROMISED_DAYS}
    hinges |= {f"slack_{d}": F.greatest(d - F.col("slack"), F.lit(0.0)) for d in SLACK_DAYS}
    # States are few, so the routes between them are as well.
    known = facts.join(routes, ["buyer", "seller"], "left").withColumns(
        {**hinges, "route": F.coalesce("route", F.lit(usual))}
    )
    return known, ["promised", "slack", "lines", "freight", "route", *hinges]


def late_delivery_risk(facts: DataFrame, days: int = SCORED_DAYS) -> DataFrame:
    """The chance of a late delivery for each order of the latest ``days`` days: (order_id, late_probability).

    ``facts`` come from :func:`purchase_facts` and are read several times; store them first
    if they are costly. Outcomes of the scored orders are never looked at. If all earlier
    deliveries ended alike, every order gets their smoothed share, and one half if there are none.
    """
    latest = facts.agg(F.max("purchased_at")).first()[0]
    if latest is None:
        return facts.select("order_id", F.lit(0.5).alias("late_probability"))
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    past = facts.where((F.col("purchased_at") < cutoff) & F.col("was_late").isNotNull())
    scored = facts.where(F.col("purchased_at") >= cutoff).drop("was_late")
    count, late = past.agg(F.count(F.lit(1)), F.count_if("was_late")).first()
    usual = (late + 1) / (count + 2)
    if late in (0, count):
        return scored.select("order_id", F.lit(usual).alias("late_probability"))
    route = (F.count_if("was_late") + ROUTE_PRIOR * usual) / (F.count(F.lit(1)) + ROUTE_PRIOR)
    routes = past.groupBy("buyer", "seller").agg(route.alias("route"))
    known, weighed = _with_hinges(past, routes, usual)
    labelled = VectorAssembler(inputCols=weighed, outputCol="features").transform(known)
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(
        labelled.withColumn("label", F.col("was_late").cast("double")).select("label", "features")
    )
    # A fitted model holds its session, which tasks cannot take along once the session has
    # observed a write. So only the weights go into the scoring.
    evidence = F.lit(model.intercept)
    for name, weight in zip(weighed, model.coefficients.toArray().tolist()):
        evidence = evidence + F.col(name) * weight
    return _with_hinges(scored, routes, usual)[0].select("order_id", (1 / (1 + F.exp(-evidence))).alias("late_probability"))
