"""Where demand sits and what routes cost: reports on zip prefixes and their map points.

Geolocation exports hold many coordinate samples per zip prefix, copies included. A
prefix gets one point, the mean of its distinct samples. Zip prefixes are five digits;
exports lose leading zeros, which are put back before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import delivery_days, exact_mean, is_late_delivery, rounded_pct
from bazaar.operators.orders import DELIVERED

EARTH_RADIUS_KM = 6371.0
PREFIX_LENGTH = 5


def zip_prefix(c: Column | str) -> Column:
    """A zip prefix with its leading zeros; longer texts stay as they are."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(text) < PREFIX_LENGTH, F.lpad(text, PREFIX_LENGTH, "0")).otherwise(text)


def prefix_points(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the mean of its distinct samples, compared as numbers."""
    samples = geolocation.select(
        zip_prefix("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("latitude"),
        F.col("geolocation_lng").cast("double").alias("longitude"),
    ).distinct()
    return samples.groupBy("zip_code_prefix").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def customer_places(stg_customers: DataFrame) -> DataFrame:
    """The distinct places (state and zip prefix) of each customer id."""
    return stg_customers.select(
        "customer_id", "customer_state", zip_prefix("customer_zip_code_prefix").alias("zip_code_prefix")
    ).distinct()


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance between two points in degrees, by the haversine formula."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2)
    # Rounding can lift the value of opposite points above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def customer_geography(enriched: DataFrame, stg_customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Delivered orders and revenue per customer state and zip prefix, with the prefix's point.

    An order whose customer id has several places counts at each; one without a known
    customer counts under NULL. Prefixes without samples have no coordinates.
    """
    delivered = enriched.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id", "total_payment_value")
    placed = delivered.join(customer_places(stg_customers), "customer_id", "left")
    # One row per order first: counting distinct orders needs no second shuffle of single orders then.
    by_order = placed.groupBy("customer_state", "zip_code_prefix", "order_id").agg(F.sum("total_payment_value").alias("revenue"))
    totals = by_order.groupBy("customer_state", "zip_code_prefix").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").cast("decimal(30,2)").alias("total_revenue")
    )
    return totals.join(prefix_points(geolocation), "zip_code_prefix", "left").select(
        "customer_state", "zip_code_prefix", "total_orders", "total_revenue", "latitude", "longitude"
    )


def shipping_lanes(
    stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Freight, distance, delivery time and lateness per route from seller state to customer state.

    Lines are summed up per seller and customer place before sellers and points are looked
    up, so a seller with a large share of all lines is spread over its customers' places.
    """
    delivered = stg_orders.where(F.col("order_status") == DELIVERED).select(
        "order_id",
        "customer_id",
        delivery_days("purchased_at", "delivered_to_customer_at").alias("days"),
        is_late_delivery("delivered_to_customer_at", "estimated_delivery_at").alias("late"),
    )
    lines = stg_items.select("order_id", "seller_id", "freight_value").join(delivered, "order_id")
    sums = (
        lines.join(customer_places(stg_customers), "customer_id", "left")
        .groupBy("seller_id", "customer_state", "zip_code_prefix")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("priced"),
            F.sum("days").alias("days"),
            F.count("days").alias("timed"),
            F.count_if("late").alias("late"),
        )
    )
    sellers = stg_sellers.select("seller_id", "seller_state", zip_prefix("seller_zip_code_prefix").alias("seller_prefix"))
    points = prefix_points(geolocation)
    starts = points.select(F.col("zip_code_prefix").alias("seller_prefix"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lng1"))
    ends = points.withColumnsRenamed({"latitude": "lat2", "longitude": "lng2"})
    routes = (
        sums.join(sellers.join(starts, "seller_prefix", "left"), "seller_id", "left")
        .join(ends, "zip_code_prefix", "left")
        .withColumn("km", great_circle_km(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2")))
    )
    items, late = F.sum("items"), F.sum("late")
    return routes.groupBy("seller_state", "customer_state").agg(
        items.alias("items"),
        exact_mean(F.sum("freight"), F.sum("priced")).alias("avg_freight"),
        exact_mean(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        late.alias("late_items"),
        rounded_pct(late, items).alias("late_pct"),
        F.try_divide(F.sum(F.col("km") * F.col("items")), F.sum(F.when(F.col("km").isNotNull(), F.col("items")))).alias("avg_distance_km"),
    )
