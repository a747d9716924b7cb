"""How many units of each product category the coming weeks will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import week_start

FORECAST_WEEKS = 8
# A week's weight halves with every so many weeks of age: old enough to even out chance, new enough to follow growth.
HALF_LIFE_WEEKS = 8


def weekly_units(stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Units ordered per week and category, whatever became of the order.

    Lines are counted per product and week before the catalog is looked up, so a product
    with a large share of all lines is a few rows by then.
    """
    weeks = stg_orders.groupBy("order_id").agg(week_start(F.min("purchased_at")).alias("order_week"))
    sold = stg_items.select("order_id", "product_id").join(weeks, "order_id")
    sold = sold.groupBy("product_id", "order_week").agg(F.count(F.lit(1)).alias("units"))
    catalog = stg_products.groupBy("product_id").agg(F.min("category_portuguese").alias("category"))
    category = F.coalesce("category", F.lit("unknown")).alias("category_portuguese")
    return sold.join(catalog, "product_id", "left").groupBy("order_week", category).agg(F.sum("units").alias("units"))


def demand_forecast(units: DataFrame, stg_orders: DataFrame, first_week: dt.date | None = None) -> DataFrame:
    """Expected units per category in each of ``FORECAST_WEEKS`` weeks: (order_week, category_portuguese, expected_units).

    Only weeks before ``first_week`` (a Monday) teach. By default the forecast ends with the
    week of the latest purchase, so that it can be compared with what came. The forecast is
    the mean of all earlier weeks, empty ones included, with falling weights.
    """
    begin, latest = stg_orders.agg(week_start(F.min("purchased_at")), week_start(F.max("purchased_at"))).first()
    if latest is None:
        return units.select("order_week", "category_portuguese", F.lit(0.0).alias("expected_units")).where("false")
    first = first_week or latest - dt.timedelta(weeks=FORECAST_WEEKS - 1)
    fading = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weights = sum(fading**age for age in range((first - begin).days // 7))
    age = F.date_diff(F.lit(first), "order_week") / 7 - 1
    expected = units.where(F.col("order_week") < F.lit(first)).groupBy("category_portuguese").agg(
        (F.sum(F.col("units") * F.pow(F.lit(fading), age)) / F.lit(weights or 1.0)).alias("expected_units")
    )
    coming = F.explode(F.array(*[F.lit(first + dt.timedelta(weeks=n)) for n in range(FORECAST_WEEKS)]))
    return expected.select(coming.alias("order_week"), "category_portuguese", "expected_units")
