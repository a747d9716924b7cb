"""Reports on places, reviews, retention, baskets and delivery times, worked out by hand on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators import delivery_times, geography
from bazaar.operators.baskets import products_bought_together
from bazaar.operators.retention import customer_retention
from bazaar.operators.reviews import review_delivery_scores
from bazaar.operators.staging import Staging
from bazaar.tables import RawTables, raw_schema


def _orders(spark, rows):
    """Staged orders from (order, customer, status, purchased, delivered); the estimate is a week after purchase."""
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, p string, d string")
    return df.select(
        "order_id", "customer_id", "order_status", F.col("p").cast("timestamp_ntz").alias("purchased_at"),
        F.col("d").cast("timestamp_ntz").alias("delivered_to_customer_at"),
        (F.col("p").cast("timestamp_ntz") + F.expr("interval 7 days")).alias("estimated_delivery_at"),
    )


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_state string")


def test_distance_between_known_points(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    km = [r[0] for r in points.select(geography.great_circle_km(*map(F.col, "abcd"))).collect()]
    assert km == pytest.approx([np.pi / 2 * 6371, np.pi * 6371, 0.0])


def test_one_point_per_prefix_whatever_the_copies(spark):
    rows = [("1150", "-1.0", "2.0"), ("01150", "-1.00", "2.0"), ("01150", "-3.0", "4.0"), ("99999", "5", "6")] * 3
    samples = spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string")
    assert {tuple(r) for r in geography.prefix_points(samples).collect()} == {("01150", -2.0, 3.0), ("99999", 5.0, 6.0)}


def test_a_route_without_points_has_no_distance(spark):
    orders = _orders(spark, [("o1", "c1", "delivered", "2021-01-01", "2021-01-11"), ("o2", "c9", "delivered", "2021-01-01", None)])
    customers = _customers(spark, [("c1", "p", "77777", "SP")])
    items = spark.createDataFrame([("o1", "s1", 2.0), ("o1", "s1", 4.0), ("o2", "sx", 1.0)], "order_id string, seller_id string, freight_value double")
    sellers = spark.createDataFrame([("s1", "01150", "RJ")], "seller_id string, seller_zip_code_prefix string, seller_state string")
    samples = spark.createDataFrame([("1150", "0", "0")], "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string")
    lanes = {(r[0], r[1]): tuple(r)[2:] for r in geography.shipping_lanes(items, orders, customers, sellers, samples).collect()}
    assert lanes["RJ", "SP"][:4] == (2, 3.0, 10.0, 2) and lanes["RJ", "SP"][5] is None
    assert lanes[None, None][:4] == (1, 1.0, None, 0)


def test_retention_counts_an_order_for_every_person_of_its_customer_id(spark):
    orders = _orders(spark, [("o1", "c1", "created", "2021-01-31", None), ("o2", "c2", "delivered", "2021-03-01", None),
                             ("o2", "c2", "delivered", "2021-03-01", None), ("o3", None, "created", "2020-01-01", None)])
    customers = _customers(spark, [("c1", "ann", "1", "SP"), ("c1", "bob", "1", "SP"), ("c2", "ann", "1", "SP"), ("c2", "ann", "2", "SP"), ("c3", "eve", "1", "SP")])
    found = {tuple(r)[:4]: str(r[4]) for r in customer_retention(orders, customers).collect()}
    assert found == {("2021-01", 0, 2, 2): "100.00", ("2021-01", 2, 2, 1): "50.00"}


def test_a_review_counts_once_under_each_distinct_delivery(spark):
    orders = _orders(spark, [("o1", "c", "delivered", "2021-01-01", "2021-01-02"), ("o1", "c", "delivered", "2021-01-01", "2021-01-03"),
                             ("o1", "c", "delivered", "2021-01-01", "2021-02-03"), ("o2", "c", "shipped", "2021-01-01", None)])
    reviews = spark.createDataFrame([("r1", "o1", "1"), ("r2", "o1", "4"), ("r1", "o2", "5"), ("r3", "none", "1")], "review_id string, order_id string, review_score string")
    found = {tuple(r)[:5]: str(r[5]) for r in review_delivery_scores(reviews, orders).collect()}
    assert found == {("2021-01", False, 2, 2.5, 1): "50.00", ("2021-01", True, 2, 2.5, 1): "50.00"}


def test_a_hot_product_keeps_all_its_pairs(spark):
    # One product is in every order, next to a different partner each time.
    lines = [(f"o{i}", p) for i in range(200) for p in ("hot", f"p{i % 100:02}", "hot")] + [("single", "p00")]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    orders = _orders(spark, [(f"o{i}", "c", "delivered", "2021-01-01", None) for i in range(200)] + [("single", "c", "delivered", "2021-01-01", None)])
    found = {r["product_b"]: r for r in products_bought_together(items, orders).collect()}
    assert len(found) == 100 and all(r["product_a"] == "hot" and r["orders_together"] == 2 and r["orders_a"] == 200 for r in found.values())
    assert found["p00"]["orders_b"] == 3 and found["p00"]["lift"] == pytest.approx(2 * 201 / (200 * 3))


def test_quantiles_of_a_year_come_from_monthly_summaries(spark):
    random = np.random.default_rng(8)
    rows = []
    for month in (1, 2, 5):
        for days in random.gamma(2, 6, 9000).astype(int):
            rows.append(("SP", f"2021-{month:02}-01", int(days)))
    rows += [(None, "2021-01-01", -3)]
    table = spark.createDataFrame(rows, "state string, month string, days int")
    orders = table.select(
        F.lit("o").alias("order_id"), F.col("state").alias("customer_id"), F.lit("delivered").alias("order_status"),
        F.col("month").cast("timestamp_ntz").alias("purchased_at"),
        (F.col("month").cast("timestamp_ntz") + F.make_dt_interval("days")).alias("delivered_to_customer_at"),
    )
    summaries = delivery_times.monthly_delivery_summaries(orders, _customers(spark, [("SP", "p", "1", "SP")]))
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 60_000
    found = {(r[0], r[1]): r for r in delivery_times.delivery_time_quantiles(summaries, months=4).collect()}
    assert set(found) == {("SP", "2021-01"), ("SP", "2021-02"), ("SP", "2021-05"), (None, "2021-01")}
    assert tuple(found[None, "2021-01"])[2:] == (1, -3, -3, -3)
    # The range of May starts in February.
    days = np.array([d for s, m, d in rows if s and m != "2021-01-01"])
    assert found["SP", "2021-05"]["deliveries"] == len(days)
    for name, q in delivery_times.SHARES.items():
        value = found["SP", "2021-05"][name]
        assert (days < value).mean() <= q + 0.01 and (days <= value).mean() >= q - 0.01


def test_staging_takes_padded_times_and_bare_dates(spark):
    row = ("o", "c", "delivered", " 2021-01-02 03:04:05 ", "2021-01-03", None, None, "2021-01-09")
    raw = RawTables({"order_headers": spark.createDataFrame([row], raw_schema("order_headers"))})
    staged = Staging(raw).orders.first()
    assert str(staged["purchased_at"]) == "2021-01-02 03:04:05" and str(staged["approved_at"]) == "2021-01-03 00:00:00"
