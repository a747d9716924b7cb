"""Row versions across exports, and weekly demand forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.operators.demand import demand_forecast, weekly_units
from bazaar.operators.staging import Staging
from bazaar.plans.history import RowHistory
from bazaar.tables import RawTables, raw_schema


def test_versions_open_close_and_come_back(spark, tmp_path):
    history = RowHistory(spark, str(tmp_path))
    times = [dt.datetime(2024, 1, n) for n in range(1, 5)]
    # Made-up exports of (order id, status).
    exports = [
        [("a", "created"), ("a", "created"), (None, "created"), ("b", "created")],
        [("a", "shipped"), (None, "created"), ("b", "created"), ("b", "shipped")],
        [("a", "shipped"), ("b", "shipped")],
        [("a", "created"), ("b", "shipped"), (None, "created")],
    ]

    def frame(rows):
        return spark.createDataFrame([(o, None, s, *[None] * 5) for o, s in rows], raw_schema("order_headers"))

    assert history.versions().count() == 0
    for rows, time in zip(exports, times, strict=True):
        assert history.add(frame(rows), time)
        # The latest export again, from a new object.
        assert not RowHistory(spark, str(tmp_path)).add(frame(rows), time)
    found = {(r["order_id"], r["order_status"], r["valid_from"], r["valid_to"]) for r in history.versions().collect()}
    one, two, three, four = times
    assert found == {
        ("a", "created", one, two), ("a", "created", four, None), ("a", "shipped", two, four), ("b", "created", one, three),
        ("b", "shipped", two, None), (None, "created", one, three), (None, "created", four, None),
    }
    for rows, time in zip(exports, times, strict=True):
        past = [(r["order_id"], r["order_status"]) for r in history.as_of(time + dt.timedelta(hours=1)).collect()]
        assert len(past) == len(set(past)) and set(past) == set(rows)
    with pytest.raises(ValueError, match="already has"):
        history.add(frame([]), one)


def test_a_stopped_load_leaves_the_history_as_it_was(spark, tmp_path):
    history = RowHistory(spark, str(tmp_path))
    row = ("a", None, "created", *[None] * 5)
    history.add(spark.createDataFrame([row], raw_schema("order_headers")), dt.datetime(2024, 1, 1))
    later = spark.createDataFrame([("b", *row[1:])], raw_schema("order_headers"))
    broken = later.withColumn("customer_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        history.add(broken, dt.datetime(2024, 1, 2))
    assert [r["order_id"] for r in history.versions().collect()] == ["a"]
    assert history.add(later, dt.datetime(2024, 1, 2)) and history.versions().count() == 2


def test_forecast_beats_repeating_a_week_and_ignores_what_comes(spark, sf_small):
    staging = Staging(RawTables.lazy_folder(spark, sf_small))
    units = weekly_units(staging.orders, staging.order_items, staging.products).cache()
    forecast = {(r[0], r[1]): r[2] for r in demand_forecast(units, staging.orders).collect()}
    actual = {(r["order_week"], r["category_portuguese"]): r["units"] for r in units.collect()}
    weeks = sorted({week for week, _ in forecast})
    assert len(weeks) == 8 and weeks[-1] == max(week for week, _ in actual) and min(forecast.values()) >= 0
    error = sum((p - actual.get(key, 0)) ** 2 for key, p in forecast.items())
    repeated = [
        sum((actual.get((weeks[0] - dt.timedelta(weeks=back), c), 0) - actual.get((w, c), 0)) ** 2 for w, c in forecast)
        for back in range(1, 14)
    ]
    assert error <= 0.7 * sum(repeated) / len(repeated)

    changed = units.where(F.col("order_week") < F.lit(weeks[0]))
    assert {(r[0], r[1]): r[2] for r in demand_forecast(changed, staging.orders).collect()} == forecast
    assert demand_forecast(units, staging.orders.where("false")).count() == 0
