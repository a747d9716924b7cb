"""Column functions against brute-force Python arithmetic on generated inputs.

Each property evaluates a whole generated list in one Spark query, so the
examples are many but the Spark jobs are few.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.functions import (
    cents_to_units,
    clean_city,
    delivery_days,
    is_late_delivery,
    line_total,
    month_label,
    parse_money,
    rounded_pct,
    spend_segment,
    week_start,
)

money_text = st.decimals(min_value=Decimal("-99999.999"), max_value=Decimal("99999.999"), places=3).map(str)
times = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)


def _half_up(value: Decimal, places: str = "0.01") -> Decimal:
    return value.quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(money_text, money_text), min_size=1, max_size=200))
def test_money_and_line_total(spark, pairs):
    df = spark.createDataFrame(pairs, "price string, freight string")
    rows = df.select(
        "price", "freight", parse_money("price").alias("p"), line_total("price", "freight").alias("t")
    ).collect()
    for r in rows:
        assert r["p"] == _half_up(Decimal(r["price"]))
        assert r["t"] == _half_up(Decimal(r["price"]) + Decimal(r["freight"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, st.one_of(st.none(), times), times), min_size=1, max_size=200))
def test_delivery_days_late_flag_and_calendar(spark, cases):
    df = spark.createDataFrame(cases, "purchased timestamp_ntz, delivered timestamp_ntz, estimated timestamp_ntz")
    rows = df.select(
        "purchased",
        "delivered",
        "estimated",
        delivery_days("purchased", "delivered").alias("days"),
        is_late_delivery("delivered", "estimated").alias("late"),
        month_label("purchased").alias("month"),
        week_start("purchased").alias("week"),
    ).collect()
    for r in rows:
        if r["delivered"] is None:
            assert r["days"] is None and r["late"] is False
        else:
            seconds = (r["delivered"] - r["purchased"]).total_seconds()
            assert r["days"] == int(seconds / 86400)
            assert r["late"] == (r["delivered"] > r["estimated"])
        assert r["month"] == r["purchased"].strftime("%Y-%m")
        day = r["purchased"].date()
        assert r["week"] == day - dt.timedelta(days=day.weekday())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10**7).flatmap(
    lambda n: st.tuples(st.integers(min_value=0, max_value=n), st.just(n))), min_size=1, max_size=300))
def test_rounded_percentage_is_exact(spark, cases):
    cases = cases + [(23, 160), (1, 8), (1, 3), (2, 3), (0, 5), (5, 5)]
    df = spark.createDataFrame(cases, "late long, n long")
    for r in df.select("late", "n", rounded_pct(F.col("late"), F.col("n")).alias("pct")).collect():
        exact = Fraction(100 * r["late"], r["n"])
        hundredths = int(exact * 100 + Fraction(1, 2))
        assert r["pct"] == Decimal(hundredths) / 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-1000000"), max_value=Decimal("1000000"), places=3), min_size=1, max_size=200))
def test_cents_to_units(spark, cents):
    df = spark.createDataFrame([(str(c),) for c in cents], "cents string")
    for r in df.select("cents", cents_to_units(F.col("cents")).alias("units")).collect():
        assert r["units"] == _half_up(Decimal(r["cents"]) / 100)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-10"), max_value=Decimal("1000"), places=2), min_size=1, max_size=200))
def test_spend_segment_boundaries(spark, spent):
    values = [(s,) for s in spent] + [(Decimal("500.00"),), (Decimal("500.01"),), (Decimal("100.00"),), (None,)]
    df = spark.createDataFrame(values, "spent decimal(30,2)")
    for r in df.select("spent", spend_segment("spent").alias("segment")).collect():
        s = r["spent"] or Decimal(0)
        expected = "high_value" if s > 500 else "medium_value" if s > 100 else "low_value"
        assert r["segment"] == expected


def test_city_cleaning_keeps_tabs_and_accent_forms(spark):
    # Made-up city spellings: padded, tabbed, upper case, composed and decomposed accents.
    cities = ["  São Paulo ", "RIO\t", " são paulo", "\tBelo "]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    got = [r["c"] for r in df.select(clean_city("city").alias("c")).collect()]
    assert got == ["são paulo", "rio\t", "são paulo", "\tbelo"]
