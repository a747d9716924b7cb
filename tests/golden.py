"""A small hand-worked warehouse: raw rows (all made up for the tests) whose mart
values were derived by hand, covering boundaries and NULL handling."""

from __future__ import annotations

from pyspark.sql import SparkSession

from bazaar.tables import RAW_COLUMNS, RawTables, raw_schema

# Made-up raw rows. None is a missing value.
CUSTOMERS = [
    ("c1", "u1", "01001", " São Paulo ", " sp "),
    ("c2", "u1", "20040", "RIO", "rj"),
    ("c3", "u2", "30110", "Belo", "MG"),
    ("c4", "u3", "40010", "Salvador", "BA"),
    ("c5", "u4", "80010", "Curitiba", "PR"),
    ("c6", "u4", "80020", "Londrina", "PR"),
    ("c7", "u5", "50010", "Recife", "PE"),
    (None, "u9", "00000", "Natal", "RN"),
]

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-03 01:00:00", "2018-01-10 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-07 10:00:00", None, None, "2018-01-15 10:00:00", "2018-01-15 00:00:00"),
    ("o3", "c3", "canceled", "2018-01-20 08:00:00", None, None, None, "2018-02-01 00:00:00"),
    ("o4", "c4", "delivered", "2018-01-31 12:00:00", None, None, None, "2018-02-10 00:00:00"),
    ("o5", "c7", "delivered", "2018-02-05 12:00:00", None, None, "2018-02-04 06:00:00", "2018-02-20 00:00:00"),
    (None, "c1", "delivered", "2018-03-01 00:00:00", None, None, None, None),
]

PAYMENTS = [
    ("o1", "1", "credit_card", "3", "60.00"),
    ("o1", "2", "voucher", "1", "25.00"),
    ("o1", "3", "voucher", "1", "15.00"),
    ("o2", "1", "boleto", "0", "500.00"),
    ("o3", "1", "credit_card", "10", "500.01"),
    ("o5", "1", "debit_card", "1", "10.005"),
]

ITEMS = [
    ("o1", "1", "p1", "s1", None, "40.00", "5.00"),
    ("o1", "2", "p2", "s1", None, "50.00", "5.00"),
    ("o2", "1", "p1", "s1", None, "480.00", "20.00"),
    ("o3", "1", "p3", "s1", None, "490.00", "10.01"),
    ("o5", "1", "p2", "s1", None, "1.005", "1.005"),
]

PRODUCTS = [
    ("p1", "beleza", "2", "250.5", None, None, None),
    ("p2", "jogos", "1", "900", None, None, None),
    ("p3", None, None, None, None, None, None),
]

TRANSLATION = [("beleza", "beauty")]

SELLERS = [("s1", "01310", " CAMPINAS ", "sp")]

REVIEWS = [("r1", "o1", "5", None, "ok", "2018-01-04 00:00:00", "2018-01-05 00:00:00")]

GEOLOCATION = [("01001", "-23.55", "-46.63", "sao paulo", "SP")]


def golden_frames(spark: SparkSession, drop_null_keys: bool = False) -> dict:
    rows = {
        "buyers": CUSTOMERS,
        "order_headers": ORDERS,
        "order_payments": PAYMENTS,
        "order_lines": ITEMS,
        "products": PRODUCTS,
        "category_translation": TRANSLATION,
        "sellers": SELLERS,
        "order_reviews": REVIEWS,
        "geolocation": GEOLOCATION,
    }
    frames = {}
    for table, data in rows.items():
        if drop_null_keys:
            data = [r for r in data if r[0] is not None]
        assert all(len(r) == len(RAW_COLUMNS[table]) for r in data)
        frames[table] = spark.createDataFrame(data, raw_schema(table))
    return frames


def golden_tables(spark: SparkSession, drop_null_keys: bool = False) -> RawTables:
    return RawTables(golden_frames(spark, drop_null_keys))
