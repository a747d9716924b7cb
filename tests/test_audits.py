"""Parse validation and quarantine, on small raw tables with planted bad values."""

from __future__ import annotations

import pytest

import os
import tempfile

from bazaar import jobs
from bazaar.operators import audits
from bazaar.operators.quality_sql import RAW_CAST_FAILURES
from bazaar.tables import raw_schema
from tests.conftest import assert_same_rows, duck_with_views, rows_of_duck, rows_of_spark

# Made-up raw rows; the values marked "bad" must be reported, the rest parse.
HEADERS = [
    ("o1", "c1", "delivered", "2021-01-05 11:21:47", None, None, " 2021-01-07 10:00:00 ", "2021-01-30"),
    ("o2", "c2", "shipped", "2021-02-30 10:00:00", None, None, None, "2021-03-01 00:00:00"),  # bad: Feb 30
    (None, "c3", "created", "2021/03/01 10:00:00", None, None, None, "2021-03-10 25:00:00"),  # bad, bad
    ("o4", "c4", "created", "2021-03-01T10:00:00", None, None, None, "2021-03-10 00:00:00"),  # bad: T
]
LINES = [
    ("o1", "1", "p1", "s1", "2021-01-09 17:39:05", "84.90", "10.005"),
    ("o1", "2", "p1", "s1", "2021-01-09 17:39:05", "100000000.00", "1e3"),  # bad, bad
    ("o2", "1", "p2", "s1", "2021-01-09", "-5.5", "abc"),  # bad freight
]
PAYMENTS = [
    ("o1", "1", "boleto", "1", "51.36"),
    ("o1", "2.0", "voucher", "99999999999", "0.00"),  # bad, bad
    ("o2", " 3 ", "voucher", "+1", "12"),
]
PRODUCTS = [
    ("p1", "beleza", "8", "2417.5", "24", "10", "17"),
    ("p2", "jogos", "x", "-3", "1.", ".5", "1,5"),  # bad photos, length, height, width
]


def _folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="bazaar-audit-")
    for table, rows in {
        "order_headers": HEADERS,
        "order_lines": LINES,
        "order_payments": PAYMENTS,
        "products": PRODUCTS,
    }.items():
        spark.createDataFrame(rows, raw_schema(table)).write.parquet(os.path.join(folder, f"{table}.parquet"))
    for table in ("buyers", "sellers", "category_translation", "order_reviews", "geolocation"):
        spark.createDataFrame([], raw_schema(table)).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_bad_values_are_reported_like_the_reference_sql(spark):
    folder = _folder(spark)
    result = rows_of_spark(jobs.raw_cast_failures(spark, folder))
    assert_same_rows(result, rows_of_duck(duck_with_views(folder), RAW_CAST_FAILURES), "raw_cast_failures")
    reported = {(t, c, v) for t, c, v, _ in result}
    assert reported == {
        ("order_headers", "order_purchase_timestamp", "2021-02-30 10:00:00"),
        ("order_headers", "order_purchase_timestamp", "2021/03/01 10:00:00"),
        ("order_headers", "order_estimated_delivery_date", "2021-03-10 25:00:00"),
        ("order_headers", "order_purchase_timestamp", "2021-03-01T10:00:00"),
        ("order_lines", "price", "100000000.00"),
        ("order_lines", "freight_value", "1e3"),
        ("order_lines", "freight_value", "abc"),
        ("order_payments", "payment_sequential", "2.0"),
        ("order_payments", "payment_installments", "99999999999"),
        ("products", "product_photos_qty", "x"),
        ("products", "product_length_cm", "1."),
        ("products", "product_height_cm", ".5"),
        ("products", "product_width_cm", "1,5"),
    }


def test_split_keeps_good_rows_apart_from_bad(spark):
    df = spark.createDataFrame(PAYMENTS, raw_schema("order_payments"))
    good, bad = audits.split_parseable("order_payments", df)
    assert sorted(r["payment_sequential"] for r in good.collect()) == [" 3 ", "1"]
    assert [r["payment_sequential"] for r in bad.collect()] == ["2.0"]


def test_clean_tables_have_no_failures(spark, sf_tiny):
    assert jobs.raw_cast_failures(spark, sf_tiny).count() == 0


def test_staging_reads_only_rows_that_parse(spark):
    from bazaar.operators.staging import Staging
    from bazaar.plans.validation import quarantine_unparsable
    from bazaar.tables import RawTables

    folder = _folder(spark)
    raw = RawTables.lazy_folder(spark, folder)
    validated = quarantine_unparsable(spark, raw, tempfile.mkdtemp(prefix="bazaar-quarantine-"))
    staging = Staging(validated.clean)
    assert sorted(r["order_id"] for r in staging.orders.collect()) == ["o1"]
    assert staging.order_items.count() == 1 and staging.order_payments.count() == 2
    assert validated.quarantined["order_headers"].count() == 3
    assert validated.summary().count() == 13


def test_duplicate_profile_counts_copies_with_nulls(spark):
    from bazaar.operators.audits import duplicate_profile

    # Made-up rows: copies, NULLs in different places, and rows that differ only by NULL.
    rows = [("a", "1"), ("a", "1"), ("a", None), (None, "a"), (None, None), (None, None), ("b", "2"),
            ("c", "3"), ("c", "3"), ("c", "3")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert tuple(duplicate_profile("t", df).first()) == ("t", 10, 6, 3, 4)
    assert tuple(duplicate_profile("t", df.where("false")).first()) == ("t", 0, 0, 0, 0)


def test_orphan_lines_are_found_once_when_looked_up_keys_repeat(spark):
    from bazaar.operators.audits import orphan_order_lines

    # Made-up lines: complete, without order, unknown product, NULL seller.
    lines = [("o1", 1, "p1", "s1"), ("o9", 1, "p1", "s1"), ("o1", 2, "p9", "s1"), ("o1", 3, "p1", None)]
    items = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string, seller_id string")
    keys = {n: spark.createDataFrame([(k,), (k,), (None,)], f"{n} string") for n, k in
            (("order_id", "o1"), ("product_id", "p1"), ("seller_id", "s1"))}
    found = orphan_order_lines(items, keys["order_id"], keys["product_id"], keys["seller_id"]).collect()
    assert sorted(tuple(r)[:2] + tuple(r)[4:] for r in found) == [
        ("o1", 2, False, True, False), ("o1", 3, False, False, True), ("o9", 1, True, False, False)]


@pytest.mark.parametrize("text", ["2018", "2018-01-02T10:00:00", "2018-01-02 10:00:00.5", "2018-01-02 10:00:00+05:00"])
def test_timestamps_of_another_form_fail(spark, text):
    from bazaar.functions import parse_timestamp

    good = spark.createDataFrame([("2018-01-02 10:00:00",), ("2018-01-02",), (None,)], "t string")
    assert [str(r[0]) for r in good.select(parse_timestamp("t")).collect()] == ["2018-01-02 10:00:00", "2018-01-02 00:00:00", "None"]
    with pytest.raises(Exception, match="malformed"):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t")).collect()
