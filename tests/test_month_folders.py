"""Month folders: one folder per month, and a partial rewrite touches only its months."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.operators.orders import MART_ORDERS_COLUMNS
from bazaar.plans.models import Warehouse
from bazaar.sources.sinks import read_table, write_month_folders


def test_round_trip_equals_the_mart(spark, sf_small):
    got = jobs.mart_orders_month_folders(spark, sf_small)
    expected = jobs.mart_orders(spark, sf_small)
    assert got.columns == expected.columns
    assert [f.dataType for f in got.schema] == [f.dataType for f in expected.schema]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_rewrite_replaces_only_written_months(spark, sf_small):
    mart = Warehouse.from_folder(spark, sf_small).mart_orders
    path = os.path.join(tempfile.mkdtemp(prefix="bazaar-months-"), "mart")
    write_month_folders(mart, path)
    months = sorted(os.listdir(path))
    assert all(m.startswith("order_month=") for m in months if not m.startswith(("_", ".")))
    first = [m for m in months if m.startswith("order_month=")][0].split("=")[1]
    # Rewrite one month with a single (changed) row; every other month stays.
    one_row = mart.where(F.col("order_month") == first).limit(1).withColumn("total_items", F.lit(-1).cast("long"))
    write_month_folders(one_row, path)
    back = read_table(spark, path, schema=mart.schema).select(*MART_ORDERS_COLUMNS)
    assert back.where(F.col("order_month") == first).count() == 1
    others = back.where(F.col("order_month") != first)
    expected = mart.where(F.col("order_month") != first)
    assert Counter(map(tuple, others.collect())) == Counter(map(tuple, expected.collect()))
