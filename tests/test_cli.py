"""The command line runs jobs and checked refreshes on the current session."""

from __future__ import annotations

import os
import tempfile

from bazaar.__main__ import main
from bazaar.sources.csv import write_export_csv
from bazaar.tables import read_raw
from tests.golden import golden_frames


def test_job_writes_its_result(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="bazaar-cli-"), "mart_products")
    assert main(["job", "mart_products", "--raw", sf_tiny, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns[0] == "product_id" and stored.count() > 0


def test_refresh_exit_code_follows_the_gate(spark):
    landing = tempfile.mkdtemp(prefix="bazaar-cli-landing-")
    for table, df in golden_frames(spark, drop_null_keys=True).items():
        write_export_csv(df, os.path.join(landing, f"{table}.csv"))
    warehouse = tempfile.mkdtemp(prefix="bazaar-cli-wh-")
    assert main(["refresh", "--landing", landing, "--warehouse", warehouse]) == 0


def test_ingest_then_transform(spark):
    landing = tempfile.mkdtemp(prefix="bazaar-cli-landing-")
    for table, df in golden_frames(spark, drop_null_keys=True).items():
        write_export_csv(df, os.path.join(landing, f"{table}.csv"))
    raw = os.path.join(tempfile.mkdtemp(prefix="bazaar-cli-raw-"), "raw")
    assert main(["ingest", "--landing", landing, "--raw", raw, "--all-or-nothing"]) == 0
    assert read_raw(spark, raw, "order_headers").count() == 5
    warehouse = tempfile.mkdtemp(prefix="bazaar-cli-wh-")
    assert main(["transform", "--raw", raw, "--warehouse", warehouse]) == 0
