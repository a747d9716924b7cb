"""Physical plans of every job: no Python evaluation, no cartesian or nested-loop
join, no window without a partition key, and pushed filters on the order scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from bazaar import jobs
from bazaar.plans import models

# Jobs that write or prepare data before returning are covered elsewhere.
WRITING = {"mart_orders", "mart_customers", "mart_products", "mart_monthly_sales", "transform_warehouse",
           "raw_cast_failures", "mart_orders_month_folders", "dq_row_counts"}

PLAIN_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITING
)


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_plan_is_spark_native(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"
    assert not _unpartitioned_windows(plan), name


def _top_level_lists(args: str) -> int:
    depth, lists = 0, 0
    for ch in args:
        if ch in "[(":
            if depth == 0 and ch == "[":
                lists += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return lists


def _unpartitioned_windows(plan: str) -> list[str]:
    """Arguments of Window nodes without a partition key list.

    A Window node's arguments are [window expressions], [partition keys], [order];
    the partition list is left out when there are no keys.
    """
    found, node = [], None
    for line in plan.splitlines():
        header = line.strip()
        if header.startswith("(") and ") " in header:
            node = header.split(") ", 1)[1].split(" ")[0]
        elif header.startswith("Arguments:") and node == "Window":
            args = header.removeprefix("Arguments:").strip()
            if _top_level_lists(args) < 3:
                found.append(args)
    return found


def test_delivered_filter_reaches_the_scan(spark, sf_tiny):
    plan = _plan(jobs.monthly_sales(spark, sf_tiny))
    assert "EqualTo(order_status,delivered)" in plan


def test_person_ranking_is_limited_before_the_shuffle(spark, sf_tiny):
    plan = _plan(jobs._warehouse(spark, sf_tiny).mart_customers)
    assert plan.count("WindowGroupLimit") >= 2


def test_detector_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))
    keyed = spark.range(10).withColumn("n", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _unpartitioned_windows(_plan(keyed))


def test_rule_suite_reads_order_headers_at_most_four_times(spark, sf_tiny, monkeypatch):
    plans = []
    write = models.write_table
    monkeypatch.setattr(models, "write_table", lambda df, path: plans.append(_plan(df)) or write(df, path))
    plans.append(_plan(jobs.dq_suite(spark, sf_tiny)))
    assert len(plans) == 2
    # explain() names the folder of a scan in its own line, once per scan.
    scans = [line for plan in plans for line in plan.splitlines() if "Location:" in line and "order_headers" in line]
    assert 1 <= len(scans) <= 4


def test_known_ids_are_not_multiplied_for_the_orphan_audit(spark, sf_tiny):
    assert "Generate" not in _plan(jobs.orphan_order_lines(spark, sf_tiny))
