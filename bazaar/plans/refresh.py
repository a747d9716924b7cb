"""Checked warehouse runs: transform (staging gate, then marts) and full refresh
(ingest, all rules, gated publication).

Layout under a warehouse folder::

    raw/                         raw tables, replaced by each ingest
    runs/<run_id>/<mart>         the four marts written by one run
    _published/                  append-only log of published run ids

Marts are never overwritten in place. A run writes all four marts into its own
folder and publishes them in the log of the warehouse; readers take the latest
published run. Publication is therefore all four marts or none,
a failed gate leaves the previously published marts in use, and a run that stops
half-way leaves only an unpublished folder behind.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import products, quality, sales
from bazaar.plans.models import Warehouse
from bazaar.plans.validation import quarantine_unparsable
from bazaar.session import configure
from bazaar.sources.ingest import (
    EmptyTablesError,
    MissingExportError,
    empty_exports,
    export_path,
    open_export,
    write_raw_tables,
)
from bazaar.sources.sinks import publish_view, read_table, write_table
from bazaar.tables import RAW_TABLES, RawTables
from bazaar.versions import current_versions, new_version, publish

log = logging.getLogger("bazaar.refresh")

MART_NAMES = ("mart_orders", "mart_customers", "mart_products", "mart_monthly_sales")
GATING_LAYERS = ("source", "staging")


@dataclass
class RunResult:
    run_id: str
    report: DataFrame
    published: bool
    passed: bool
    quarantine: DataFrame | None = None


def raw_store(root: str) -> str:
    return f"{root.rstrip('/')}/raw"


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def current_run(spark: SparkSession, root: str) -> str | None:
    """The latest published run id, or None before the first publication."""
    return max(current_versions(spark, root).values(), default=None)


def published_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts as published last, by name (empty before the first publication)."""
    runs = current_versions(spark, root)
    return {name: read_table(spark, f"{run_folder(root, runs[name])}/{name}") for name in MART_NAMES if name in runs}


def replace_mart(df: DataFrame, root: str, name: str) -> DataFrame:
    """Rebuild one table of the warehouse in full, publish it and return it read back."""
    spark, run_id = df.sparkSession, new_version()
    path = write_table(df, f"{run_folder(root, run_id)}/{name}")
    publish(spark, root, run_id, [name])
    return read_table(spark, path)


def write_marts(spark: SparkSession, wh: Warehouse, folder: str) -> dict[str, DataFrame]:
    """Rebuild the four marts into ``folder`` and return them read back.

    The delivered-orders mart is written first and read back, so the product and
    monthly marts reuse the stored table instead of recomputing its joins. The
    customer mart does not depend on it and is written alongside, from a second
    driver thread.
    """
    stored: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> None:
        stored[name] = read_table(spark, write_table(df, f"{folder}/{name}"))

    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(write, "mart_customers", wh.mart_customers)
        write("mart_orders", wh.mart_orders)
        product_mart = products.mart_products(
            wh.staging.products, products.product_sales(wh.staging.order_items, stored["mart_orders"])
        )
        monthly = pool.submit(write, "mart_monthly_sales", sales.mart_monthly_sales(stored["mart_orders"]))
        write("mart_products", product_mart)
        customers.result()
        monthly.result()
    return {name: stored[name] for name in MART_NAMES}


def _evaluate(wh: Warehouse, rules: list[quality.Rule], marts: dict[str, DataFrame] | None = None) -> list:
    names = list(dict.fromkeys(r.table for r in rules))
    return quality.evaluate_rules(rules, wh.checked_tables(names, marts)).collect()


def _report(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], quality.REPORT_SCHEMA)


def transform(spark: SparkSession, store: str, root: str, validate: bool = False) -> RunResult:
    """One scheduled transform run over an already loaded raw store.

    Publishes the six staging models as session views, evaluates the 25 staging
    rules, and only if all pass rebuilds the four marts, publishes them and runs
    the 26 mart rules on the published tables. The report holds the rules that
    were evaluated. With ``validate``, unparsable raw rows are quarantined into
    the run folder first and staging reads the rows that parse.
    """
    configure(spark)
    run_id = new_version()
    raw = RawTables.lazy_folder(spark, store)
    quarantine = None
    if validate:
        checked = quarantine_unparsable(spark, raw, f"{run_folder(root, run_id)}/quarantine")
        raw, quarantine = checked.clean, checked.summary()
    wh = Warehouse(spark, raw, materialize=True)
    for name, model in wh.staging.models().items():
        publish_view(model, name)
    rows = _evaluate(wh, quality.STAGING_RULES)
    failed = quality.failed_rules(rows)
    if failed:
        log.error("staging rules failed, marts left unchanged: %s", failed)
        return RunResult(run_id, _report(spark, rows), published=False, passed=False, quarantine=quarantine)
    try:
        marts = write_marts(spark, wh, run_folder(root, run_id))
        publish(spark, root, run_id, MART_NAMES)
        mart_rows = _evaluate(wh, quality.MART_RULES, marts)
    finally:
        wh.release()
    all_rows = rows + mart_rows
    return RunResult(
        run_id,
        _report(spark, all_rows),
        published=True,
        passed=not quality.failed_rules(mart_rows),
        quarantine=quarantine,
    )


def refresh(
    spark: SparkSession,
    landing: str,
    root: str,
    tables=RAW_TABLES,
    validate: bool = False,
    single_line: Collection[str] = (),
) -> RunResult:
    """Full checked refresh from a landing folder of CSV exports.

    1. Every export must exist and hold rows; otherwise nothing is written.
    2. The raw tables are replaced.
    3. The marts are written into this run's folder (not yet published).
    4. All 81 rules run: source, staging and intermediate rules on the models,
       mart rules on the written marts.
    5. The marts are published only when no source or staging rule failed.
       Intermediate or mart failures mark the run failed; the marts stay published.

    With ``validate``, raw rows holding a value that would not parse are first
    quarantined into the run folder and the models are built from the rows that
    parse, so one malformed row is reported (``RunResult.quarantine``) instead of
    failing the run. Source rules still see every raw row. Exports of the tables in
    ``single_line`` hold no line breaks inside fields and are read by several tasks each.
    """
    configure(spark)
    exports = {t: open_export(spark, export_path(landing, t), t not in single_line) for t in tables}
    missing = [t for t, df in exports.items() if df is None]
    if missing:
        raise MissingExportError(", ".join(export_path(landing, t) for t in missing))
    empty = empty_exports(exports)
    if empty:
        raise EmptyTablesError(empty)
    store = raw_store(root)
    write_raw_tables(exports, store)
    run_id = new_version()
    raw = RawTables.lazy_folder(spark, store)
    quarantine = None
    model_raw = raw
    if validate:
        checked = quarantine_unparsable(spark, raw, f"{run_folder(root, run_id)}/quarantine")
        model_raw, quarantine = checked.clean, checked.summary()
    wh = Warehouse(spark, model_raw, materialize=True)
    try:
        marts = write_marts(spark, wh, run_folder(root, run_id))
        source_rows = _evaluate(Warehouse(spark, raw), quality.SOURCE_RULES)
        rows = source_rows + _evaluate(wh, [r for r in quality.ALL_RULES if r.layer != "source"], marts)
    finally:
        wh.release()
    gate_failures = quality.failed_rules([r for r in rows if r["layer"] in GATING_LAYERS])
    published = not gate_failures
    if published:
        publish(spark, root, run_id, MART_NAMES)
    else:
        log.error("source or staging rules failed, marts not published: %s", gate_failures)
    return RunResult(
        run_id, _report(spark, rows), published=published, passed=not quality.failed_rules(rows), quarantine=quarantine
    )
