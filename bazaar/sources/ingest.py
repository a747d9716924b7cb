"""Loading CSV exports into the raw store.

The raw store holds one Parquet dataset per table, every column text. Loading a table
replaces its rows *and* columns, so a reload from an export that gained a column carries
the new column and keeps no old rows. Each load writes a folder of its own once, and its
tables become the current ones together when all are complete: a load that stops half-way
changes nothing. Row counts are taken with ``observe`` while a table is written, so a load
reads its export once.

Three ways to load the nine exports of a landing folder (``<landing>/<table>.csv``):

* ``on_missing="skip_file"`` loads whatever is present and warns about the rest;
* ``on_missing="skip_all"`` loads nothing unless every file is present;
* ``on_missing="fail"`` raises for a missing file.

With ``require_rows`` every export is also checked to hold at least one data row
before anything is written, so an empty or header-only file can never wipe a
good raw table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.frames import union_all
from bazaar.sources.csv import read_export_csv
from bazaar.sources.sinks import is_missing_path
from bazaar.tables import RAW_TABLES, load_folder, raw_path, read_raw
from bazaar.versions import current_versions, new_version, publish

log = logging.getLogger("bazaar.ingest")

LOAD_REPORT_SCHEMA = "table_name string, row_count bigint"


class MissingExportError(FileNotFoundError):
    pass


class EmptyTablesError(ValueError):
    """Raised naming every table that holds no rows."""

    def __init__(self, tables: list[str]):
        super().__init__("empty raw tables: " + ", ".join(tables))
        self.tables = tables


@dataclass(frozen=True)
class LoadResult:
    table: str
    rows: int
    path: str


def export_path(landing: str, table: str) -> str:
    return f"{landing.rstrip('/')}/{table}.csv"


def open_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame | None:
    """The export at ``path`` as a lazy DataFrame, or None when the path does not exist.

    Without ``multi_line`` several tasks share a large file; a line break inside a
    field then fails the load.
    """
    try:
        return read_export_csv(spark, path, multi_line=multi_line)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def empty_exports(exports: dict[str, DataFrame]) -> list[str]:
    """Names of the exports without a data row, found with one Spark job.

    Each export contributes at most one probe row (``limit(1)``), so the job
    reads only until the first row of each file. An export without even a
    header has no columns and counts as empty.
    """
    probes = [df.limit(1).select(F.lit(t).alias("table_name")) for t, df in exports.items() if df.columns]
    found = {r["table_name"] for r in union_all(probes).collect()} if probes else set()
    return [t for t in exports if t not in found]


def write_raw_tables(exports: dict[str, DataFrame], store: str, parallel: int = 4) -> list[LoadResult]:
    """Replace several raw tables, submitting up to ``parallel`` Spark jobs at a time.

    All exports are parsed into the folder of this load. Only when every one has
    succeeded do they become the current tables, so a malformed row in one export
    leaves all tables as they were.

    Spark schedules jobs from different driver threads side by side, so small
    tables do not leave most of the cluster idle while one file is written.
    """
    if not exports:
        return []
    spark = next(iter(exports.values())).sparkSession
    version = new_version()
    folder = load_folder(store, version)

    def write(table: str) -> LoadResult:
        observation = Observation(f"load_{table}")
        counted = exports[table].observe(observation, F.count(F.lit(1)).alias("rows"))
        counted.write.parquet(raw_path(folder, table))
        return LoadResult(table, int(observation.get["rows"]), raw_path(folder, table))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(exports)))) as pool:
        results = list(pool.map(write, exports))
    publish(spark, store, version, exports)
    return results


def write_raw(df: DataFrame, store: str, table: str) -> LoadResult:
    """Replace one raw table; it stays as it was if ``df`` cannot be read to the end."""
    return write_raw_tables({table: df}, store)[0]


def register_raw_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Expose a raw table in the session catalog, creating the namespace if absent.

    The table is dropped and recreated over its location, so its catalog schema
    follows the columns of the latest load.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def replace_load(
    spark: SparkSession, csv_path: str, store: str, table: str, database: str | None = None
) -> LoadResult:
    """Replace one raw table with the rows and columns of one CSV export.

    A missing export raises :class:`MissingExportError` and leaves the table as it was.
    With ``database`` the table is also registered in the session catalog.
    """
    df = open_export(spark, csv_path)
    if df is None:
        raise MissingExportError(csv_path)
    result = write_raw(df, store, table)
    if database:
        register_raw_table(spark, database, table, result.path)
    log.info("loaded %d rows into raw table %s", result.rows, table)
    return result


def ingest_exports(
    spark: SparkSession,
    landing: str,
    store: str,
    tables: Iterable[str] = RAW_TABLES,
    on_missing: str = "skip_file",
    require_rows: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load the exports of a landing folder into the raw store.

    Returns one ``(table_name, row_count)`` row per loaded table. Every export is
    resolved before the first write, so with ``on_missing="skip_all"`` a missing
    file means nothing is loaded and the result is empty. Tables in ``single_line``
    have no line breaks inside fields, so their files are read by several tasks.
    """
    if on_missing not in ("skip_file", "skip_all", "fail"):
        raise ValueError(on_missing)
    exports = {t: open_export(spark, export_path(landing, t), t not in single_line) for t in tables}
    missing = [t for t, df in exports.items() if df is None]
    for t in missing:
        log.warning("export file not found, skipping: %s", export_path(landing, t))
    if missing and on_missing == "fail":
        raise MissingExportError(", ".join(export_path(landing, t) for t in missing))
    if missing and on_missing == "skip_all":
        return spark.createDataFrame([], LOAD_REPORT_SCHEMA)
    present = {t: df for t, df in exports.items() if df is not None}
    if require_rows:
        empty = empty_exports(present)
        if empty:
            raise EmptyTablesError(empty)
    results = write_raw_tables(present, store)
    return spark.createDataFrame([(r.table, r.rows) for r in results], LOAD_REPORT_SCHEMA)


# Row-count gate -----------------------------------------------------------------


def row_counts(spark: SparkSession, store: str, tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Rows per raw table (every row, repeats and NULL keys included); 0 when missing.

    One job: the per-table counts are unioned, and Parquet answers them from
    file footers.
    """
    parts = []
    versions = current_versions(spark, store)
    for table in tables:
        try:
            df = read_raw(spark, store, table, versions)
            parts.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            parts.append(spark.createDataFrame([(table, 0)], LOAD_REPORT_SCHEMA))
    return union_all(parts)


def check_row_counts(counts: DataFrame) -> DataFrame:
    """Report the counts, then raise :class:`EmptyTablesError` naming every empty table.

    Returns ``counts`` unchanged when no table is empty.
    """
    rows = counts.collect()
    for r in rows:
        log.info("raw table %s: %d rows", r["table_name"], r["row_count"])
    empty = [r["table_name"] for r in rows if not r["row_count"]]
    if empty:
        raise EmptyTablesError(empty)
    return counts
