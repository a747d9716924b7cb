"""Validation before staging: set rows with unparsable values aside.

Staging casts fail the whole job on a single bad value. Validating first writes
every raw row holding a bad value to a quarantine folder (with the list of its
problems) and hands staging only the rows that parse, so one malformed export
row is found and kept for repair instead of stopping the refresh.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import audits
from bazaar.sources.sinks import read_table, write_table
from bazaar.tables import RawTables


@dataclass
class Validated:
    clean: RawTables
    quarantined: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Per (table, column, bad value): how many quarantined rows hold it."""
        return audits.cast_failure_summary(self.quarantined)


def quarantine_unparsable(spark: SparkSession, raw: RawTables, folder: str) -> Validated:
    """Split each typed raw table into rows that parse and rows set aside under ``folder``.

    The quarantine is written (one Parquet dataset per table, the tables side by
    side from driver threads) before anything reads it, so it survives the loss
    of an executor; the clean tables stay lazy and are filtered by the same
    parse checks when staging reads them.
    """
    tables = list(audits.TYPED_COLUMNS)

    def quarantine(table: str) -> DataFrame:
        path = write_table(audits.cast_problems(table, raw[table]), f"{folder.rstrip('/')}/{table}")
        return read_table(spark, path)

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        stored = dict(zip(tables, pool.map(quarantine, tables)))
    clean = {table: audits.split_parseable(table, raw[table])[0] for table in tables}
    return Validated(raw.replace(**clean), stored)
