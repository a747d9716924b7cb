"""Every version of a table's rows across successive full exports.

Each export replaces the one before, and with it what was known earlier. The history
keeps every distinct row with the time it came and the time it was gone. Adding an export
compares it with the rows that are current, never with the whole past: rows that both
have stay open, rows that only one has are opened or closed.

Layout under the folder of a history::

    open/<load>     rows that the export of this load holds, with the time they came
    closed/<load>   rows that were gone with this load
    loads/          one row per finished load; folders without one are not read
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import configure
from bazaar.sources.sinks import is_missing_path
from bazaar.tables import raw_schema

LOADS = "load string, taken_at timestamp_ntz"


class RowHistory:
    """The history of one raw table, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, table: str = "order_headers"):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.columns = raw_schema(table).fieldNames()
        self.schema = T.StructType([*raw_schema(table), *T.StructType.fromDDL("valid_from timestamp_ntz, valid_to timestamp_ntz")])

    def _loads(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOADS).parquet(f"{self.root}/loads")
        except AnalysisException as error:
            if is_missing_path(error):
                return self.spark.createDataFrame([], LOADS)
            raise

    def _latest(self) -> tuple[str, dt.datetime] | None:
        row = self._loads().orderBy(F.desc("taken_at")).first()
        return (row["load"], row["taken_at"]) if row else None

    def _open(self, load: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/open/{load}")

    def add(self, export: DataFrame, taken_at: dt.datetime) -> bool:
        """Add a full export; returns False if it is the latest one again, which changes nothing.

        Exports come in the order they were taken. A load that stops half-way leaves the
        history as it was, and can be repeated.
        """
        latest = self._latest()
        if latest and taken_at <= latest[1]:
            if taken_at == latest[1]:
                return False
            raise ValueError(f"the history already has an export taken at {latest[1]}")
        load = f"{taken_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        none = F.lit(None).cast("timestamp_ntz")
        rows = export.select(*self.columns, none.alias("valid_from"), F.lit(True).alias("here"))
        if latest:
            rows = rows.unionByName(self._open(latest[0]).drop("valid_to").withColumn("here", F.lit(False)))
        # Grouping takes NULL as equal to NULL, and copies as one row.
        seen = rows.groupBy(*self.columns).agg(F.max("valid_from").alias("valid_from"), F.max("here").alias("here"))
        now = F.lit(taken_at).cast("timestamp_ntz")
        current = seen.where("here").withColumns({"valid_from": F.coalesce("valid_from", now), "valid_to": none})
        current.drop("here").write.parquet(f"{self.root}/open/{load}")
        if latest:
            gone = seen.where("NOT here").withColumn("valid_to", now).drop("here")
            gone.write.parquet(f"{self.root}/closed/load={load}")
        self.spark.createDataFrame([(load, taken_at)], LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return True

    def versions(self) -> DataFrame:
        """All rows that any export held, with ``valid_from`` and ``valid_to`` (NULL while current)."""
        latest = self._latest()
        if not latest:
            return self.spark.createDataFrame([], self.schema)
        current = self._open(latest[0])
        schema = T.StructType([*self.schema, T.StructField("load", T.StringType())])
        try:
            closed = self.spark.read.schema(schema).parquet(f"{self.root}/closed")
        except AnalysisException as error:
            if is_missing_path(error):  # one export so far
                return current
            raise
        return current.unionByName(closed.join(self._loads().select("load"), "load", "left_semi").drop("load"))

    def as_of(self, time: dt.datetime) -> DataFrame:
        """The rows of the export that was current at ``time``, copies once."""
        at = F.lit(time).cast("timestamp_ntz")
        held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.versions().where(held).select(*self.columns)
