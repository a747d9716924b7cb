"""Tables replaced in full, but never overwritten in place.

Each replacement writes a new folder, named by a version, and then adds one row per
table to a log next to the data. Readers take the latest version in the log. Tables that
are logged together switch together; a run that stops before its log entry changes
nothing, and whoever reads an older version meanwhile keeps its files. Older folders
stay until the owner of the storage removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "table_name string, version string"


def new_version() -> str:
    """Sortable, unique name: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_published"


def _exists(spark: SparkSession, path: str) -> bool:
    """Asks the file system: a failed read would be reported to every listener of the session."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def publish(spark: SparkSession, root: str, version: str, tables: Iterable[str]) -> None:
    """Make ``version`` the current one of all ``tables`` at once."""
    entry = spark.createDataFrame([(table, version) for table in tables], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log(root))


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The current version of each table published under ``root`` (empty before the first)."""
    if not _exists(spark, _log(root)):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(_log(root))
    return dict(log.groupBy("table_name").agg(F.max("version")).collect())
