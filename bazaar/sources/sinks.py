"""Sinks: session views, Parquet tables rebuilt in full, month folders and JDBC.

Marts are Parquet datasets replaced in full on every build. A mart that feeds
other marts (the delivered-orders fact table) is written once and read back, so
its plan is not recomputed by each consumer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Rows per INSERT batch when copying a table into a relational database.
JDBC_BATCH_ROWS = 5000


def is_missing_path(error: AnalysisException) -> bool:
    """True if a read failed because nothing has been written there yet, and for no other reason."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model for SQL access in this session without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_month_folders(df: DataFrame, path: str, month_column: str | list[str] = "order_month") -> str:
    """Write one folder per value of ``month_column``, replacing only the values present in ``df``.

    Dynamic partition overwrite: folders of months absent from ``df`` are left
    untouched, so a rewrite of a few late months costs only those months. Rows
    are rebalanced on the folder column first: each folder gets few files, and
    adaptive execution splits a folder holding a large share of all rows across
    several tasks instead of one. Several columns give nested folders.
    """
    columns = [month_column] if isinstance(month_column, str) else list(month_column)
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )
    return path


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = JDBC_BATCH_ROWS,
) -> None:
    """Replace a database table with ``df``, inserting in batches of ``batch_rows``.

    ``truncate`` is off, so the table is dropped and recreated with the frame's
    columns: old rows and old columns never survive a replace. Each task inserts
    its partition in its own transaction, so a retried task rolls back its
    partial batches instead of doubling them.
    """
    options = dict(properties or {})
    options.setdefault("batchsize", str(batch_rows))
    options.setdefault("isolationLevel", "READ_COMMITTED")
    options.setdefault("truncate", "false")
    df.write.mode("overwrite").options(**options).jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.options(**(properties or {})).jdbc(url, table)
