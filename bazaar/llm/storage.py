"""How corpus operators store intermediate tables and feed texts to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import work_dir

# Texts are long rows: a batch of Spark's usual 10,000 would take a Python worker hundreds of megabytes.
ROWS_PER_BATCH = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Bound what Python workers hold of a table of texts at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later steps, and retries after an executor is lost, start
    from the written files.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
