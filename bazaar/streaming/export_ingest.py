"""Continuous loading of CSV export files into an all-text raw table.

A file stream over a landing folder, with the raw schema declared up front (no
inference), appended to a Parquet table by the file sink. The checkpoint folder
records which files were read and which batches were committed, so a restarted
job neither loses nor repeats a file, and a file that lands again under a name
already read is not loaded twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from bazaar.session import configure
from bazaar.sources.csv import CSV_OPTIONS, STREAM_OPTIONS, null_tokens_to_null
from bazaar.tables import raw_schema


def start_export_ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    table: str = "order_lines",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading ``landing``'s CSV files into the Parquet table at ``table_path``.

    With ``available_now`` the query processes every file present and stops
    (a scheduled run); otherwise it keeps running on ``processing_time``.
    """
    configure(spark)
    reader = (
        spark.readStream.schema(raw_schema(table))
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "inferSchema"}, **STREAM_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = null_tokens_to_null(reader.csv(landing))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)
