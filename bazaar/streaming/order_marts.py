"""The delivered-orders mart and the monthly KPIs kept current from streams.

Orders, payments and lines arrive as three file streams, in any order and with
any delay: a payment may come long after its order, and an order purchased
months ago may arrive today. No row is dropped for lateness, so there is no
watermark. The three streams are unioned into one micro-batch stream, and each
micro-batch is merged with :class:`~bazaar.plans.incremental.IncrementalOrdersMart`:
the orders it touches are recomputed from all their rows and only their
month-and-bucket folders are rewritten. :class:`~bazaar.plans.incremental.IncrementalMonthlySales`
then folds exactly those folders into the monthly KPIs (per-bucket partial sums and
a per-month customer set), so no month is re-read in full.

Micro-batches are named by their stream and number, which are stable across restarts,
and several streams may feed one store one after another. Every write of a batch replaces
that batch's output, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.plans.incremental import ORDER_BUCKETS, RAW_KEY_BUCKETS, IncrementalMonthlySales, IncrementalOrdersMart
from bazaar.session import configure
from bazaar.sources.csv import CSV_OPTIONS, STREAM_OPTIONS, null_tokens_to_null
from bazaar.tables import raw_schema

SOURCE_COLUMN = "_source"
STREAM_TABLES = ("order_headers", "order_payments", "order_lines")


class OrderMartsStream:
    """Stream-fed order mart (one folder per month) and monthly KPI table under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        monthly: bool = True,
        raw_buckets: int = RAW_KEY_BUCKETS,
        mart_buckets: int = ORDER_BUCKETS,
    ):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.orders = IncrementalOrdersMart(spark, f"{self.root}/orders", raw_buckets, mart_buckets)
        self.monthly = IncrementalMonthlySales(self.orders, mart_buckets) if monthly else None

    def _source(self, folder: str, table: str, max_files_per_trigger: int | None, source_format: str) -> DataFrame:
        reader = self.spark.readStream.schema(raw_schema(table)).options(**STREAM_OPTIONS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if source_format == "csv":
            options = {k: v for k, v in CSV_OPTIONS.items() if k != "inferSchema"}
            rows = null_tokens_to_null(
                reader.options(**options).option("multiLine", "true").option("enforceSchema", "false").csv(folder)
            )
        elif source_format == "parquet":
            rows = reader.parquet(folder)
        else:
            raise ValueError(source_format)
        return rows.withColumn(SOURCE_COLUMN, F.lit(table))

    def _merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            frames = {
                t: batch.where(F.col(SOURCE_COLUMN) == t).select(*raw_schema(t).fieldNames()) for t in STREAM_TABLES
            }
            # Batch numbers start again with each checkpoint; the query id is kept in it.
            stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            months = self.orders.load(f"{stream}-{batch_id}", frames)
            if self.monthly is not None:
                self.monthly.update(months)
        finally:
            batch.unpersist()

    def start(
        self,
        sources: dict[str, str],
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
        processing_time: str | None = None,
        source_format: str = "parquet",
    ) -> StreamingQuery:
        """Start the stream over ``sources`` (table name -> landing folder of files).

        Files are raw-table Parquet files, or CSV exports with ``source_format="csv"``
        (read with the declared all-text schema, NA tokens as NULL).
        """
        streams = [self._source(sources[t], t, max_files_per_trigger, source_format) for t in STREAM_TABLES]
        unioned = streams[0]
        for s in streams[1:]:
            unioned = unioned.unionByName(s, allowMissingColumns=True)
        writer = (
            unioned.writeStream.foreachBatch(self._merge_batch)
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def mart_orders(self) -> DataFrame:
        return self.orders.mart()

    def mart_monthly_sales(self) -> DataFrame:
        if self.monthly is None:
            raise ValueError("this stream does not keep monthly KPIs")
        return self.monthly.mart()
