"""A current list of orders that nobody has paid, kept from streams of orders and payments.

A payment may come before its order or months after it, so no state may expire and no
row is dropped for lateness. What is known of an order is small: its earliest purchase
time and whether any payment has come. Both only ever move one way (the earliest stays,
paid stays paid), so facts may be repeated and come in any order: a batch that is written
again after a failure changes nothing.

Each micro-batch writes the facts of its own orders. Every ``FOLD_EVERY`` batches all
facts are folded into one row per order, from which later reads start.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions import parse_timestamp
from bazaar.session import configure
from bazaar.sources.csv import STREAM_OPTIONS
from bazaar.sources.sinks import is_missing_path
from bazaar.tables import raw_schema

DAYS_TO_WAIT = 7
FOLD_EVERY = 16
FACTS = "order_id string, purchased_at timestamp_ntz, paid boolean"


def order_facts(rows: DataFrame) -> DataFrame:
    """One row per order: earliest purchase time (NULL if only payments came) and whether it is paid."""
    return rows.groupBy("order_id").agg(F.min("purchased_at").alias("purchased_at"), F.max("paid").alias("paid"))


class UnpaidOrders:
    """The facts of all orders under ``root``, and the list of unpaid ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: str) -> DataFrame:
        """A stored table; no rows before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if is_missing_path(error):
                return self.spark.createDataFrame([], schema)
            raise

    def _folded_up_to(self) -> int:
        """Number of the last batch that is folded, or -1."""
        last = self._read(f"{self.root}/folded_up_to", "batch long").agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def facts(self) -> DataFrame:
        """What is known of every order that has come up, in a purchase or a payment."""
        folded = self._folded_up_to()
        later = self._read(f"{self.root}/batches", f"{FACTS}, batch long").where(F.col("batch") > folded).drop("batch")
        if folded < 0:
            return order_facts(later)
        return order_facts(self._read(f"{self.root}/folded/{folded}", FACTS).unionByName(later))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the facts of one micro-batch; storing it again replaces it."""
        order_facts(rows).write.mode("overwrite").parquet(f"{self.root}/batches/batch={batch}")
        if batch % FOLD_EVERY == FOLD_EVERY - 1 and batch > self._folded_up_to():
            self.facts().write.mode("overwrite").parquet(f"{self.root}/folded/{batch}")
            # Only now do reads start from the folded facts.
            self.spark.createDataFrame([(batch,)], "batch long").write.mode("append").parquet(f"{self.root}/folded_up_to")

    def unpaid(self, days: int = DAYS_TO_WAIT) -> DataFrame:
        """Orders without a payment ``days`` whole days after purchase, as of the latest purchase seen."""
        orders = self.facts().where("purchased_at IS NOT NULL")
        latest = orders.select(F.max("purchased_at")).scalar()
        waited = F.col("purchased_at") <= latest - F.make_dt_interval(F.lit(days))
        return orders.where(~F.col("paid") & waited).select("order_id", "purchased_at")

    def start(
        self,
        order_headers: str,
        order_payments: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Follow two folders of raw-table Parquet files. One stream feeds a list.

        With ``available_now`` the query takes all files present and stops; it goes on from
        its checkpoint when started again.
        """

        def source(folder: str, table: str) -> DataFrame:
            reader = self.spark.readStream.schema(raw_schema(table)).options(**STREAM_OPTIONS)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
            return reader.parquet(folder).where(F.col("order_id").isNotNull())

        purchased = parse_timestamp("order_purchase_timestamp").alias("purchased_at")
        orders = source(order_headers, "order_headers").select("order_id", purchased, F.lit(False).alias("paid"))
        none = F.lit(None).cast("timestamp_ntz").alias("purchased_at")
        payments = source(order_payments, "order_payments").select("order_id", none, F.lit(True).alias("paid"))
        writer = orders.unionByName(payments).writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
