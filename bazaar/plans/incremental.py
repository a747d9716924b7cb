"""Incremental marts: merge batches of new raw rows without rebuilding everything.

A store keeps every raw batch ever merged (one folder per batch id, so loading a
batch again does not append it twice; a batch id with other rows than before is
refused, because corrections belong in a batch of their own) and the mart itself,
split into folders by a partition column. Merging a batch:

1. finds the keys the batch touches (order ids for the order mart, persons for
   the customer mart);
2. recomputes the mart rows of exactly those keys from *all* their raw rows, old
   and new, with the same model functions as a full build;
3. rewrites only the mart folders that hold those keys (dynamic partition
   overwrite), keeping every other row of those folders as it was.

Raw rows are only ever added, so a key's mart rows never move to a folder the
merge does not rewrite, and a folder never becomes empty. Merging the same batch
twice gives the same store. New folder contents are written to a staging folder
under the store first (one staging folder per table, overwritten by the next
merge), so the mart is never read and overwritten by one job. A marker says that
staged contents are complete but not yet all in place: after an interruption the
next use of the store puts them in place before anything else.

Bucket counts are kept in the store, which refuses to open with others: rows
would be looked up in the wrong folders.

:class:`IncrementalMonthlySales` keeps the monthly KPIs of an order mart current
from the folders each merge rewrote.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import exact_mean, rounded_pct
from bazaar.operators.customers import MART_CUSTOMERS_COLUMNS, customers_with_history, mart_customers
from bazaar.operators.orders import MART_ORDERS_COLUMNS, int_orders_enriched, mart_orders
from bazaar.operators.sales import sales_kpis
from bazaar.operators.staging import stg_customers, stg_order_items, stg_order_payments, stg_orders
from bazaar.session import configure
from bazaar.sources.sinks import is_missing_path, write_month_folders
from bazaar.tables import raw_schema

BATCH_COLUMN = "_batch"
KEY_BUCKET_COLUMN = "_key_bucket"
ORDER_BUCKET_COLUMN = "_order_bucket"

# Folders of the customer mart: persons are hashed into this many buckets.
PERSON_BUCKETS = 64
# Each month of the order mart is split into this many folders by a hash of the
# order id, so a merge rewrites only the month-and-bucket folders of the orders it
# touches (late rows for an old month rewrite a small folder, not the month).
ORDER_BUCKETS = 64
# Raw rows are stored in this many folders by a hash of their lookup key, so a
# merge reads only the folders holding the keys it recomputes. Raise it with
# the data size (thousands at terabyte scale).
RAW_KEY_BUCKETS = 64


def key_bucket(column: str, buckets: int):
    """Stable bucket number of a key: its 64-bit xxHash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def side_by_side(*steps: Callable[[], object]) -> list:
    """Results of steps that do not need each other, whose Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


class _BatchStore:
    tables: tuple[str, ...] = ()
    # Per stored table, the column its rows are looked up by.
    lookup_keys: dict[str, str] = {}
    # Key indexes: name -> (raw table, columns kept). Each is stored like a raw
    # table but bucketed by its own lookup key, so rows can be found by a column
    # other than the one their raw table is bucketed by.
    indexes: dict[str, tuple[str, tuple[str, ...]]] = {}

    def __init__(self, spark: SparkSession, root: str, raw_buckets: int = RAW_KEY_BUCKETS):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.raw_buckets = raw_buckets
        self._held: list[DataFrame] = []
        self.keep("buckets/raw", str(raw_buckets))

    def _recall(self, name: str) -> str | None:
        """A value kept in the store, or None if there is none."""
        row = self._stored(f"{self.root}/_kept/{name}", "value string")
        row = None if row is None else row.first()
        return row["value"] if row else None

    def _remember(self, name: str, value: str) -> None:
        kept = self.spark.range(0, 1, 1, 1).select(F.lit(value).alias("value"))
        kept.write.mode("overwrite").parquet(f"{self.root}/_kept/{name}")

    def keep(self, name: str, value: str) -> None:
        """Keep a value for good: the first one stays, and any other is an error."""
        known = self._recall(name)
        if known is None:
            self._remember(name, value)
        elif known != value:
            raise ValueError(f"{self.root} has {name} = {known}, not {value}")

    def _stored(self, path: str, schema) -> DataFrame | None:
        """The table at ``path``, or None before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def _columns(self, table: str) -> list[str]:
        if table in self.indexes:
            return list(self.indexes[table][1])
        return raw_schema(table).fieldNames()

    def append_batch(self, batch_id: str, frames: dict[str, DataFrame]) -> None:
        """Store one batch of raw rows and its key indexes.

        The same batch may be stored again; other rows under its id are an error.
        """

        def fingerprint(table: str) -> str:
            if table not in frames:
                return "none"
            hashed = F.xxhash64(*self._columns(table)).cast("decimal(38,0)")
            return str(tuple(frames[table].agg(F.count("*"), F.sum(hashed)).first()))

        def store(table: str, source: str) -> None:
            bucket = key_bucket(self.lookup_keys[table], self.raw_buckets)
            (
                frames[source].select(*self._columns(table))
                .withColumn(KEY_BUCKET_COLUMN, bucket)
                .withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
                .hint("rebalance", KEY_BUCKET_COLUMN)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(KEY_BUCKET_COLUMN, BATCH_COLUMN)
                .parquet(self.raw_path(table))
            )

        prints = side_by_side(*[partial(fingerprint, t) for t in self.tables])
        self.keep(f"batches/{batch_id}", " ".join(prints))
        sources = {t: t for t in self.tables} | {name: spec[0] for name, spec in self.indexes.items()}
        side_by_side(*[partial(store, t, source) for t, source in sources.items() if frames.get(source) is not None])

    def raw(self, table: str) -> DataFrame:
        """All stored raw rows of ``table`` (empty before the first batch)."""
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in self._columns(table)])
        schema = schema.add(KEY_BUCKET_COLUMN, "integer").add(BATCH_COLUMN, "string")
        stored = self._stored(self.raw_path(table), schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def batch(self, table: str, batch_id: str) -> DataFrame:
        rows = self.raw(table).where(F.col(BATCH_COLUMN) == F.lit(str(batch_id)))
        return rows.drop(KEY_BUCKET_COLUMN, BATCH_COLUMN)

    def everything(self, table: str) -> DataFrame:
        return self.raw(table).drop(KEY_BUCKET_COLUMN, BATCH_COLUMN)

    def _hold(self, df: DataFrame) -> DataFrame:
        """Keep ``df`` with the executors until :meth:`_let_go`, so that its many readers compute it once."""
        self._held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def _let_go(self) -> None:
        while self._held:
            self._held.pop().unpersist()

    def rows_for(self, table: str, keys: DataFrame) -> DataFrame:
        """Every stored row of ``table`` whose lookup key is in ``keys``.

        Only the key buckets holding those keys are read: the bucket numbers
        (at most ``raw_buckets`` of them) are listed first and become a
        partition filter on the scan. The keys are held, since lookups follow
        one another and each would repeat all those before it.
        """
        key = self.lookup_keys[table]
        wanted = self._hold(keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct())
        buckets = [r[0] for r in wanted.select(key_bucket(key, self.raw_buckets)).distinct().collect()]
        stored = self.raw(table).where(F.col(KEY_BUCKET_COLUMN).isin(buckets))
        return stored.drop(KEY_BUCKET_COLUMN, BATCH_COLUMN).join(wanted, key, "left_semi")

    def read_folders(self, path: str, schema) -> DataFrame | None:
        """A table kept by :meth:`replace_folders`, or None before its first write."""
        self._finish(path)
        return self._stored(path, schema)

    def staged_path(self, path: str) -> str:
        """Where :meth:`replace_folders` stages the new contents of ``path``'s replaced folders.

        One folder per table, overwritten by the next merge: it holds at most one
        batch, and a replayed batch rewrites it the same way.
        """
        return f"{self.root}/_staging/{path.rstrip('/').rsplit('/', 1)[-1]}"

    def replace_folders(self, content: DataFrame, path: str, partition: str | list[str]) -> None:
        """Replace the folders of ``path`` that ``content`` covers, staging it under the store."""
        content.write.mode("overwrite").parquet(self.staged_path(path))
        self._put_in_place(path, [partition] if isinstance(partition, str) else partition)

    def _put_in_place(self, path: str, partitions: list[str]) -> None:
        self._remember(self._marker(path), ",".join(partitions))
        self._finish(path)

    def replace_rows(self, fresh: DataFrame, path: str, partitions: list[str], replaced: DataFrame | None = None) -> list:
        """Put ``fresh`` in place of the stored rows that match ``replaced`` in all its columns.

        Without ``replaced`` these are the rows equal to fresh ones. Fresh rows are computed
        once, straight into the staging folder. Only the folders found there are read and
        written again: their numbers are listed and become partition filters, and a semi
        join keeps the exact combinations. Returns these folders.
        """
        old = self.read_folders(path, fresh.schema)
        staged = self.staged_path(path)
        fresh.write.mode("overwrite").parquet(staged)
        new = self.spark.read.schema(fresh.schema).parquet(staged)
        folders = new.select(*partitions).distinct()
        listed = folders.collect()
        if not listed:
            return listed
        if old is not None:
            for k, column in enumerate(partitions):
                old = old.where(F.col(column).isin(list({r[k] for r in listed})))
            gone = new if replaced is None else replaced
            kept = old.join(folders, partitions, "left_semi").join(gone, gone.columns, "left_anti")
            kept.select(*fresh.columns).write.mode("append").parquet(staged)
        self._put_in_place(path, partitions)
        return listed

    def _marker(self, path: str) -> str:
        return "unfinished/" + path.rstrip("/").rsplit("/", 1)[-1]

    def _finish(self, path: str) -> None:
        """Put staged contents in place if they are complete and not known to be there."""
        columns = self._recall(self._marker(path))
        if columns:
            write_month_folders(self.spark.read.parquet(self.staged_path(path)), path, columns.split(","))
            self._remember(self._marker(path), "")


class IncrementalOrdersMart(_BatchStore):
    """The delivered-orders mart kept current by merging batches of orders, payments and lines.

    The mart is stored with one folder per ``order_month`` and, inside it, one per
    order-id bucket.
    """

    tables = ("order_headers", "order_payments", "order_lines")
    lookup_keys = {"order_headers": "order_id", "order_payments": "order_id", "order_lines": "order_id"}

    def __init__(
        self, spark: SparkSession, root: str, raw_buckets: int = RAW_KEY_BUCKETS, mart_buckets: int = ORDER_BUCKETS
    ):
        super().__init__(spark, root, raw_buckets)
        self.mart_buckets = mart_buckets
        self.keep("buckets/mart_orders", str(mart_buckets))

    partitions = ["order_month", ORDER_BUCKET_COLUMN]

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart_orders"

    def rewritten_folders(self) -> DataFrame:
        """The full new contents of the mart folders that the latest merge replaced."""
        return self.spark.read.schema(self._schema()).parquet(self.staged_path(self.mart_path))

    def _schema(self):
        empty = {t: self.spark.createDataFrame([], raw_schema(t)) for t in self.tables}
        return self._bucketed(self._build(empty)).schema

    def _bucketed(self, mart: DataFrame) -> DataFrame:
        return mart.withColumn(ORDER_BUCKET_COLUMN, key_bucket("order_id", self.mart_buckets))

    @staticmethod
    def _build(raw: dict[str, DataFrame]) -> DataFrame:
        return mart_orders(
            int_orders_enriched(
                stg_orders(raw["order_headers"]),
                stg_order_payments(raw["order_payments"]),
                stg_order_items(raw["order_lines"]),
            )
        )

    def touched_orders(self, batch_id: str) -> DataFrame:
        ids = [self.batch(t, batch_id).select("order_id") for t in self.tables]
        touched = ids[0].unionByName(ids[1]).unionByName(ids[2])
        return touched.where(F.col("order_id").isNotNull()).distinct()

    def _rows_of_orders(self, touched: DataFrame) -> dict[str, DataFrame]:
        """All stored rows of the ``touched`` orders; every table is bucketed by the order id."""
        buckets = [r[0] for r in touched.select(key_bucket("order_id", self.raw_buckets)).distinct().collect()]
        return {
            t: self.raw(t)
            .where(F.col(KEY_BUCKET_COLUMN).isin(buckets))
            .drop(KEY_BUCKET_COLUMN, BATCH_COLUMN)
            .join(touched, "order_id", "left_semi")
            for t in self.tables
        }

    def merge(self, batch_id: str) -> list[str]:
        """Recompute the orders touched by batch ``batch_id`` and rewrite their folders.

        Returns the months that changed. Only the (month, order bucket) folders
        holding touched orders are read and replaced. The first merge builds the
        mart from all rows, with nothing to look up.
        """
        try:
            touched = None
            if self.read_folders(self.mart_path, self._schema()) is None:
                raw = {t: self.everything(t) for t in self.tables}
            else:
                touched = self._hold(self.touched_orders(batch_id))
                raw = self._rows_of_orders(touched)
            fresh = self._bucketed(self._build(raw)).select(*MART_ORDERS_COLUMNS, ORDER_BUCKET_COLUMN)
            folders = self.replace_rows(fresh, self.mart_path, self.partitions, touched)
        finally:
            self._let_go()
        return sorted({r[0] for r in folders})

    def load(self, batch_id: str, frames: dict[str, DataFrame]) -> list[str]:
        """Store a batch and merge it; returns the rewritten months."""
        self.append_batch(batch_id, frames)
        return self.merge(batch_id)

    def mart(self) -> DataFrame:
        """The stored mart, columns in mart order (order_month read back as text)."""
        stored = self.read_folders(self.mart_path, self._schema())
        if stored is None:
            return self.spark.createDataFrame([], self._schema())
        return stored.select(*MART_ORDERS_COLUMNS)


def person_bucket(person: str = "customer_unique_id", buckets: int = PERSON_BUCKETS):
    return key_bucket(person, buckets)


class IncrementalCustomersMart(_BatchStore):
    """The customer mart kept current by merging batches of customers, orders and payments.

    The mart is stored in ``buckets`` folders by a hash of the person, so a merge
    rewrites only the buckets of the persons it touches.
    """

    tables = ("buyers", "order_headers", "order_payments")
    lookup_keys = {
        "buyers": "customer_unique_id",
        "order_headers": "customer_id",
        "order_payments": "order_id",
        "person_of_customer": "customer_id",
        "customer_of_order": "order_id",
    }
    indexes = {
        "person_of_customer": ("buyers", ("customer_id", "customer_unique_id")),
        "customer_of_order": ("order_headers", ("order_id", "customer_id")),
    }

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = PERSON_BUCKETS, raw_buckets: int = RAW_KEY_BUCKETS
    ):
        super().__init__(spark, root, raw_buckets)
        self.buckets = buckets
        self.keep("buckets/mart_customers", str(buckets))

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart_customers"

    @staticmethod
    def _build(customers: DataFrame, headers: DataFrame, payments: DataFrame, spark: SparkSession) -> DataFrame:
        no_lines = spark.createDataFrame([], raw_schema("order_lines"))
        enriched = int_orders_enriched(stg_orders(headers), stg_order_payments(payments), stg_order_items(no_lines))
        return mart_customers(customers_with_history(customers, enriched))

    def _schema(self):
        empty = {t: self.spark.createDataFrame([], raw_schema(t)) for t in self.tables}
        built = self._build(stg_customers(empty["buyers"]), empty["order_headers"], empty["order_payments"], self.spark)
        return built.withColumn("_bucket", person_bucket(buckets=self.buckets)).schema

    def touched_persons(self, batch_id: str) -> DataFrame:
        """Persons of new customer rows, of new orders, and of orders with new payments.

        A new payment's order is mapped to its customer id, and a new order's
        customer id to its person, through the two key indexes, reading only the
        index buckets of the keys involved.
        """
        new_orders = self.batch("order_headers", batch_id).where(F.col("order_id").isNotNull())
        paid = self.batch("order_payments", batch_id).where(F.col("order_id").isNotNull()).select("order_id")
        paid_orders = self.rows_for("customer_of_order", paid)
        customer_ids = new_orders.select("customer_id").unionByName(paid_orders.select("customer_id"))
        via_orders = self.rows_for("person_of_customer", customer_ids).select("customer_unique_id")
        direct = stg_customers(self.batch("buyers", batch_id)).select("customer_unique_id")
        return direct.unionByName(via_orders).where(F.col("customer_unique_id").isNotNull()).distinct()

    def merge(self, batch_id: str) -> None:
        """Recompute the persons touched by batch ``batch_id`` and rewrite their folders.

        The first merge builds the mart from all rows, with nothing to look up.
        """
        try:
            old = self.read_folders(self.mart_path, self._schema())
            if old is None:
                customers = stg_customers(self.everything("buyers")).where(F.col("customer_unique_id").isNotNull())
                headers, payments = self.everything("order_headers"), self.everything("order_payments")
            else:
                persons = self._hold(self.touched_persons(batch_id))
                customers = stg_customers(self.rows_for("buyers", persons))
                headers = self.rows_for("order_headers", customers.select("customer_id"))
                payments = self.rows_for("order_payments", headers.select("order_id"))
            fresh = self._hold(
                self._build(customers, headers, payments, self.spark).withColumn(
                    "_bucket", person_bucket(buckets=self.buckets)
                )
            )
            buckets = [r[0] for r in fresh.select("_bucket").distinct().collect()]
            if old is None:
                content = fresh
            else:
                kept = old.where(F.col("_bucket").isin(buckets)).join(persons, "customer_unique_id", "left_anti")
                content = kept.unionByName(fresh)
            self.replace_folders(content, self.mart_path, "_bucket")
        finally:
            self._let_go()

    def load(self, batch_id: str, frames: dict[str, DataFrame]) -> None:
        self.append_batch(batch_id, frames)
        self.merge(batch_id)

    def mart(self) -> DataFrame:
        stored = self.read_folders(self.mart_path, self._schema())
        if stored is None:
            return self.spark.createDataFrame([], self._schema()).select(*MART_CUSTOMERS_COLUMNS)
        return stored.select(*MART_CUSTOMERS_COLUMNS)



CUSTOMER_BUCKET_COLUMN = "_customer_bucket"


class IncrementalMonthlySales:
    """Monthly delivered-order KPIs kept current from an :class:`IncrementalOrdersMart`.

    Nothing here re-reads whole months. After each merge:

    * per (month, order bucket) partial sums are recomputed from exactly the mart
      folders the merge rewrote; they add up across buckets because an order id
      lives in one bucket (a small table, one folder per month);
    * distinct customers per month are kept as a (month, customer id) set split
      by customer bucket, with one count per (month, customer bucket). Mart rows
      are only ever added, so the set only grows: the merge adds the pairs of the
      rewritten folders;
    * the KPI rows of the touched months are summed from those small tables.
    """

    def __init__(self, orders: IncrementalOrdersMart, customer_buckets: int = PERSON_BUCKETS):
        self.orders = orders
        self.spark = orders.spark
        self.customer_buckets = customer_buckets
        root = orders.root
        self.parts_path = f"{root}/monthly_parts"
        self.customers_path = f"{root}/monthly_customers"
        self.counts_path = f"{root}/monthly_customer_counts"
        self.path = f"{root}/mart_monthly_sales"
        orders.keep("buckets/monthly_customers", str(customer_buckets))

    def _merge_small(self, fresh: DataFrame, path: str, keys: list[str], months: list[str]) -> None:
        """Replace the rows of ``keys`` in a small per-month table (one folder per month)."""
        old = self.orders.read_folders(path, fresh.schema)
        content = fresh
        if old is not None:
            kept = old.where(F.col("order_month").isin(months)).join(fresh.select(*keys), keys, "left_anti")
            content = kept.unionByName(fresh)
        self.orders.replace_folders(content, path, "order_month")

    def update(self, months: list[str]) -> None:
        """Fold the folders rewritten by the latest merge (touching ``months``) into the KPIs."""
        if not months:
            return
        rewritten = self.orders.rewritten_folders()
        parts = rewritten.groupBy("order_month", ORDER_BUCKET_COLUMN).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_payment_value").alias("revenue"),
            F.sum("total_items").alias("items"),
            F.count_if(F.col("is_late_delivery")).alias("late"),
            F.sum("delivery_days").alias("days_sum"),
            F.count("delivery_days").alias("days_count"),
        )
        pairs = (
            rewritten.where(F.col("customer_id").isNotNull())
            .select("order_month", "customer_id")
            .distinct()
            .withColumn(CUSTOMER_BUCKET_COLUMN, key_bucket("customer_id", self.customer_buckets))
        )
        folders = ["order_month", CUSTOMER_BUCKET_COLUMN]

        def merge_customers() -> T.StructType:
            self.orders.replace_rows(pairs, self.customers_path, folders)
            members = self.spark.read.schema(pairs.schema).parquet(self.orders.staged_path(self.customers_path))
            counts = members.groupBy(*folders).agg(F.count(F.lit(1)).alias("customers"))
            self._merge_small(counts, self.counts_path, folders, months)
            return counts.schema

        _, counts_schema = side_by_side(
            lambda: self._merge_small(parts, self.parts_path, ["order_month", ORDER_BUCKET_COLUMN], months),
            merge_customers,
        )

        stored_parts = self.orders.read_folders(self.parts_path, parts.schema)
        stored_counts = self.orders.read_folders(self.counts_path, counts_schema)
        month_parts = stored_parts.where(F.col("order_month").isin(months)).groupBy("order_month").agg(
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("rows").alias("rows"),
            F.sum("items").alias("total_items_sold"),
            F.sum("late").alias("late_deliveries"),
            F.sum("days_sum").alias("days_sum"),
            F.sum("days_count").alias("days_count"),
        )
        month_customers = (
            stored_counts.where(F.col("order_month").isin(months))
            .groupBy("order_month")
            .agg(F.sum("customers").alias("unique_customers"))
        )
        kpis = month_parts.join(month_customers, "order_month", "left").select(
            "order_month",
            "total_orders",
            F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
            F.col("revenue").cast("decimal(30,2)").alias("total_revenue"),
            exact_mean(F.col("revenue"), F.col("rows")).alias("avg_order_value"),
            "total_items_sold",
            "late_deliveries",
            rounded_pct(F.col("late_deliveries"), F.col("rows")).alias("late_delivery_pct"),
            exact_mean(F.col("days_sum"), F.col("days_count")).alias("avg_delivery_days"),
        )
        self.orders.replace_folders(kpis, self.path, "order_month")

    def mart(self) -> DataFrame:
        """The monthly KPIs, one row per month, in month order."""
        schema = sales_kpis(self.orders.mart(), "order_month").schema
        stored = self.orders.read_folders(self.path, schema)
        if stored is None:
            return self.spark.createDataFrame([], schema)
        return stored.select(*schema.fieldNames()).orderBy("order_month")
