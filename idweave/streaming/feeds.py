"""Streaming jobs over the raw feeds.

Each job reads a raw feed as a stream and applies every micro-batch with
``foreachBatch`` to state kept in a :class:`TableStore`.  Progress lives in
the query's checkpoint location.  All tables that a batch changes are
published by one record with its batch id, so a batch stopped half-way starts
over from the state before it, and a finished one that is replayed is skipped:
each batch counts exactly once across restarts.

Within a micro-batch, loads (distinct ingestion times) are applied in load
order, so results do not depend on how many loads a trigger happens to pick
up.  The upserts keep the latest delivery per key by load time, so a batch
arriving late never overwrites a newer delivery.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idweave.functions.columns import hour_start
from idweave.operators import bronze as B
from idweave.operators import identity as I
from idweave.sources.store import TableStore
from idweave.sources.tables import RAW_IDENTITY_MAP, RAW_ORDERS, RAW_USER_EVENTS


def raw_stream(spark: SparkSession, folder: str, feed: str, files_per_trigger: int = 64) -> DataFrame:
    """A raw feed landed as Parquet files under ``folder``, read as a stream in arrival order."""
    schema = {"raw_user_events": RAW_USER_EVENTS, "raw_orders": RAW_ORDERS,
              "raw_identity_map": RAW_IDENTITY_MAP}[feed]
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(folder))


class BatchState:
    """The tables that a streaming job keeps, published together after each batch.

    A batch writes its tables to a folder of its own.  One record, written last, names the
    batch and that folder, and this alone puts the new state in force.  A batch stopped
    anywhere before leaves the state of the previous batch as it was, and is applied again
    in full.

    A table that only gains rows is added to: each batch writes its own rows, and the record
    also names the folders of the batches before it, so work doesn't grow with the state.
    """

    def __init__(self, store: TableStore, job: str):
        self.store, self.job = store, job
        last = store.read(f"{job}/batches")
        record = None if last is None else last.first()
        self.batch_id = -1 if record is None else record["batch_id"]
        self._current = None if record is None else record["folder"]
        self._added = {} if record is None else record["added"]
        self._next = f"{job}/{uuid.uuid4().hex}"

    def read(self, name: str) -> DataFrame | None:
        """A table as the last complete batch left it."""
        if self._current is None:
            return None
        return self.store.read_added(*[f"{folder}/{name}" for folder in self._added.get(name, [self._current])])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.write(f"{self._next}/{name}", df)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table; returns these rows alone, as stored."""
        self._added = {**self._added, name: [*self._added.get(name, []), self._next]}
        return self.write(name, df)

    def commit(self, batch_id: int) -> None:
        record = self.store.spark.createDataFrame(
            [(batch_id, self._next, self._added)], "batch_id long, folder string, added map<string, array<string>>")
        self.store.write(f"{self.job}/batches", record)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- bronze events --------------------------------------------------------------------------


def bronze_events_handler(store: TableStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        tables = BatchState(store, "bronze_user_events")
        if batch_id <= tables.batch_id:
            return
        tables.add("event_deliveries", B.drop_null_keys(B.clean_events(batch), ["event_id"]).select(*B.EVENT_COLUMNS))
        tables.commit(batch_id)
    return apply


def stored_bronze_events(store: TableStore) -> DataFrame | None:
    """Bronze events after the last complete batch: each event's latest delivery takes the place of earlier ones."""
    deliveries = BatchState(store, "bronze_user_events").read("event_deliveries")
    return None if deliveries is None else B.dedupe_events(deliveries)


def stream_bronze_user_events(spark: SparkSession, source: str, store_root: str, checkpoint: str) -> DataFrame:
    store = TableStore(spark, store_root)
    _run(raw_stream(spark, source, "raw_user_events"), bronze_events_handler(store), checkpoint)
    return stored_bronze_events(store)


# --- daily revenue --------------------------------------------------------------------------


def daily_revenue_handler(store: TableStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        tables = BatchState(store, "daily_revenue")
        if batch_id <= tables.batch_id:
            return
        state = tables.read("bronze_orders")
        fresh = B.bronze_orders(batch)
        merged = fresh if state is None else B.dedupe_orders(state.unionByName(fresh))
        orders = tables.write("bronze_orders", merged.select(*B.ORDER_COLUMNS))
        # Days touched by this batch: the new day of each changed order and its previous day.
        touched = fresh.select(F.to_date("order_timestamp").alias("order_date"))
        if state is not None:
            touched = touched.unionByName(state.join(fresh.select("order_id"), "order_id")
                                          .select(F.to_date("order_timestamp").alias("order_date")))
        touched = touched.filter(F.col("order_date").isNotNull()).distinct()
        redo = (orders.filter(F.col("order_timestamp").isNotNull())
                .withColumn("order_date", F.to_date("order_timestamp"))
                .join(touched, "order_date")
                .groupBy("order_date").agg(F.count("*").alias("orders"),
                                           F.sum("order_amount").cast("bigint").alias("revenue")))
        prev = tables.read("daily_revenue")
        kept = None if prev is None else prev.join(touched, "order_date", "left_anti")
        tables.write("daily_revenue", redo if kept is None else kept.unionByName(redo))
        tables.commit(batch_id)
    return apply


def stream_daily_revenue(spark: SparkSession, source: str, store_root: str, checkpoint: str) -> DataFrame:
    store = TableStore(spark, store_root)
    _run(raw_stream(spark, source, "raw_orders"), daily_revenue_handler(store), checkpoint)
    return BatchState(store, "daily_revenue").read("daily_revenue")


# --- identity -------------------------------------------------------------------------------


def identity_handler(store: TableStore, customers: DataFrame):
    def apply(batch: DataFrame, batch_id: int) -> None:
        tables = BatchState(store, "identity_current")
        if batch_id <= tables.batch_id:
            return
        seen = tables.read("swap_deliveries")
        edges = B.clean_identity_map(batch).select(*B.EDGE_COLUMNS)
        all_edges = tables.write("swap_deliveries", edges if seen is None else seen.unionByName(edges))
        tables.write("identity_current", I.identity_current(all_edges, customers))
        tables.commit(batch_id)
    return apply


def stream_identity_current(spark: SparkSession, source: str, customers: DataFrame, store_root: str,
                            checkpoint: str) -> DataFrame:
    store = TableStore(spark, store_root)
    _run(raw_stream(spark, source, "raw_identity_map"), identity_handler(store, customers), checkpoint)
    return BatchState(store, "identity_current").read("identity_current")


# --- hourly counts with a lateness bound ----------------------------------------------------


def hourly_counts_handler(store: TableStore, lateness: _dt.timedelta):
    lateness_s = int(lateness.total_seconds())

    def apply(batch: DataFrame, batch_id: int) -> None:
        tables = BatchState(store, "hourly_event_counts")
        if batch_id <= tables.batch_id:
            return
        rows = (batch.filter(F.col("event_id").isNotNull() & F.col("event_type").isNotNull()
                             & F.col("event_timestamp").isNotNull()
                             & (F.col("event_timestamp") <= F.col("ingestion_timestamp")))
                .select("event_id", F.lower(F.trim("event_type")).alias("event_type"), "event_timestamp",
                        "ingestion_timestamp"))
        # First arrival of each event id within the batch: earliest load, then least time and type.
        order = Window.partitionBy("event_id").orderBy("ingestion_timestamp", "event_timestamp", "event_type")
        first = rows.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") == 1).drop("_k")
        seen = tables.read("seen_event_ids")
        if seen is not None:
            first = first.join(seen.select("event_id"), "event_id", "left_anti")
        # IDs are kept for good: a redelivery may carry a later time than the event had at first.
        first = tables.add("seen_event_ids", first)
        # Watermark per load: greatest kept time of all earlier loads minus the bound.
        mark = tables.read("event_time_mark")
        carried = None if mark is None else mark.first()["max_ts"]
        per_load = first.groupBy("ingestion_timestamp").agg(F.max("event_timestamp").alias("_load_max"))
        w = Window.orderBy("ingestion_timestamp").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_load.select("ingestion_timestamp", F.max("_load_max").over(w).alias("_before"))
        if carried is not None:
            marks = marks.withColumn("_before", F.greatest("_before", F.lit(carried).cast("timestamp_ntz")))
        wm = F.col("_before") - F.expr(f"INTERVAL {lateness_s} SECONDS")
        counted = (first.join(marks, "ingestion_timestamp")
                   .filter(F.col("_before").isNull() | (F.col("event_timestamp") >= wm)))
        counts = counted.groupBy(hour_start("event_timestamp").alias("hour_start"), "event_type").agg(
            F.count("*").alias("events"))
        prev = tables.read("hourly_event_counts")
        merged = counts if prev is None else prev.unionByName(counts).groupBy("hour_start", "event_type").agg(
            F.sum("events").cast("bigint").alias("events"))
        tables.write("hourly_event_counts", merged)
        new_max = counted.agg(F.max("event_timestamp")).first()[0]
        top = max([t for t in (carried, new_max) if t is not None], default=None)
        tables.write("event_time_mark", store.spark.createDataFrame([(top,)], T.StructType(
            [T.StructField("max_ts", T.TimestampNTZType())])))
        tables.commit(batch_id)
    return apply


def stream_hourly_event_counts(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                               lateness: _dt.timedelta = _dt.timedelta(hours=48)) -> DataFrame:
    store = TableStore(spark, store_root)
    _run(raw_stream(spark, source, "raw_user_events"), hourly_counts_handler(store, lateness), checkpoint)
    return BatchState(store, "hourly_event_counts").read("hourly_event_counts")


# --- sessions -------------------------------------------------------------------------------


def user_sessions(bronze_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a gap longer than ``gap_minutes`` starts a new one; equal times share one.

    A single account can send a large share of all events, so sessions are
    built in two steps: first within each (user, hour), which splits a hot
    account by hour, then these are chained per user wherever one starts
    within the gap of the previous one's last event.  The second step sees a
    few rows per user and hour, not one per event.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    ev = bronze_events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_id", "event_timestamp", hour_start("event_timestamp").alias("_hour"))
    w = Window.partitionBy("user_id", "_hour").orderBy("event_timestamp")
    starts = F.coalesce(F.col("event_timestamp") > F.lag("event_timestamp").over(w) + gap, F.lit(True))
    local = (ev.withColumn("_s", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("user_id", "_hour", "_s")
             .agg(F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"),
                  F.count("*").alias("_n")))
    wu = Window.partitionBy("user_id").orderBy("_first")
    reach = F.max("_last").over(wu.rowsBetween(Window.unboundedPreceding, -1))
    chained = local.withColumn("_new", F.coalesce(F.col("_first") > reach + gap, F.lit(True)).cast("int"))
    chained = chained.withColumn("_g", F.sum("_new").over(wu.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("user_id", "_g").agg(
        F.min("_first").alias("session_start"), (F.max("_last") + gap).alias("session_end"),
        F.sum("_n").cast("bigint").alias("events")).drop("_g")
