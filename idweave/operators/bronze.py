"""Bronze layer: typed, deduplicated copies of the raw feeds.

Every raw feed can deliver the same business key several times: exact
copies inside one file, and corrected redeliveries in later files.  Bronze
keeps the latest delivery per key.  Ties on the load time (all rows of one
file share it) are broken on the remaining columns, each descending with
NULL ranked highest, so the winner never depends on partitioning.

The "latest row per key" step is a ``row_number() == 1`` window; Spark turns
it into a partial top-1 before the shuffle and a final one after it, so a hot
key never ships more than one row per input partition.  That sorts whole input
partitions in memory, so the feeds, where few rows share a key, are sorted after
the shuffle only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import desc_nulls_first, trim_spaces, whole_amount

EVENT_COLUMNS = ("event_id", "event_type", "user_id", "device_id", "session_id", "product_id",
                 "event_timestamp", "ingestion_timestamp", "source_file")
ORDER_COLUMNS = ("order_id", "user_id", "order_amount", "order_status", "order_timestamp",
                 "order_priority", "ingestion_timestamp", "source_file")
EDGE_COLUMNS = ("old_user_id", "new_user_id", "effective_from", "ingestion_timestamp", "source_file")


def clean_events(raw: DataFrame) -> DataFrame:
    """Type raw events: event_type trimmed of spaces and lower-cased; the rest as is."""
    return raw.select(
        "event_id",
        F.lower(trim_spaces("event_type")).alias("event_type"),
        "user_id", "device_id", "session_id", "product_id",
        F.col("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"),
        "source_file",
    )


def clean_orders(raw: DataFrame, *more: str) -> DataFrame:
    """Type raw orders: whole-number amounts, status and priority trimmed (case kept); ``more`` columns stay."""
    return raw.select(
        "order_id", "user_id",
        whole_amount("order_amount").alias("order_amount"),
        trim_spaces("order_status").alias("order_status"),
        F.col("order_timestamp").cast("timestamp_ntz").alias("order_timestamp"),
        trim_spaces("order_priority").alias("order_priority"),
        F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"),
        "source_file", *more,
    )


def clean_identity_map(raw: DataFrame) -> DataFrame:
    """Type raw ID swaps; IDs are compared exactly, so they are not trimmed."""
    return raw.select(
        "old_user_id", "new_user_id",
        F.col("effective_from").cast("timestamp_ntz").alias("effective_from"),
        F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"),
        "source_file",
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows missing any key column; NULLs elsewhere survive."""
    return df.dropna(how="any", subset=list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, each descending with NULL first."""
    w = Window.partitionBy(*keys).orderBy(*desc_nulls_first(order_by))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_delivery(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The rows of :func:`latest_per_key`, for wide tables in which few rows share a key.

    Rows are sorted after the shuffle only, in partitions that adaptive execution sizes.
    """
    w = Window.partitionBy(*keys).orderBy(*desc_nulls_first(order_by))
    return df.withColumn("_later", F.lag(F.lit(True)).over(w)).filter("_later IS NULL").drop("_later")


def latest_by_batch(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], batch: str, until: str) -> DataFrame:
    """The rows that :func:`latest_delivery` keeps after each of several numbered batches, in one pass.

    A row holds from its ``batch`` to before ``until``, NULL for one that is never replaced.
    ``order_by`` must rank rows of later batches higher.
    """
    w = Window.partitionBy(*keys).orderBy(*desc_nulls_first(order_by))
    return df.withColumn(until, F.lag(batch).over(w)).filter(F.col(until).isNull() | (F.col(until) != F.col(batch)))


def _tie_break(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    rest = [c for c in columns if c not in keys and c != "ingestion_timestamp"]
    return ["ingestion_timestamp", *rest]


EVENT_ORDER = _tie_break(EVENT_COLUMNS, ["event_id"])
ORDER_ORDER = _tie_break(ORDER_COLUMNS, ["order_id"])
EDGE_ORDER = ["ingestion_timestamp", "effective_from", "source_file"]


def dedupe_events(clean: DataFrame) -> DataFrame:
    """Latest delivery per event_id among cleaned events."""
    keyed = drop_null_keys(clean, ["event_id"])
    return latest_delivery(keyed, ["event_id"], EVENT_ORDER)


def dedupe_orders(clean: DataFrame) -> DataFrame:
    """Latest delivery per order_id among cleaned orders."""
    keyed = drop_null_keys(clean, ["order_id"])
    return latest_delivery(keyed, ["order_id"], ORDER_ORDER)


def dedupe_edges(clean: DataFrame) -> DataFrame:
    """Latest delivery per (old_user_id, new_user_id) pair.

    Ties on the load time go to the greater effective_from, then source_file,
    NULL ranked highest.  Self-swaps and NULL times are kept here; identity
    resolution drops self-swaps itself.
    """
    keyed = drop_null_keys(clean, ["old_user_id", "new_user_id"])
    return latest_per_key(keyed, ["old_user_id", "new_user_id"], EDGE_ORDER)


def bronze_user_events(raw_events: DataFrame) -> DataFrame:
    """Full build of bronze events from every raw delivery."""
    return dedupe_events(clean_events(raw_events)).select(*EVENT_COLUMNS)


def bronze_orders(raw_orders: DataFrame) -> DataFrame:
    """Full build of bronze orders from every raw delivery."""
    return dedupe_orders(clean_orders(raw_orders)).select(*ORDER_COLUMNS)


def bronze_identity_map(raw_identity_map: DataFrame) -> DataFrame:
    """Full build of the bronze swap edges from every raw delivery."""
    return dedupe_edges(clean_identity_map(raw_identity_map)).select(*EDGE_COLUMNS)


# --- incremental maintenance --------------------------------------------------------------


def high_watermark(target: DataFrame | None, column: str = "ingestion_timestamp"):
    """Newest load time already in a stored table, or None when it is empty.

    A single scalar comes back to the driver; using it as a literal lets the
    raw scan skip files and row groups that were loaded before.
    """
    if target is None:
        return None
    row = target.agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]


def after_high_watermark(source: DataFrame, watermark, column: str = "ingestion_timestamp") -> DataFrame:
    """Rows loaded strictly after the watermark (all rows when there is none)."""
    if watermark is None:
        return source
    return source.filter(F.col(column) > F.lit(watermark).cast("timestamp_ntz"))


def upsert_latest(target: DataFrame | None, delta: DataFrame, key: str) -> DataFrame:
    """Next state of a keyed bronze table: delta rows replace the whole row with the same key.

    ``delta`` is already cleaned and deduplicated; keys it does not carry keep
    their stored row.  Nothing is ever deleted.
    """
    if target is None:
        return delta
    kept = target.join(delta.select(key), on=key, how="left_anti")
    return kept.unionByName(delta)


def new_events(raw_events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Bronze rows of the deliveries that landed after everything in ``stored``."""
    return bronze_user_events(after_high_watermark(raw_events, high_watermark(stored)))


def new_orders(raw_orders: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Bronze rows of the deliveries that landed after everything in ``stored``."""
    return bronze_orders(after_high_watermark(raw_orders, high_watermark(stored)))


def incremental_events(target: DataFrame | None, raw_events: DataFrame) -> DataFrame:
    """One incremental run of bronze events: load new deliveries, upsert by event_id."""
    delta = after_high_watermark(raw_events, high_watermark(target))
    return upsert_latest(target, bronze_user_events(delta), "event_id").select(*EVENT_COLUMNS)


def incremental_orders(target: DataFrame | None, raw_orders: DataFrame) -> DataFrame:
    """One incremental run of bronze orders: load new deliveries, upsert by order_id."""
    delta = after_high_watermark(raw_orders, high_watermark(target))
    return upsert_latest(target, bronze_orders(delta), "order_id").select(*ORDER_COLUMNS)


def incremental_identity_map(target: DataFrame | None, raw_identity_map: DataFrame) -> DataFrame:
    """One incremental run of the swap edges: append new deliveries, keep the latest per pair."""
    delta = clean_identity_map(after_high_watermark(raw_identity_map, high_watermark(target)))
    delta = drop_null_keys(delta, ["old_user_id", "new_user_id"]).select(*EDGE_COLUMNS)
    merged = delta if target is None else target.select(*EDGE_COLUMNS).unionByName(delta)
    return dedupe_edges(merged).select(*EDGE_COLUMNS)
