"""Attribute events and orders to unified customers.

* *Latest* attribution joins a fact's user_id to the current mapping.
* *Point-in-time* attribution picks the history version in force at the
  fact's time, ``valid_from <= ts < valid_to``; events fall back to the
  current mapping when no version matches.

The point-in-time join is one equi-join on user_id with a residual range
condition, so Spark plans a sort-merge join on the key (never a nested
loop).  The fallback is folded into the same lookup: per user, a row covering
everything before the first version (and NULL times) maps to the current ID,
so events are shuffled once, not twice.  Skewed users (a shared kiosk
account) are split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.bronze import latest_per_key


def attach_current(facts: DataFrame, current: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Add unified_customer_id from the current mapping by exact user ID (NULL when unmapped)."""
    ids = current.select(F.col("user_id").alias("_uid"), F.col("unified_customer_id"))
    joined = facts.join(ids, facts[user_col] == ids["_uid"], "left")
    return joined.select(*[facts[c] for c in facts.columns], "unified_customer_id")


def point_in_time_lookup(history: DataFrame, current: DataFrame | None) -> DataFrame:
    """One lookup table for point-in-time attribution.

    Columns: _uid, unified_customer_id, _from, _to, _for_null.  History
    versions cover ``[_from, _to)``; with a current mapping, each user also gets
    a fallback row covering times before its first version and NULL times.
    """
    versions = history.select(
        F.col("user_id").alias("_uid"), "unified_customer_id",
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.lit(False).alias("_for_null"))
    if current is None:
        return versions
    first = history.groupBy(F.col("user_id").alias("_uid")).agg(F.min("valid_from").alias("_first"))
    fallback = (current.select(F.col("user_id").alias("_uid"), "unified_customer_id")
                .join(first, "_uid", "left")
                .select("_uid", "unified_customer_id", F.lit(None).cast("timestamp_ntz").alias("_from"),
                        F.col("_first").alias("_to"), F.lit(True).alias("_for_null")))
    return versions.unionByName(fallback)


def attach_point_in_time(facts: DataFrame, history: DataFrame, current: DataFrame | None,
                         ts_col: str, user_col: str = "user_id") -> DataFrame:
    """Add the unified_customer_id in force at ``ts_col`` (fallback to current when given)."""
    lookup = point_in_time_lookup(history, current)
    ts = facts[ts_col]
    in_range = (ts.isNotNull()
                & (lookup["_from"].isNull() | (ts >= lookup["_from"]))
                & (lookup["_to"].isNull() | (ts < lookup["_to"])))
    null_time = ts.isNull() & lookup["_for_null"]
    cond = (facts[user_col] == lookup["_uid"]) & (in_range | null_time)
    joined = facts.join(lookup, cond, "left")
    return joined.select(*[facts[c] for c in facts.columns], lookup["unified_customer_id"])


def events_latest_identity(bronze_events: DataFrame, current: DataFrame) -> DataFrame:
    return attach_current(bronze_events, current)


def events_point_in_time(bronze_events: DataFrame, history: DataFrame, current: DataFrame) -> DataFrame:
    return attach_point_in_time(bronze_events, history, current, "event_timestamp")


def orders_latest_identity(bronze_orders: DataFrame, current: DataFrame) -> DataFrame:
    slim = bronze_orders.select("order_id", "user_id", "order_amount", "order_timestamp")
    return attach_current(slim, current)


def orders_point_in_time(bronze_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders attributed by history alone: no fallback, NULL when no version matches."""
    slim = bronze_orders.select("order_id", "user_id", "order_amount", "order_timestamp")
    return attach_point_in_time(slim, history, None, "order_timestamp")


def apply_identity_swaps(bronze_events: DataFrame, bronze_edges: DataFrame) -> DataFrame:
    """Rewrite each event's user by one effective-dated swap hop, as a device would.

    Per old ID the swap with the latest non-NULL time wins (ties: greater new
    ID); self-swaps and undated swaps are ignored.  The event takes the new ID
    when its time is at or after the swap, otherwise keeps its own.
    """
    swaps = bronze_edges.filter(F.col("effective_from").isNotNull()
                                & (F.col("old_user_id") != F.col("new_user_id")))
    latest = latest_per_key(swaps, ["old_user_id"], ["effective_from", "new_user_id"]).select(
        F.col("old_user_id").alias("_old"), F.col("new_user_id").alias("_new"), F.col("effective_from").alias("_at"))
    ev = bronze_events.select("event_id", "user_id", "event_timestamp")
    joined = ev.join(latest, ev["user_id"] == latest["_old"], "left")
    rewritten = F.when(F.col("_new").isNotNull() & (F.col("event_timestamp") >= F.col("_at")),
                       F.col("_new")).otherwise(F.col("user_id"))
    return joined.select("event_id", "user_id", "event_timestamp", rewritten.alias("rewritten_user_id"))
