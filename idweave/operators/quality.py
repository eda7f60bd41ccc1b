"""Data-quality checks.

Each check returns the offending rows or keys; an empty result passes.  The
summary report counts what each check returns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import DEFAULT_AS_OF, trim_spaces, ts_lit, whole_amount
from idweave.session import cut_lineage

# Accepted event types and order statuses of the bronze tables, case-sensitive.
ACCEPTED_EVENT_TYPES = ("purchase", "view", "add_to_cart", "click", "VIEW", "View", "Purchase", "PURCHASE",
                        "ADD_TO_CART", "Add_To_Cart")
ACCEPTED_ORDER_STATUSES = ("F", "O", "P", "f", "o", "p")
# Event types a quarantined raw event may carry once trimmed and lower-cased.
VALID_EVENT_TYPES = ("view", "click", "add_to_cart", "purchase")

# Columns each bronze table requires to be filled.
REQUIRED_COLUMNS = {
    "bronze_user_events": ("event_id", "user_id", "product_id", "event_type", "event_timestamp"),
    "bronze_orders": ("order_id", "user_id", "order_amount"),
    "bronze_identity_map": ("old_user_id", "new_user_id", "effective_from"),
}


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count (zeros kept); one scan of the table."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))


def check_not_null_columns(bronze: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, cols in REQUIRED_COLUMNS.items():
        part = null_counts(bronze[table], table, cols)
        out = part if out is None else out.unionByName(part)
    return out


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL keys occurring in more than one row, with their row count."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "occurrences"))


def check_unique_keys(raw_orders: DataFrame, raw_events: DataFrame) -> DataFrame:
    return repeated_keys(raw_orders, "order_id", "raw_orders").unionByName(
        repeated_keys(raw_events, "event_id", "raw_user_events"))


def outside_values(df: DataFrame, col: str, accepted: Sequence[str], key: str, table_name: str) -> DataFrame:
    """Rows whose non-NULL value is not in the case-sensitive accepted list."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).alias("row_key"),
                      F.col(col).alias("bad_value"))


def check_accepted_values(bronze_events: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    return outside_values(bronze_events, "event_type", ACCEPTED_EVENT_TYPES, "event_id", "bronze_user_events") \
        .unionByName(outside_values(bronze_orders, "order_status", ACCEPTED_ORDER_STATUSES, "order_id",
                                    "bronze_orders"))


def check_future_events(bronze_events: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return bronze_events.filter(F.col("event_timestamp") > ts_lit(as_of)).select(
        "event_id", "user_id", "event_timestamp")


def check_negative_amounts(bronze_orders: DataFrame) -> DataFrame:
    return bronze_orders.filter(F.col("order_amount") < 0).select("order_id", "user_id", "order_amount")


def duplicate_event_ids(raw_events: DataFrame) -> DataFrame:
    """Event IDs delivered more than once, and how many distinct payloads they carried.

    Deliveries are first grouped per (event_id, payload) -- NULLs group
    together -- so both counts come from combinable aggregates.
    """
    payload = ["event_type", "user_id", "device_id", "session_id", "product_id", "event_timestamp"]
    per_payload = (raw_events.filter(F.col("event_id").isNotNull())
                   .groupBy("event_id", *payload)
                   .agg(F.count("*").alias("_n"), F.min("ingestion_timestamp").alias("_first"),
                        F.max("ingestion_timestamp").alias("_last")))
    per_id = per_payload.groupBy("event_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"), F.count("*").alias("distinct_payloads"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
    return per_id.filter(F.col("deliveries") > 1)


def conflicting_identity_mappings(bronze_edges: DataFrame) -> DataFrame:
    """Old IDs swapped to two or more different new IDs (self-swaps count)."""
    return (bronze_edges.groupBy("old_user_id").agg(F.count_distinct("new_user_id").alias("new_ids"))
            .filter(F.col("new_ids") >= 2))


def self_identity_mappings(bronze_edges: DataFrame) -> DataFrame:
    return bronze_edges.filter(F.col("old_user_id") == F.col("new_user_id")).select(
        "old_user_id", "new_user_id", "effective_from")


def multiple_open_versions(history: DataFrame) -> DataFrame:
    return (history.filter(F.col("valid_to").isNull()).groupBy("user_id")
            .agg(F.count("*").alias("open_versions")).filter(F.col("open_versions") >= 2))


def known_user_ids(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct IDs a fact may legitimately carry: customers and swap targets."""
    return (customers.select("user_id")
            .unionByName(edges.select(F.col("new_user_id").alias("user_id")))
            .filter(F.col("user_id").isNotNull()).distinct())


def unknown_event_users(bronze_events: DataFrame, customers: DataFrame, bronze_edges: DataFrame) -> DataFrame:
    """Events whose user is neither a customer nor a swap target (NULL users included)."""
    known = known_user_ids(customers, bronze_edges)
    return bronze_events.join(known, "user_id", "left_anti").select("event_id", "user_id", "event_timestamp")


def identity_timing_violations(bronze_events: DataFrame, bronze_edges: DataFrame) -> DataFrame:
    """Events whose user ID was not valid at the event time according to the swaps.

    An event passes if its ID is an old ID before some swap, a new ID from
    some swap on, or in no swap at all.  Per ID this reduces to the latest
    time it was swapped away and the earliest time it was swapped to, so the
    events join a per-ID summary rather than the edges themselves.
    """
    as_old = bronze_edges.select(F.col("old_user_id").alias("_id"), F.col("effective_from").alias("_away"),
                                 F.lit(None).cast("timestamp_ntz").alias("_to"))
    as_new = bronze_edges.select(F.col("new_user_id").alias("_id"), F.lit(None).cast("timestamp_ntz").alias("_away"),
                                 F.col("effective_from").alias("_to"))
    per_id = as_old.unionByName(as_new).filter(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.max("_away").alias("_last_away"), F.min("_to").alias("_first_to"))
    ev = bronze_events.select("event_id", "user_id", "event_timestamp")
    joined = ev.join(per_id, ev["user_id"] == per_id["_id"], "left")
    ts = F.col("event_timestamp")
    passes = (F.col("_id").isNull()
              | F.coalesce(ts < F.col("_last_away"), F.lit(False))
              | F.coalesce(ts >= F.col("_first_to"), F.lit(False)))
    return joined.filter(~passes).select("event_id", "user_id", "event_timestamp")


def unresolved_events(events_pit: DataFrame) -> DataFrame:
    return events_pit.filter(F.col("unified_customer_id").isNull()).select("event_id", "user_id", "event_timestamp")


def _reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda r: r.isNotNull())))


def event_rule_reasons(raw_events: DataFrame, customers: DataFrame, raw_edges: DataFrame,
                       as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every raw event with the sorted list of bronze rules it breaks (possibly empty).

    The unknown users among the events are found first.  They are few next to all known IDs, so
    events need not be shuffled and sorted by user, which would bring those of a shared account together.
    """
    users = raw_events.select("user_id").dropna().distinct()
    unknown = cut_lineage(users.join(known_user_ids(customers, raw_edges), "user_id", "left_anti").withColumnRenamed("user_id", "_unknown"))
    joined = raw_events.join(unknown, raw_events["user_id"] == unknown["_unknown"], "left")
    etype = F.lower(trim_spaces("event_type"))
    checks = [
        ("null_event_id", F.col("event_id").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("null_event_type", F.col("event_type").isNull()),
        ("bad_event_type", etype.isNotNull() & ~etype.isin(*VALID_EVENT_TYPES)),
        ("null_event_timestamp", F.col("event_timestamp").isNull()),
        ("future_event", F.coalesce(F.col("event_timestamp") > ts_lit(as_of), F.lit(False))),
        ("unknown_user", F.col("_unknown").isNotNull()),
    ]
    return joined.select(*[raw_events[c] for c in raw_events.columns], _reasons(checks).alias("reasons"))


def order_rule_reasons(raw_orders: DataFrame) -> DataFrame:
    """Every raw order with the sorted list of bronze rules it breaks (possibly empty)."""
    status = trim_spaces("order_status")
    checks = [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_order_amount", F.col("order_amount").isNull()),
        ("negative_amount", F.coalesce(whole_amount("order_amount") < 0, F.lit(False))),
        ("bad_status", status.isNotNull() & ~status.isin(*ACCEPTED_ORDER_STATUSES)),
    ]
    return raw_orders.select(*raw_orders.columns, _reasons(checks).alias("reasons"))


def split_quarantine(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reasons column, quarantined rows with their reasons)."""
    bad = judged.filter(F.size("reasons") > 0)
    good = judged.filter(F.size("reasons") == 0).drop("reasons")
    return good, bad
