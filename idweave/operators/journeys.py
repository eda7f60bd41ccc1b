"""What a customer did, in order: one timeline of all entries, and the app activity that led to each order.

A shared account can hold a tenth of all rows.  Rows are therefore sorted within each
(customer, hour) only; a summary with one row per customer and hour carries counts and
neighbouring orders from one hour to the next.  Positions are exact, and no task sorts a
whole customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import hour_start
from idweave.session import cut_lineage

_HOUR = ["unified_customer_id", "_hour"]


def customer_timeline(events: DataFrame, orders: DataFrame, swaps: DataFrame) -> DataFrame:
    """Events, orders and ID swaps of each customer, numbered from 1 by time.

    All three carry ``unified_customer_id``; rows without one or without a time are left out.
    Entries of one moment are ordered by type, ID and detail, NULL first.
    """
    def entries(rows: DataFrame, kind: str, at: str, key: str, detail: str) -> DataFrame:
        return rows.select("unified_customer_id", F.col(at).alias("occurred_at"), F.lit(kind).alias("entry_type"),
                           F.col(key).alias("entry_id"), F.col(detail).cast("string").alias("detail"))

    every = cut_lineage(
        entries(events, "event", "event_timestamp", "event_id", "event_type")
        .union(entries(orders, "order", "order_timestamp", "order_id", "order_amount"))
        .union(entries(swaps.filter("old_user_id != new_user_id"), "swap", "effective_from", "old_user_id", "new_user_id"))
        .dropna(subset=["unified_customer_id", "occurred_at"]).withColumn("_hour", hour_start("occurred_at")))
    earlier = Window.partitionBy("unified_customer_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = every.groupBy(*_HOUR).agg(F.count("*").alias("_n")).select(*_HOUR, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*_HOUR).orderBy("occurred_at", "entry_type", "entry_id", "detail"))
    return every.withColumn("_inside", inside).join(before, _HOUR).select(
        "unified_customer_id", (F.col("_before") + F.col("_inside")).alias("position"), "occurred_at", "entry_type", "entry_id", "detail")


def order_journeys(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with the one before it and a summary of the customer's events since then.

    An event belongs to the customer's first order at or after its time, and to none after the
    last order.  Of orders placed at the same time, the one with the smallest ID has the events.
    """
    placed = cut_lineage(orders.dropna(subset=["unified_customer_id", "order_timestamp"]).select(
        "unified_customer_id", hour_start("order_timestamp").alias("_hour"), F.struct("order_timestamp", "order_id").alias("_order")))
    by_hour = Window.partitionBy("unified_customer_id").orderBy("_hour")
    last = placed.groupBy(*_HOUR).agg(F.max("_order").alias("_last")).select(*_HOUR, F.lag("_last").over(by_hour).alias("_earlier"))
    in_hour = F.lag("_order").over(Window.partitionBy(*_HOUR).orderBy("_order"))
    chain = placed.withColumn("_previous", in_hour).join(last, _HOUR).select(
        F.col("_order.order_id").alias("order_id"), "unified_customer_id", F.coalesce("_previous", "_earlier")["order_id"].alias("previous_order_id"))

    seen = events.dropna(subset=["unified_customer_id", "event_timestamp"]).select(
        "unified_customer_id", hour_start("event_timestamp").alias("_hour"), F.col("event_timestamp").alias("_at"), "session_id",
        F.when(F.col("event_type") == "view", F.col("product_id")).alias("viewed"), F.lit(None).cast(placed.schema["_order"].dataType).alias("_order"))
    nothing = F.lit(None).cast("string")
    both = cut_lineage(seen.union(placed.select(*_HOUR, F.col("_order.order_timestamp"), nothing, nothing, "_order")))
    # Read backwards, so that the last order met is the next one in time; orders come before events of their moment.
    later = Window.partitionBy("unified_customer_id").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    following = both.groupBy(*_HOUR).agg(F.min("_order").alias("_first")).select(*_HOUR, F.last("_first", ignorenulls=True).over(later).alias("_following"))
    back = Window.partitionBy(*_HOUR).orderBy(F.desc("_at"), F.desc_nulls_last("_order")).rowsBetween(Window.unboundedPreceding, 0)
    # Stored, as three counts read it and events should be sorted once only.
    led = cut_lineage(both.withColumn("_next", F.last("_order", ignorenulls=True).over(back)).filter("_order IS NULL").join(following, _HOUR)
                      .select(F.coalesce("_next", "_following")["order_id"].alias("order_id"), "_at", "session_id", "viewed").filter("order_id IS NOT NULL"))
    # Repeats go first, so that an order with very many events is counted by many tasks.
    counts = led.groupBy("order_id").agg(F.count("*").alias("events"), F.min("_at").alias("journey_start"))
    sessions = led.select("order_id", "session_id").distinct().groupBy("order_id").agg(F.count("session_id").alias("sessions"))
    products = led.select("order_id", "viewed").distinct().groupBy("order_id").agg(F.count("viewed").alias("products_viewed"))
    joined = chain.join(counts.join(sessions, "order_id").join(products, "order_id"), "order_id", "left")
    return joined.select("order_id", "unified_customer_id", "previous_order_id",
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "sessions", "products_viewed")], "journey_start")
