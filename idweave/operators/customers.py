"""Customer value: order totals, segments, scores and profiles per unified customer.

Orders whose user maps to no unified customer are kept together as one NULL
customer, so totals always reconcile with the bronze orders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import (DEFAULT_AS_OF, calendar_days, calendar_months, exact_ratio,
                                       month_start, ts_lit)
from idweave.functions.ranking import count_strictly_below
from idweave.operators.bronze import ORDER_COLUMNS, clean_orders, latest_per_key
from idweave.session import cut_lineage

# Revenue thresholds of the value segments and the order count above which a
# customer is Loyal rather than Repeat.
HIGH_VALUE_ABOVE = 1000
MID_VALUE_FROM = 500
REPEAT_MAX_ORDERS = 3


def order_totals(orders_latest: DataFrame) -> DataFrame:
    """Per unified customer (NULL included): order count, revenue, first and last order."""
    return orders_latest.groupBy("unified_customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("order_amount").cast("bigint").alias("total_revenue"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
    )


def customer_metrics(orders_latest: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order count, revenue, first/last order, lifetime and recency in calendar days."""
    t = order_totals(orders_latest)
    return t.select(
        "unified_customer_id", "total_orders", "total_revenue", "first_order", "last_order",
        calendar_days("first_order", "last_order").alias("customer_lifecycle_days"),
        calendar_days(F.col("last_order"), ts_lit(as_of)).alias("days_since_last_order"),
    )


def value_segment(revenue: Column, high: int = HIGH_VALUE_ABOVE, mid: int = MID_VALUE_FROM) -> Column:
    """High above ``high``, Mid from ``mid`` (so exactly ``high`` is Mid), else Low (NULL is Low)."""
    return (F.when(revenue > high, "High Value").when(revenue >= mid, "Mid Value").otherwise("Low Value"))


def frequency_segment(orders: Column, repeat_max: int = REPEAT_MAX_ORDERS) -> Column:
    """One Timer for a single order, Repeat up to ``repeat_max``, Loyal above."""
    return (F.when(orders == 1, "One Timer").when(orders <= repeat_max, "Repeat").otherwise("Loyal"))


def customer_value_metrics(orders_latest: DataFrame, high: int = HIGH_VALUE_ABOVE, mid: int = MID_VALUE_FROM,
                           repeat_max: int = REPEAT_MAX_ORDERS) -> DataFrame:
    """Revenue, exact average order value, repeat flag and the two segments."""
    t = order_totals(orders_latest)
    return t.select(
        "unified_customer_id", "total_orders", "total_revenue",
        exact_ratio("total_revenue", "total_orders", 2).alias("avg_order_value"),
        calendar_days("first_order", "last_order").alias("customer_lifetime_in_days"),
        F.when(F.col("total_orders") > 1, 1).otherwise(0).cast("int").alias("is_repeat_customer"),
        value_segment(F.col("total_revenue"), high, mid).alias("value_segment"),
        frequency_segment(F.col("total_orders"), repeat_max).alias("frequency_segment"),
    )


def repeat_rate_by_segment(value_metrics: DataFrame) -> DataFrame:
    """Mean repeat flag per value segment (unrounded)."""
    return value_metrics.groupBy(F.col("value_segment").alias("segment")).agg(
        F.avg("is_repeat_customer").cast("double").alias("repeat_rate"))


def segment_migrations(orders_latest: DataFrame, first_month: str = "2024-01-01", months: int = 6) -> DataFrame:
    """Customers per month who moved from one value segment to another, or stayed in theirs.

    A customer's segment at a month's end follows from all their revenue until then; before
    their first order they are ``New``.  Revenue at all month ends comes from one aggregate
    per customer, so orders are shuffled once and combined before.
    """
    first = _dt.date.fromisoformat(first_month)
    starts = [_dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months + 1)]
    placed = orders_latest.filter("unified_customer_id IS NOT NULL AND order_timestamp IS NOT NULL")
    amount = F.coalesce("order_amount", F.lit(0))
    # Column n is the revenue before month n begins: NULL without any order.
    revenue = placed.groupBy("unified_customer_id").agg(
        *[F.sum(F.when(F.col("order_timestamp") < ts_lit(start), amount)).alias(f"before{n}") for n, start in enumerate(starts)])
    moves = F.array(*[F.when(F.col(f"before{n + 1}").isNotNull(), F.struct(
        ts_lit(starts[n]).alias("month"),
        F.when(F.col(f"before{n}").isNull(), "New").otherwise(value_segment(F.col(f"before{n}"))).alias("from_segment"),
        value_segment(F.col(f"before{n + 1}")).alias("to_segment"))) for n in range(months)])
    return revenue.select(F.inline(F.array_compact(moves))).groupBy("month", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"))


def revenue_reconciliation(raw_orders: DataFrame, identity_current: DataFrame) -> DataFrame:
    """Per order day, the steps from the delivered amounts to the published revenue.

    delivered - no key - superseded + rounding = unassigned + customer revenue.  An order's
    deliveries may carry different days; each amount counts on its own row's day, so what was
    superseded is the difference between all deliveries with a key and those kept.
    """
    cents = F.coalesce(F.col("order_amount").cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
    raw = raw_orders.withColumn("cents", cents)
    parts = ("delivered", "keyed", "kept", "published", "assigned")

    def by_day(rows: DataFrame, **sums: Column) -> DataFrame:
        none = F.lit(0).cast("decimal(28,2)")
        return rows.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
            *[F.sum(sums.get(part, none)).cast("decimal(28,2)").alias(part) for part in parts])

    keyed = F.when(F.col("order_id").isNotNull(), F.col("cents")).otherwise(0)
    order = [c for c in ORDER_COLUMNS if c not in ("order_id", "ingestion_timestamp")]
    clean = clean_orders(raw, "cents").filter("order_id IS NOT NULL")
    kept = latest_per_key(clean, ["order_id"], ["ingestion_timestamp", *order, "cents"])
    customers = identity_current.select(F.col("user_id").alias("_user"), "unified_customer_id")
    whole = F.coalesce("order_amount", F.lit(0)).cast("decimal(28,2)")
    days = by_day(raw, delivered=F.col("cents"), keyed=keyed).union(
        by_day(kept.join(customers, F.col("user_id") == F.col("_user"), "left"), kept=F.col("cents"), published=whole,
               assigned=F.when(F.col("unified_customer_id").isNotNull(), whole).otherwise(0)))
    total = days.groupBy("order_date").agg(*[F.sum(part).alias(part) for part in parts])
    money = "decimal(38,2)"
    return total.select(
        "order_date", F.col("delivered").cast(money).alias("delivered_amount"),
        (F.col("delivered") - F.col("keyed")).cast(money).alias("no_key_amount"),
        (F.col("keyed") - F.col("kept")).cast(money).alias("superseded_amount"),
        (F.col("published") - F.col("kept")).cast(money).alias("rounding_amount"),
        (F.col("published") - F.col("assigned")).cast("bigint").alias("unassigned_revenue"),
        F.col("assigned").cast("bigint").alias("customer_revenue"))


def with_segment(orders_latest: DataFrame, value_metrics: DataFrame) -> DataFrame:
    """Orders tagged with their customer's value segment (the NULL customer included).

    Customer-level metrics have one row per customer, so the join is
    customer-sized on the small side and never multiplies orders.
    """
    seg = value_metrics.select(F.col("unified_customer_id").alias("_cid"), "value_segment")
    return orders_latest.join(seg, orders_latest["unified_customer_id"].eqNullSafe(seg["_cid"]), "left").drop("_cid")


def monthly_revenue_by_segment(orders_latest: DataFrame, value_metrics: DataFrame) -> DataFrame:
    tagged = with_segment(orders_latest.filter(F.col("order_timestamp").isNotNull()), value_metrics)
    return tagged.groupBy(month_start("order_timestamp").alias("order_month"), "value_segment").agg(
        F.count("*").alias("orders"), F.sum("order_amount").cast("bigint").alias("revenue"))


def customer_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from each customer's standing.

    A score is ``1 + floor(5 * below / n)`` where ``below`` counts customers
    strictly worse on that measure; equal values always score the same.  The
    counts come from a distributed rank, not a single-partition window.
    """
    # Stored once, as each of the three rankings and the count read it.
    pop = cut_lineage(metrics.filter(F.col("unified_customer_id").isNotNull() & F.col("days_since_last_order").isNotNull()
                          & F.col("total_revenue").isNotNull())
           .select("unified_customer_id", F.col("days_since_last_order").alias("recency_days"),
                   F.col("total_orders").alias("frequency"), F.col("total_revenue").alias("monetary")))
    n = F.col("_n")
    scored = pop
    for col, name, descending in (("frequency", "f", False), ("monetary", "m", False), ("recency_days", "r", True)):
        scored = count_strictly_below(scored, col, f"_{name}_below", descending=descending)
    # The population size is a single number; it comes back as a literal.
    scored = scored.withColumn("_n", F.lit(pop.count()))

    def score(below: str) -> Column:
        return (F.floor(F.col(below) * 5 / n) + 1).cast("int")

    out = scored.select(
        "unified_customer_id", "recency_days", "frequency", "monetary",
        score("_r_below").alias("r_score"), score("_f_below").alias("f_score"), score("_m_below").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def top_customers_by_revenue(metrics: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest revenue (ties by ID), ranked 1..limit.

    ``orderBy().limit()`` plans a distributed top-k: each partition keeps its
    own best ``limit`` rows before one small merge.
    """
    top = (metrics.filter(F.col("unified_customer_id").isNotNull() & F.col("total_revenue").isNotNull())
           .orderBy(F.col("total_revenue").desc(), F.col("unified_customer_id").asc())
           .limit(limit))
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("unified_customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unified_customer_id", "total_revenue",
                      "total_orders")


def cohort_cumulative_revenue(orders_latest: DataFrame, horizon: str = "2024-06-01") -> DataFrame:
    """Cumulative revenue per customer of each first-order cohort, month by month.

    Every month offset from 0 up to ``horizon``'s month appears, including
    months without orders, so the curves are directly comparable.
    """
    o = orders_latest.filter(F.col("unified_customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    o = o.select("unified_customer_id", month_start("order_timestamp").alias("_m"),
                 F.coalesce("order_amount", F.lit(0)).alias("_amt"))
    first = o.groupBy("unified_customer_id").agg(F.min("_m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    per_offset = (o.join(first, "unified_customer_id")
                  .groupBy("cohort_month", calendar_months("cohort_month", "_m").alias("month_num"))
                  .agg(F.sum("_amt").alias("_rev")))
    last = calendar_months(F.col("cohort_month"), ts_lit(horizon))
    grid = sizes.filter(last >= 0).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("month_num"))
    w = Window.partitionBy("cohort_month").orderBy("month_num").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    cum = (grid.join(per_offset, ["cohort_month", "month_num"], "left")
           .withColumn("cumulative_revenue", F.sum(F.coalesce("_rev", F.lit(0))).over(w).cast("bigint")))
    return cum.select("cohort_month", F.col("month_num").cast("int"), F.col("cohort_size").cast("bigint"),
                      "cumulative_revenue",
                      exact_ratio("cumulative_revenue", "cohort_size", 2).alias("revenue_per_customer"))


def identity_fragmentation(current: DataFrame, events_latest: DataFrame, orders_latest: DataFrame) -> DataFrame:
    """For customers known under several IDs: how IDs, events and revenue were split."""
    mapped = (current.groupBy("unified_customer_id").agg(F.count("*").alias("mapped_ids"))
              .filter(F.col("mapped_ids") >= 2))
    ev = (events_latest.filter(F.col("unified_customer_id").isNotNull())
          .groupBy("unified_customer_id")
          .agg(F.count_distinct("user_id").alias("active_ids"), F.count("*").alias("events")))
    od = (orders_latest.filter(F.col("unified_customer_id").isNotNull())
          .groupBy("unified_customer_id")
          .agg(F.count("*").alias("orders"), F.sum("order_amount").alias("revenue")))
    out = mapped.join(ev, "unified_customer_id", "left").join(od, "unified_customer_id", "left")
    return out.select("unified_customer_id", "mapped_ids",
                      F.coalesce("active_ids", F.lit(0)).cast("bigint").alias("active_ids"),
                      F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                      F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"))


def unified_customer_profile(current: DataFrame, value_metrics: DataFrame, events_latest: DataFrame) -> DataFrame:
    """One row per unified customer: known IDs, order value and segments, app activity."""
    ids = (current.filter(F.col("unified_customer_id").isNotNull())
           .groupBy("unified_customer_id").agg(F.count("*").alias("known_ids")))
    vm = value_metrics.filter(F.col("unified_customer_id").isNotNull()).select(
        "unified_customer_id", "total_orders", "total_revenue", "value_segment", "frequency_segment")
    ev = (events_latest.filter(F.col("unified_customer_id").isNotNull())
          .groupBy("unified_customer_id")
          .agg(F.count("*").alias("events"), F.min("event_timestamp").alias("first_event_at"),
               F.max("event_timestamp").alias("last_event_at"), F.count_distinct("device_id").alias("devices")))
    out = ids.join(vm, "unified_customer_id", "left").join(ev, "unified_customer_id", "left")
    return out.select("unified_customer_id", "known_ids",
                      F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                      "total_revenue", "value_segment", "frequency_segment",
                      F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                      "first_event_at", "last_event_at",
                      F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))
