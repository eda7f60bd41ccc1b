"""Sketch-based estimates for dashboards that do not need exact answers.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  Daily
sketches are stored-size objects that merge (``hll_union_agg``), so monthly
counts come from unioning daily sketches rather than rescanning events.
Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import day_start, month_start

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_sketches(events_pit: DataFrame) -> DataFrame:
    """Per day: mergeable distinct-count sketches of unified and raw IDs."""
    return events_pit.groupBy(day_start("event_timestamp").alias("event_date")).agg(
        F.hll_sketch_agg("unified_customer_id", HLL_LG_K).alias("unique_sketch"),
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("raw_sketch"))


def approx_daily_active_users(events_pit: DataFrame) -> DataFrame:
    s = daily_sketches(events_pit)
    return s.select("event_date", F.hll_sketch_estimate("unique_sketch").alias("dau_unique_est"),
                    F.hll_sketch_estimate("raw_sketch").alias("dau_est"))


def approx_monthly_active_users(events_pit: DataFrame) -> DataFrame:
    s = daily_sketches(events_pit.filter(F.col("event_timestamp").isNotNull()))
    m = s.groupBy(month_start("event_date").alias("activity_month")).agg(
        F.hll_union_agg("unique_sketch").alias("u"), F.hll_union_agg("raw_sketch").alias("r"))
    return m.select("activity_month", F.hll_sketch_estimate("u").alias("mau_unique_est"),
                    F.hll_sketch_estimate("r").alias("mau_est"))


def approx_order_value_quantiles(orders_latest: DataFrame, value_metrics: DataFrame) -> DataFrame:
    from idweave.operators.customers import with_segment
    tagged = with_segment(orders_latest.filter(F.col("order_amount").isNotNull()), value_metrics)
    q = F.percentile_approx("order_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = tagged.groupBy("value_segment").agg(F.count("*").alias("orders"), q.alias("_q"))
    return agg.select("value_segment", "orders", *[F.col("_q")[i].cast("bigint").alias(n)
                                                   for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(bronze_events: DataFrame, share: float = 0.015, max_rows: int = 100) -> DataFrame:
    """Products above ``share`` of their month's events.

    Counting (month, product) pairs is a combinable aggregate whose output is
    bounded by the catalogue, not by event volume, so the counts are exact and
    the only approximation is the reporting threshold: every product above
    2% of a month appears, none below 1%, and at most ``max_rows`` per month.
    """
    ev = bronze_events.filter(F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull())
    counts = ev.groupBy(month_start("event_timestamp").alias("month"), "product_id").agg(
        F.count("*").alias("est_events"))
    totals = counts.groupBy("month").agg(F.sum("est_events").alias("_n"))
    heavy = counts.join(totals, "month").filter(F.col("est_events") >= F.col("_n") * F.lit(share))
    w = Window.partitionBy("month").orderBy(F.col("est_events").desc(), F.col("product_id"))
    return (heavy.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_rows)
            .select("month", "product_id", "est_events"))
