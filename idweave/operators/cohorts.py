"""Monthly cohorts: first activity, cohort sizes, retention, decay curves and heatmaps.

Retention is computed from distinct (customer, activity month) pairs, which
collapses every customer's events to at most one row per month before any
join; the cohort of a customer is the least of its own months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import calendar_months, exact_ratio, month_start


def first_activity(activity: DataFrame, ts_col: str, first_col: str = "first_event_at") -> DataFrame:
    """Each unified customer's earliest activity and the month cohort it falls in."""
    a = activity.filter(F.col("unified_customer_id").isNotNull() & F.col(ts_col).isNotNull())
    return a.groupBy("unified_customer_id").agg(F.min(ts_col).alias(first_col)).withColumn(
        "cohort_month", month_start(first_col))


def cohort_activity(events_pit: DataFrame, first: DataFrame) -> DataFrame:
    """Attributed events tagged with the customer's cohort month and month offset."""
    ev = events_pit.filter(F.col("unified_customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return ev.join(first.select("unified_customer_id", "cohort_month"), "unified_customer_id").select(
        "event_id", "unified_customer_id", "event_timestamp", "cohort_month",
        calendar_months("cohort_month", "event_timestamp").alias("month_num"))


def cohort_sizes(first: DataFrame) -> DataFrame:
    return first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))


def cohort_retention(activity: DataFrame, ts_col: str) -> DataFrame:
    """Share of each cohort's customers active at each later month offset.

    ``activity`` is any attributed fact table (events or orders).  Offset 0 is
    1.0 by construction; months without activity have no row.
    """
    a = activity.filter(F.col("unified_customer_id").isNotNull() & F.col(ts_col).isNotNull())
    months = a.select("unified_customer_id", month_start(ts_col).alias("_m")).distinct()
    cohort = months.groupBy("unified_customer_id").agg(F.min("_m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = (months.join(cohort, "unified_customer_id")
              .groupBy("cohort_month", calendar_months("cohort_month", "_m").alias("month_num"))
              .agg(F.count("*").alias("active_user_count")))
    out = active.join(sizes, "cohort_month")
    return out.select("cohort_month", F.col("month_num").cast("int"), "active_user_count", "cohort_size",
                      exact_ratio("active_user_count", "cohort_size", 3).alias("retention_percent"))


def cohort_decay(retention: DataFrame) -> DataFrame:
    """The retention curve per cohort, ordered for charting."""
    return retention.select("cohort_month", "month_num", "retention_percent").orderBy("cohort_month", "month_num")


def retention_pivot(retention: DataFrame, offsets: Sequence[int] = range(5)) -> DataFrame:
    """One row per cohort with retention at each listed month offset as a column.

    The offsets are given explicitly, so Spark needs no extra job to discover
    pivot values.
    """
    offsets = list(offsets)
    piv = (retention.groupBy("cohort_month").pivot("month_num", offsets).agg(F.max("retention_percent")))
    return piv.select("cohort_month", *[F.col(str(o)).cast("double").alias(f"month_{o}") for o in offsets])


def retention_matrix(retention: DataFrame, offsets: Sequence[int] = range(3)) -> DataFrame:
    """The same matrix by conditional aggregation (no pivot)."""
    return retention.groupBy("cohort_month").agg(
        *[F.max(F.when(F.col("month_num") == o, F.col("retention_percent"))).cast("double").alias(f"month_{o}")
          for o in offsets])
