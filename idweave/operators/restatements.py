"""Why a day's active-user count differs today from what was first published.

Between the two lie events that came late or were corrected, and identities that were merged
since.  Each day is counted as the first refresh after its end saw it.  Refreshes are numbered
and every state is tagged with the refreshes that it held for, so all days are counted in one
pass, not one refresh after the other.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import count_before
from idweave.operators import bronze as B
from idweave.session import cut_lineage


def first_refresh_after(day: F.Column, cutoffs: Sequence[_dt.datetime]) -> F.Column:
    """Number of the first refresh that started at or after the end of ``day``."""
    return count_before(day + F.expr("INTERVAL 1 DAY"), cutoffs) + 1


def events_first_published(raw_events: DataFrame, cutoffs: Sequence[_dt.datetime]) -> DataFrame:
    """``(user_id, event_timestamp, run, first, last)``: events as the first refresh after their day found them, and as they are now.

    An event that has not changed since is one row, both ``first`` and ``last``.
    """
    seen = B.drop_null_keys(B.clean_events(raw_events), ["event_id"]).withColumn("lo", count_before(F.col("ingestion_timestamp"), cutoffs) + 1)
    held = B.latest_by_batch(seen, ["event_id"], B.EVENT_ORDER, "lo", "hi").filter("event_timestamp IS NOT NULL")
    run = first_refresh_after(F.to_date("event_timestamp").cast("timestamp_ntz"), cutoffs)
    return held.withColumn("run", run).select(
        "user_id", "event_timestamp", "run", F.expr("lo <= run AND (hi IS NULL OR run < hi)").alias("first"), F.col("hi").isNull().alias("last"))


def identities_at_run(segments: DataFrame) -> DataFrame:
    """Which unified ID a user has for an event time, as of each refresh.

    A row holds for refreshes ``lo`` to before ``hi`` and times from ``since`` to before
    ``until`` -- except that a version is still open to refreshes before ``closed``.  Before a
    user's first version the mapping of that refresh holds.
    """
    opened = Window.partitionBy("user_id").orderBy("seg_from")
    prior = F.max("effective_from").over(opened.rowsBetween(Window.unboundedPreceding, -1))
    versions = cut_lineage(segments.withColumn("_prior", prior).filter("_prior IS NULL OR effective_from > _prior").select(
        F.col("user_id").alias("_user"), "unified_customer_id", F.col("seg_from").alias("lo"), F.lit(None).cast("int").alias("hi"),
        F.col("effective_from").alias("since"), F.lead("effective_from").over(opened).alias("until"), F.lead("seg_from").over(opened).alias("closed")))
    first = versions.groupBy("_user").agg(F.min("since").alias("until"))
    mapping = segments.withColumnRenamed("user_id", "_user").join(first, "_user").select(
        "_user", "unified_customer_id", F.col("seg_from").alias("lo"), F.col("seg_to").alias("hi"), F.lit(None).cast("timestamp_ntz").alias("since"),
        "until", F.lit(0).alias("closed"))
    return versions.unionByName(mapping)


def active_user_restatements(raw_events: DataFrame, segments: DataFrame, daily: DataFrame, runs: DataFrame,
                             cutoffs: Sequence[_dt.datetime]) -> DataFrame:
    """First and present active-user count of each day, and how much events and identities changed it.

    ``segments`` is the mapping over the refreshes that started at ``cutoffs``, ``daily`` today's
    counts, ``runs`` the scheduler's log.  Days that no refresh has followed yet are left out.
    """
    known = identities_at_run(segments)
    at = F.col("event_timestamp")
    holds = ((F.col("user_id") == F.col("_user")) & (F.col("lo") <= F.col("run")) & (F.col("hi").isNull() | (F.col("run") < F.col("hi")))
             & (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")) | (F.col("run") < F.col("closed"))))
    users = events_first_published(raw_events, cutoffs).join(known, holds).groupBy(
        F.to_date("event_timestamp").alias("day"), "unified_customer_id").agg(F.bool_or("first").alias("first"), F.bool_or("last").alias("last"))
    counts = users.groupBy("day").agg(F.count_if("first").alias("first_dau"), F.count_if("last").alias("replayed"))
    numbered = runs.filter("state = 'success'").select("run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("run"))
    final = daily.filter("event_date IS NOT NULL").select(F.to_date("event_date").alias("day"), F.col("dau_unique").alias("final_dau"),
                                                         first_refresh_after(F.col("event_date"), cutoffs).alias("run"))
    first, replayed = F.coalesce("first_dau", F.lit(0)), F.coalesce("replayed", F.lit(0))
    return final.join(F.broadcast(numbered), "run").join(counts, "day", "left").select(
        F.col("day").alias("event_date"), "run_id", first.alias("first_dau"), (replayed - first).alias("event_change"),
        (F.col("final_dau") - replayed).alias("identity_change"), "final_dau")
