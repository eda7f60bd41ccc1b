"""The scheduled refresh: raw feeds to bronze, identity, history, enriched facts, gold and tests.

One refresh, for a scheduler run that started at ``started_at``:

1. Bronze: each raw feed's rows loaded after the stored table's newest load
   time (and by ``started_at``) are cleaned, deduplicated and upserted by key
   (swap edges are appended and deduplicated per pair).  Re-running loads
   nothing twice: the watermark only moves forward.
2. Edge checks (conflicting and self swaps) run before resolution.
3. The current identity mapping is resolved from the bronze edges.
4. The identity history is advanced (never for a run that stopped earlier).
5. Events are attributed to the latest and the point-in-time identity.
6. Gold metrics are rebuilt from the enriched tables.
7. Data tests and feed freshness run after gold; their results are stored in
   a log, and a failing test marks the refresh failed there.

Every table is written as a new version and published only when complete.

A backlog of runs (a backfill, or catching up after an outage) is applied in
one pass: bronze catches up to the last run's cutoff -- an upsert of the
latest delivery per key gives the same state whether loads arrive in one step
or many -- and the history is advanced run by run inside the pass, with each
run seeing exactly the swaps loaded by its own start.  Enrichment, gold and
tests are full rebuilds, so they are built once, for the last run.  Passes before the
last only add their new rows to the bronze facts.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idweave.functions.columns import DEFAULT_AS_OF, DEFAULT_IDENTITY_FROM
from idweave.operators import activity as A
from idweave.operators import bronze as B
from idweave.operators import cohorts as C
from idweave.operators import customers as M
from idweave.operators import enrich as E
from idweave.operators import feeds as FD
from idweave.operators import identity as I
from idweave.operators import quality as Q
from idweave.plans.outcomes import OutcomeLog
from idweave.plans.report import quality_report
from idweave.session import cut_lineage, ensure_checkpoint_dir
from idweave.sources.store import TableStore
from idweave.sources.tables import RawTables

# Tables a refresh stores, in the order it builds them.
STORED_TABLES = (
    "bronze_user_events", "bronze_orders", "bronze_identity_map", "identity_current", "identity_history",
    "events_latest_identity", "events_point_in_time", "customer_metrics", "customer_value_metrics",
    "repeat_rate_by_segment", "daily_active_users", "cohort_retention", "cohort_retention_pivot",
)


@dataclass(frozen=True)
class Run:
    run_id: int
    started_at: _dt.datetime
    state: str = "success"


def scheduled_runs(runs: DataFrame, only_successful: bool = True) -> list[Run]:
    """Scheduler attempts in replay order (started_at, then run_id).  The log is tiny."""
    df = runs.filter(F.col("state") == "success") if only_successful else runs
    rows = df.select("run_id", "started_at", "state").orderBy("started_at", "run_id").collect()
    return [Run(r["run_id"], r["started_at"], r["state"]) for r in rows]


def advance_history(previous: DataFrame | None, segments: DataFrame) -> DataFrame:
    """Next identity history after the runs described by ``segments``.

    A user's open version is replaced only by a state with a strictly later
    effective_from; users absent from the runs are untouched.
    """
    open_prev = None
    if previous is not None:
        open_prev = previous.filter(F.col("valid_to").isNull()).select(
            F.col("user_id"), F.col("effective_from").alias("_open"))
    states = segments if open_prev is None else segments.join(open_prev, "user_id", "left")
    if open_prev is None:
        states = states.withColumn("_open", F.lit(None).cast("timestamp_ntz"))
    w = Window.partitionBy("user_id").orderBy("seg_from")
    prior = F.greatest(F.max("effective_from").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("_open"))
    kept = states.withColumn("_prior", prior).filter(
        F.col("_prior").isNull() | (F.col("effective_from") > F.col("_prior")))
    w2 = Window.partitionBy("user_id").orderBy("effective_from")
    fresh = kept.select("user_id", "unified_customer_id", "effective_from",
                        F.col("effective_from").alias("valid_from"),
                        F.lead("effective_from").over(w2).alias("valid_to"))
    if previous is None:
        return fresh
    first_new = fresh.groupBy("user_id").agg(F.min("valid_from").alias("_close"))
    closed = (previous.join(first_new, "user_id", "left")
              .withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("_close").isNotNull(),
                                             F.col("_close")).otherwise(F.col("valid_to")))
              .drop("_close"))
    return closed.select(*fresh.columns).unionByName(fresh)


class RefreshPipeline:
    """Runs refreshes against one table store; the raw tables are read, never written."""

    def __init__(self, spark: SparkSession, raw_root: str, store_root: str, as_of=DEFAULT_AS_OF,
                 default_from: str = DEFAULT_IDENTITY_FROM):
        self.spark = spark
        self.raw = RawTables(spark, raw_root)
        self.store = TableStore(spark, store_root, {"bronze_user_events": B.dedupe_events, "bronze_orders": B.dedupe_orders})
        self.as_of = as_of
        self.default_from = default_from
        self.audit: list[dict] = []
        self._resolved: tuple[list[Run], DataFrame | None] = [], None
        self.outcomes = OutcomeLog(spark, f"{store_root.rstrip('/')}/refresh_outcomes")

    def _raw_until(self, df: DataFrame, cutoff) -> DataFrame:
        return df.filter(F.col("ingestion_timestamp") <= F.lit(cutoff).cast("timestamp_ntz"))

    def load_bronze(self, cutoff, whole: bool = True) -> dict[str, DataFrame]:
        """Step 1: upsert each bronze table with the loads that landed by ``cutoff``.

        Unless ``whole``, events and orders are only added to their tables.
        """
        self._previous_edges = self.store.read("bronze_identity_map")

        def facts(name: str, raw: DataFrame, upsert, new) -> DataFrame:
            if whole:
                return self.store.write(name, upsert(self.store.read(name), self._raw_until(raw, cutoff)))
            return self.store.add(name, new(self._raw_until(raw, cutoff), self.store.read_added(name)))

        # The tables don't depend on each other, so their jobs share the cluster.
        with ThreadPoolExecutor(3) as pool:
            events = pool.submit(facts, "bronze_user_events", self.raw.events, B.incremental_events, B.new_events)
            orders = pool.submit(facts, "bronze_orders", self.raw.orders, B.incremental_orders, B.new_orders)
            edges = pool.submit(lambda: self.store.write("bronze_identity_map", B.incremental_identity_map(
                self._previous_edges, self._raw_until(self.raw.identity_map, cutoff))))
            return {"bronze_user_events": events.result(), "bronze_orders": orders.result(), "bronze_identity_map": edges.result()}

    def resolve(self, runs: Sequence[Run]) -> None:
        """Resolve the mapping at each of some runs to come in one go, for passes that each take a part of them."""
        runs = list(runs)
        self._resolved = runs, cut_lineage(I.identity_segments(
            self.raw.identity_map, self.raw.customers, [r.started_at for r in runs], self.default_from))

    def _segments(self, runs: list[Run]) -> DataFrame:
        """The mapping over the runs of a pass, from the swaps that each run could see."""
        known, segments = self._resolved
        first = known.index(runs[0]) if runs[0] in known else len(known)
        if segments is not None and known[first:first + len(runs)] == runs:
            start, end = F.greatest(F.col("seg_from") - first, F.lit(1)), F.least(F.col("seg_to") - first, F.lit(len(runs) + 1))
            return segments.withColumns({"seg_from": start, "seg_to": end}).filter("seg_from < seg_to")
        cutoffs, old = [r.started_at for r in runs], self._previous_edges
        raw = self._raw_until(self.raw.identity_map, cutoffs[-1])
        if old is not None:
            raw = B.after_high_watermark(raw, B.high_watermark(old)).unionByName(old.select(*raw.columns))
        return I.identity_segments(raw, self.raw.customers, cutoffs, self.default_from)

    def refresh(self, runs: Sequence[Run], build_gold: bool = True, stop_after_bronze: bool = False) -> str:
        """Apply one run, or a backlog of runs in one pass; returns the status written to the audit log."""
        runs = list(runs)
        cutoffs = [r.started_at for r in runs]
        bronze = self.load_bronze(cutoffs[-1], whole=build_gold and not stop_after_bronze)
        if stop_after_bronze:
            self.audit.append({"run_id": runs[-1].run_id, "status": "stopped"})
            return "stopped"

        # Step 2: edge checks, before resolution.
        edge_checks = {"conflicting_identity_mappings": Q.conflicting_identity_mappings(bronze["bronze_identity_map"]),
                       "self_identity_mappings": Q.self_identity_mappings(bronze["bronze_identity_map"])}
        edge_failures = {k: v.count() for k, v in edge_checks.items()}

        # Steps 3-4: the mapping at each run of this pass, from the swaps each run could see.
        segments = self._segments(runs)
        current = self.store.write("identity_current", I.holding_at(segments, len(cutoffs), "seg_from", "seg_to")
                                   .select("user_id", "unified_customer_id", "effective_from"))
        history = self.store.write("identity_history",
                                   advance_history(self.store.read("identity_history"), segments))
        if not build_gold:
            self.audit.append({"run_id": runs[-1].run_id, "status": "success", **edge_failures})
            return "success"

        # Step 5: attribution.
        ev = bronze["bronze_user_events"]
        latest = self.store.write("events_latest_identity", E.events_latest_identity(ev, current))
        pit = self.store.write("events_point_in_time", E.events_point_in_time(ev, history, current))
        orders_latest = E.orders_latest_identity(bronze["bronze_orders"], current)

        # Step 6: gold.
        metrics = self.store.write("customer_metrics", M.customer_metrics(orders_latest, self.as_of))
        value = self.store.write("customer_value_metrics", M.customer_value_metrics(orders_latest))
        self.store.write("repeat_rate_by_segment", M.repeat_rate_by_segment(value))
        self.store.write("daily_active_users", A.daily_active_users(pit))
        retention = self.store.write("cohort_retention", C.cohort_retention(pit, "event_timestamp"))
        self.store.write("cohort_retention_pivot", C.retention_pivot(retention))
        self.store.publish_view("cohort_decay", C.cohort_decay(retention))
        del latest, metrics

        # Step 7: tests and freshness after gold.
        report = self.store.write("data_quality_report", quality_report(
            bronze, self.raw.customers, history, pit, self.as_of))
        raw_cut = {n: self._raw_until(df, cutoffs[-1]) for n, df in
                   (("raw_user_events", self.raw.events), ("raw_orders", self.raw.orders),
                    ("raw_identity_map", self.raw.identity_map))}
        self.store.write("source_freshness", FD.source_freshness(raw_cut, self.as_of))
        failures = {r.test_name: r.failures for r in report.collect()}
        status = self.outcomes.record(runs[-1].run_id, runs[-1].started_at, failures)
        failing = sum(1 for n in failures.values() if n)
        self.audit.append({"run_id": runs[-1].run_id, "status": status, "failing_tests": failing})
        return status

    def table_counts(self) -> DataFrame:
        """Row count of every stored table, one row each; 0 for one that no refresh has built yet."""
        out = None
        for name in STORED_TABLES:
            stored = self.store.read(name)
            rows = self.spark.range(0) if stored is None else stored
            part = rows.agg(F.count("*").cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            out = part if out is None else out.unionByName(part)
        return out


def new_store_root(spark: SparkSession) -> str:
    """A fresh folder for a replay's stored tables inside the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/idweave-refresh-{uuid.uuid4().hex}"


def replay_successful_runs(spark: SparkSession, raw_root: str, store_root: str | None = None) -> RefreshPipeline:
    """Replay every successful scheduled run, catching the backlog up in one pass."""
    pipe = RefreshPipeline(spark, raw_root, store_root or new_store_root(spark))
    runs = scheduled_runs(pipe.raw.runs)
    if runs:
        pipe.refresh(runs)
    return pipe


def replay_with_failures(spark: SparkSession, raw_root: str, store_root: str | None = None) -> RefreshPipeline:
    """Replay every attempt; failed attempts stop after writing bronze, as a crash would.

    The next attempt restarts the refresh from the beginning with its own
    start time.  Successful runs between failures are caught up together.
    """
    pipe = RefreshPipeline(spark, raw_root, store_root or new_store_root(spark))
    attempts = scheduled_runs(pipe.raw.runs, only_successful=False)
    successful = [run for run in attempts if run.state == "success"]
    last = max((i for i, run in enumerate(attempts) if run.state == "success"), default=None)
    if successful:
        pipe.resolve(successful)
    pending: list[Run] = []
    for i, run in enumerate(attempts):
        if run.state == "success":
            pending.append(run)
        if pending and (i == last or run.state != "success"):
            pipe.refresh(pending, build_gold=i == last)
            pending = []
        if run.state != "success":
            pipe.refresh([run], stop_after_bronze=True)
    return pipe
