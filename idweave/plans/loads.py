"""Bring landed loads into the bronze tables, each exactly once, and keep account of it.

A *load* is all rows of one raw table that share a file and a load time; the same path may be
loaded again later.  A refresh attempt takes every load that had landed when it started and
that the ledger does not name yet.  The bronze tables and the ledger are published by one
commit, so however an attempt ends, a load is either in all of them or in none, and an attempt
that is repeated finds nothing left to do.

Only the parts of a bronze table that hold a delivered key are rewritten.  Raw rows are read
from some days before the last attempt's start, for loads stamped before it that became
visible after it; older ones are skipped by the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import count_before, ts_lit
from idweave.operators import bronze as B
from idweave.plans.refresh import Run, new_store_root, scheduled_runs
from idweave.session import cut_lineage
from idweave.sources.parts import Backlog, Merged, PartStore
from idweave.sources.tables import RawTables

LEDGER = "load_ledger"
#: What names a load within its raw table.
LOAD = ["source_file", "ingestion_timestamp"]

@dataclass(frozen=True)
class Feed:
    """How the rows of a raw table reach their bronze table."""

    bronze: str
    key: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    latest: Callable[[DataFrame], DataFrame]
    order: Sequence[str]


FEEDS = {
    "raw_user_events": Feed("bronze_user_events", ("event_id",), B.clean_events, B.dedupe_events, B.EVENT_ORDER),
    "raw_orders": Feed("bronze_orders", ("order_id",), B.clean_orders, B.dedupe_orders, B.ORDER_ORDER),
    "raw_identity_map": Feed("bronze_identity_map", ("old_user_id", "new_user_id"), B.clean_identity_map, B.dedupe_edges, B.EDGE_ORDER),
}


def _load_day() -> Column:
    """The loads of a day share a part of the ledger, so an attempt leaves the rest of it alone."""
    return F.to_date("ingestion_timestamp")


def _has_key(feed: Feed) -> Column:
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in feed.key])


def loads_of(raw: dict[str, DataFrame], **more: dict[str, Column]) -> DataFrame:
    """``(table_name, source_file, ingestion_timestamp, load_rows)`` of every load in some raw tables.

    ``more`` adds columns, each given by one aggregate per table.
    """
    return reduce(DataFrame.unionByName, [
        rows.groupBy(*LOAD).agg(F.count("*").alias("load_rows"), *[of[table].alias(name) for name, of in more.items()])
        .select(F.lit(table).alias("table_name"), *LOAD, "load_rows", *more) for table, rows in raw.items()])


def parts_for(spark: SparkSession, raw_root: str, part_bytes: int = 1 << 30) -> int:
    """How many parts tables built from a folder of raw tables should have: 2 at least, 4,096 at most."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(raw_root)
    size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return min(max(2, size // part_bytes), 4096)


class BronzeLoader:
    """Applies refresh attempts to bronze tables stored below ``root``.

    The landed loads are listed once, by :meth:`look`; call it again when more have landed.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, root: str, parts: int = 8,
                 lookback: _dt.timedelta = _dt.timedelta(days=3), tables: Sequence[str] = tuple(FEEDS)):
        self.store = PartStore(spark, root, parts)
        every = {"raw_user_events": raw.events, "raw_orders": raw.orders, "raw_identity_map": raw.identity_map}
        self.raw = {table: every[table] for table in tables}
        self.lookback = lookback
        self.look()

    @property
    def _feeds(self) -> dict[str, Feed]:
        return {table: FEEDS[table] for table in self.raw}

    def _since(self) -> Column:
        """Whether a load is recent enough to be missing from the ledger."""
        last = self.store.note.get("started_at")
        return F.lit(True) if last is None else F.col("ingestion_timestamp") > ts_lit(_dt.datetime.fromisoformat(last) - self.lookback)

    def look(self) -> None:
        """List the loads that have landed, and the parts of the bronze tables that they touch."""
        parts = {table: F.collect_set(F.when(_has_key(feed), self.store.place(*feed.key))) for table, feed in self._feeds.items()}
        self.landed = cut_lineage(loads_of({table: rows.filter(self._since()) for table, rows in self.raw.items()}, parts=parts))

    def apply(self, *runs: Run) -> dict[str, Merged]:
        """Merge the loads that an attempt finds; returns rows inserted and replaced by bronze table.

        Several attempts, in order of their start, are a backlog: it is merged in one pass, and each
        load is entered under the first of them that had started when it landed.  Attempts
        that were applied before change nothing.
        """
        started = runs[-1].started_at
        first = F.size(F.filter(F.array(*[ts_lit(r.started_at) for r in runs]), lambda t: t < F.col("ingestion_timestamp"))) + 1
        run_id = F.element_at(F.array(*[F.lit(r.run_id).cast("long") for r in runs]), first)
        time, last, ledger = F.col("ingestion_timestamp"), self.store.note.get("started_at"), self.store.read(LEDGER)
        landed = self._since() & (time <= ts_lit(started))
        found = self.landed.filter(landed)
        if ledger is not None:
            found = found.join(ledger.filter(self._since()), ["table_name", *LOAD], "left_anti")
        touched, oldest = {table: set() for table in (LEDGER, *self.raw)}, None
        for table, part, first in self._touches(found, time).groupBy("table", "part").agg(F.min(time)).collect():
            touched[table].add(part)
            oldest = min(first, oldest or first)
        if oldest is None and last is not None and started <= _dt.datetime.fromisoformat(last):
            return {feed.bronze: Merged() for feed in self._feeds.values()}

        late = last is not None and oldest is not None and oldest <= _dt.datetime.fromisoformat(last)
        if last is not None and not late:
            # All that landed since the last attempt is new, and nothing else: no need to look each load up.
            landed = (time > ts_lit(_dt.datetime.fromisoformat(last))) & (time <= ts_lit(started))
            found = self.landed.filter(landed)

        return self._merge(runs[-1], found.withColumn("run_id", run_id), landed, touched, late)

    def apply_each(self, runs: Sequence[Run]) -> None:
        """Apply a backlog attempt by attempt, publishing the tables after each.

        Which rows the tables hold after each attempt is found for all of them in one pass, so
        every row is written once, however many attempts there are.
        """
        last = self.store.note.get("started_at")
        waiting = [r for r in runs if last is None or r.started_at > _dt.datetime.fromisoformat(last)]
        if not waiting:
            return
        self.apply(waiting[0])  # also takes loads that earlier attempts missed
        if len(waiting) == 1:
            return
        time, starts, later = F.col("ingestion_timestamp"), [r.started_at for r in waiting], waiting[1:]
        landed = (time > ts_lit(starts[0])) & (time <= ts_lit(starts[-1]))
        number = count_before(time, starts)
        found = self.landed.filter(landed)
        touched: dict[str, set[int]] = {table: set() for table in (LEDGER, *self.raw)}
        for table, part in self._touches(found).distinct().collect():
            touched[table].add(part)

        def merge(name: str, rows: DataFrame, place: Sequence[str | Column], key: Sequence[str], order: Sequence[str], parts: set[int]) -> Backlog:
            return self.store.merge_batches(name, rows.withColumn("batch", number), place, lambda both, batch, until: B.latest_by_batch(
                both, key, order, batch, until), "batch", len(later), parts)

        def bring(table: str) -> Backlog:
            feed = FEEDS[table]
            return merge(feed.bronze, feed.clean(self.raw[table].filter(landed & _has_key(feed))), feed.key, feed.key, feed.order, touched[table])

        run_ids = F.array(*[F.lit(r.run_id).cast("long") for r in later])
        entries = found.drop("parts").withColumn("run_id", F.element_at(run_ids, number))
        with ThreadPoolExecutor(len(self.raw) + 1) as pool:
            ledger = pool.submit(merge, LEDGER, entries, [_load_day()], ["table_name", *LOAD], ["ingestion_timestamp"], touched[LEDGER])
            tables = list(pool.map(bring, self.raw))
            entered = ledger.result()
        for n, run in enumerate(later, 1):
            self.store.turn_to(entered, n)
            self._publish(run, {table.name: self.store.turn_to(table, n) for table in tables})

    def _touches(self, loads: DataFrame, *columns: Column) -> DataFrame:
        """``(table, part)`` of each stored part that some loads fall into, with more ``columns`` of the load."""
        own = F.array(F.struct(F.lit(LEDGER).alias("table"), self.store.place(_load_day()).alias("part")))
        fed = F.transform("parts", lambda n: F.struct(F.col("table_name").alias("table"), n.alias("part")))
        return loads.select(*columns, F.inline(F.concat(own, fed)))

    def _merge(self, run: Run, found: DataFrame, landed: Column, touched: dict[str, set[int]], late: bool = False) -> dict[str, Merged]:
        """Merge and publish the loads ``found``, whose rows are those ``landed``; if ``late``, only some of these."""
        def bring(table: str) -> Merged:
            feed = FEEDS[table]
            new = self.raw[table].filter(landed & _has_key(feed))
            if late:
                new = new.join(found.filter(F.col("table_name") == table), LOAD, "left_semi")
            return self.store.merge(feed.bronze, feed.clean(new), feed.key, feed.latest, touched[table])

        # The tables don't depend on each other, so their jobs share the cluster.
        with ThreadPoolExecutor(len(self.raw) + 1) as pool:
            entered = pool.submit(self.store.merge, LEDGER, found.drop("parts"), [_load_day()], lambda rows: rows, touched[LEDGER])
            merged = {FEEDS[table].bronze: counts for table, counts in zip(self.raw, pool.map(bring, self.raw))}
            entered.result()
        self._publish(run, merged)
        return merged

    def _publish(self, run: Run, merged: dict[str, Merged]) -> None:
        self.store.commit(started_at=max(self.store.note.get("started_at", ""), run.started_at.isoformat()), run_id=run.run_id,
                          merged={table: counts.__dict__ for table, counts in merged.items()})

    def merge_log(self) -> DataFrame:
        """``(run_id, table_name, inserted_rows, replaced_rows)`` of every attempt applied, those that found nothing included.

        The counts are published by the same commit as the rows.  A backlog stands under its last attempt.
        """
        notes = self.store.notes("run_id bigint, merged map<string, struct<inserted: bigint, replaced: bigint>>")
        return notes.select("run_id", F.explode("merged").alias("table_name", "rows")).groupBy("run_id", "table_name").agg(
            F.sum("rows.inserted").alias("inserted_rows"), F.sum("rows.replaced").alias("replaced_rows"))

    def ledger(self) -> DataFrame:
        """Every load with the attempt that applied it; ``run_id`` is null for loads still to come."""
        loads, stored = loads_of(self.raw), self.store.read(LEDGER)
        if stored is None:
            return loads.select("table_name", *LOAD, F.lit(None).cast("long").alias("run_id"), "load_rows")
        waiting = loads.join(stored, ["table_name", *LOAD], "left_anti").withColumn("run_id", F.lit(None).cast("long"))
        return stored.unionByName(waiting).select("table_name", *LOAD, "run_id", "load_rows")


def replay_loads(spark: SparkSession, raw_root: str, store_root: str | None = None, together: int | None = None) -> BronzeLoader:
    """Apply all of the scheduler's attempts as they happened.

    The tables are published after every attempt, though each row is written once.  ``together``
    merges and publishes up to so many attempts at a time instead, and rewrites the tables for each group.
    An attempt that failed did so after the bronze tables were written, so its loads count.
    """
    raw = RawTables(spark, raw_root)
    loader = BronzeLoader(spark, raw, store_root or new_store_root(spark), parts_for(spark, raw_root))
    attempts = scheduled_runs(raw.runs, only_successful=False)
    if together is None:
        loader.apply_each(attempts)
        return loader
    for i in range(0, len(attempts), together):
        loader.apply(*attempts[i:i + together])
    return loader


def replay_merges(spark: SparkSession, raw_root: str, store_root: str | None = None) -> BronzeLoader:
    """Merge new events and orders at each successful refresh, one after the other."""
    raw = RawTables(spark, raw_root)
    loader = BronzeLoader(spark, raw, store_root or new_store_root(spark), parts_for(spark, raw_root), tables=("raw_user_events", "raw_orders"))
    loader.apply_each(scheduled_runs(raw.runs))
    return loader
