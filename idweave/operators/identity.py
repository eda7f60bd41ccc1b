"""Identity resolution: from ID-swap edges to one unified customer per user ID.

A swap ``old_user_id -> new_user_id`` says that from ``effective_from`` on the
person behind ``old_user_id`` uses ``new_user_id``.  Swaps chain (A -> B -> C),
several IDs can merge into one, an ID can be swapped twice, and chains can be
dated out of order.  The rules:

* A *path* is one or more edges, each starting where the previous one ended,
  never revisiting an ID.  Its time is the time of its last edge, a NULL time
  counting as later than any other.
* An ID that starts an edge maps to the end of its path with the latest time;
  ties go to the longer path, then to the greater end ID.  (With A -> B on the
  5th and B -> C on the 3rd, A resolves to B and B to C.)
* An ID that ends an edge but starts none maps to itself, dated by its latest
  incoming edge.
* Every ID in the universe (known customers plus every swap target) gets one
  row; an ID with no mapping maps to itself from ``default_from``.

The history of the mapping depends on *when* refreshes ran, since each run
only sees the swaps loaded by then.  Rather than replaying the resolution once
per run, every edge is tagged with the run-index interval ``[lo, hi)`` in which
that delivery is the one bronze holds, paths intersect the intervals of their
edges, and the winner is picked per run-index segment.  One pass of joins and
windows therefore yields the mapping at every run; ``runs=None`` is the
special case of a single run that sees everything.

Paths are enumerated with a driver loop of equi-joins (one join per hop),
each round stored as Parquet under the shared checkpoint folder so the
plan never grows with the number of hops.  Path counts grow
with chain length (a line of d edges has d(d+1)/2 paths), not with the number
of users, and the per-start work is bounded by that start's own paths.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import DEFAULT_IDENTITY_FROM, desc_nulls_first, null_high, ts_lit
from idweave.functions.graph import connected_components, directed_cycles
from idweave.operators.bronze import clean_identity_map, drop_null_keys, latest_per_key
from idweave.session import cut_lineage

# Type of null_high() over a timestamp: (is_null, value), NULL ranked highest.
_NULL_HIGH_TS = "struct<is_null:boolean,value:timestamp_ntz>"

# A cutoff later than any load: the run that sees every delivery.
SEES_EVERYTHING = _dt.datetime(9999, 12, 31, 23, 59, 59, 999999)

# Run index columns: a row holds for runs lo <= k < hi (1-based; hi = K + 1 means "still holds").
LO, HI = "lo", "hi"


def successful_run_cutoffs(runs: DataFrame) -> list[_dt.datetime]:
    """Start times of successful refresh runs, in replay order (started_at, then run_id).

    The scheduler log holds one row per attempt and day, so it stays tiny; its
    start times come back to the driver to parameterise the versioned joins.
    """
    rows = (runs.filter(F.col("state") == "success")
            .select("started_at", "run_id").orderBy("started_at", "run_id").collect())
    return [r["started_at"] for r in rows]


def run_index(ts: Column, cutoffs: Sequence[_dt.datetime] | None) -> Column:
    """First run (1-based) whose start is at or after ``ts``: the run that first sees a load."""
    if cutoffs is None:
        return F.lit(1)
    if not cutoffs:
        return F.lit(1)
    arr = F.array(*[ts_lit(c) for c in cutoffs])
    return (F.size(F.filter(arr, lambda c: c < ts)) + 1).cast("int")


def edge_deliveries(raw_identity_map: DataFrame, cutoffs: Sequence[_dt.datetime] | None) -> DataFrame:
    """Raw swap deliveries with both ends present, tagged with the run that first sees them.

    Deliveries no run sees (loaded after the last cutoff) are dropped.
    """
    k = 1 if cutoffs is None else len(cutoffs)
    edges = drop_null_keys(clean_identity_map(raw_identity_map), ["old_user_id", "new_user_id"])
    tagged = edges.withColumn("visible_from", run_index(F.col("ingestion_timestamp"), cutoffs))
    return tagged.filter(F.col("visible_from") <= F.lit(k))


def edge_versions(raw_identity_map: DataFrame, cutoffs: Sequence[_dt.datetime] | None) -> DataFrame:
    """Each swap pair's bronze edge over the runs, self-swaps excluded.

    Columns: old_user_id, new_user_id, effective_from, lo, hi, and known_from,
    the first run that saw the pair at all.  A delivery seen first at a later
    run always has a later load time, so it replaces the pair's edge from that
    run on; within one run the usual bronze tie-break picks the winner.
    """
    k = 1 if cutoffs is None else len(cutoffs)
    d = edge_deliveries(raw_identity_map, cutoffs).filter(F.col("old_user_id") != F.col("new_user_id"))
    per_run = latest_per_key(d, ["old_user_id", "new_user_id", "visible_from"],
                             ["ingestion_timestamp", "effective_from", "source_file"])
    w = Window.partitionBy("old_user_id", "new_user_id").orderBy("visible_from")
    return per_run.select(
        "old_user_id", "new_user_id", "effective_from",
        F.col("visible_from").alias(LO),
        F.coalesce(F.lead("visible_from").over(w), F.lit(k + 1)).alias(HI),
        F.first("visible_from").over(w).alias("known_from"),
    )


def enumerate_paths(versions: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Every simple path over the edge versions, with the runs it holds for.

    Columns: old_user_id (start), new_user_id (end), effective_from (last
    edge's time), hops, lo, hi, and the newest run that first saw its first
    edge (first_known) or one of the others (rest_known, 0 for a single edge).
    One equi-join per hop; the loop ends when no path can be extended without
    revisiting an ID.
    """
    step = versions.select(
        F.col("old_user_id").alias("_o"), F.col("new_user_id").alias("_n"),
        F.col("effective_from").alias("_t"), F.col(LO).alias("_lo"), F.col(HI).alias("_hi"),
        F.col("known_from").alias("_known"),
    )
    frontier = cut_lineage(versions.select(
        "old_user_id", "new_user_id", "effective_from", F.lit(1).alias("hops"), LO, HI,
        F.col("known_from").alias("first_known"), F.lit(0).alias("rest_known"),
        F.array("old_user_id", "new_user_id").alias("_visited"),
    ))
    parts = [frontier]
    hops = 1
    while max_hops is None or hops < max_hops:
        nxt = (frontier.join(step, frontier["new_user_id"] == step["_o"])
               .filter(~F.array_contains("_visited", F.col("_n")))
               .select(
                   "old_user_id", F.col("_n").alias("new_user_id"), F.col("_t").alias("effective_from"),
                   (F.col("hops") + 1).alias("hops"),
                   F.greatest(LO, "_lo").alias(LO), F.least(HI, "_hi").alias(HI),
                   "first_known", F.greatest("rest_known", "_known").alias("rest_known"),
                   F.concat("_visited", F.array("_n")).alias("_visited"))
               .filter(F.col(LO) < F.col(HI)))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        parts.append(nxt)
        frontier = nxt
        hops += 1
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_visited")


def _segments(points: DataFrame, key: str) -> DataFrame:
    """Consecutive breakpoints per key as half-open segments [seg_from, seg_to)."""
    w = Window.partitionBy(key).orderBy("seg_from")
    return (points.distinct()
            .withColumn("seg_to", F.lead("seg_from").over(w))
            .filter(F.col("seg_to").isNotNull()))


def reachable_segments(paths: DataFrame) -> DataFrame:
    """Per start ID and run segment, the winning path (latest time, then hops, then end ID).

    Columns: user_id, seg_from, seg_to, unified_customer_id, effective_from, hops.
    """
    points = (paths.select(F.col("old_user_id").alias("user_id"), F.col(LO).alias("seg_from"))
              .unionByName(paths.select(F.col("old_user_id").alias("user_id"), F.col(HI).alias("seg_from"))))
    segs = _segments(points, "user_id")
    cand = (segs.join(paths.withColumnRenamed("old_user_id", "user_id"), "user_id")
            .filter((F.col(LO) <= F.col("seg_from")) & (F.col("seg_from") < F.col(HI))))
    win = latest_per_key(cand, ["user_id", "seg_from"], ["effective_from", "hops", "new_user_id"])
    return win.select("user_id", "seg_from", "seg_to",
                      F.col("new_user_id").alias("unified_customer_id"), "effective_from", "hops")


def terminal_segments(versions: DataFrame, k: int) -> DataFrame:
    """Per swap target and run segment, the latest incoming edge time (NULL highest).

    Holds only while the ID starts no edge.  The kiosk account can receive a
    large share of all swaps, so the common case -- an edge version that is
    never replaced -- is folded with a pre-aggregated running maximum; only
    replaced versions, which hold for a few runs each, are joined to segments.
    Columns: user_id, seg_from, seg_to, effective_from.
    """
    inc = versions.select(F.col("new_user_id").alias("user_id"), "effective_from", LO, HI)
    final = inc.filter(F.col(HI) == F.lit(k + 1))
    replaced = inc.filter(F.col(HI) <= F.lit(k))
    first_start = versions.groupBy(F.col("old_user_id").alias("user_id")).agg(F.min(LO).alias("_starts"))

    no_value = F.lit(None).cast(_NULL_HIGH_TS)
    pts = (final.select("user_id", F.col(LO).alias("seg_from"), null_high("effective_from").alias("_v"))
           .unionByName(replaced.select("user_id", F.col(LO).alias("seg_from"), no_value.alias("_v")))
           .unionByName(replaced.select("user_id", F.col(HI).alias("seg_from"), no_value.alias("_v")))
           .unionByName(first_start.join(inc.select("user_id").distinct(), "user_id")
                        .select("user_id", F.col("_starts").alias("seg_from"), no_value.alias("_v"))))
    per_point = pts.groupBy("user_id", "seg_from").agg(F.max("_v").alias("_v"))
    w = Window.partitionBy("user_id").orderBy("seg_from")
    running = per_point.select(
        "user_id", "seg_from",
        F.max("_v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_final"),
        F.coalesce(F.lead("seg_from").over(w), F.lit(k + 1)).alias("seg_to"),
    )
    sup = (running.select("user_id", "seg_from")
           .join(replaced.select("user_id", null_high("effective_from").alias("_r"), LO, HI), "user_id")
           .filter((F.col(LO) <= F.col("seg_from")) & (F.col("seg_from") < F.col(HI)))
           .groupBy("user_id", "seg_from").agg(F.max("_r").alias("_r")))
    best = (running.join(sup, ["user_id", "seg_from"], "left")
            .withColumn("_best", F.greatest("_final", "_r")))
    first_end = inc.groupBy("user_id").agg(F.min(LO).alias("_ends"))
    return (best.join(first_end, "user_id").join(first_start, "user_id", "left")
            .filter(F.col("_best").isNotNull())
            .filter(F.col("seg_from") >= F.col("_ends"))
            .withColumn("seg_to", F.least("seg_to", F.coalesce("_starts", F.lit(k + 1))))
            .filter(F.col("seg_from") < F.col("seg_to"))
            .select("user_id", "seg_from", "seg_to", F.col("_best.value").alias("effective_from")))


def universe_entries(raw_identity_map: DataFrame, customers: DataFrame,
                     cutoffs: Sequence[_dt.datetime] | None) -> DataFrame:
    """The first run from which each ID belongs to the mapping's universe.

    Known customers (distinct, non-NULL, compared exactly) belong from run 1;
    a swap target from the first run that sees it; a swap of an ID to itself makes it no target.
    Columns: user_id, enters.
    """
    base = customers.filter(F.col("user_id").isNotNull()).select("user_id", F.lit(1).alias("enters"))
    targets = (edge_deliveries(raw_identity_map, cutoffs).filter(F.col("old_user_id") != F.col("new_user_id"))
               .select(F.col("new_user_id").alias("user_id"), F.col("visible_from").alias("enters")))
    return base.unionByName(targets).groupBy("user_id").agg(F.min("enters").alias("enters"))


def identity_segments(raw_identity_map: DataFrame, customers: DataFrame,
                      cutoffs: Sequence[_dt.datetime] | None,
                      default_from: str = DEFAULT_IDENTITY_FROM,
                      paths: DataFrame | None = None, versions: DataFrame | None = None) -> DataFrame:
    """The resolved mapping of every universe ID over run segments.

    Columns: user_id, seg_from, seg_to, unified_customer_id, effective_from,
    hops.  Segments of one user are contiguous from the run the user enters
    the universe to K + 1.  A NULL mapping time becomes ``default_from``.
    """
    k = 1 if cutoffs is None else len(cutoffs)
    # The edge versions and the universe feed several joins below; storing them
    # once keeps every later plan small and reads them from one place.
    if versions is None:
        versions = cut_lineage(edge_versions(raw_identity_map, cutoffs))
    if paths is None:
        paths = enumerate_paths(versions)
    universe = cut_lineage(universe_entries(raw_identity_map, customers, cutoffs))
    first_start = versions.groupBy(F.col("old_user_id").alias("user_id")).agg(F.min(LO).alias("_starts"))
    first_end = versions.groupBy(F.col("new_user_id").alias("user_id")).agg(F.min(LO).alias("_ends"))

    starts = cut_lineage(reachable_segments(paths))
    terminals = cut_lineage(terminal_segments(versions, k)).select(
        "user_id", "seg_from", "seg_to", F.col("user_id").alias("unified_customer_id"), "effective_from",
        F.lit(0).alias("hops"))
    defaults = (universe.join(first_start, "user_id", "left").join(first_end, "user_id", "left")
                .select("user_id", F.col("enters").alias("seg_from"),
                        F.least(F.coalesce("_starts", F.lit(k + 1)), F.coalesce("_ends", F.lit(k + 1)))
                        .alias("seg_to"),
                        F.col("user_id").alias("unified_customer_id"),
                        F.lit(None).cast("timestamp_ntz").alias("effective_from"), F.lit(0).alias("hops")))
    mapped = starts.unionByName(terminals)
    clipped = (mapped.join(universe, "user_id")
               .withColumn("seg_from", F.greatest("seg_from", "enters"))
               .drop("enters"))
    allsegs = clipped.unionByName(defaults).filter(F.col("seg_from") < F.col("seg_to"))
    return allsegs.withColumn("effective_from", F.coalesce("effective_from", ts_lit(default_from)))


def holding_at(df: DataFrame, run: int, lo: str = LO, hi: str = HI) -> DataFrame:
    """Rows whose run interval contains ``run``."""
    return df.filter((F.col(lo) <= F.lit(run)) & (F.lit(run) < F.col(hi)))


# --- views over the final state (a single run that sees every delivery) ------------------


def identity_chain(bronze_edges: DataFrame) -> DataFrame:
    """Every simple swap path: start, end, time of its last edge and hop count."""
    versions = _final_versions(bronze_edges)
    return enumerate_paths(versions).select("old_user_id", "new_user_id", "effective_from", "hops")


def _final_versions(bronze_edges: DataFrame) -> DataFrame:
    return (bronze_edges.filter(F.col("old_user_id") != F.col("new_user_id"))
            .select("old_user_id", "new_user_id", "effective_from", F.lit(1).alias(LO), F.lit(2).alias(HI),
                    F.lit(1).alias("known_from")))


def latest_reachable(paths: DataFrame) -> DataFrame:
    """Per start ID, the path ending with the most recent swap (NULL time counts as latest)."""
    win = latest_per_key(paths, ["old_user_id"], ["effective_from", "hops", "new_user_id"])
    return win.select(F.col("old_user_id").alias("user_id"), F.col("new_user_id").alias("unified_customer_id"),
                      "effective_from", "hops")


def terminal_identities(bronze_edges: DataFrame) -> DataFrame:
    """Swap targets that never start a swap; they map to themselves.

    Dated by the latest incoming swap, NULL when any incoming swap has no time.
    """
    edges = bronze_edges.filter(F.col("old_user_id") != F.col("new_user_id"))
    incoming = edges.groupBy(F.col("new_user_id").alias("user_id")).agg(
        F.max(null_high("effective_from")).alias("_t"))
    starts = edges.select(F.col("old_user_id").alias("user_id"))
    return (incoming.join(starts, "user_id", "left_anti")
            .select("user_id", F.col("user_id").alias("unified_customer_id"),
                    F.col("_t.value").alias("effective_from")))


def user_universe(customers: DataFrame, bronze_edges: DataFrame) -> DataFrame:
    """Every ID the mapping must cover: known customers plus swap targets (exact strings)."""
    base = customers.select("user_id")
    targets = bronze_edges.select(F.col("new_user_id").alias("user_id"))
    return base.unionByName(targets).filter(F.col("user_id").isNotNull()).distinct()


def identity_current(raw_identity_map: DataFrame, customers: DataFrame,
                     default_from: str = DEFAULT_IDENTITY_FROM, with_hops: bool = False) -> DataFrame:
    """Current unified customer per universe ID, from every delivered swap."""
    segs = identity_segments(raw_identity_map, customers, None, default_from)
    cols = ["user_id", "unified_customer_id", "effective_from"] + (["hops"] if with_hops else [])
    return segs.select(*cols)


# --- history ------------------------------------------------------------------------------


def identity_history(segments: DataFrame) -> DataFrame:
    """Type-2 history versioned by swap time.

    Walking a user's runs in order, a state opens a new version only when its
    effective_from is strictly later than the open version's; an equal or
    earlier time changes nothing even if the unified ID differs.  The open
    version's time is therefore the running maximum, so a version is kept
    exactly when its time beats every earlier run's time.
    """
    w = Window.partitionBy("user_id").orderBy("seg_from")
    prior = F.max("effective_from").over(w.rowsBetween(Window.unboundedPreceding, -1))
    kept = segments.withColumn("_prior", prior).filter(
        F.col("_prior").isNull() | (F.col("effective_from") > F.col("_prior")))
    w2 = Window.partitionBy("user_id").orderBy("effective_from")
    return kept.select(
        "user_id", "unified_customer_id", "effective_from",
        F.col("effective_from").alias("valid_from"),
        F.lead("effective_from").over(w2).alias("valid_to"),
    )


def identity_history_by_value(segments: DataFrame, cutoffs: Sequence[_dt.datetime]) -> DataFrame:
    """Type-2 history that opens a version whenever the unified ID changes, dated by run start."""
    w = Window.partitionBy("user_id").orderBy("seg_from")
    changed = segments.withColumn("_prev", F.lag("unified_customer_id").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    kept = changed.filter(F.col("_first") | ~F.col("unified_customer_id").eqNullSafe(F.col("_prev")))
    starts = F.array(*[ts_lit(c) for c in cutoffs]) if cutoffs else F.array().cast("array<timestamp_ntz>")
    opened = kept.withColumn("valid_from", F.element_at(starts, F.col("seg_from")))
    w2 = Window.partitionBy("user_id").orderBy("seg_from")
    return opened.select("user_id", "unified_customer_id", "effective_from", "valid_from",
                         F.lead("valid_from").over(w2).alias("valid_to"))


#: Why a user's unified ID changed, the first that applies.
CHANGE_REASONS = ("new_swap", "chain_extension", "redelivered_swap")


def identity_merge_audit(segments: DataFrame, paths: DataFrame, runs: DataFrame) -> DataFrame:
    """Users whose unified ID a refresh changed, with the ID before and after, and the reason.

    The reason lies in the path that decides the new mapping: its first swap is new to that
    refresh, a later one is, or none is and a redelivery moved a swap's time.  ``segments``
    and ``paths`` hold for the successful refreshes in ``runs``, numbered from 1.
    """
    before = F.lag("unified_customer_id").over(Window.partitionBy("user_id").orderBy("seg_from"))
    changed = segments.withColumn("before", before).filter("before <> unified_customer_id").select(
        "user_id", F.col("seg_from").alias("run"), F.col("before").alias("old_unified_customer_id"),
        F.col("unified_customer_id").alias("new_unified_customer_id"))
    holds = (F.col("user_id") == F.col("old_user_id")) & (F.col(LO) <= F.col("run")) & (F.col("run") < F.col(HI))
    reason = F.when(F.col("first_known") == F.col("run"), 0).when(F.col("rest_known") == F.col("run"), 1).otherwise(2)
    # The deciding path is the greatest; among equals the one with the first reason.
    deciding = F.max(F.struct(null_high("effective_from").alias("time"), "hops", "new_user_id", (-reason).alias("reason")))
    numbered = runs.filter("state = 'success'").select(
        "run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("run"))
    return (changed.join(paths, holds).groupBy(*changed.columns).agg(deciding.alias("path"))
            .join(F.broadcast(numbered), "run")
            .select("run_id", "user_id", "old_unified_customer_id", "new_unified_customer_id",
                    F.element_at(F.array(*map(F.lit, CHANGE_REASONS)), 1 - F.col("path.reason")).alias("reason")))


def published_cutoffs(runs: DataFrame, as_of: str | _dt.datetime) -> list[_dt.datetime]:
    """Start times of the successful refreshes whose results were out by ``as_of``, in replay order.

    A refresh is published when it finishes, or when it starts if the log has no end.
    """
    return successful_run_cutoffs(runs.filter(F.coalesce("finished_at", "started_at") <= ts_lit(as_of)))


def history_as_of(raw_identity_map: DataFrame, customers: DataFrame, runs: DataFrame, as_of: str | _dt.datetime,
                  default_from: str = DEFAULT_IDENTITY_FROM) -> DataFrame:
    """The identity history as a reader found it at ``as_of``, with each user's mapping of that time.

    Two clocks are kept apart: versions are valid in business time, but only what refreshes
    had published by ``as_of`` exists.  A version closed later is still open, and swaps that
    landed after the last of those refreshes started don't count, so the answer for a past
    instant never changes.  Without any refresh by then there are no rows.
    """
    cutoffs = published_cutoffs(runs, as_of)
    segments = cut_lineage(identity_segments(raw_identity_map, customers, cutoffs or [_dt.datetime.min.replace(year=1000)], default_from))
    current = holding_at(segments, max(1, len(cutoffs)), "seg_from", "seg_to").select(
        "user_id", F.col("unified_customer_id").alias("current_unified_customer_id"))
    found = identity_history(segments).join(current, "user_id")
    return found if cutoffs else found.limit(0)


# --- graph views ---------------------------------------------------------------------------


def identity_cycles(bronze_edges: DataFrame) -> DataFrame:
    """IDs on a directed swap cycle of two or more IDs, grouped by strongly connected set."""
    cycles = cut_lineage(directed_cycles(bronze_edges, "old_user_id", "new_user_id"))
    sizes = cycles.groupBy("cycle").agg(F.count("*").alias("cycle_size"))
    return cycles.join(sizes, "cycle").select(F.col("node").alias("user_id"), F.col("cycle").alias("cycle_id"), "cycle_size")


def persons(swaps: DataFrame, events: DataFrame, ids: DataFrame, max_device_users: int = 5) -> DataFrame:
    """``(user_id, person_id, person_ids)``: all ``ids``, grouped by swaps and by shared personal devices.

    A device used by more than ``max_device_users`` different IDs is shared hardware, such as a
    kiosk, and links nobody.  The IDs of a device are linked to the smallest of them, never
    pair by pair.  A person is named by the smallest ID.
    """
    uses = events.select("device_id", "user_id").dropna().distinct()
    devices = uses.groupBy("device_id").agg(F.count("*").alias("users"), F.min("user_id").alias("first"))
    personal = devices.filter((F.col("users") > 1) & (F.col("users") <= max_device_users))
    links = swaps.select(F.col("old_user_id").alias("a"), F.col("new_user_id").alias("b")).union(
        uses.join(personal, "device_id").select("first", "user_id"))
    groups = connected_components(links)
    every = ids.union(swaps.select("old_user_id")).union(swaps.select("new_user_id")).dropna().distinct().toDF("user_id")
    named = cut_lineage(every.join(groups, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("person_id")))
    return named.join(named.groupBy("person_id").agg(F.count("*").alias("person_ids")), "person_id").select(
        "user_id", "person_id", "person_ids")


def identity_components(bronze_edges: DataFrame) -> DataFrame:
    """Undirected connected components of all IDs in the swap edges, chains of any length included."""
    labels = cut_lineage(connected_components(bronze_edges, "old_user_id", "new_user_id")
                         .select(F.col("node").alias("id"), F.col("component").alias("label")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("user_id"), F.col("label").alias("component_id"),
                                              "component_size")
