"""Identity resolution on small graphs with out-of-order chains, cycles, fan-in and NULL times."""

import datetime as dt

from pyspark.sql import functions as F

from idweave.operators import identity as I
from idweave.sources.tables import CUSTOMER_BASE, RAW_IDENTITY_MAP

T0 = dt.datetime(2024, 2, 1, 3, 0)


def edges(spark, rows):
    return spark.createDataFrame([(o, n, t, T0, "f.csv") for o, n, t in rows], RAW_IDENTITY_MAP)


def customers(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], CUSTOMER_BASE)


def resolve(spark, rows, ids=("A", "B", "C")):
    cur = I.identity_current(edges(spark, rows), customers(spark, ids))
    return {r.user_id: (r.unified_customer_id, r.effective_from) for r in cur.collect()}


def d(day):
    return dt.datetime(2024, 1, day)


def test_latest_dated_edge_wins_over_chain_end(spark):
    got = resolve(spark, [("A", "B", d(5)), ("B", "C", d(3))])
    assert got["A"] == ("B", d(5))
    assert got["B"] == ("C", d(3))
    assert got["C"] == ("C", d(3))


def test_equal_times_prefer_the_longer_path(spark):
    got = resolve(spark, [("A", "B", d(5)), ("B", "C", d(5))])
    assert got["A"] == ("C", d(5))


def test_conflicting_swaps_take_the_later_one(spark):
    got = resolve(spark, [("A", "B", d(3)), ("A", "C", d(5))])
    assert got["A"] == ("C", d(5))


def test_fan_in_gives_one_row_dated_by_latest_incoming(spark):
    got = resolve(spark, [("A", "C", d(3)), ("B", "C", d(5))])
    assert got["C"] == ("C", d(5))
    assert got["A"] == ("C", d(3)) and got["B"] == ("C", d(5))


def test_cycles_terminate_and_are_reported(spark):
    rows = [("A", "B", d(3)), ("B", "A", d(5))]
    got = resolve(spark, rows)
    # A -> B (3rd) and A -> B -> A is not a path; B -> A (5th) wins for B.
    assert got["A"] == ("B", d(3)) and got["B"] == ("A", d(5))
    cyc = {r.user_id: (r.cycle_id, r.cycle_size) for r in I.identity_cycles(edges(spark, rows)).collect()}
    assert cyc == {"A": ("A", 2), "B": ("A", 2)}


def test_self_swaps_are_ignored_and_null_times_rank_latest(spark):
    got = resolve(spark, [("A", "A", d(3)), ("A", "B", None), ("A", "C", d(9))])
    # The undated swap counts as the latest; the mapping then takes the default date.
    assert got["A"] == ("B", dt.datetime(2024, 1, 1))


def test_unknown_swap_start_gets_no_row(spark):
    got = resolve(spark, [("Z", "A", d(3))])
    assert "Z" not in got and got["A"] == ("A", d(3))


def test_padded_ids_are_distinct(spark):
    got = resolve(spark, [(" A", "B", d(3))], ids=("A", "B"))
    assert got["A"] == ("A", dt.datetime(2024, 1, 1))
    assert " A" not in got


def test_components_follow_links_in_both_directions(spark):
    rows = [("A", "B", d(1)), ("C", "B", d(2)), ("D", "E", d(3)), ("F", "F", d(4))]
    bronze = edges(spark, rows).select("old_user_id", "new_user_id", "effective_from")
    got = {r.user_id: (r.component_id, r.component_size) for r in I.identity_components(bronze).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2), "F": ("F", 1)}


def test_versioned_segments_match_per_run_resolution(spark):
    """Resolving once over run intervals equals resolving separately at every cutoff."""
    loads = [("A", "B", d(5), dt.datetime(2024, 1, 6)), ("B", "C", d(3), dt.datetime(2024, 1, 8)),
             ("A", "B", d(9), dt.datetime(2024, 1, 10)), ("C", "A", None, dt.datetime(2024, 1, 12)),
             ("D", "C", d(2), dt.datetime(2024, 1, 12))]
    raw = spark.createDataFrame([(o, n, t, ing, "f") for o, n, t, ing in loads], RAW_IDENTITY_MAP)
    cust = customers(spark, ["A", "B", "D"])
    cutoffs = [dt.datetime(2024, 1, day) for day in (7, 9, 11, 13)]
    segs = I.identity_segments(raw, cust, cutoffs)
    for k, cut in enumerate(cutoffs, start=1):
        at_k = {r.user_id: (r.unified_customer_id, r.effective_from)
                for r in I.holding_at(segs, k, "seg_from", "seg_to").collect()}
        alone = {r.user_id: (r.unified_customer_id, r.effective_from)
                 for r in I.identity_current(raw.filter(F.col("ingestion_timestamp") <= F.lit(cut)), cust).collect()}
        assert at_k == alone, (k, at_k, alone)
