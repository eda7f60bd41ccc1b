"""Reports on persons, timelines, journeys and restated counts, with expected values written by hand.  All rows are made up."""

import datetime as dt

from idweave.plans import jobs
from tests.compare import rows_of_spark


def t(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def event(key, user, at, loaded=None, device="d1", kind=" View ", session="s1", product="p1"):
    return (key, kind, user, device, session, product, at, loaded or t(20), "e.json")


def order(key, user, at, amount="10"):
    return (key, user, amount, "F", at, "1-URGENT", t(20), "o.csv")


def swap(old, new, at, loaded):
    return (old, new, at, loaded, "s.csv")


def run(number, day, state="success"):
    return (number, dt.date(2024, 1, day - 1), 1, t(day, 2), t(day, 2, 10), state)


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_a_swap_to_itself_adds_nobody_to_the_mapping(spark, write_raw):
    root = write_raw(raw_identity_map=[swap("X", "X", t(1), t(2))], customer_base=[("A",)], refresh_runs=[run(1, 3)])
    assert [r.user_id for r in jobs.identity_current(spark, root).collect()] == ["A"]
    assert {r.user_id for r in jobs.identity_history(spark, root).collect()} == {"A"}
    assert {r.user_id for r in jobs.user_universe(spark, root).collect()} == {"A", "X"}


def test_personal_devices_link_and_a_kiosk_links_nobody(spark, write_raw):
    root = write_raw(
        raw_user_events=[event(f"k{i}", f"U{i}", t(2), device="kiosk") for i in range(6)]
        + [event("e1", "U0", t(2), device="phone"), event("e2", "Guest", t(3), device="phone"), event("e3", "U5", t(3), device=None), event("e4", None, t(3))],
        raw_orders=[order("o1", "Buyer", t(3))], raw_identity_map=[swap("U1", "U2", t(2), t(3)), swap("S", "S", t(2), t(3))], customer_base=[("U0",), ("U0",), (None,)])
    got = {r.user_id: (r.person_id, r.person_ids, r.unified_customer_id) for r in jobs.graph_identity_resolution(spark, root).collect()}
    assert got == {"U0": ("Guest", 2, "U0"), "Guest": ("Guest", 2, None), "U1": ("U1", 2, None), "U2": ("U1", 2, "U2"), "U3": ("U3", 1, None),
                   "U4": ("U4", 1, None), "U5": ("U5", 1, None), "Buyer": ("Buyer", 1, None), "S": ("S", 1, None)}
    assert {r.person_ids for r in jobs.graph_identity_resolution(spark, root, max_device_users=6).collect() if r.user_id in ("U0", "U1", "Guest")} == {7}


def test_timeline_positions_of_a_customer_with_most_rows(spark, write_raw):
    events = [event(f"e{i:03}", "K", t(2 + i % 3, i % 5, i % 2), kind=None if i % 7 == 0 else "click") for i in range(300)]
    orders = [order(f"o{i}", "K", t(2 + i % 3, i % 5), "-12.50") for i in range(10)] + [order("o99", "K", None)]
    root = write_raw(raw_user_events=events + [event("x", "A", t(2)), event("y", "nobody", t(2))], raw_orders=orders,
                     raw_identity_map=[swap("G", "K", t(3), t(4)), swap("K", "K", t(3), t(4))], customer_base=[("K",), ("A",), ("G",)])
    want = [(e[6], "event", e[0], "" if e[1] is None else e[1]) for e in events] + [(o[4], "order", o[0], "-13") for o in orders[:-1]] + [(t(3), "swap", "G", "K")]
    want = [("K", n, at, kind, key, detail or None) for n, (at, kind, key, detail) in enumerate(sorted(want), 1)]
    assert rows(jobs.customer_timeline(spark, root)) == sorted([*want, ("A", 1, t(2), "event", "x", "view")], key=repr)


def test_each_event_leads_to_one_order(spark, write_raw):
    root = write_raw(
        raw_user_events=[event("e1", "A", t(2, 9), session="s1"), event("e2", "B", t(2, 10, 30), session="s2", product="p2"), event("e3", "A", t(5, 8), kind="click"),
                         event("e4", "A", t(5, 8), session=None), event("e5", "A", t(9)), event("e6", "A", None), event("e7", "C", t(2))],
        raw_orders=[order("o1", "A", t(2, 10, 30)), order("o3", "B", t(5, 8)), order("o2", "A", t(5, 8)), order("o4", "A", t(5, 8, 30)), order("o5", "A", None), order("o6", "D", t(2))],
        raw_identity_map=[swap("A", "B", t(1), t(3))], customer_base=[("A",), ("B",), ("C",)])
    assert rows(jobs.order_journeys(spark, root)) == [
        ("o1", "B", None, 2, 2, 2, t(2, 9)), ("o2", "B", "o1", 2, 1, 1, t(5, 8)), ("o3", "B", "o2", 0, 0, 0, None), ("o4", "B", "o3", 0, 0, 0, None)]


def restated(write_raw, *more_runs):
    """A and B are counted apart until their swap lands; C's event comes late."""
    return write_raw(
        raw_user_events=[event("e1", "A", t(2, 10), t(2, 11)), event("e2", "B", t(2, 12), t(2, 13)), event("e3", "C", t(2, 15), t(5)), event("e4", "C", t(15), t(15, 1))],
        raw_identity_map=[swap("A", "B", t(1, 12), t(5, 3))], customer_base=[("A",), ("B",), ("C",)], refresh_runs=[run(1, 3), *more_runs])


def test_restated_counts_tell_late_events_from_merged_identities(spark, write_raw):
    root = restated(write_raw, run(2, 10), run(3, 12, "failed"))
    assert rows(jobs.active_user_restatements(spark, root)) == [(dt.date(2024, 1, 2), 1, 2, 1, -1, 2)]


def test_restated_counts_follow_corrected_events(spark, write_raw):
    root = write_raw(
        raw_user_events=[
            event("e1", "A", t(2, 10), t(2, 11)), event("e1", "A", t(2, 10), t(2, 11)), event("e1", "B", t(2, 10), t(5)),    # delivered twice, then given to B
            event("e2", "C", t(2, 12), t(2, 13)), event("e2", "C", t(4, 12), t(5)),    # moved to another day
            event("e3", None, t(2), t(2, 1)), event(None, "C", t(2), t(2, 1)), event("e4", "C", None, t(2, 1)), event("e5", "nobody", t(6), t(6, 1)),
            event("e6", "A", t(9), t(9, 1)), event("e6", "B", t(9), t(12))],    # corrected after the last refresh
        customer_base=[("A",), ("B",), ("C",), (None,)], refresh_runs=[run(1, 3), run(2, 10)])
    assert rows(jobs.active_user_restatements(spark, root)) == [
        (dt.date(2024, 1, 2), 1, 2, -1, 0, 1), (dt.date(2024, 1, 4), 2, 1, 0, 0, 1), (dt.date(2024, 1, 6), 2, 0, 0, 0, 0), (dt.date(2024, 1, 9), 2, 1, 0, 0, 1)]


def test_no_refresh_restates_nothing(spark, write_raw):
    assert rows(jobs.active_user_restatements(spark, write_raw(raw_user_events=[event("e1", "A", t(2))], customer_base=[("A",)]))) == []


def test_later_refreshes_never_change_an_earlier_answer(spark, write_raw):
    root = restated(write_raw, run(2, 10))
    start = t(1)
    before = [(u, u, start, start, None, u) for u in "ABC"]
    assert rows(jobs.history_as_of(spark, root, "2024-01-10 02:09:59")) == before
    after = rows(jobs.history_as_of(spark, root, "2024-01-10 02:10:00"))
    assert ("A", "A", start, start, t(1, 12), "B") in after and ("A", "B", t(1, 12), t(1, 12), None, "B") in after
    assert [r[:5] for r in after] == rows(jobs.identity_history(spark, root))
    assert jobs.history_as_of(spark, root, "2024-01-03 02:00:00").count() == 0
