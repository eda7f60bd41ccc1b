"""A hand-built three-refresh scenario with known history, attribution and metrics.

Customers A..E are known; X is not.  Refresh 1 sees no swaps, refresh 2 sees
A -> B (effective 01-10), refresh 3 sees B -> C (02-10) and D -> D_new (02-15).
"""

import datetime as dt

import pytest

from idweave.plans import jobs


def ts(s):
    return dt.datetime.fromisoformat("2024-" + s)


LOAD = "landing/x.csv"
RUNS = [
    (1, dt.date(2024, 1, 4), 1, ts("01-05 02:00"), ts("01-05 02:10"), "success"),
    (2, dt.date(2024, 1, 14), 1, ts("01-15 02:00"), ts("01-15 02:10"), "success"),
    (3, dt.date(2024, 2, 19), 1, ts("02-20 02:00"), ts("02-20 02:01"), "failed"),
    (4, dt.date(2024, 2, 19), 2, ts("02-20 02:05"), ts("02-20 02:10"), "success"),
    (5, dt.date(2024, 3, 4), 1, ts("03-05 02:00"), ts("03-05 02:10"), "success"),
]
SWAPS = [
    ("A", "B", ts("01-10 00:00"), ts("01-11 03:00"), LOAD),
    ("B", "C", ts("02-10 00:00"), ts("02-16 03:00"), LOAD),
    ("D", "D_new", ts("02-15 00:00"), ts("02-16 03:00"), LOAD),
]
EVENTS = [
    ("e1", "A", ts("01-05 10:00")), ("e2", "A", ts("01-10 00:00")), ("e3", "B", ts("01-10 12:00")),
    ("e4", "D", ts("01-20 09:00")), ("e5", "E", ts("01-20 10:00")), ("e6", "B", ts("02-05 08:00")),
    ("e7", "B", ts("02-12 08:00")), ("e8", "C", ts("02-12 09:00")), ("e9", "D_new", ts("02-14 09:00")),
    ("e10", "E", ts("03-01 09:00")), ("e11", "X", ts("03-01 10:00")),
]
ORDERS = [
    ("o1", "A", "400.50", ts("01-31 23:00")), ("o2", "B", "599.49", ts("02-01 01:00")),
    ("o3", "D", "500", ts("01-15 12:00")), ("o4", "E", "250", ts("01-02 12:00")),
    ("o5", "E", "250", ts("01-03 12:00")), ("o6", "E", "250", ts("01-04 12:00")),
    ("o7", "E", "251", ts("03-01 12:00")), ("o8", "X", "499", ts("02-20 12:00")),
]


def golden_tables(write_raw):
    """Write the scenario's raw tables; returns their root folder."""
    return write_raw(
        raw_user_events=[(e, " View ", u, "dv-1", "ss-1", "SKU-00001", t, ts("03-02 00:00"), LOAD)
                         for e, u, t in EVENTS],
        raw_orders=[(o, u, a, "F", t, "1-URGENT", ts("03-02 06:00"), LOAD) for o, u, a, t in ORDERS],
        raw_identity_map=SWAPS,
        customer_base=[(c,) for c in "ABCDE"],
        refresh_runs=RUNS,
    )


@pytest.fixture
def root(write_raw):
    return golden_tables(write_raw)


def test_history_versions(spark, root):
    got = sorted((r.user_id, r.unified_customer_id, r.valid_from, r.valid_to)
                 for r in jobs.identity_history(spark, root).collect())
    d = ts
    expected = sorted([
        ("A", "A", d("01-01 00:00"), d("01-10 00:00")), ("A", "B", d("01-10 00:00"), d("02-10 00:00")),
        ("A", "C", d("02-10 00:00"), None),
        ("B", "B", d("01-01 00:00"), d("01-10 00:00")), ("B", "B", d("01-10 00:00"), d("02-10 00:00")),
        ("B", "C", d("02-10 00:00"), None),
        ("C", "C", d("01-01 00:00"), d("02-10 00:00")), ("C", "C", d("02-10 00:00"), None),
        ("D", "D", d("01-01 00:00"), d("02-15 00:00")), ("D", "D_new", d("02-15 00:00"), None),
        ("D_new", "D_new", d("02-15 00:00"), None),
        ("E", "E", d("01-01 00:00"), None),
    ])
    assert got == expected


def test_point_in_time_and_latest(spark, root):
    pit = {r.event_id: r.unified_customer_id for r in jobs.events_point_in_time(spark, root).collect()}
    latest = {r.event_id: r.unified_customer_id for r in jobs.events_latest_identity(spark, root).collect()}
    assert pit == {"e1": "A", "e2": "B", "e3": "B", "e4": "D", "e5": "E", "e6": "B", "e7": "C", "e8": "C",
                   "e9": "D_new", "e10": "E", "e11": None}
    assert latest == {"e1": "C", "e2": "C", "e3": "C", "e4": "D_new", "e5": "E", "e6": "C", "e7": "C",
                      "e8": "C", "e9": "D_new", "e10": "E", "e11": None}


def test_daily_active_users(spark, root):
    got = {r.event_date.strftime("%m-%d"): (r.dau_unique, r.dau)
           for r in jobs.daily_active_users(spark, root).collect()}
    assert got == {"01-05": (1, 1), "01-10": (1, 2), "01-20": (2, 2), "02-05": (1, 1), "02-12": (1, 2),
                   "02-14": (1, 1), "03-01": (1, 2)}


def test_cohort_retention(spark, root):
    got = {(r.cohort_month.month, r.month_num): (r.active_user_count, r.cohort_size, r.retention_percent)
           for r in jobs.cohort_retention(spark, root).collect()}
    assert got == {(1, 0): (4, 4, 1.0), (1, 1): (1, 4, 0.25), (1, 2): (1, 4, 0.25), (2, 0): (2, 2, 1.0)}
    piv = jobs.cohort_retention_pivot(spark, root).collect()
    assert len(piv) == 2


def test_customer_value(spark, root):
    got = {r.unified_customer_id: (r.total_orders, r.total_revenue, r.avg_order_value, r.customer_lifetime_in_days,
                                   r.value_segment, r.frequency_segment)
           for r in jobs.customer_value_metrics(spark, root).collect()}
    assert got == {
        "C": (2, 1000, 500.0, 1, "Mid Value", "Repeat"),
        "D_new": (1, 500, 500.0, 0, "Mid Value", "One Timer"),
        "E": (4, 1001, 250.25, 59, "High Value", "Loyal"),
        None: (1, 499, 499.0, 0, "Low Value", "One Timer"),
    }
    since = {r.unified_customer_id: r.days_since_last_order for r in jobs.customer_metrics(spark, root).collect()}
    # Computed at 2024-07-01 06:00.
    assert since == {"C": 151, "D_new": 168, "E": 122, None: 132}
    rates = {r.segment: r.repeat_rate for r in jobs.repeat_rate_by_segment(spark, root).collect()}
    assert rates == {"High Value": 1.0, "Low Value": 0.0, "Mid Value": 0.5}


def test_checks_flag_the_unknown_user(spark, root):
    assert [r.event_id for r in jobs.unknown_event_users(spark, root).collect()] == ["e11"]
    assert [r.event_id for r in jobs.unresolved_events(spark, root).collect()] == ["e11"]
    assert jobs.multiple_open_versions(spark, root).count() == 0
    bad = sorted(r.event_id for r in jobs.identity_timing_violations(spark, root).collect())
    assert bad == ["e2", "e9"]


def test_by_value_history_dates_versions_by_run(spark, root):
    rows = {(r.user_id, r.valid_from): r.unified_customer_id
            for r in jobs.identity_history_by_value(spark, root).collect()}
    assert rows[("A", ts("01-05 02:00"))] == "A"
    assert rows[("A", ts("01-15 02:00"))] == "B"
    assert rows[("A", ts("02-20 02:05"))] == "C"
    assert ("B", ts("01-15 02:00")) not in rows
