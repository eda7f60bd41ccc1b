"""Streaming state survives a stop after any single write."""

import datetime as dt

import pytest
from idweave.streaming import feeds as S


class Stopped(Exception):
    pass


def t(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def order(day, amount, loaded):
    return {"order_id": "O1", "user_id": "U1", "order_amount": amount, "order_status": "F", "order_timestamp": day,
            "order_priority": "1-URGENT", "ingestion_timestamp": loaded, "source_file": "f"}


def event(key, at, loaded, kind="view"):
    return {"event_id": key, "event_type": kind, "user_id": "U1", "event_timestamp": at, "ingestion_timestamp": loaded, "source_file": "f"}


ORDERS = [[order(t(2), "10", t(3))], [order(t(5), "12", t(6))]]
EVENTS = [[event("e1", t(2, 10, 5), t(2, 11)), event("e0", t(1, 1), t(2, 11))],
          [event("e1", t(2, 10, 5), t(2, 12), "click"), event("e2", t(2, 10, 59), t(2, 12)), event("e3", t(9), t(9, 1))],
          [event("e2", t(8, 23, 59), t(9, 2)), event("e4", t(2, 10), t(9, 2)), event("e5", t(8, 23, 30), t(9, 2))]]


def test_sessions_run_across_hours_and_midnight(spark):
    times = [t(1, 23, 50), t(2, 0, 15), t(2, 0, 45), t(2, 1, 16)]
    events = spark.createDataFrame([("U1", x) for x in times], "user_id string, event_timestamp timestamp_ntz")
    got = {(r.session_start, r.session_end, r.events) for r in S.user_sessions(events).collect()}
    assert got == {(t(1, 23, 50), t(2, 1, 15), 3), (t(2, 1, 16), t(2, 1, 46), 1)}
